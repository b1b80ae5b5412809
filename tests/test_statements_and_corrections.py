"""Corrections of past billing, the copy without names, and invoices lost to failed payments."""

from __future__ import annotations

import tempfile
import time
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from example_tables import AS_OF, example_tables, ts
from ledgerline.model import SCHEMAS, TABLE_NAMES
from ledgerline.operators import metrics, quality, statements
from ledgerline.plans import corrections, pseudonyms
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_tables
from ledgerline.streaming import payment_loss


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_statement_carries_balances_through_months_without_entries(spark):
    rows = statements.account_statements(example_tables(spark), AS_OF).where("customer_id = '4'").orderBy("month").collect()
    found = [(r.month.month, int(r.opening), int(r.billed), int(r.settled), int(r.closing), r.open_invoices) for r in rows]
    assert found == [(2, 0, 499, 499, 0, 0), (3, 0, 499, 0, 499, 1), (4, 499, 0, 0, 499, 1), (5, 499, 0, 0, 499, 1), (6, 499, 0, 0, 499, 1)]


def test_customer_changes_add_up_to_the_growth_of_all_revenue(spark, sf001):
    t = load_tables(spark, sf001)
    growth = statements.customer_mrr_changes(t).groupBy("month_end").agg(F.sum("change").alias("c"), F.count("*").alias("n"))
    total = {r.month_end: r.mrr for r in metrics.mrr_history(t).collect()}
    before = Decimal(0)
    named = {r.month_end: r for r in growth.collect()}
    for end in sorted(total):
        change, customers = (named[end].c, named[end].n) if end in named else (0, 0)
        assert abs(total[end] - before - change) <= Decimal("0.01") * (customers + 1)
        before = total[end]


def test_corrections_are_made_once(spark, odd_dir, store):
    store.seed(odd_dir, TABLE_NAMES)
    t = load_tables(spark, odd_dir)
    before = store.read("invoices").count()
    found = corrections.correct_billing(store, store.tables(t)).collect()
    assert found and store.read("invoices").count() == before + len(found)
    assert corrections.find_corrections(store.tables(t)).count() == 0


def test_wrong_price_and_charge_without_cause(spark):
    t = example_tables(spark)
    # Made-up invoices: one at half the price, one for a period that never was due.
    extra = [("201", "13", "2", Decimal("499.50"), "ZAR", "paid", date(2024, 5, 20), date(2024, 6, 19), None, ts(2024, 5, 20)),
             ("202", "13", "2", Decimal("999.00"), "ZAR", "paid", date(2024, 5, 1), date(2024, 5, 31), None, ts(2024, 5, 1))]
    t = t.with_table("invoices", t.invoices.where("id != '108'").union(spark.createDataFrame(extra, SCHEMAS["invoices"])))
    found = {r.period_start: (r.expected, r.billed, r.correction) for r in
             corrections.find_corrections(t, AS_OF).where("subscription_id = '13'").collect()}
    assert found == {
        date(2024, 5, 1): (0, 999, -999),
        date(2024, 5, 20): (999, Decimal("499.50"), Decimal("499.50")),
        date(2024, 6, 19): (999, 0, 999)}


def test_periods_cost_what_the_plan_then_cost(spark):
    due = corrections.due_periods(example_tables(spark), AS_OF).where("subscription_id = '11'").orderBy("period_start").collect()
    assert [int(r.price) for r in due] == [199, 199, 499, 499, 499, 499]


def test_copy_keeps_every_figure_but_no_name(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    copy = pseudonyms.pseudonymised(t, "made-up secret for this test")
    c = t
    for name, rows in copy.items():
        c = c.with_table(name, rows)
    for check in (quality.check_references, quality.check_unique, metrics.revenue_by_country, metrics.mrr_movement):
        assert check(c).collect() == check(t).collect()
    groups = [quality.duplicate_customer_groups(x).count() for x in (t, c)]
    assert groups[0] == groups[1] > 0
    assert t.customers.select("email").distinct().count() == c.customers.select("email").distinct().count()
    for column in ("id", "name"):
        assert c.customers.where(f"{column} is not null").join(t.customers, column).count() == 0
    again = pseudonyms.pseudonymised(t, "made-up secret for this test")["customers"]
    assert again.exceptAll(c.customers).count() == 0
    assert pseudonyms.pseudonymised(t, "another")["customers"].join(c.customers.where("id is not null"), "id").count() == 0


def attempt(i, invoice, status, at):
    return (i, invoice, f"customer of {i}", Decimal("199.00"), "card", status, at)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["payments"]).coalesce(1).write.mode("append").parquet(folder)


def test_lost_invoices_are_flagged_once_across_restarts(spark, store):
    folder = tempfile.mkdtemp(prefix="feed-")

    def run():
        query = payment_loss.lost_invoices_stream(spark, folder, store, AS_OF)
        query.awaitTermination()
        assert query.exception() is None
        return {r.invoice_id: (r.customer_id, r.recovered_at is not None) for r in payment_loss.current_losses(store).collect()}

    # Made-up attempts: "late" is paid in time, but that payment is delivered later.
    first = ts(2024, 5, 1)
    deliver(spark, folder, [
        attempt("a2", "lost", "failed", first + timedelta(days=3)), attempt("b1", "late", "failed", first),
        attempt("c1", "edge", "failed", first), attempt("c2", "edge", "succeeded", first + timedelta(days=12)),
        attempt("d1", "fresh", "failed", AS_OF - timedelta(days=11)), attempt("e1", "paid", "succeeded", first)])
    assert run() == {"lost": ("customer of a2", False), "late": ("customer of b1", False)}
    deliver(spark, folder, [
        attempt("a1", "lost", "failed", first), attempt("a2", "lost", "failed", first + timedelta(days=3)),
        attempt("a3", "lost", "refunded", first + timedelta(days=20)), attempt("b2", "late", "succeeded", first + timedelta(days=2))])
    assert run() == {"lost": ("customer of a1", True)}
    raised = [r.invoice_id for r in store.read(payment_loss.FLAGS_RAISED).collect()]
    assert sorted(raised) == ["late", "lost"]


def test_a_standing_clock_needs_no_call_of_python_per_invoice(spark, store, monkeypatch):
    folder = tempfile.mkdtemp(prefix="feed-")
    monkeypatch.delattr(PandasGroupedOpsMixin, "applyInPandasWithState")
    deliver(spark, folder, [attempt("a1", "lost", "failed", ts(2024, 5, 1))])
    payment_loss.lost_invoices_stream(spark, folder, store, AS_OF).awaitTermination()
    assert [r.invoice_id for r in payment_loss.current_losses(store).collect()] == ["lost"]


def test_flag_is_raised_when_time_is_over_without_another_payment(spark, store):
    folder = tempfile.mkdtemp(prefix="feed-")
    ends = datetime.now(timezone.utc) + timedelta(seconds=12)
    # A made-up failed attempt whose time for retries ends in a few seconds.
    deliver(spark, folder, [attempt("a1", "lost", "failed", ends - timedelta(days=payment_loss.RETRY_DAYS))])
    query = payment_loss.lost_invoices_stream(spark, folder, store)
    try:
        deadline = time.time() + 90
        while time.time() < deadline and query.isActive and not store.exists(payment_loss.FLAGS_RAISED):
            time.sleep(0.5)
        assert query.exception() is None
        raised = store.read(payment_loss.FLAGS_RAISED).collect()
        assert [r.invoice_id for r in raised] == ["lost"] and datetime.now(timezone.utc) >= ends
    finally:
        query.stop()
