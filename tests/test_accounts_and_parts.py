"""Merged accounts, tables kept in parts, and what a stopped or repeated run leaves."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.model import TABLE_NAMES
from ledgerline.plans import refresh
from ledgerline.plans.accounts import OWNED, merge_duplicate_customers
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_tables
from example_tables import AS_OF, example_tables, ts


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def folders(store, name):
    return set(store.files(name)[0])


def test_merged_accounts_leave_their_rows_to_the_oldest(spark, store):
    t = example_tables(spark)
    # The mailboxes are made up for this test: 2, 5 and 6 share one, and so do two accounts without a mailbox.
    mail = {"1": " ", "2": "Café@Example.test ", "3": "", "4": "other@example.test", "5": "café@example.test", "6": " CAFÉ@example.test"}
    since = {"5": ts(2023, 1, 1), "2": ts(2023, 1, 2)}
    rows = [(r.id, r.name, mail[r.id], r.country, since.get(r.id, ts(2023, 2, 1))) for r in t.customers.collect()]
    t = t.with_table("customers", spark.createDataFrame(rows, t.customers.schema))
    found = {r.customer_id: tuple(r)[1:] for r in merge_duplicate_customers(store, t).collect()}
    assert found == {"2": ("5", 2, 3, 3), "6": ("5", 0, 0, 0)}
    after = store.tables(t)
    assert {r.id for r in after.customers.collect()} == {"1", "3", "4", "5"}
    for name in OWNED:
        before, now = ({tuple(r) for r in getattr(x, name).withColumn("customer_id", F.when(
            F.col("customer_id").isin("2", "6"), "5").otherwise(F.col("customer_id"))).collect()} for x in (t, after))
        assert before == now and getattr(after, name).where("customer_id in ('2', '6')").isEmpty()
    # Nothing is left to merge, and a row that arrives late under a merged account finds its owner.
    store.append("payments", t.payments.where("customer_id = '2'").limit(1).withColumn("id", F.lit("late")))
    assert merge_duplicate_customers(store, store.tables(t)).count() == 0
    assert store.read("payments").where("id = 'late'").first().customer_id == "5"


def test_merge_that_stops_changes_nothing(spark, store, monkeypatch, sf001):
    store.seed(sf001, TABLE_NAMES)
    source = load_tables(spark, sf001)
    commit, before = store.commit_all, {n: folders(store, n) for n in TABLE_NAMES}
    monkeypatch.setattr(store, "commit_all", lambda entries: commit(entries) if entries[0][0] == "merge_plan" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merge_duplicate_customers(store, store.tables(source))
    assert before == {n: folders(TableStore(spark, store.root), n) for n in TABLE_NAMES}
    again = TableStore(spark, store.root)
    plan = merge_duplicate_customers(again, again.tables(source))
    after = again.tables(source)
    gone = plan.select("customer_id")
    assert plan.count() > 0 and all(getattr(after, n).join(gone, "customer_id").isEmpty() for n in OWNED)
    assert all(getattr(after, n).count() == getattr(source, n).count() for n in OWNED)


def test_only_changed_parts_are_written(spark, store, sf001):
    store.seed(sf001, TABLE_NAMES)
    source = load_tables(spark, sf001)
    first = refresh.billing_run(store, store.tables(source)).count()
    written = folders(store, "invoices")
    assert store.read("invoices").count() == store.read("invoices").select("id").distinct().count()
    assert refresh.billing_run(store, store.tables(source)).count() == first
    assert folders(store, "invoices") == written

    paid = store.read("invoices").withColumn("amount", F.when(F.date_format("period_start", "yyyy-MM") == "2024-03", 1).otherwise(F.col("amount")).cast("decimal(10,2)"))
    store.replace_changed({"invoices": paid})
    assert {p.rsplit("=")[-1] for p in folders(store, "invoices") ^ written} == {"month-2024-03"}
    store.replace_changed({"invoices": store.read("invoices").where("period_start >= '2024-01-01'")})
    assert store.read("invoices").agg(F.min("period_start")).first()[0] >= date(2024, 1, 1)
    store.replace_changed({"invoices": store.read("invoices").limit(0)})
    assert store.read("invoices").count() == 0


def test_first_parts_are_written_in_one_pass(spark, store, monkeypatch):
    monkeypatch.delattr(TableStore, "_part_digests")
    invoices = example_tables(spark).invoices
    store.replace_changed({"invoices": invoices})
    assert store.read("invoices").exceptAll(invoices).isEmpty() and store.read("invoices").count() == invoices.count()
    other = TableStore(spark, store.root + "-empty")
    other.replace_changed({"invoices": invoices.limit(0)})
    assert other.read("invoices").count() == 0


def test_one_plan_change_touches_one_part(spark, store):
    t = example_tables(spark)
    refresh.apply_plan_changes(store, t)
    before = folders(store, "subscriptions")
    change = spark.createDataFrame([("c9", "13", "2", "3", "1", ts(2024, 6, 1))], t.plan_changes.schema)
    now = refresh.apply_plan_changes(store, store.tables(t).with_table("plan_changes", t.plan_changes.union(change)))
    assert {r.id: r.plan_id for r in now.collect()}["13"] == "1"
    assert len(folders(store, "subscriptions") - before) == len(before - folders(store, "subscriptions")) == 1


def test_report_and_invoices_of_a_billing_run_are_committed_together(spark, store, monkeypatch):
    t = example_tables(spark)
    monkeypatch.setattr(store, "commit_all", lambda entries: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.billing_run(store, t, AS_OF)
    again = TableStore(spark, store.root)
    assert not again.exists("invoices")
    assert refresh.billing_run(again, t, AS_OF).where("is_new").count() > 0


def test_quarantined_rows_are_not_billed(spark, store, tmp_path):
    t, folder = example_tables(spark), str(tmp_path)
    # A subscription of a customer who doesn't exist, made up for this test.
    stray = spark.createDataFrame([("99", "nobody", "1", "active", "monthly", datetime(2024, 1, 1, tzinfo=timezone.utc), None, None)], t.subscriptions.schema)
    for name, df in t.with_table("subscriptions", t.subscriptions.union(stray)).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    refresh.daily_refresh(store, folder, AS_OF, until="billing_run")
    billed = {r.subscription_id for r in store.read("invoices").collect()}
    assert "99" not in billed and "11" in billed and store.read("subscriptions").where("id = '99'").isEmpty()
    assert store.read("invoices").agg(F.sum("amount")).first()[0] > Decimal(0)
