"""Plan history, earned revenue, lifetime value, forecasts and offending rows on made-up rows, with laws on the test tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from example_tables import _frame, example_tables, ts
from ledgerline.operators import metrics, quality, timelines, violations
from ledgerline.sources.tables import load_tables


def test_stretches_on_one_plan(spark):
    start = ts(2024, 1, 1)
    subscriptions = [(i, "1", plan, "active", "monthly", start, end, None) for i, plan, end in (
        ("a", "3", None), ("b", "2", start), ("c", "2", ts(2024, 5, 1)), ("d", "9", None))]
    changes = [
        ("1", "a", "1", "1", "2", ts(2024, 2, 1)), ("2", "a", "1", "2", "1", ts(2024, 3, 1)), ("3", "a", "1", "2", "3", ts(2024, 3, 1)),
        ("3", "a", "1", "2", "3", ts(2024, 3, 1)), ("4", "a", "1", "3", "3", ts(2024, 4, 1)),
        ("5", "c", "1", "1", "2", ts(2023, 12, 1)), ("6", "c", "1", "2", "1", ts(2024, 6, 1))]
    t = example_tables(spark).with_table("subscriptions", _frame(spark, "subscriptions", subscriptions)).with_table(
        "plan_changes", _frame(spark, "plan_changes", changes))
    day = F.date_format("valid_from", "MM-dd"), F.date_format("valid_to", "MM-dd")
    got = timelines.subscription_plan_history(t).select("subscription_id", "plan_id", *day, "is_current").collect()
    assert {tuple(r) for r in got} == {
        ("a", "1", "01-01", "02-01", False), ("a", "2", "02-01", "03-01", False), ("a", "3", "03-01", None, True),
        ("c", "2", "01-01", "05-01", False), ("d", "9", "01-01", None, True)}


def test_revenue_is_earned_by_day(spark):
    def invoice(i, amount, status, start, end):
        return (i, "11", "1", amount, "ZAR", status, start, end, None, ts(2024, 1, 1))

    rows = [invoice("1", "10.00", "paid", date(2024, 1, 30), date(2024, 2, 2)), invoice("2", "10.00", None, date(2024, 1, 30), date(2024, 2, 2)),
            invoice("3", "5.00", "void", date(2024, 1, 1), date(2024, 2, 1)), invoice("4", None, "paid", date(2024, 1, 1), date(2024, 2, 1)),
            invoice("5", "7.00", "unpaid", date(2024, 4, 1), date(2024, 4, 1))]
    t = example_tables(spark).with_table("invoices", _frame(spark, "invoices", rows))
    got = {(str(r.month), str(r.billed), str(r.earned), str(r.deferred)) for r in timelines.recognised_revenue(t).collect()}
    assert got == {("2024-01-01", "20.00", "13.34", "6.66"), ("2024-02-01", "0.00", "6.66", "0.00"), ("2024-04-01", "7.00", "7.00", "0.00")}


def test_payments_count_for_one_subscription(spark, sf001):
    t = load_tables(spark, sf001)
    total = timelines.subscription_lifetime_value(t).agg(F.sum("lifetime_revenue"), F.sum("total_payments"), F.count("*")).first()
    known = t.subscriptions.join(t.plans.select(F.col("id").alias("plan_id")), "plan_id").join(
        t.customers.select(F.col("id").alias("customer_id")), "customer_id").select(F.col("id").alias("subscription_id"))
    invoices = t.invoices.select(F.col("id").alias("invoice_id"), "subscription_id").join(known, "subscription_id")
    paid = t.payments.dropDuplicates(["id"]).where("status = 'succeeded'").join(invoices, "invoice_id")
    assert tuple(total) == (*paid.agg(F.sum("amount"), F.count("*")).first(), known.count())


def test_forecast_of_known_months(spark, sf001):
    t = load_tables(spark, sf001)
    came = {r.month_end: float(r.mrr) for r in metrics.mrr_history(t).collect()}
    got = timelines.mrr_forecast(t).collect()
    errors = [abs(r.forecast_mrr - came[r.month_end]) / came[r.month_end] for r in got if r.month_end in came]
    assert len(got) == 18 and len(errors) == 6 and sum(errors) / 6 <= 0.08
    assert all(r.forecast_mrr >= 0 for r in got)


def test_offending_rows_add_up_to_the_checks(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    got = {tuple(r)[:3]: r.copies for r in violations.audit_violations(t).groupBy("rule", "table_name", "column_name").agg(
        F.sum("copies").alias("copies")).collect()}
    expected = {}
    for rule, check, count in (("not_null", quality.check_not_null, "violations"), ("duplicate", quality.check_unique, "rows_involved"),
                               ("enum", quality.check_enums, "rows"), ("reference", quality.check_references, "orphans"),
                               ("length", quality.check_lengths, "violations")):
        for r in check(t).groupBy("table_name", "column_name").agg(F.sum(count).alias("n")).where("n > 0").collect():
            expected[rule, r.table_name, r.column_name] = r.n
    assert got == expected and got
