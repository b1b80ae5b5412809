"""Laws the reports must satisfy on the regular tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.model import AS_OF
from ledgerline.operators import analytics, billing, dashboard, metrics
from ledgerline.sources.tables import load_tables


def test_per_plan_counts_sum_to_overall(spark, sf001):
    rows = metrics.arpu(load_tables(spark, sf001)).collect()
    overall = [r for r in rows if r.plan == "Overall"][0]
    assert sum(r.customers for r in rows if r.plan != "Overall") == overall.customers


def test_nrr_is_a_share(spark, sf001):
    for r in metrics.net_revenue_retention(load_tables(spark, sf001)).collect():
        assert r.nrr_pct is None or Decimal(0) <= r.nrr_pct <= Decimal(100)


def test_country_revenue_adds_up_to_matched_payments(spark, sf001):
    t = load_tables(spark, sf001)
    total = sum(r.total_revenue for r in metrics.revenue_by_country(t).collect())
    matched = t.once("payments", "customer_id", "amount", "status").filter(F.col("status") == "succeeded").join(
        t.customers.select(F.col("id").alias("customer_id")), "customer_id"
    ).agg(F.sum("amount")).collect()[0][0]
    assert total == matched


def test_cohort_sizes_add_up_to_subscribers(spark, sf001):
    t = load_tables(spark, sf001)
    sizes = sum(r.cohort_size for r in metrics.cohort_retention(t).collect())
    assert sizes == t.subscriptions.select("customer_id").distinct().count()


def test_billing_periods_are_contiguous(spark, sf001):
    t = load_tables(spark, sf001)
    sched = billing.billing_schedule(t, AS_OF)
    nxt = sched.alias("a").join(
        sched.alias("b"),
        (F.col("a.subscription_id") == F.col("b.subscription_id")) & (F.col("b.period_index") == F.col("a.period_index") + 1),
    )
    assert nxt.filter(F.col("a.period_end") != F.col("b.period_start")).count() == 0


def test_resolve_status_is_idempotent(spark, sf001):
    subs = load_tables(spark, sf001).subscriptions
    once = billing.resolve_status(subs, AS_OF)
    twice = billing.resolve_status(once, AS_OF)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_running_mrr_floor_keeps_negative_total(spark):
    rows = spark.createDataFrame(
        [("2024-01-01", "100.00"), ("2024-02-01", "-300.00"), ("2024-03-01", "250.00")], "month string, net string"
    ).select(F.to_date("month").alias("month"), F.col("net").cast("decimal(20,2)").alias("net"))
    zero = F.lit(0).cast("decimal(20,2)")
    movement = rows.select(
        "month",
        F.col("net").alias("new_mrr"),
        zero.alias("expansion_mrr"),
        zero.alias("contraction_mrr"),
        zero.alias("churned_mrr"),
        F.col("net").alias("net_new_mrr"),
    )

    got = [r.running_mrr for r in dashboard.running_total(movement).collect()]
    assert got == [Decimal("100.00"), Decimal("0.00"), Decimal("50.00")]


def test_method_mix_counts_every_payment_once(spark, sf001):
    t = load_tables(spark, sf001)
    rows = analytics.payment_method_mix(t).collect()
    assert sum(r.attempts for r in rows) == t.payments.select("id").distinct().count()
    assert {r.payment_method for r in rows} <= {"card", "eft", "paypal", "unknown"}
    for r in rows:
        assert r.succeeded + r.failed + r.refunded <= r.attempts
        assert r.failure_rate_pct is not None and Decimal(0) <= r.failure_rate_pct <= Decimal(100)


def test_aging_buckets_add_up_to_open_invoices(spark, sf001):
    t = load_tables(spark, sf001)
    rows = analytics.invoice_aging_buckets(t, AS_OF).collect()
    open_invoices = t.once("invoices", "status", "created_at", "amount").filter(
        (F.col("status") == "unpaid") & (F.col("created_at") <= F.lit(AS_OF))
    )
    assert sum(r.invoices for r in rows) == open_invoices.count()
    assert sum(r.amount for r in rows) == open_invoices.agg(F.sum("amount")).collect()[0][0]
    assert [r.from_days for r in rows] == sorted(r.from_days for r in rows)
