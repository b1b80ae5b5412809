"""Values worked out by hand for reports on the made-up example tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from example_tables import AS_OF, example_tables
from ledgerline.operators import analytics, billing, metrics


def test_health_scores(spark):
    t = example_tables(spark)
    got = {r.subscription_id: r for r in analytics.customer_health_scores(t, AS_OF).collect()}
    assert set(got) == {"11", "13", "14", "16"}
    assert [(got[i].failed_collections, got[i].downgrades) for i in ("11", "13", "14", "16")] == [(1, 0), (0, 0), (0, 1), (0, 0)]
    assert got["16"].tenure_days == 11
    assert got["13"].health_score > got["16"].health_score > got["14"].health_score
    assert all(0 <= r.health_score <= 100 for r in got.values())


def test_payments_of_paid_invoices(spark):
    got = {r.invoice_id: r for r in billing.payments_from_invoices(example_tables(spark)).collect()}
    assert set(got) == {"101", "102", "103", "104", "105", "106"}
    assert (str(got["102"].amount), got["102"].status, got["102"].customer_id) == ("199.00", "succeeded", "1")
    assert len({r.id for r in got.values()}) == 6


def test_a_dominant_customer_is_split_over_tasks(spark):
    """One customer owns most subscriptions; with low thresholds the join that meets them is split."""
    t = example_tables(spark)
    start = F.timestamp_seconds(F.lit(int((AS_OF - timedelta(days=400)).timestamp())) + F.col("id"))
    many = spark.range(0, 60_000, 1, 8).select(
        F.col("id").cast("string").alias("id"), F.when(F.col("id") % 10 < 8, "1").otherwise(F.col("id").cast("string")).alias("customer_id"),
        F.lit("1").alias("plan_id"), F.lit("active").alias("status"), F.lit("monthly").alias("billing_cycle"),
        start.alias("started_at"), F.lit(None).cast("timestamp").alias("cancelled_at"), F.lit(None).cast("timestamp").alias("trial_ends_at"))
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        customers = many.filter("id = customer_id").select(
            "id", F.lit("a").alias("name"), F.lit("a").alias("email"), F.lit("ZA").alias("country"), F.lit(AS_OF).alias("created_at"))
        t = t.with_table("subscriptions", many).with_table("customers", customers)
        for result in (metrics.retention_flags(many, (1, 3)), metrics.customer_ltv(t, AS_OF, None)):
            result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
