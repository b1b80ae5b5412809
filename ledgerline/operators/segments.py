"""Retention of customer segments from stored set sketches.

Each trait (a country, a plan, a failed payment) has a sketch of its customers and one of those still subscribed a year
after their first start. Sketches of a few hundred kilobytes can be kept, merged and intersected, so the size and
retention of any combination of traits follow without reading subscriptions again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import add_months_keep_time
from ledgerline.model import Tables
from ledgerline.operators.metrics import retention_flags

HORIZON = 12
# Binary logarithm of the ids that a sketch keeps: counts up to that many are exact.
SKETCH_SIZE = 16
SUMMARY = "trait string, customers binary, retained binary"


def segment_summaries(t: Tables, as_of: datetime) -> DataFrame:
    """One row per trait with a sketch of its customers and of the retained ones.

    Counted are customers whose first subscription started at least a year before ``as_of``.
    """
    flags = retention_flags(t.subscriptions, [HORIZON])
    counted = flags.where(add_months_keep_time(F.col("first_started_at"), HORIZON) <= F.lit(as_of)).select("customer_id", F.col(f"r{HORIZON}").alias("kept"))

    def trait(rows: DataFrame, customer: str, value: Column) -> DataFrame:
        return rows.select(F.col(customer).alias("customer_id"), value.alias("trait")).where("trait is not null").distinct()

    held = t.subscriptions.join(t.plans.select(F.col("id").alias("plan_id"), F.col("name").alias("plan")), "plan_id", "left")
    traits = (
        trait(t.customers, "id", F.concat(F.lit("country:"), F.upper(F.trim("country"))))
        .union(trait(held, "customer_id", F.concat(F.lit("plan:"), "plan")))
        .union(trait(held, "customer_id", F.concat(F.lit("cycle:"), "billing_cycle")))
        .union(trait(t.payments.where("status = 'failed'"), "customer_id", F.lit("payment_failed")))
        .union(trait(t.plan_changes, "customer_id", F.lit("plan_changed")))
    )
    return traits.join(counted, "customer_id").groupBy("trait").agg(
        F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"),
        F.theta_sketch_agg(F.when(F.col("kept") == 1, F.col("customer_id")), SKETCH_SIZE).alias("retained"))


def segment_retention(summaries: DataFrame) -> DataFrame:
    """Customers with both traits of every pair, and how many of them are retained; equal traits stand for the trait alone.

    Only the summaries are read: one row per trait.
    """
    first, second = (summaries.select(*[F.col(c).alias(f"{c}_{side}") for c in summaries.columns]) for side in "ab")

    def both(column: str) -> Column:
        return F.theta_sketch_estimate(F.theta_intersection(f"{column}_a", f"{column}_b")).alias(column)

    return first.join(second, F.col("trait_a") <= F.col("trait_b")).select("trait_a", "trait_b", both("customers"), both("retained"))
