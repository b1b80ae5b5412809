"""Money expected in the coming weeks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import MICROS_PER_DAY
from ledgerline.model import AS_OF, Tables
from ledgerline.operators.timelines import subscription_plan_history

WEEKS = 13
# Blocks of ``WEEKS`` weeks before a forecast that it learns from.
LEARNT_BLOCKS = 4
# Days from the start of a period to its usual payment.
PAYMENT_DAYS = 2


def due_by_week(t: Tables, starts: list[datetime]) -> DataFrame:
    """List prices that the subscriptions live at each of ``starts`` will owe, by block and week after it.

    Later cancellations, new plans and new subscriptions have no influence on a block.
    """
    terms = t.subscriptions.select(
        F.col("id").alias("subscription_id"), F.coalesce("trial_ends_at", "started_at").alias("first"), "billing_cycle")
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(start).alias("start")) for i, start in enumerate(starts)])
    live = subscription_plan_history(t).select("subscription_id", "plan_id", F.explode(F.filter(blocks, lambda b: (
        F.col("valid_from") < b.start) & F.coalesce(F.col("valid_to") >= b.start, F.lit(True)))).alias("b"))
    priced = live.join(terms, "subscription_id").join(t.plans.select(F.col("id").alias("plan_id"), "price_monthly", "price_annual"), "plan_id")
    annual = F.col("billing_cycle").eqNullSafe("annual")
    # Days from a subscription's first period to the start of the block, less the time a payment takes.
    age = F.floor((F.unix_micros("b.start") - F.unix_micros("first")) / MICROS_PER_DAY).cast("int") - PAYMENT_DAYS
    dated = priced.select(
        "b.block", F.when(annual, F.col("price_annual")).otherwise(F.col("price_monthly")).alias("price"),
        F.when(annual, 365).otherwise(30).alias("days"), age.alias("age"))
    # The first period that is paid for in the block, in days after its start.
    ahead = F.when(F.col("age") > 0, F.pmod(-F.col("age"), F.col("days"))).otherwise(-F.col("age"))
    days = F.filter(F.transform(F.sequence(F.lit(0), F.lit(7 * WEEKS // 30)), lambda k: ahead + k * F.col("days")), lambda d: d < 7 * WEEKS)
    return dated.select("block", "price", F.explode(days).alias("day")).groupBy(
        "block", F.floor(F.col("day") / 7).cast("int").alias("week")).agg(F.sum("price").cast("double").alias("due"))


def cash_forecast(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Money expected in each of the next ``WEEKS`` weeks, from ``as_of`` and, as a test of the method, from as many weeks before.

    What live subscriptions will owe is known. The share of it that came in during earlier blocks of weeks, failed payments,
    cancellations and new customers included, is fitted with a straight line over the weeks ahead and applied to it.
    """
    length = timedelta(weeks=WEEKS)
    starts = [as_of - i * length for i in range(LEARNT_BLOCKS + 2)]
    week = F.floor((F.unix_micros("processed_at") - F.unix_micros(F.lit(starts[-1]))) / (7 * MICROS_PER_DAY)).cast("int")
    collected = t.once("payments", "amount", "status", "processed_at").where(
        (F.col("status") == "succeeded") & (F.col("processed_at") >= F.lit(starts[-1])) & (F.col("processed_at") < F.lit(as_of))
    ).groupBy(week.alias("w")).agg(F.sum("amount").cast("double").alias("collected")).select(
        (len(starts) - 1 - F.floor(F.col("w") / WEEKS)).cast("int").alias("block"), (F.col("w") % WEEKS).alias("week"), "collected")
    # From here on there is one row per block and week.
    past = due_by_week(t, starts).join(collected, ["block", "week"], "left")
    forecasts = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(starts[i]).alias("known_until")) for i in (0, 1)])
    learnt = past.withColumn("f", F.explode(F.filter(forecasts, lambda f: F.col("block").between(f.block + 1, f.block + LEARNT_BLOCKS))))
    share = F.coalesce("collected", F.lit(0.0)) / F.col("due")
    lines = learnt.where("due > 0").groupBy("f.block").agg(
        F.regr_slope(share, F.col("week")).alias("slope"), F.regr_intercept(share, F.col("week")).alias("base"), F.avg(share).alias("mean"))
    grid = t.payments.sparkSession.range(1).select(F.explode(forecasts).alias("f")).select("f.*", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))).alias("week"))
    expected = F.col("due") * F.coalesce(F.col("base") + F.col("slope") * F.col("week"), "mean")
    return grid.join(past.select("block", "week", "due"), ["block", "week"], "left").join(lines, "block", "left").select(
        "known_until", (F.col("known_until") + F.make_dt_interval(F.col("week") * 7)).alias("week_start"),
        F.greatest(F.lit(0.0), F.round(F.coalesce(expected, F.lit(0.0)), 2)).alias("expected_collected"))
