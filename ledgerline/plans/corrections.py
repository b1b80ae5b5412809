"""Putting past billing right: charges and credits for periods billed wrongly."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import derived_id
from ledgerline.functions.dates import MICROS_PER_DAY
from ledgerline.model import AS_OF, Tables
from ledgerline.sources.store import TableStore

PERIOD = ("subscription_id", "period_start", "period_end")


def due_periods(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Every billing period due by ``as_of`` with the price of the plan in force when it started.

    Periods of 365 days (cycle exactly 'annual') or 30 days run from the end of the trial, or from the start without
    one, while they begin before the cancellation. ``price`` is NULL if the plan then is unknown. Periods and plan
    changes share one line of time per subscription, so they are shuffled once and never multiplied.
    """
    days = F.when(F.col("billing_cycle") == "annual", 365).otherwise(30)
    first = F.coalesce("trial_ends_at", "started_at")
    elapsed = F.unix_micros(F.least("cancelled_at", F.lit(as_of))) - F.unix_micros(first)
    subscriptions = t.subscriptions.select(
        F.col("id").alias("subscription_id"), "customer_id", "plan_id", "billing_cycle", first.alias("first"), days.alias("days"),
        F.ceil(elapsed / (days.cast("bigint") * MICROS_PER_DAY)).cast("int").alias("periods")).where("periods > 0")
    periods = subscriptions.withColumn("n", F.explode(F.sequence(F.lit(0), F.col("periods") - 1))).withColumn(
        "at", F.col("first") + F.make_dt_interval(F.col("n") * F.col("days")))
    changes = t.once("plan_changes", "subscription_id", "changed_at", "old_plan_id", "new_plan_id").groupBy(
        "subscription_id", F.col("changed_at").alias("at")).agg(F.max_by(F.struct("old_plan_id", "new_plan_id"), "id").alias("change"))
    # A change at the instant a period starts counts for that period.
    line = Window.partitionBy("subscription_id").orderBy("at", F.col("n").asc_nulls_first())
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    plan = F.coalesce(F.last("change.new_plan_id", True).over(so_far), F.first("change.old_plan_id", True).over(ever), "plan_id")
    planned = periods.unionByName(changes, allowMissingColumns=True).withColumn("plan_id", plan).where("n is not null")
    prices = t.plans.select(F.col("id").alias("plan_id"), "price_monthly", "price_annual")
    return planned.join(prices, "plan_id", "left").select(
        "subscription_id", "customer_id", F.to_date("at").alias("period_start"),
        F.to_date(F.col("at") + F.make_dt_interval("days")).alias("period_end"),
        F.when(F.col("days") == 365, F.col("price_annual")).otherwise(F.col("price_monthly")).alias("price"))


def find_corrections(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Periods whose invoices don't add up to the price that was due, with the difference.

    What can't be judged is left alone: subscriptions with an unknown plan in any period, or cancelled at an unknown
    time; periods that may have been billed under a subscription that doesn't exist; and charges for a change
    of plan, which start on its day and match no period.
    """
    unclear = F.lower(F.trim("status")).isin("cancelled", "canceled") & F.col("cancelled_at").isNull()
    known = t.subscriptions.select(F.col("id").alias("subscription_id"), "customer_id", unclear.alias("unclear"))
    expected = due_periods(t, as_of).withColumn("due", F.lit(True))
    billed = t.invoices.groupBy(*PERIOD).agg(F.sum(F.coalesce("amount", F.lit(0).cast("decimal(10,2)"))).alias("billed"))
    sides = expected.drop("customer_id").unionByName(billed, allowMissingColumns=True)
    periods = sides.groupBy(*PERIOD).agg(
        F.max("due").alias("due"), F.coalesce(F.max("price"), F.lit(0)).cast("decimal(20,2)").alias("expected"),
        F.coalesce(F.max("billed"), F.lit(0)).cast("decimal(20,2)").alias("billed"))
    wrong = periods.where("expected != billed")

    unpriced = expected.where("price is null").select("subscription_id").distinct()
    changed = t.plan_changes.select("subscription_id", F.to_date("changed_at").alias("period_start"), F.lit(True).alias("plan_changed")).distinct()
    strays = t.invoices.join(known, "subscription_id", "left_anti").select("customer_id", "period_start", "period_end").distinct()
    return (
        wrong.join(changed, ["subscription_id", "period_start"], "left").where("due or plan_changed is null")
        .join(known.where("not coalesce(unclear, false)"), "subscription_id").join(unpriced, "subscription_id", "left_anti")
        .join(strays, ["customer_id", "period_start", "period_end"], "left_anti")
        .select("subscription_id", "customer_id", "period_start", "period_end", "expected", "billed",
                (F.col("expected") - F.col("billed")).cast("decimal(20,2)").alias("correction"))
    )


def correct_billing(store: TableStore, t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Add an invoice for every difference found, a credit if its amount is negative, and return the differences.

    Existing invoices stay as they are. The differences are written down first and all new invoices appear in one
    commit, so a run that was stopped has either corrected nothing or everything, and the next one finds only the rest.
    """
    store.replace("billing_corrections", find_corrections(t, as_of))
    found = store.read("billing_corrections")
    store.append("invoices", found.select(
        derived_id("correction", *[F.col(c) for c in PERIOD], F.col("expected"), F.col("billed"), F.lit(as_of)).alias("id"),
        "subscription_id", "customer_id", F.col("correction").cast("decimal(10,2)").alias("amount"), F.lit("ZAR").alias("currency"),
        F.lit("unpaid").alias("status"), "period_start", "period_end", F.lit(None).cast("timestamp").alias("paid_at"),
        F.lit(as_of).cast("timestamp").alias("created_at")))
    return found
