"""Subscriptions and invoices over time: plan history, earned revenue, lifetime value, forecast."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ratio, round_money, whole_days
from ledgerline.model import AS_OF, Tables
from ledgerline.operators.common import customer_names, plan_catalogue
from ledgerline.operators.metrics import mrr_history


def subscription_plan_history(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """The unbroken stretches that each subscription spent on one plan, within its run.

    Changes after the start cut the run; the last one at an instant (by id) counts. Both
    windows and the join share the subscription as their key, so subscriptions and changes are
    shuffled once each.
    """
    changes = t.once("plan_changes", "subscription_id", "changed_at", "old_plan_id", "new_plan_id").groupBy("subscription_id", "changed_at").agg(
        F.max_by(F.struct("old_plan_id", "new_plan_id"), "id").alias("change"))
    runs = t.subscriptions.select(F.col("id").alias("subscription_id"), "customer_id", "plan_id", "started_at", "cancelled_at")
    in_order = Window.partitionBy("subscription_id").orderBy(F.col("changed_at").asc_nulls_first())
    # A subscription's first change also tells its plan before it: that stretch starts with the run.
    steps = runs.join(changes, "subscription_id", "left").withColumn("nth", F.row_number().over(in_order)).select(
        "subscription_id", "customer_id", "started_at", "cancelled_at",
        F.explode(F.when(F.col("changed_at").isNull(), F.array(_step(None, F.col("plan_id"))))
                  .when(F.col("nth") == 1, F.array(_step(None, F.col("change.old_plan_id")), _step(F.col("changed_at"), F.col("change.new_plan_id"))))
                  .otherwise(F.array(_step(F.col("changed_at"), F.col("change.new_plan_id"))))).alias("step"),
    ).select("subscription_id", "customer_id", "started_at", "cancelled_at", "step.*")
    by_time = Window.partitionBy("subscription_id").orderBy(F.col("since").asc_nulls_first())
    stretches = steps.withColumn("until", F.least(F.lead("since").over(by_time), "cancelled_at")).withColumn(
        "valid_from", F.greatest("since", "started_at")).where(F.col("until").isNull() | (F.col("valid_from") < F.col("until")))
    in_run = Window.partitionBy("subscription_id").orderBy("valid_from")
    changed = stretches.withColumn("before", F.lag("plan_id").over(in_run)).where(~F.col("plan_id").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(in_run), "cancelled_at")).select(
        "subscription_id", "customer_id", "plan_id", "valid_from", "valid_to",
        ((F.col("valid_from") <= F.lit(as_of)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of)))).alias("is_current"))


def _step(since, plan_id):
    return F.struct(F.lit(since).cast("timestamp").alias("since"), plan_id.alias("plan_id"))


def recognised_revenue(t: Tables) -> DataFrame:
    """Revenue billed, earned by day, and billed but not yet earned, per calendar month.

    Invoices of equal amount and period earn alike, so they are counted before they are
    spread over months.
    """
    alike = t.invoices.where("amount is not null and not (status <=> 'void')").groupBy("amount", "period_start", "period_end").agg(
        F.count(F.lit(1)).alias("n"))
    days = F.greatest(F.datediff("period_end", "period_start"), F.lit(1))
    months = F.sequence(F.trunc("period_start", "month"), F.trunc(F.date_add("period_start", days - 1), "month"), F.expr("interval 1 month"))
    spread = alike.withColumn("days", days).withColumn("month", F.explode(months))

    def earned_after(elapsed):
        return round_money(ratio(F.col("amount") * elapsed, F.col("days")))

    share = earned_after(F.least(F.datediff(F.add_months("month", 1), "period_start"), "days")) - earned_after(
        F.greatest(F.datediff("month", "period_start"), F.lit(0)))
    billed = F.when(F.col("month") == F.trunc("period_start", "month"), F.col("amount")).otherwise(0)
    monthly = spread.groupBy("month").agg(
        F.sum(billed.cast("decimal(12,2)") * F.col("n")).cast("decimal(20,2)").alias("billed"),
        F.sum(share.cast("decimal(12,2)") * F.col("n")).cast("decimal(20,2)").alias("earned"))
    # One row per month is left, so a window without a key is small.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("deferred", F.sum(F.col("billed") - F.col("earned")).over(so_far).cast("decimal(20,2)"))


def subscription_lifetime_value(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Collected revenue of each subscription by its own invoices, with plan, cycle and tenure.

    Payments are summed per invoice and then per subscription before they meet the rest.
    """
    paid = t.once("payments", "invoice_id", "amount", "status").where("status = 'succeeded'").groupBy("invoice_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments"))
    revenue = t.invoices.select(F.col("id").alias("invoice_id"), "subscription_id").join(paid, "invoice_id").groupBy("subscription_id").agg(
        F.sum("amount").alias("revenue"), F.sum("payments").alias("payments"))
    rows = t.subscriptions.withColumnRenamed("id", "subscription_id").join(plan_catalogue(t.plans), "plan_id").join(
        customer_names(t.customers), "customer_id").join(revenue, "subscription_id", "left")
    end = F.coalesce("cancelled_at", F.lit(as_of))
    return rows.select(
        "subscription_id", "customer_id", "name", "country", "plan", "billing_cycle", "status",
        F.to_date("started_at").alias("start_date"), F.to_date("cancelled_at").alias("end_date"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("lifetime_revenue"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("total_payments"),
        round_money(ratio(whole_days(F.col("started_at"), end), F.lit(30)), 1, "decimal(10,1)").alias("months_as_customer"))


# The forecasts made: what is known until a month, and the number of months ahead.
FORECASTS = ((datetime(2025, 7, 1, tzinfo=timezone.utc), 6), (AS_OF, 12))
TREND_MONTHS = 6


def mrr_forecast(t: Tables) -> DataFrame:
    """Recurring revenue expected at coming month ends, never below zero.

    The mean monthly change of the last ``TREND_MONTHS`` months before ``known_until`` goes on. Recurring revenue of
    a month end depends only on what had happened by then, so later rows have no influence.
    The first of the ``FORECASTS`` lies in the past and can be compared with what came.
    """
    ahead = F.explode(F.array(*[F.struct(F.lit(known).alias("known_until"), F.lit(months).alias("months")) for known, months in FORECASTS]))
    trend = mrr_history(t).select("month_end", F.col("mrr").cast("double").alias("mrr"), ahead.alias("f")).groupBy("f").agg(
        F.max(F.when(F.col("month_end") == F.col("f.known_until"), F.col("mrr"))).alias("last"),
        F.max(F.when(F.col("month_end") == F.add_months("f.known_until", -TREND_MONTHS).cast("timestamp"), F.col("mrr"))).alias("before"))
    rows = trend.select("f.known_until", "last", "before", F.explode(F.sequence(F.lit(1), F.col("f.months"))).alias("h"))
    return rows.select(
        "known_until", F.add_months("known_until", F.col("h")).cast("timestamp").alias("month_end"),
        F.greatest(F.lit(0.0), F.col("last") + F.col("h") * (F.col("last") - F.col("before")) / TREND_MONTHS).alias("forecast_mrr"))
