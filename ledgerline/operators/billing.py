"""Billing rules: status resolution, billing periods, settlement and payments.

These are the fixed rules of the billing system, applied as jobs over whole tables: the
random choices a simulator would make are read from the data instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import derived_id
from ledgerline.functions.dates import MICROS_PER_DAY
from ledgerline.model import AS_OF, Tables
from ledgerline.operators.common import plan_catalogue

SUCCESS = ("succeeded", "refunded")
# Payment columns needed to settle invoices.
ATTEMPT_COLUMNS = ("invoice_id", "status", "processed_at")


def resolve_status(subscriptions: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Make status agree with the cancellation date as seen at ``as_of``.

    A cancellation after as_of is a scheduled one: it is cleared and the row is active.
    A cancellation at or before as_of makes the row cancelled. Rows without a
    cancellation are unchanged. Applying it twice changes nothing more.
    """
    now = F.lit(as_of)
    scheduled = F.col("cancelled_at").isNotNull() & (F.col("cancelled_at") > now)
    past = F.col("cancelled_at").isNotNull() & (F.col("cancelled_at") <= now)
    return subscriptions.withColumns(
        {
            "status": F.when(scheduled, F.lit("active")).when(past, F.lit("cancelled")).otherwise(F.col("status")),
            "cancelled_at": F.when(scheduled, F.lit(None).cast("timestamp")).otherwise(F.col("cancelled_at")),
        }
    )


def billing_schedule(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Fixed-length billing periods of every subscription with a known plan.

    Periods are 365 days (cycle exactly 'annual') or 30 days from started_at, at full
    list price, for as long as the period starts strictly before the earlier of
    cancelled_at and as_of; the last period is not shortened. The period count comes
    from exact integer division, so ``explode`` never sees an empty or reversed range.
    """
    annual = F.col("billing_cycle") == "annual"
    length_days = F.when(annual, F.lit(365)).otherwise(F.lit(30))
    end = F.least(F.coalesce(F.col("cancelled_at"), F.lit(as_of)), F.lit(as_of))
    diff = F.unix_micros(end) - F.unix_micros(F.col("started_at"))
    length = length_days.cast("bigint") * F.lit(MICROS_PER_DAY)
    whole = (diff - diff % length) / length
    periods = (whole + F.when(diff % length > 0, 1).otherwise(0)).cast("int")
    subs = t.subscriptions.join(plan_catalogue(t.plans), "plan_id").select(
        F.col("id").alias("subscription_id"),
        "customer_id",
        "started_at",
        length_days.alias("length_days"),
        F.when(annual, F.col("price_annual")).otherwise(F.col("price_monthly")).alias("amount"),
        F.when(diff > 0, periods).otherwise(0).alias("periods"),
    )
    rows = subs.filter(F.col("periods") > 0).select(
        "subscription_id",
        "customer_id",
        "started_at",
        "length_days",
        "amount",
        F.explode(F.sequence(F.lit(0), F.col("periods") - 1)).alias("period_index"),
    )
    start = F.col("started_at") + F.make_dt_interval(F.col("period_index") * F.col("length_days"))
    finish = F.col("started_at") + F.make_dt_interval((F.col("period_index") + 1) * F.col("length_days"))
    return rows.select(
        "subscription_id",
        "customer_id",
        F.col("period_index").cast("int"),
        F.col("amount").cast("decimal(10,2)"),
        F.lit("ZAR").alias("currency"),
        F.to_date(start).alias("period_start"),
        F.to_date(finish).alias("period_end"),
    )


def attempt_summary(payments: DataFrame) -> DataFrame:
    """Per invoice: attempt count, earliest attempt, and earliest success.

    A refunded payment was collected first, so it counts as a success. Partial
    aggregation keeps the shuffle to one row per invoice and map task.
    """
    success = F.col("status").isin(*SUCCESS)
    return payments.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("processed_at").alias("first_attempt_at"),
        F.min(F.when(success, F.col("processed_at"))).alias("first_success_at"),
    )


def settle(invoices: DataFrame, attempts: DataFrame) -> DataFrame:
    """Invoices with outcome, status and paid_at derived from attempt summaries."""
    j = invoices.join(attempts, invoices.id == attempts.invoice_id, "left").drop("invoice_id")
    n = F.coalesce(F.col("attempts"), F.lit(0))
    outcome = (
        F.when(F.col("status") == "void", "void")
        .when(n == 0, "open")
        .when(F.col("first_success_at") == F.col("first_attempt_at"), "paid_first_attempt")
        .when(F.col("first_success_at").isNotNull(), "paid_on_retry")
        .otherwise("retries_exhausted")
    )
    return (
        j.withColumn("attempts", n.cast("bigint"))
        .withColumn("outcome", outcome)
        .withColumn(
            "settled_status",
            F.when(F.col("outcome").startswith("paid"), "paid").when(F.col("outcome") == "void", "void").otherwise("unpaid"),
        )
        .withColumn(
            "settled_paid_at",
            F.when(F.col("outcome").startswith("paid"), F.col("first_success_at")).cast("timestamp"),
        )
    )


def settle_invoices(t: Tables) -> DataFrame:
    """Settle every invoice from its payment attempts (each payment id once).

    Outcomes: paid_first_attempt, paid_on_retry, retries_exhausted (involuntary-churn
    risk), open (no attempt yet) and void. Payments of unknown invoices are ignored.
    """
    settled = settle(t.invoices, attempt_summary(t.once("payments", *ATTEMPT_COLUMNS)))
    return settled.select(
        F.col("id").alias("invoice_id"),
        "attempts",
        "outcome",
        F.col("settled_status").alias("status"),
        F.col("settled_paid_at").alias("paid_at"),
    )


def payments_from_invoices(t: Tables) -> DataFrame:
    """One succeeded payment per invoice with a paid_at, for the full amount then.

    The payment id is derived from the invoice id, so reruns produce the same ids.
    """
    paid = t.invoices.filter(F.col("paid_at").isNotNull())
    return paid.select(
        derived_id("payment", F.col("id")).alias("id"),
        F.col("id").alias("invoice_id"),
        "customer_id",
        "amount",
        F.lit("card").alias("payment_method"),
        F.lit("succeeded").alias("status"),
        F.col("paid_at").alias("processed_at"),
    )


def bill_due_periods(t: Tables, as_of: datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Merge due billing periods into the invoices and settle every invoice.

    Returns ``(invoices, report)``: the new invoices table (existing rows with settled
    status and paid_at, plus one unpaid invoice per due period that has none) and one
    report row per (subscription_id, period_start). New invoice ids derive from that
    key, and matching is by key, so running it on its own output adds nothing.
    """
    due = billing_schedule(t, as_of)
    existing_keys = t.invoices.select("subscription_id", "period_start")
    new = due.join(existing_keys, ["subscription_id", "period_start"], "left_anti").select(
        derived_id("invoice", F.col("subscription_id"), F.col("period_start")).alias("id"),
        "subscription_id",
        "customer_id",
        "amount",
        "currency",
        F.lit("unpaid").alias("status"),
        "period_start",
        "period_end",
        F.lit(None).cast("timestamp").alias("paid_at"),
        F.col("period_start").cast("timestamp").alias("created_at"),
    )
    merged = t.invoices.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    settled = settle(merged, attempt_summary(t.once("payments", *ATTEMPT_COLUMNS)))
    invoices = settled.select(
        "id",
        "subscription_id",
        "customer_id",
        "amount",
        "currency",
        F.col("settled_status").alias("status"),
        "period_start",
        "period_end",
        F.col("settled_paid_at").alias("paid_at"),
        "created_at",
    )
    # Several invoices sharing a key report as the one with the smallest id.
    report = settled.groupBy("subscription_id", "period_start").agg(
        F.min_by(
            F.struct(
                "is_new",
                "amount",
                F.col("settled_status").alias("status"),
                F.col("settled_paid_at").alias("paid_at"),
            ),
            F.col("id"),
        ).alias("r")
    ).select("subscription_id", "period_start", "r.is_new", "r.amount", "r.status", "r.paid_at")
    return invoices, report
