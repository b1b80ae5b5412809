"""Accounts per customer and month: statements, and what changed in recurring revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_of, mrr_from_annual
from ledgerline.model import AS_OF, Tables
from ledgerline.operators.metrics import recurring_by_customer


def account_statements(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """What every customer owed, was billed, settled and still owes, month by month without gaps.

    An invoice is billed at the start of its period and settled in full when it is paid; void invoices and those without an
    amount don't count. Entries are summed by customer and month before the window, so even the
    largest customer brings it one row a month.
    """
    invoices = t.invoices.where("amount is not null and not (status <=> 'void')")
    billed_at = F.col("period_start").cast("timestamp")
    settled_at = F.when(F.col("paid_at") < F.lit(as_of), F.col("paid_at"))
    # An invoice paid before it is billed is never open.
    closed_at = F.when(billed_at < F.lit(as_of), F.greatest(billed_at, "paid_at"))
    none = F.lit(0).cast("decimal(10,2)")

    def entry(at, billed, settled, opened):
        return F.struct(at.alias("at"), billed.alias("billed"), settled.alias("settled"), F.lit(opened).alias("opened"))

    entries = invoices.select("customer_id", F.explode(F.array(
        entry(billed_at, F.col("amount"), none, 1),
        entry(settled_at, none, F.col("amount"), 0),
        entry(F.when(F.col("paid_at").isNotNull(), closed_at), none, none, -1))).alias("e")).select("customer_id", "e.*")
    monthly = entries.where(F.col("at") < F.lit(as_of)).groupBy("customer_id", month_of(F.col("at")).alias("first")).agg(
        F.sum("billed").alias("billed"), F.sum("settled").alias("settled"), F.sum("opened").alias("opened"))

    by_month = Window.partitionBy("customer_id").orderBy("first")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.trunc(F.date_sub(F.lit(as_of).cast("date"), 1), "month")
    lines = monthly.select(
        "customer_id", "first", "billed", "settled",
        F.sum(F.col("billed") - F.col("settled")).over(so_far).alias("closing"),
        F.sum("opened").over(so_far).alias("open_invoices"),
        F.coalesce(F.add_months(F.lead("first").over(by_month), -1), last).alias("until"))
    # Months without entries repeat the balance of the last one that has some.
    months = lines.withColumn("month", F.explode(F.sequence("first", "until", F.expr("interval 1 month"))))
    billed, settled = (F.when(F.col("month") == F.col("first"), F.col(c)).otherwise(0).cast("decimal(20,2)") for c in ("billed", "settled"))
    closing = F.col("closing").cast("decimal(20,2)")
    return months.select(
        "customer_id", "month", (closing - billed + settled).cast("decimal(20,2)").alias("opening"), billed.alias("billed"),
        settled.alias("settled"), closing.alias("closing"), F.col("open_invoices").cast("bigint"))


def customer_mrr_changes(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Every customer whose recurring revenue differs between two month ends, by how much and why.

    Only month ends with revenue are compared, at most one row per customer and month; the fall to
    nothing after a customer's last such month end is added to it.
    """
    mrr = recurring_by_customer(t, as_of=as_of).select("customer_id", "month_end", mrr_from_annual(F.col("annual")).alias("mrr")).where("mrr != 0")
    by_time = Window.partitionBy("customer_id").orderBy("month_end")
    next_end = F.col("month_end") + F.expr("interval 1 month")
    seen = mrr.select(
        "*", next_end.alias("next_end"), F.lead("month_end").over(by_time).alias("following"),
        F.lag(F.struct("month_end", "mrr")).over(by_time).alias("before"))
    nothing = F.lit(0).cast("decimal(20,2)")
    kept = F.col("before.month_end") + F.expr("interval 1 month") == F.col("month_end")
    opening = F.when(kept, F.col("before.mrr")).otherwise(nothing)
    kind = (F.when(F.col("before").isNull(), "new").when(~kept, "reactivation")
            .when(F.col("mrr") > opening, "expansion").otherwise("contraction"))
    gone = (F.col("next_end") <= F.lit(as_of)) & ~F.col("next_end").eqNullSafe(F.col("following"))

    def change(end, why, before, after):
        return F.struct(end.alias("month_end"), why.alias("kind"), before.alias("opening_mrr"), after.alias("closing_mrr"))

    changes = seen.select("customer_id", F.explode(F.array(
        change(F.col("month_end"), kind, opening, F.col("mrr")),
        change(F.when(gone, F.col("next_end")), F.lit("churn"), F.col("mrr"), nothing))).alias("c")).select("customer_id", "c.*")
    return changes.where("month_end is not null and opening_mrr != closing_mrr").withColumn(
        "change", (F.col("closing_mrr") - F.col("opening_mrr")).cast("decimal(20,2)"))
