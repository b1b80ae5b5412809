"""Recurring-revenue, churn, lifetime-value and cohort metrics.

These keep the semantics of the billing system's own metric queries, including the
ones whose names promise more than they compute:

* churn divides a month's cancellations by that month's *starts*, so it can exceed 100;
* NRR prices every subscription at its current plan, so it can never exceed 100;
* MRR is the list price of active subscriptions, not collected cash;
* the MRR bridge counts plan changes twice and need not reconcile with MRR.

Money is summed as exact annual values and divided by 12 once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    add_months_keep_time,
    monthly_value,
    month_of,
    mrr_from_annual,
    pct,
    ratio,
    round_money,
    whole_days,
)
from ledgerline.model import AS_OF, Tables
from ledgerline.operators.common import (
    REVENUE_COLUMNS,
    customer_names,
    plan_catalogue,
    priced,
    shuffled_anew,
    succeeded_by_customer,
    union_all,
)

def _active():
    return F.col("status") == "active"


def subscription_monthly_value(t: Tables) -> DataFrame:
    """Every subscription with a known plan normalised to a month at list price."""
    return priced(t.subscriptions, t.plans).select(
        F.col("id").alias("subscription_id"),
        "customer_id",
        "plan",
        "billing_cycle",
        F.col("annual_value").cast("decimal(12,2)"),
        monthly_value(F.col("billing_cycle"), F.col("price_monthly"), F.col("price_annual")).alias("monthly_value"),
    )


def mrr_summary(t: Tables) -> DataFrame:
    """Current MRR, ARR and count of active subscriptions (exactly 'active').

    ARR is the rounded exact annual sum; MRR is that unrounded sum / 12, so ARR can
    differ from 12 x MRR. With no active rows the single row is (NULL, NULL, 0).
    """
    return summary_of(active_totals(t))


def active_totals(t: Tables) -> DataFrame:
    """One row: the exact annual value (``annual``) and the number (``n``) of active
    subscriptions with a known plan. MRR, ARR and the overall ARPU all derive from it."""
    active = priced(t.subscriptions.filter(_active()), t.plans)
    return active.agg(F.sum("annual_value").alias("annual"), F.count(F.lit(1)).alias("n"))


def summary_of(totals: DataFrame) -> DataFrame:
    """``mrr_summary`` from the ``active_totals`` row."""
    return totals.select(
        mrr_from_annual(F.col("annual")).alias("mrr"),
        round_money(F.col("annual")).alias("arr"),
        F.col("n").cast("bigint").alias("active_subscriptions"),
    )


def arpu_value(annual: Column, n: Column) -> Column:
    """Mean monthly value: exact annual sum / (12 x count), rounded half-up to cents."""
    return round_money(ratio(annual, n * F.lit(12)))


def monthly_churn(t: Tables) -> DataFrame:
    """Per start month: starts, cancellations, and cancellations / starts x 100.

    One pass over subscriptions emits a start row and, when cancelled_at is set, a
    cancellation row; one aggregation by month follows. Months without starts are
    dropped, as the metric is defined by the starts.
    """
    rows = t.subscriptions.select(
        F.explode(
            F.array(
                F.struct(month_of(F.col("started_at")).alias("month"), F.lit(1).alias("s"), F.lit(0).alias("c")),
                F.struct(month_of(F.col("cancelled_at")).alias("month"), F.lit(0).alias("s"), F.lit(1).alias("c")),
            )
        ).alias("e")
    ).select("e.*")
    per_month = (
        rows.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("s").cast("bigint").alias("new_subs"), F.sum("c").cast("bigint").alias("churned"))
        .filter(F.col("new_subs") > 0)
    )
    return per_month.select(
        "month",
        "new_subs",
        "churned",
        pct(F.col("churned"), F.col("new_subs"), 2, "decimal(10,2)").alias("churn_rate_pct"),
    ).orderBy("month")


def customer_ltv(t: Tables, as_of: datetime = AS_OF, limit: int | None = 20) -> DataFrame:
    """Top customer-subscription rows by collected revenue.

    Revenue joins on the *customer*: every subscription row of a customer shows the
    customer's whole succeeded revenue, multiplied by the number of subscriptions that
    share the row's grain. Payments are reduced to one row per customer before the
    join, so the join never fans payments out.
    """
    revenue = succeeded_by_customer(t.once("payments", *REVENUE_COLUMNS))
    subs = t.subscriptions.join(plan_catalogue(t.plans), "plan_id").join(customer_names(t.customers), "customer_id")
    grain = subs.groupBy("customer_id", "name", "country", "plan", "status", "started_at", "cancelled_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    end = F.coalesce(F.col("cancelled_at"), F.lit(as_of))
    rows = grain.join(revenue, "customer_id", "left").select(
        "customer_id",
        "name",
        "country",
        "plan",
        "status",
        "started_at",
        "cancelled_at",
        (F.col("n") * F.coalesce(F.col("revenue"), F.lit(0))).cast("decimal(20,2)").alias("lifetime_revenue"),
        (F.col("n") * F.coalesce(F.col("payments"), F.lit(0))).cast("bigint").alias("total_payments"),
        round_money(ratio(whole_days(F.col("started_at"), end), F.lit(30)), 1, "decimal(10,1)").alias(
            "months_as_customer"
        ),
    )
    ordered = rows.orderBy(
        F.col("lifetime_revenue").desc(),
        F.col("customer_id").asc(),
        F.col("started_at").asc(),
        F.col("plan").asc(),
        F.col("status").asc(),
        F.col("cancelled_at").asc_nulls_first(),
    )
    return ordered.limit(limit) if limit is not None else ordered


def arpu(t: Tables) -> DataFrame:
    """Mean monthly value per active subscription by plan, plus an 'Overall' row.

    ``customers`` counts subscriptions. The Overall row comes from a global aggregate,
    so it exists (0, NULL) even on empty input. Sorted by arpu descending, NULL first.
    """
    active = priced(t.subscriptions.filter(_active()), t.plans).select("plan", "annual_value")
    per_plan = active.groupBy("plan").agg(F.sum("annual_value").alias("annual"), F.count(F.lit(1)).alias("n"))
    overall = active.agg(F.sum("annual_value").alias("annual"), F.count(F.lit(1)).alias("n")).select(
        F.lit("Overall").alias("plan"), "annual", "n"
    )
    both = per_plan.unionByName(overall)
    return both.select(
        "plan",
        F.col("n").cast("bigint").alias("customers"),
        arpu_value(F.col("annual"), F.col("n")).alias("arpu"),
    ).orderBy(F.col("arpu").desc_nulls_first(), F.col("plan"))


def net_revenue_retention(t: Tables) -> DataFrame:
    """Per subscription start month: MRR started, MRR still active, and their ratio.

    One aggregation with a plain and a conditional sum replaces separate scans.
    """
    subs = priced(t.subscriptions, t.plans)
    per_month = subs.groupBy(month_of(F.col("started_at")).alias("month")).agg(
        F.sum("annual_value").alias("start_a"),
        F.sum(F.when(_active(), F.col("annual_value"))).alias("kept_a"),
    )
    kept = F.coalesce(F.col("kept_a"), F.lit(0))
    return per_month.select(
        "month",
        mrr_from_annual(F.col("start_a")).alias("starting_mrr"),
        mrr_from_annual(kept).alias("retained_mrr"),
        pct(kept, F.col("start_a"), 1, "decimal(10,1)").alias("nrr_pct"),
    ).orderBy("month")


def _movement_parts(t: Tables) -> DataFrame:
    """Unrounded monthly parts of the MRR bridge: new and churned annual sums, and
    expansion and contraction in monthly prices."""
    subs = priced(t.subscriptions, t.plans).select(
        "customer_id", "started_at", "cancelled_at", "annual_value"
    )
    # New MRR: subscriptions starting in their customer's first start month. Two
    # aggregations (by customer and month, then by customer) avoid a per-customer
    # window, so a customer with many subscriptions is combined map-side.
    per_customer_month = subs.groupBy("customer_id", month_of(F.col("started_at")).alias("m")).agg(
        F.sum("annual_value").alias("a")
    )
    first_month = per_customer_month.groupBy("customer_id").agg(
        F.min_by(F.struct("m", "a"), F.col("m")).alias("first")
    )
    new = first_month.select(F.col("first.m").alias("month"), F.col("first.a").alias("new_a"))
    churned = subs.filter(F.col("cancelled_at").isNotNull()).select(
        month_of(F.col("cancelled_at")).alias("month"), F.col("annual_value").alias("churn_a")
    )
    catalogue = plan_catalogue(t.plans)
    old_price = catalogue.select(F.col("plan_id").alias("old_plan_id"), F.col("price_monthly").alias("old_p"))
    new_price = catalogue.select(F.col("plan_id").alias("new_plan_id"), F.col("price_monthly").alias("new_p"))
    changes = (
        t.once("lifecycle_events", "event_type", "old_plan_id", "new_plan_id", "occurred_at")
        .filter(F.col("event_type").isin("upgrade", "downgrade"))
        .join(old_price, "old_plan_id", "left")
        .join(new_price, "new_plan_id", "left")
        .select(
            month_of(F.col("occurred_at")).alias("month"),
            F.when(F.col("event_type") == "upgrade", F.col("new_p") - F.col("old_p")).alias("exp"),
            F.when(F.col("event_type") == "downgrade", F.col("old_p") - F.col("new_p")).alias("con"),
        )
    )
    return union_all([new, churned, changes]).groupBy("month").agg(
        F.coalesce(F.sum("new_a"), F.lit(0)).alias("new_a"),
        F.coalesce(F.sum("churn_a"), F.lit(0)).alias("churn_a"),
        F.coalesce(F.sum("exp"), F.lit(0)).alias("exp"),
        F.coalesce(F.sum("con"), F.lit(0)).alias("con"),
    )


def mrr_movement(t: Tables) -> DataFrame:
    """Monthly MRR bridge: new, expansion, contraction, churned and net new MRR.

    New MRR counts every subscription starting in its customer's first month (later
    reactivations are in no inflow); expansion and contraction trust the upgrade and
    downgrade labels and ignore billing cycles. Net is computed from unrounded parts.
    """
    parts = _movement_parts(t)
    net = ratio(F.col("new_a") - F.col("churn_a"), F.lit(12)) + F.col("exp") - F.col("con")
    return parts.select(
        "month",
        mrr_from_annual(F.col("new_a")).alias("new_mrr"),
        round_money(F.col("exp")).alias("expansion_mrr"),
        round_money(F.col("con")).alias("contraction_mrr"),
        mrr_from_annual(F.col("churn_a")).alias("churned_mrr"),
        round_money(net).alias("net_new_mrr"),
    ).orderBy("month")


def first_starts(subscriptions: DataFrame) -> DataFrame:
    """Earliest started_at per customer (partial aggregation, skew-safe)."""
    return subscriptions.groupBy("customer_id").agg(F.min("started_at").alias("first_started_at"))


def customer_cohorts(t: Tables) -> DataFrame:
    """Each subscribing customer with the month of their first subscription."""
    return first_starts(t.subscriptions).select(
        "customer_id",
        month_of(F.col("first_started_at")).alias("cohort_month"),
        "first_started_at",
    )


def retention_flags(subscriptions: DataFrame, horizons) -> DataFrame:
    """Per customer: cohort month, first start, and a 0/1 flag per horizon h telling
    whether any subscription covers the instant first start + h calendar months."""
    first = shuffled_anew(first_starts(subscriptions), "customer_id")
    spells = subscriptions.select("customer_id", "started_at", "cancelled_at").join(first, "customer_id")
    flags = []
    for h in horizons:
        at = add_months_keep_time(F.col("first_started_at"), h)
        covers = (F.col("started_at") <= at) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > at))
        flags.append(F.max(F.when(covers, 1).otherwise(0)).alias(f"r{h}"))
    per_customer = spells.groupBy("customer_id", "first_started_at").agg(*flags)
    return per_customer.withColumn("cohort", month_of(F.col("first_started_at")))


def cohort_retention(t: Tables, horizons=(1, 3, 6, 12)) -> DataFrame:
    """Per first-subscription month, the percentage of customers subscribed h months
    after their own first start. Horizons in the future are not censored here."""
    flags = retention_flags(t.subscriptions, horizons)
    per_cohort = flags.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size"), *[F.sum(f"r{h}").alias(f"k{h}") for h in horizons]
    )
    return per_cohort.select(
        "cohort",
        F.col("cohort_size").cast("bigint"),
        *[pct(F.col(f"k{h}"), F.col("cohort_size"), 1, "decimal(5,1)").alias(f"pct_m{h}") for h in horizons],
    ).orderBy("cohort")


def revenue_by_country(t: Tables) -> DataFrame:
    """Collected revenue by customer country, from succeeded payments only.

    Payments are reduced per customer first, joined to customers, then grouped by the
    stored country (NULL is its own group).
    """
    return country_revenue(succeeded_by_customer(t.once("payments", *REVENUE_COLUMNS)), t.customers)


def country_revenue(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Country rows from per-customer (customer_id, revenue, payments) totals."""
    revenue = per_customer.join(customers.select(F.col("id").alias("customer_id"), "country"), "customer_id")
    per_country = revenue.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("payments").alias("total_payments"),
        F.sum("revenue").alias("total_revenue"),
    )
    return country_figures(per_country)


def country_figures(per_country: DataFrame) -> DataFrame:
    """Country rows from exact per-country (country, customers, total_payments,
    total_revenue) sums: rounded totals and averages."""
    return per_country.select(
        "country",
        F.col("customers").cast("bigint"),
        F.col("total_payments").cast("bigint"),
        round_money(F.col("total_revenue")).alias("total_revenue"),
        round_money(ratio(F.col("total_revenue"), F.col("total_payments"))).alias("avg_payment"),
        round_money(ratio(F.col("total_revenue"), F.col("customers"))).alias("revenue_per_customer"),
    ).orderBy(F.col("total_revenue").desc(), F.col("country").asc_nulls_first())


def mrr_by_country(t: Tables) -> DataFrame:
    """Current MRR, ARR and active subscriptions per stored customer country."""
    per_customer = (
        priced(t.subscriptions.filter(_active()), t.plans)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("annual_value").alias("annual"))
    )
    per_country = (
        per_customer.join(t.customers.select(F.col("id").alias("customer_id"), "country"), "customer_id")
        .groupBy("country")
        .agg(F.sum("n").alias("subscriptions"), F.count(F.lit(1)).alias("customers"), F.sum("annual").alias("annual"))
    )
    return per_country.select(
        "country",
        F.col("subscriptions").cast("bigint"),
        F.col("customers").cast("bigint"),
        mrr_from_annual(F.col("annual")).alias("mrr"),
        round_money(F.col("annual")).alias("arr"),
    ).orderBy(F.col("mrr").desc(), F.col("country").asc_nulls_first())


def recurring_by_customer(t: Tables, first_month_end: datetime = datetime(2021, 2, 1), as_of: datetime = AS_OF) -> DataFrame:
    """Exact annual value (``annual``) and number (``n``) of the subscriptions that each customer has live at
    every month boundary E from ``first_month_end`` to ``as_of``.

    A non-trialing subscription is live at E when started_at <= E < cancelled_at. Its
    plan at E is the new plan of its latest change at or before E, else the old plan of
    its earliest change, else its stored plan. Each subscription is expanded to the
    month boundaries it is live at (work grows with subscriptions x tenure), changes
    are joined on subscription id, and one aggregation per boundary follows.
    """
    lo = F.lit(first_month_end.replace(tzinfo=as_of.tzinfo)).cast("timestamp")
    hi = F.lit(as_of).cast("timestamp")
    start_month = F.date_trunc("month", F.col("started_at"))
    first_e = F.greatest(
        F.when(F.col("started_at") == start_month, start_month).otherwise(start_month + F.expr("INTERVAL 1 MONTH")),
        lo,
    )
    cancel_month = F.date_trunc("month", F.col("cancelled_at"))
    last_e = F.least(
        F.coalesce(
            F.when(F.col("cancelled_at") == cancel_month, cancel_month - F.expr("INTERVAL 1 MONTH")).otherwise(
                cancel_month
            ),
            hi,
        ),
        F.date_trunc("month", hi),
    )
    live = (
        t.subscriptions.filter(F.col("status").isNull() | (F.col("status") != "trialing"))
        .select(
            F.col("id").alias("subscription_id"), "customer_id", "plan_id", "billing_cycle",
            first_e.alias("first_e"), last_e.alias("last_e"),
        )
        .filter(F.col("first_e") <= F.col("last_e"))
        .select(
            "subscription_id", "customer_id", "plan_id", "billing_cycle",
            F.explode(F.sequence("first_e", "last_e", F.expr("INTERVAL 1 MONTH"))).alias("month_end"),
        )
    )
    changes = t.once("plan_changes", "subscription_id", "changed_at", "old_plan_id", "new_plan_id").select(
        "subscription_id",
        F.col("id").alias("change_id"),
        "changed_at",
        "old_plan_id",
        "new_plan_id",
    )
    earliest_old = changes.groupBy("subscription_id").agg(
        F.min_by("old_plan_id", F.struct("changed_at", "change_id")).alias("earliest_old")
    )
    matched = live.join(
        changes,
        (live.subscription_id == changes.subscription_id) & (changes.changed_at <= live.month_end),
        "left",
    ).drop(changes.subscription_id)
    latest = matched.groupBy("subscription_id", "customer_id", "plan_id", "billing_cycle", "month_end").agg(
        F.max_by("new_plan_id", F.struct("changed_at", "change_id")).alias("latest_new")
    )
    with_plan = latest.join(earliest_old, "subscription_id", "left").select(
        "customer_id",
        "billing_cycle",
        "month_end",
        F.coalesce("latest_new", "earliest_old", "plan_id").alias("plan_id"),
    )
    valued = priced(with_plan, t.plans)
    return valued.groupBy("month_end", "customer_id").agg(
        F.sum("annual_value").alias("annual"), F.count(F.lit(1)).alias("n")
    )


def mrr_history(t: Tables, first_month_end: datetime = datetime(2021, 2, 1), as_of: datetime = AS_OF) -> DataFrame:
    """Point-in-time MRR at every month boundary from ``first_month_end`` to ``as_of``."""
    lo = F.lit(first_month_end.replace(tzinfo=as_of.tzinfo)).cast("timestamp")
    hi = F.lit(as_of).cast("timestamp")
    per_month = recurring_by_customer(t, first_month_end, as_of).groupBy("month_end").agg(
        F.sum("annual").alias("annual"),
        F.sum("n").alias("live_subscriptions"),
        F.count(F.lit(1)).alias("live_customers"),
    )
    spark = t.subscriptions.sparkSession
    # Every boundary gets a row, also one with nothing live (a grid of a few dozen rows).
    grid = spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month_end"))
    return grid.join(per_month, "month_end", "left").select(
        "month_end",
        F.coalesce(mrr_from_annual(F.col("annual")), F.lit(0).cast("decimal(20,2)")).alias("mrr"),
        F.coalesce(F.col("live_subscriptions"), F.lit(0)).cast("bigint").alias("live_subscriptions"),
        F.coalesce(F.col("live_customers"), F.lit(0)).cast("bigint").alias("live_customers"),
    ).orderBy("month_end")
