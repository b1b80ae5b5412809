"""Further revenue analytics: customer profiles, cash, collections, survival, trials,
plan changes, concentration, renewals, payment methods, invoice aging, approximate
figures and currency restatement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_of, mrr_from_annual, pct, whole_days
from ledgerline.functions.dates import MICROS_PER_DAY
from ledgerline.functions.text import canonical_label
from ledgerline.model import AS_OF, Tables
from ledgerline.operators.common import REVENUE_COLUMNS, plan_catalogue, priced, succeeded_by_customer, union_all
from ledgerline.operators.lifecycle import changes_with_plans, proration_columns


def customer_360(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """One profile row per customer: subscriptions, current MRR, collections, failures,
    refunds and churn history. Each source is reduced per customer before the joins."""
    subs = t.subscriptions.join(plan_catalogue(t.plans), "plan_id", "left").withColumn(
        "annual_value",
        F.when(F.col("billing_cycle") == "annual", F.col("price_annual")).otherwise(F.col("price_monthly") * 12),
    )
    active = F.col("status") == "active"
    per_sub = subs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(active).alias("active_subscriptions"),
        F.sum(F.when(active, F.col("annual_value"))).alias("active_annual"),
        F.min("started_at").alias("first_started_at"),
        F.max(F.when(F.col("cancelled_at") <= F.lit(as_of), F.col("cancelled_at"))).alias("last_cancelled_at"),
    )
    st = F.col("status")
    per_pay = t.once("payments", "customer_id", "amount", "status").groupBy("customer_id").agg(
        F.sum(F.when(st == "succeeded", F.col("amount"))).alias("collected"),
        F.sum(F.when(st == "refunded", F.col("amount"))).alias("refunded"),
        F.count_if(st == "failed").alias("failed_attempts"),
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        t.customers.select(F.col("id").alias("customer_id"), "name", "email", "country")
        .join(per_sub, "customer_id", "left")
        .join(per_pay, "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "email",
            "country",
            F.coalesce(F.col("subscriptions"), F.lit(0)).cast("bigint").alias("subscriptions"),
            F.coalesce(F.col("active_subscriptions"), F.lit(0)).cast("bigint").alias("active_subscriptions"),
            F.coalesce(mrr_from_annual(F.col("active_annual")), zero).alias("mrr"),
            F.coalesce(F.col("collected"), zero).cast("decimal(20,2)").alias("collected"),
            F.coalesce(F.col("refunded"), zero).cast("decimal(20,2)").alias("refunded"),
            F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"),
            "first_started_at",
            "last_cancelled_at",
        )
    )


def monthly_collected_revenue(t: Tables) -> DataFrame:
    """Cash per month of processing: collected, refunded, net, failures and payers.

    Paying customers are counted exactly with a two-level aggregation (month and
    customer, then month), which combines a heavy customer map-side.
    """
    st = F.col("status")
    per_customer = t.once("payments", "customer_id", "amount", "status", "processed_at").groupBy(month_of(F.col("processed_at")).alias("month"), "customer_id").agg(
        F.sum(F.when(st == "succeeded", F.col("amount"))).alias("collected"),
        F.sum(F.when(st == "refunded", F.col("amount"))).alias("refunded"),
        F.count_if(st == "failed").alias("failed"),
        F.max(F.when(st == "succeeded", 1).otherwise(0)).alias("paid"),
    )
    per_month = per_customer.groupBy("month").agg(
        F.coalesce(F.sum("collected"), F.lit(0)).alias("collected"),
        F.coalesce(F.sum("refunded"), F.lit(0)).alias("refunded"),
        F.sum("failed").alias("failed_attempts"),
        F.sum("paid").alias("paying_customers"),
    )
    return per_month.select(
        "month",
        F.col("collected").cast("decimal(20,2)"),
        F.col("refunded").cast("decimal(20,2)"),
        (F.col("collected") - F.col("refunded")).cast("decimal(20,2)").alias("net_collected"),
        F.col("failed_attempts").cast("bigint"),
        F.col("paying_customers").cast("bigint"),
    ).orderBy("month")


def dunning_queue(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Unpaid invoices with failed attempts and no success, with age and attempt history,
    ordered for recovery: most overdue first, then the largest amount."""
    st = F.col("status")
    attempts = t.once("payments", "invoice_id", "status", "processed_at").groupBy("invoice_id").agg(
        F.count_if(st == "failed").alias("failed_attempts"),
        F.count_if(st.isin("succeeded", "refunded")).alias("successes"),
        F.max("processed_at").alias("last_attempt_at"),
    )
    unpaid = t.invoices.filter(st == "unpaid").select(
        F.col("id").alias("invoice_id"), "customer_id", "amount", "period_start"
    )
    queue = unpaid.join(attempts, "invoice_id").filter((F.col("failed_attempts") > 0) & (F.col("successes") == 0))
    with_country = queue.join(t.customers.select(F.col("id").alias("customer_id"), "country"), "customer_id", "left")
    return with_country.select(
        "invoice_id",
        "customer_id",
        "country",
        "amount",
        F.col("failed_attempts").cast("bigint"),
        "last_attempt_at",
        whole_days(F.col("period_start").cast("timestamp"), F.lit(as_of)).alias("days_overdue"),
    ).orderBy(F.col("days_overdue").desc(), F.col("amount").desc_nulls_last(), "invoice_id")


def survival_by_plan(t: Tables, as_of: datetime = AS_OF, months: int = 24) -> DataFrame:
    """Kaplan-Meier survival per current plan over 30-day tenure months.

    Tenure is whole 30-day periods to the cancellation (an event) or to as_of
    (censored). Subscriptions are first reduced to counts per (plan, tenure, event), so
    the survival product runs over a table of plans x tenure values.
    """
    subs = priced(t.subscriptions, t.plans).filter(
        F.col("cancelled_at").isNull() | (F.col("cancelled_at") >= F.col("started_at"))
    )
    event = F.col("cancelled_at").isNotNull() & (F.col("cancelled_at") <= F.lit(as_of))
    end = F.when(event, F.col("cancelled_at")).otherwise(F.lit(as_of))
    tenure = F.floor(whole_days(F.col("started_at"), end) / 30).cast("bigint")
    counts = subs.groupBy("plan", tenure.alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(event).alias("e")
    )
    grid = counts.select("plan").distinct().select("plan", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
    joined = grid.join(counts, "plan").filter(F.col("t") >= F.col("k") - 1)
    per_k = joined.groupBy("plan", "k").agg(
        F.sum("n").alias("at_risk"),
        F.sum(F.when(F.col("t") == F.col("k") - 1, F.col("e")).otherwise(0)).alias("cancelled"),
    )
    full = grid.join(per_k, ["plan", "k"], "left").select(
        "plan", "k",
        F.coalesce(F.col("at_risk"), F.lit(0)).alias("at_risk"),
        F.coalesce(F.col("cancelled"), F.lit(0)).alias("cancelled"),
    )
    factor = F.when(F.col("at_risk") > 0, F.lit(1.0) - F.col("cancelled") / F.col("at_risk")).otherwise(F.lit(1.0))
    w = Window.partitionBy("plan").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select(
        "plan",
        F.col("k").cast("int").alias("month_index"),
        F.col("at_risk").cast("bigint"),
        F.col("cancelled").cast("bigint"),
        F.round(F.product(factor).over(w), 6).alias("survival"),
    ).orderBy("plan", "month_index")


def trial_conversion(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Per trial start month: trials converted, lost during the trial, or still running."""
    now = F.lit(as_of)
    trials = t.subscriptions.filter(F.col("trial_ends_at").isNotNull())
    running = (F.col("trial_ends_at") > now) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > now))
    lost = F.col("cancelled_at").isNotNull() & (F.col("cancelled_at") <= F.least(F.col("trial_ends_at"), now))
    outcome = F.when(running, "running").when(lost, "lost").otherwise("converted")
    per_month = trials.select(month_of(F.col("started_at")).alias("month"), outcome.alias("o")).groupBy("month").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("o") == "converted").alias("converted"),
        F.count_if(F.col("o") == "lost").alias("lost"),
        F.count_if(F.col("o") == "running").alias("running"),
    )
    return per_month.select(
        "month",
        *[F.col(c).cast("bigint") for c in ("trials", "converted", "lost", "running")],
        pct(F.col("converted"), F.col("converted") + F.col("lost"), 1, "decimal(5,1)").alias("conversion_pct"),
    ).orderBy("month")


def plan_change_summary(t: Tables) -> DataFrame:
    """Monthly upgrades, downgrades, signed proration total and MRR delta."""
    _, proration = proration_columns()
    changes = changes_with_plans(t.once("plan_changes"), t.plans).filter(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
    )
    per_month = changes.groupBy(month_of(F.col("changed_at")).alias("month")).agg(
        F.count_if(F.col("new_price") > F.col("old_price")).alias("upgrades"),
        F.count_if(F.col("new_price") < F.col("old_price")).alias("downgrades"),
        F.sum(proration).alias("proration_total"),
        F.sum(F.col("new_price") - F.col("old_price")).alias("mrr_delta"),
    )
    return per_month.select(
        "month",
        F.col("upgrades").cast("bigint"),
        F.col("downgrades").cast("bigint"),
        F.col("proration_total").cast("decimal(20,2)"),
        F.col("mrr_delta").cast("decimal(20,2)"),
    ).orderBy("month")


def revenue_concentration(t: Tables, top: int = 100) -> DataFrame:
    """The ``top`` customers by collected revenue with their share and cumulative share.

    The ranking is a distributed top-k; only the ``top`` rows and the one-row total
    meet in the final (tiny) window.
    """
    per_customer = succeeded_by_customer(t.once("payments", *REVENUE_COLUMNS)).select("customer_id", F.col("revenue").alias("collected"))
    leaders = (
        per_customer.join(t.customers.select(F.col("id").alias("customer_id"), "name"), "customer_id", "left")
        .orderBy(F.col("collected").desc(), F.col("customer_id").asc())
        .limit(top)
    )
    total = per_customer.agg(F.sum("collected").alias("total"))
    both = union_all([leaders.withColumn("_row", F.lit(1)), total.withColumn("_row", F.lit(0))])
    everything = Window.partitionBy()
    ranked = both.withColumn("total", F.max("total").over(everything)).filter(F.col("_row") == 1)
    order = Window.orderBy(F.col("collected").desc(), F.col("customer_id").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        "name",
        F.col("collected").cast("decimal(20,2)"),
        pct(F.col("collected"), F.col("total"), 2, "decimal(7,2)").alias("share_pct"),
        pct(F.sum("collected").over(running), F.col("total"), 2, "decimal(7,2)").alias("cumulative_pct"),
    ).orderBy("rank")


def renewals_due(t: Tables, as_of: datetime = AS_OF, window_days: int = 30) -> DataFrame:
    """Active annual subscriptions whose next yearly renewal falls within the next
    ``window_days`` days, with the amount to bill."""
    year = F.lit(365 * MICROS_PER_DAY)
    subs = priced(
        t.subscriptions.filter((F.col("billing_cycle") == "annual") & (F.col("status") == "active")), t.plans
    )
    diff = F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("started_at"))
    whole = (diff - diff % year) / year
    k = F.greatest(F.lit(1), (whole + F.when(diff % year > 0, 1).otherwise(0)).cast("int"))
    k = F.when(diff <= 0, F.lit(1)).otherwise(k)
    with_k = subs.withColumn("k", k).withColumn(
        "renewal_at", F.col("started_at") + F.make_dt_interval(F.col("k") * 365)
    )
    due = with_k.filter(
        (F.col("renewal_at") < F.lit(as_of) + F.make_dt_interval(F.lit(window_days)))
        & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > F.col("renewal_at")))
    )
    return due.select(
        F.col("id").alias("subscription_id"),
        "customer_id",
        "renewal_at",
        F.col("k").cast("int").alias("renewal_number"),
        F.col("price_annual").cast("decimal(10,2)").alias("amount"),
    )


def approx_paying_customers_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying customers per month (HyperLogLog++, relative standard
    deviation ``rsd``) with the exact succeeded amount."""
    ok = t.once("payments", "customer_id", "amount", "status", "processed_at").filter(F.col("status") == "succeeded")
    return ok.groupBy(month_of(F.col("processed_at")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("paying_customers"),
        F.sum("amount").cast("decimal(20,2)").alias("succeeded_amount"),
    ).orderBy("month")


def approx_ltv_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of collected revenue per customer, overall and per
    plan of the customer's earliest subscription (rank error about 1 / accuracy)."""
    revenue = succeeded_by_customer(t.once("payments", *REVENUE_COLUMNS)).select("customer_id", "revenue")
    first_plan = t.subscriptions.groupBy("customer_id").agg(
        F.min_by("plan_id", F.struct("started_at", "id")).alias("plan_id")
    )
    named = first_plan.join(plan_catalogue(t.plans).select("plan_id", "plan"), "plan_id", "left")
    seg = revenue.join(named.select("customer_id", "plan"), "customer_id", "left").select(
        F.coalesce(F.col("plan"), F.lit("unknown")).alias("segment"), "revenue"
    )
    both = seg.unionByName(seg.select(F.lit("all").alias("segment"), "revenue"))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    per = both.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
    return per.select(
        "segment",
        F.col("customers").cast("bigint"),
        F.col("q")[0].cast("decimal(20,2)").alias("p50"),
        F.col("q")[1].cast("decimal(20,2)").alias("p90"),
        F.col("q")[2].cast("decimal(20,2)").alias("p99"),
    ).orderBy("segment")


__all__ = [
    "approx_ltv_quantiles",
    "approx_paying_customers_by_month",
    "customer_360",
    "dunning_queue",
    "monthly_collected_revenue",
    "plan_change_summary",
    "renewals_due",
    "revenue_concentration",
    "survival_by_plan",
    "trial_conversion",
]


# Spellings of a payment method that mean the same method.
METHOD_SYNONYMS = {"credit_card": "card"}


def payment_method_mix(t: Tables) -> DataFrame:
    """Collections per UTC month of processing and payment method: attempts, successes,
    failures, refunds, the collected amount and the failure rate.

    Each payment id counts once. The method is trimmed and lower-cased, known synonyms
    are merged and a missing or blank method is ``unknown``. The few (month, method)
    groups are combined map-side, so a dominant method costs no extra shuffle.
    """
    payments = t.once("payments", "payment_method", "amount", "status", "processed_at")
    method = F.coalesce(
        F.nullif(canonical_label(F.col("payment_method"), METHOD_SYNONYMS), F.lit("")), F.lit("unknown")
    )
    st = F.col("status")
    grouped = payments.groupBy(month_of(F.col("processed_at")).alias("month"), method.alias("payment_method")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(st == "succeeded").alias("succeeded"),
        F.count_if(st == "failed").alias("failed"),
        F.count_if(st == "refunded").alias("refunded"),
        F.sum(F.when(st == "succeeded", F.col("amount"))).alias("collected"),
    )
    return grouped.select(
        "month",
        "payment_method",
        F.col("attempts").cast("bigint"),
        F.col("succeeded").cast("bigint"),
        F.col("failed").cast("bigint"),
        F.col("refunded").cast("bigint"),
        F.coalesce(F.col("collected"), F.lit(0)).cast("decimal(20,2)").alias("collected"),
        pct(F.col("failed"), F.col("attempts"), 2, "decimal(7,2)").alias("failure_rate_pct"),
    ).orderBy("month", "payment_method")


# Age buckets of unpaid invoices: label and first day of age, in days since issue.
AGING_BUCKETS = [("0-30", 0), ("31-60", 31), ("61-90", 61), ("91+", 91)]


def invoice_aging_buckets(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Unpaid invoices issued by ``as_of``, by age in days from the issue date to
    ``as_of``: invoice count, distinct customers and the amount outstanding.

    Each invoice id counts once; only buckets holding invoices appear. Customers are
    counted with a two-level aggregation (bucket and customer, then bucket), so a
    customer with many open invoices is combined map-side.
    """
    invoices = t.once("invoices", "customer_id", "amount", "status", "created_at").filter(
        (F.col("status") == "unpaid") & (F.col("created_at") <= F.lit(as_of))
    )
    age = F.datediff(F.to_date(F.lit(as_of)), F.to_date(F.col("created_at")))
    label, first_day = F.lit(AGING_BUCKETS[0][0]), F.lit(AGING_BUCKETS[0][1])
    for name, day in AGING_BUCKETS[1:]:
        label = F.when(age >= day, F.lit(name)).otherwise(label)
        first_day = F.when(age >= day, F.lit(day)).otherwise(first_day)
    per_customer = invoices.groupBy(label.alias("bucket"), first_day.alias("from_days"), "customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount")
    )
    per_bucket = per_customer.groupBy("bucket", "from_days").agg(
        F.sum("invoices").alias("invoices"),
        F.count("customer_id").alias("customers"),
        F.sum("amount").alias("amount"),
    )
    return per_bucket.select(
        "bucket",
        F.col("from_days").cast("int"),
        F.col("invoices").cast("bigint"),
        F.col("customers").cast("bigint"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
    ).orderBy("from_days")


# Points of a health score: what one failed collection or downgrade leaves of its part, and
# the tenure in days that earns half of the rest.
FAILURE_POINTS, DOWNGRADE_POINTS, TENURE_POINTS = 50, 30, 20
HALF_TENURE_DAYS = 365


def customer_health_scores(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Every subscription live at ``as_of`` with a score from 0 to 100, higher being healthier.

    Failed collections and downgrades up to ``as_of`` lower the score, tenure raises it; each part
    is a ratio that never reaches its end, so one more failure or one more day always tells.
    Failures are counted per invoice before they meet invoices.
    """
    now = F.lit(as_of)
    live = t.subscriptions.filter((F.col("started_at") <= now) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > now)))
    failed = t.once("payments", "invoice_id", "status", "processed_at").filter(
        (F.col("status") == "failed") & (F.col("processed_at") <= now)).groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n"))
    owners = t.invoices.select(F.col("id").alias("invoice_id"), F.col("subscription_id").alias("id"))
    failures = owners.join(failed, "invoice_id").groupBy("id").agg(F.sum("n").alias("failed_collections"))
    price = t.plans.select("id", "price_monthly")
    changes = t.once("plan_changes", "subscription_id", "old_plan_id", "new_plan_id", "changed_at").filter(F.col("changed_at") <= now)
    downgrades = (
        changes.drop("id").join(price.toDF("old_plan_id", "old_price"), "old_plan_id")
        .join(price.toDF("new_plan_id", "new_price"), "new_plan_id")
        .filter("new_price < old_price")
        .groupBy(F.col("subscription_id").alias("id")).agg(F.count(F.lit(1)).alias("downgrades"))
    )
    counted = live.join(failures, "id", "left").join(downgrades, "id", "left").select(
        F.col("id").alias("subscription_id"),
        "customer_id",
        F.coalesce("failed_collections", F.lit(0)).cast("bigint").alias("failed_collections"),
        F.coalesce("downgrades", F.lit(0)).cast("bigint").alias("downgrades"),
        whole_days(F.col("started_at"), now).cast("bigint").alias("tenure_days"),
    )
    score = (FAILURE_POINTS / (1 + F.col("failed_collections")) + DOWNGRADE_POINTS / (1 + F.col("downgrades"))
             + TENURE_POINTS * F.col("tenure_days") / (F.col("tenure_days") + HALF_TENURE_DAYS))
    return counted.withColumn("health_score", score.cast("double"))
