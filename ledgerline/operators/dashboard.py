"""Numbers the revenue dashboard derives from the metric results.

The dashboard computed these in the browser; here they are DataFrame operators over the
metric DataFrames. Inputs are one row per month or a single row, so the unpartitioned
windows below run over a few dozen rows. Single-row results are combined with a union
and an aggregate instead of a cross join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import add_months_keep_time, half_up_integer, pct, ratio, round_money
from ledgerline.model import AS_OF, Tables
from ledgerline.operators import metrics
from ledgerline.operators.common import union_all


def one_row(frames: list[DataFrame]) -> DataFrame:
    """Merge single-row frames with disjoint columns into one row."""
    columns = [c for frame in frames for c in frame.columns]
    return union_all(frames).agg(*[F.max(c).alias(c) for c in columns])


def running_mrr(t: Tables) -> DataFrame:
    """Running MRR: cumulative sum of the rounded bridge components, floored at 0.

    Only the output is floored; the running total itself keeps negative values.
    """
    return running_total(metrics.mrr_movement(t))


def running_total(movement: DataFrame) -> DataFrame:
    """Running MRR over rows of an MRR bridge (one row per month)."""
    step = F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return movement.select(
        "month",
        F.greatest(F.sum(step).over(w), F.lit(0)).cast("decimal(22,2)").alias("running_mrr"),
    ).orderBy("month")


def mrr_growth(t: Tables) -> DataFrame:
    """Total and latest month-on-month growth of the running MRR series.

    Zero counts as missing: the last value falls back to current MRR, the first and
    previous fall back to the last. Fewer than two months give 0 growth.
    """
    return growth_of(running_mrr(t), metrics.mrr_summary(t))


def growth_of(running: DataFrame, summary: DataFrame) -> DataFrame:
    """``mrr_growth`` from a running MRR series and the current MRR summary row."""
    last_first = Window.orderBy(F.col("month").desc())
    ranked = running.select(
        "month", "running_mrr", F.row_number().over(last_first).alias("from_end")
    )
    series = ranked.agg(
        F.min_by("running_mrr", "month").alias("first_r"),
        F.max(F.when(F.col("from_end") == 1, F.col("running_mrr"))).alias("last_r"),
        F.max(F.when(F.col("from_end") == 2, F.col("running_mrr"))).alias("prev_r"),
        F.count(F.lit(1)).alias("points"),
    )
    current = summary.select(F.coalesce(F.col("mrr"), F.lit(0)).alias("current_mrr"))
    row = one_row([series, current])

    def present(c):
        return F.when(c != 0, c)

    last = F.coalesce(present(F.col("last_r")), F.col("current_mrr"))
    first = F.coalesce(present(F.col("first_r")), last)
    prev = F.coalesce(present(F.col("prev_r")), last)
    total = half_up_integer(F.try_divide(((last - first) * 100).cast("decimal(30,2)"), first.cast("decimal(22,2)")))
    mom = pct(last - prev, prev, 1, "decimal(12,1)")
    few = F.col("points") < 2
    return row.select(
        F.when(few | (first <= 0), F.lit(0)).otherwise(total).cast("bigint").alias("total_growth_pct"),
        F.when(few | (prev <= 0), F.lit(0)).otherwise(mom).cast("decimal(12,1)").alias("mom_growth_pct"),
    )


def run_rate(t: Tables) -> DataFrame:
    """Current MRR and ARR with the dashboard defaults, and the daily run rate."""
    return rate_of(metrics.mrr_summary(t))


def rate_of(summary: DataFrame) -> DataFrame:
    """``run_rate`` from the current MRR summary row."""
    mrr = F.coalesce(F.col("mrr"), F.lit(0).cast("decimal(20,2)"))
    return summary.select(
        mrr.cast("decimal(20,2)").alias("mrr"),
        F.coalesce(F.col("arr"), mrr * 12).cast("decimal(20,2)").alias("arr"),
        round_money(ratio(mrr, F.lit(30))).alias("daily_run_rate"),
    )


def average_top_ltv(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Integer mean lifetime revenue of the top-20 LTV rows only; 0 when empty."""
    top = metrics.customer_ltv(t, as_of)
    return top.agg(F.sum("lifetime_revenue").alias("s"), F.count(F.lit(1)).alias("n")).select(
        F.coalesce(half_up_integer(ratio(F.col("s"), F.col("n"))), F.lit(0)).cast("bigint").alias("avg_ltv")
    )


def kpi_snapshot(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """One-row headline summary from one set of inputs.

    Every part is planned from the same ``Tables`` bundle, whose file listings are
    fixed when the bundle is loaded, so all values describe one snapshot. One
    aggregate of the active subscriptions feeds MRR, ARR, the overall ARPU and the
    growth figures' fallback, so it is planned once and its exchange reused.
    """
    totals = metrics.active_totals(t)
    summary = metrics.summary_of(totals)
    rate = rate_of(summary)
    overall = totals.select(
        F.coalesce(half_up_integer(metrics.arpu_value(F.col("annual"), F.col("n"))), F.lit(0)).alias("arpu")
    )
    churn = metrics.monthly_churn(t).agg(F.max_by("churn_rate_pct", "month").alias("latest_churn"))
    nrr = metrics.net_revenue_retention(t).agg(F.max_by("nrr_pct", "month").alias("latest_nrr"))
    ltv = average_top_ltv(t, as_of).select(F.col("avg_ltv").alias("ltv"))
    growth = growth_of(running_mrr(t), summary)
    row = one_row([rate, overall, churn, nrr, ltv, growth])
    churn_pct = F.coalesce(F.round(F.col("latest_churn"), 1), F.lit(0)).cast("decimal(12,1)")
    return row.select(
        "mrr",
        "arr",
        F.coalesce(F.col("arpu"), F.lit(0)).cast("bigint").alias("arpu"),
        churn_pct.alias("churn_pct"),
        (F.lit(100) - churn_pct).cast("decimal(12,1)").alias("renewal_pct"),
        F.col("ltv").cast("bigint"),
        F.coalesce(half_up_integer(F.col("latest_nrr")), F.lit(100)).cast("bigint").alias("nrr"),
        F.col("mom_growth_pct").cast("decimal(12,1)"),
        F.col("total_growth_pct").cast("bigint"),
    )


def _band(metric: str, value):
    v = F.coalesce(value, F.lit(0))
    if metric == "churn":
        return F.when(v > 5, "bad").when(v > 2, "warn").otherwise("good")
    if metric == "nrr":
        return F.when(v >= 100, "good").when(v >= 80, "warn").otherwise("bad")
    return F.when(v >= 0, "good").otherwise("bad")


def health_bands(t: Tables) -> DataFrame:
    """good / warn / bad label per month for churn rate, NRR and net new MRR."""
    parts = [
        ("churn", metrics.monthly_churn(t), "churn_rate_pct"),
        ("nrr", metrics.net_revenue_retention(t), "nrr_pct"),
        ("net_mrr", metrics.mrr_movement(t), "net_new_mrr"),
    ]
    frames = [
        df.select(
            F.lit(name).alias("metric"),
            "month",
            F.col(col).cast("decimal(22,2)").alias("value"),
            _band(name, F.col(col)).alias("band"),
        )
        for name, df, col in parts
    ]
    return union_all(frames).orderBy("metric", "month")


def retention_matrix(t: Tables, as_of: datetime = AS_OF, horizons: int = 12) -> DataFrame:
    """Cohort retention grid, month 0 to ``horizons``.

    A cell is shown once every member of the cohort has reached it (first start + h
    months <= as_of); the latest first start of the cohort decides that.
    """
    hs = list(range(1, horizons + 1))
    flags = metrics.retention_flags(t.subscriptions, hs)
    per_cohort = flags.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.max("first_started_at").alias("last_first"),
        *[F.sum(f"r{h}").alias(f"k{h}") for h in hs],
    )
    cells = [
        F.when(
            add_months_keep_time(F.col("last_first"), h) <= F.lit(as_of),
            pct(F.col(f"k{h}"), F.col("cohort_size"), 1, "decimal(5,1)"),
        )
        .cast("decimal(5,1)")
        .alias(f"pct_m{h}")
        for h in hs
    ]
    return per_cohort.select(
        "cohort",
        F.col("cohort_size").cast("bigint"),
        F.lit(100.0).cast("decimal(5,1)").alias("pct_m0"),
        *cells,
    ).orderBy("cohort")


def retention_cell_bands(t: Tables, as_of: datetime = AS_OF, horizons: int = 12) -> DataFrame:
    """Colour band of every retention grid cell: high >= 80, good >= 60, fair >= 40, low."""
    grid = retention_matrix(t, as_of, horizons)
    cells = grid.select(
        "cohort",
        F.explode(
            F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"pct_m{h}").alias("pct")) for h in range(horizons + 1)])
        ).alias("cell"),
    ).select("cohort", F.col("cell.horizon").cast("int").alias("horizon"), "cell.pct")
    band = (
        F.when(F.col("pct").isNull(), F.lit(None).cast("string"))
        .when(F.col("pct") >= 80, "high")
        .when(F.col("pct") >= 60, "good")
        .when(F.col("pct") >= 40, "fair")
        .otherwise("low")
    )
    return cells.select("cohort", "horizon", "pct", band.alias("band")).orderBy("cohort", "horizon")
