"""Refresh jobs that write tables: billing runs, lifecycle refreshes, plan-change
application, quarantine, cleaning, metric publication and the resumable daily refresh.

Each job reads a ``Tables`` bundle and writes through a ``TableStore``, whose commit log
makes every write all-or-nothing. Keys of new rows derive from their natural keys, and
every merge matches on those keys, so rerunning a job after a stop writes nothing twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions import derived_id
from ledgerline.model import AS_OF, TABLE_NAMES, Tables
from ledgerline.operators import lifecycle, metrics, quality
from ledgerline.operators.billing import bill_due_periods
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_tables, table_counts
from ledgerline.sources.writes import publish


def billing_run(store: TableStore, t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Bill every due period, settle all invoices and bring the invoices table up to date.

    Only months whose invoices changed are written, and the report is committed together with them.
    Returns one row per (subscription_id, period_start) with is_new, amount, status and
    paid_at, read back from what was written.
    """
    invoices, report = bill_due_periods(t, as_of)
    store.replace_changed({"invoices": invoices}, {"billing_report": report})
    return store.read("billing_report", report.schema)


EVENT_KEY = ["customer_id", "event_type", "occurred_at"]


def expected_events(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """The lifecycle log implied by subscriptions, invoices and plan changes."""
    cols = ["customer_id", "event_type", "old_plan_id", "new_plan_id", "occurred_at", "metadata"]
    return lifecycle.derive_lifecycle_events(t, as_of).select(*cols).unionByName(
        lifecycle.plan_change_events(t).select(*cols)
    )


def lifecycle_refresh(store: TableStore, t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Upsert the expected lifecycle events: events already present (same customer,
    type and instant) are kept, the others are appended with key-derived ids. Existing
    rows that match nothing are left alone."""
    expected = expected_events(t, as_of).dropDuplicates(EVENT_KEY)
    existing = t.lifecycle_events.select(*EVENT_KEY).distinct().withColumn("present", F.lit(True))
    marked = expected.join(existing, EVENT_KEY, "left").withColumn(
        "action", F.when(F.col("present"), "kept").otherwise("inserted")
    )
    plan_path = store.replace("lifecycle_refresh_plan", marked.drop("present"))
    decided = store.spark.read.parquet(plan_path)
    new_rows = decided.filter(F.col("action") == "inserted").select(
        derived_id("event", *[F.col(c) for c in EVENT_KEY]).alias("id"),
        "customer_id",
        "event_type",
        "old_plan_id",
        "new_plan_id",
        "occurred_at",
        "metadata",
    )
    store.append("lifecycle_events", new_rows)
    return decided.select(*EVENT_KEY, "action")


def apply_plan_changes(store: TableStore, t: Tables) -> DataFrame:
    """Bring subscriptions to the plan of their latest change, writing only the parts that
    hold a changed one; the previous version stays readable until this one commits."""
    store.replace_changed({"subscriptions": lifecycle.apply_plan_changes(t)})
    return store.read("subscriptions")


RULES = ("not_null", "enum", "length", "reference", "duplicate")


def validate_and_quarantine(store: TableStore, t: Tables, keep_valid: bool = False) -> DataFrame:
    """Split every table into valid and quarantined rows, in one pass per table.

    Each table is written once, partitioned by ``quarantined``: the ``false`` folder
    holds the valid rows and the ``true`` folder the quarantined rows with the rules
    they broke. Rule counts are observed during that write. With ``keep_valid`` the valid
    rows become the store's version of every table, without being copied again.
    """
    flags = quality.quarantine_flags(t)
    summary, valid = [], []
    for table, df in flags.items():
        obs = Observation(f"quarantine_{table}")
        counted = df.observe(
            obs, F.count_if(F.size("rules") == 0).alias("valid"), *[F.count_if(F.array_contains(F.col("rules"), r)).alias(r) for r in RULES]
        ).withColumn("quarantined", F.size("rules") > 0)
        path = f"{store.root}/quarantine/{table}-{uuid.uuid4().hex[:12]}"
        counted.write.partitionBy("quarantined").parquet(path)
        store.commit(f"quarantine_{table}", "replace", path, "parquet")
        got = obs.get
        valid.append((table, "replace", f"{path}/quarantined=false", "parquet") if got["valid"] else (table, "in parts", "", "parquet"))
        summary.extend((table, r, int(got[r])) for r in RULES if got[r])
    if keep_valid:
        store.commit_all(valid)
    return store.spark.createDataFrame(summary, "table_name string, rule string, rows bigint")


def clean_snapshot(store: TableStore, t: Tables) -> DataFrame:
    """Write deduplicated, normalised copies of the raw tables and report what changed.

    Input rows are counted by an observation on the raw scan and output rows and
    changed values by one on the write, so the report costs no extra pass.
    """
    report = []
    for table in quality.CLEAN_TABLES:
        raw_obs = Observation(f"raw_{table}")
        raw = getattr(t, table).observe(raw_obs, F.count(F.lit(1)).alias("rows_in"))
        cleaned = quality.clean_tables(t.with_table(table, raw))[table]
        out_obs = Observation(f"clean_{table}")
        written = cleaned.observe(
            out_obs, F.count(F.lit(1)).alias("rows_out"), F.count_if("_changed").alias("values_changed")
        ).drop("_changed")
        store.replace(f"clean_{table}", written)
        rows_in = int(raw_obs.get["rows_in"])
        out = out_obs.get
        report.append((table, rows_in, int(out["rows_out"]), rows_in - int(out["rows_out"]), int(out["values_changed"])))
    return store.spark.createDataFrame(
        report, "table_name string, rows_in bigint, rows_out bigint, repeated_removed bigint, values_changed bigint"
    )


PUBLISHED = (
    "mrr_summary",
    "monthly_churn",
    "customer_ltv",
    "arpu",
    "net_revenue_retention",
    "mrr_movement",
)


def metric_results(t: Tables, as_of: datetime = AS_OF) -> dict[str, DataFrame]:
    """The dashboard's six metric results, all planned from one ``Tables`` bundle."""
    return {
        "mrr_summary": metrics.mrr_summary(t),
        "monthly_churn": metrics.monthly_churn(t),
        "customer_ltv": metrics.customer_ltv(t, as_of),
        "arpu": metrics.arpu(t),
        "net_revenue_retention": metrics.net_revenue_retention(t),
        "mrr_movement": metrics.mrr_movement(t),
    }


def publish_metrics(store: TableStore, t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Publish the six metric results as JSON folders, switching publications at once."""
    return publish(store, metric_results(t, as_of))


STAGES = ("load_tables", "validate_and_quarantine", "billing_run", "lifecycle_refresh", "publish_metrics")
STAGE_LOG_SCHEMA = "as_of timestamp, stage string, stage_order int, rows_out bigint"


def _completed(store: TableStore, as_of: datetime) -> dict[str, int]:
    if not store.exists("stage_log"):
        return {}
    rows = store.read("stage_log", STAGE_LOG_SCHEMA).filter(F.col("as_of") == F.lit(as_of)).collect()
    return {r.stage: int(r.rows_out) for r in rows}


def daily_refresh(store: TableStore, location: str, as_of: datetime = AS_OF, until: str | None = None) -> DataFrame:
    """Load, validate, bill, refresh lifecycle events and publish metrics for one as_of.

    Each stage reads the tables as the earlier stages left them in the store, so quarantined
    rows are neither billed nor counted. A stage
    is recorded in the stage log only after its writes commit; a restarted run skips
    recorded stages, so it ends with the same tables and publication as an
    uninterrupted one, and a second complete run inserts nothing. ``until`` stops after
    the named stage (the remaining stages run on the next call).
    """
    spark = store.spark
    source = load_tables(spark, location)
    store.seed(location, TABLE_NAMES)
    done = _completed(store, as_of)
    for order, stage in enumerate(STAGES, start=1):
        if stage in done:
            continue
        t = store.tables(source)
        if stage == "load_tables":
            rows = table_counts(t).count()
        elif stage == "validate_and_quarantine":
            rows = validate_and_quarantine(store, t, keep_valid=True).count()
        elif stage == "billing_run":
            rows = billing_run(store, t, as_of).count()
        elif stage == "lifecycle_refresh":
            rows = lifecycle_refresh(store, t, as_of).count()
        else:
            rows = publish_metrics(store, t, as_of).count()
        store.append(
            "stage_log",
            spark.createDataFrame([(as_of, stage, order, rows)], STAGE_LOG_SCHEMA),
        )
        done[stage] = rows
        if stage == until:
            break
    return spark.createDataFrame(
        [(s, i, done[s]) for i, s in enumerate(STAGES, start=1) if s in done],
        "stage string, stage_order int, rows_out bigint",
    )
