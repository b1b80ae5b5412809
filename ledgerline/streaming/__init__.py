"""Structured Streaming jobs over the payments and lifecycle-event feeds.

Each job reads a feed with ``readStream`` (file order, a bounded number of bytes or files
per micro-batch), keeps its progress in a checkpoint folder of the ``TableStore``, and
writes through ``foreachBatch`` into store tables. Every batch write is tagged with its
epoch, and a batch whose epoch is already committed is skipped, so a restart that
replays a batch never writes it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions import month_of
from ledgerline.model import SCHEMAS
from ledgerline.operators import metrics
from ledgerline.sources.store import TableStore


# Bytes of files that a micro-batch takes on.
BATCH_BYTES = 1 << 30


def feed(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's files as a stream with its declared schema, in file order.

    A micro-batch takes ``files_per_batch`` files, or as many as ``BATCH_BYTES`` allow: each batch looks
    at what earlier ones left, so a backlog of many small files is cheaper in few batches.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(SCHEMAS[table]).option(*limit).parquet(path)


def _checkpoint(store: TableStore, name: str) -> str:
    return f"{store.root}/_streams/{name}"


def _run(stream, store: TableStore, name: str, batch_fn, output_mode: str = "append",
         available_now: bool = True) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", _checkpoint(store, name))
        .outputMode(output_mode)
        .foreachBatch(batch_fn)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def written_once(store: TableStore, name: str, tag: str, rows: Callable[[], DataFrame], schema) -> DataFrame:
    """What the batch tagged ``tag`` added to a table: appended now, or by the same batch before a restart."""
    path = store.tagged(name, tag) or store.append(name, rows(), tag=tag)
    return store.spark.read.schema(schema).parquet(path)


def first_deliveries(store: TableStore, sink: str, table: str, time: str, batch: DataFrame, tag: str) -> DataFrame:
    """Rows of a micro-batch whose id was never delivered before, appended to the ``sink`` table.

    Repeated deliveries are identical, so a copy carries the same ``time``: only the part of the
    sink within the batch's range of times is searched, and Parquet statistics skip the rest.
    However late a row or a copy arrives, it is kept once. The ids are merged, never gathered to be
    sent to every executor, as the sink only grows.
    """
    schema = SCHEMAS[table]

    def fresh() -> DataFrame:
        rows = batch.dropDuplicates(["id"])
        if not store.exists(sink):
            return rows
        micros = F.unix_micros(time)
        first, last = batch.agg(F.min(micros), F.max(micros)).first()
        start, end = (F.timestamp_micros(F.lit(x).cast("bigint")) for x in (first, last))
        held = store.read(sink, schema).filter(F.col(time).between(start, end) | F.col(time).isNull())
        return rows.join(held.select("id").hint("merge"), "id", "left_anti").select(*schema.fieldNames())

    return written_once(store, sink, tag, fresh, schema)


def ingest_payments(spark: SparkSession, source: str, store: TableStore, sink: str = "payments_sink",
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Append each payment id once to the ``sink`` table, in whatever order files arrive."""

    def write(batch: DataFrame, epoch: int) -> None:
        first_deliveries(store, sink, "payments", "processed_at", batch, f"epoch{epoch}")

    return _run(feed(spark, source, "payments", files_per_batch), store, f"ingest_{sink}", write)


COUNTRY_TOTALS = "country string, customers bigint, total_payments bigint, total_revenue decimal(20,2)"


def revenue_by_country_stream(spark: SparkSession, source: str, customers: DataFrame, store: TableStore,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Keep revenue by country current as succeeded payments arrive.

    A batch's new payments are summed per customer, joined to the customer's country and
    added to the exact sums of ``country_totals`` (one row per country), from which the
    country table is recomputed as the batch metric does. ``paying_customers`` lists who has
    paid before, so a customer counts once.
    """
    places = customers.select(F.col("id").alias("customer_id"), "country").hint("merge")

    def first_paid(paid: DataFrame) -> DataFrame:
        ids = paid.select("customer_id")
        known = "paying_customers"
        return ids.join(store.read(known, ids.schema).hint("merge"), "customer_id", "left_anti") if store.exists(known) else ids

    def write(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch{epoch}"
        if store.tagged("revenue_by_country", tag):
            return
        new = first_deliveries(store, "payments_sink", "payments", "processed_at", batch, tag)
        paid = new.filter(F.col("status") == "succeeded").groupBy("customer_id").agg(
            F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
        first = written_once(store, "paying_customers", tag, lambda: first_paid(paid), "customer_id string")
        if not store.tagged("country_totals", tag):
            flagged = paid.join(first.withColumn("first", F.lit(True)).hint("merge"), "customer_id", "left")
            sums = flagged.join(places, "customer_id").groupBy("country").agg(
                F.count_if("first").alias("customers"),
                F.sum("payments").alias("total_payments"),
                F.sum("revenue").alias("total_revenue"),
            )
            if store.exists("country_totals"):
                sums = store.read("country_totals", COUNTRY_TOTALS).unionByName(sums).groupBy("country").agg(
                    F.sum("customers").alias("customers"),
                    F.sum("total_payments").alias("total_payments"),
                    F.sum("total_revenue").alias("total_revenue"),
                )
            store.replace("country_totals", sums.select(
                "country",
                F.col("customers").cast("bigint"),
                F.col("total_payments").cast("bigint"),
                F.col("total_revenue").cast("decimal(20,2)"),
            ), tag=tag)
        totals = store.read("country_totals", COUNTRY_TOTALS)
        store.replace("revenue_by_country", metrics.country_figures(totals), tag=tag)

    return _run(feed(spark, source, "payments", files_per_batch), store, "revenue_by_country", write)


def event_counts_stream(spark: SparkSession, source: str, store: TableStore, files_per_batch: int | None = None) -> StreamingQuery:
    """Events per (UTC month, event_type), each id once and however late it arrives.

    The counts of a batch's new events are added to the ``event_counts`` table.
    """
    schema = "month date, event_type string, events bigint"

    def write(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch{epoch}"
        if store.tagged("event_counts", tag):
            return
        new = first_deliveries(store, "events_sink", "lifecycle_events", "occurred_at", batch, tag)
        counts = new.groupBy(month_of(F.col("occurred_at")).alias("month"), "event_type").agg(F.count(F.lit(1)).alias("events"))
        if store.exists("event_counts"):
            counts = store.read("event_counts", schema).unionByName(counts).groupBy("month", "event_type").agg(
                F.sum("events").alias("events"))
        store.replace("event_counts", counts, tag=tag)

    return _run(feed(spark, source, "lifecycle_events", files_per_batch), store, "event_counts", write)


ALERT_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("alerted_at", T.TimestampType()),
    T.StructField("failed_attempts", T.LongType()),
])
# Invoices with an alert raised, one row each, for whoever sends the alerts.
ALERTS_RAISED = "payment_alerts"
# Later figures of alerts as appended by each micro-batch, tagged with the batch number.
ALERT_LOG = "payment_alert_updates"
ALERT_UPDATE = T.StructType([*ALERT_SCHEMA.fields, T.StructField("raised_now", T.BooleanType())])
ALERT_LOG_SCHEMA = T.StructType([*ALERT_SCHEMA.fields, T.StructField("epoch", T.LongType())])
ALERT_STATE = T.StructType([
    T.StructField("failed", T.LongType()),
    T.StructField("success_at", T.TimestampType()),
    T.StructField("raised", T.BooleanType()),
    *[T.StructField(f"{which}_{name}", kind) for which in ("first", "second") for name, kind in (
        ("at", T.TimestampType()), ("id", T.StringType()), ("customer", T.StringType()))],
])


# Attempt order within an invoice; rows with no time come last.
ATTEMPT_ORDER = ["processed_at", "id"]
SUCCESS = ("succeeded", "refunded")


def _alert_state(key, batches, state: GroupState):
    """Per invoice: count failures and raise an alert at the second one in (processed_at, id)
    order unless a success came strictly earlier.

    The state is the number of failures, the earliest success and the two earliest failures,
    so the decision is the same in whatever order attempts arrive, and an invoice with
    very many attempts needs constant memory. An alert that a late success or failure
    changes is sent on as an update; ``alerted_at`` is NULL if it no longer holds.
    """
    import pandas as pd

    columns = ["processed_at", "id", "customer_id"]
    failed, success_at, raised, *held = state.get if state.exists else (0, None, False, *[None] * 6)
    earliest = pd.DataFrame([held[i : i + 3] for i in (0, 3) if held[i + 1] is not None], columns=columns)
    for part in batches:
        success = part.loc[part["status"].isin(SUCCESS), "processed_at"].min()
        if not pd.isna(success) and (success_at is None or success < success_at):
            success_at = success
        failures = part.loc[part["status"] == "failed", columns]
        failed += len(failures)
        if len(failures):
            both = pd.concat([earliest.astype(failures.dtypes), failures])
            earliest = both.sort_values(ATTEMPT_ORDER).head(2)
    rows = [(None if pd.isna(at) else at, i, customer) for at, i, customer in earliest.itertuples(index=False)]
    at, _, customer = rows[1] if len(rows) == 2 else (None, None, None)
    due = at is not None and (success_at is None or success_at >= at)
    rows += [(None, None, None)] * (2 - len(rows))
    state.update((failed, success_at, raised or due, *rows[0], *rows[1]))
    if due or raised:
        yield pd.DataFrame({"invoice_id": [key[0]], "customer_id": [customer], "alerted_at": [at if due else pd.NaT],
                            "failed_attempts": [failed], "raised_now": [due and not raised]})


def flag_changes(store: TableStore, raised: str, changed: DataFrame, stands: Column) -> DataFrame:
    """Invoices whose flag ``stands`` or is in the ``raised`` table; ``raised_now`` marks those new to it."""
    before = F.lit(False)
    if store.exists(raised):
        known = store.read(raised, "invoice_id string").withColumn("known", F.lit(True))
        changed, before = changed.join(known.hint("merge"), "invoice_id", "left"), F.coalesce("known", F.lit(False))
    stands = F.coalesce(stands, F.lit(False))
    return changed.where(stands | before).withColumn("raised_now", stands & ~before)


def _alerts_due(store: TableStore, histories: DataFrame) -> DataFrame:
    """Alert updates from the failures and the earliest success of invoices."""
    second = F.get(F.sort_array("failures"), F.lit(1))
    rows = histories.select("invoice_id", "success_at", second.alias("second"), F.size("failures").cast("long").alias("failed_attempts"))
    at = F.col("second.processed_at")
    due = at.isNotNull() & (F.col("success_at").isNull() | (F.col("success_at") >= at))
    return flag_changes(store, ALERTS_RAISED, rows, due).select(
        "invoice_id", "second.customer_id", F.when(due, at).alias("alerted_at"), "failed_attempts", "raised_now")


def failed_payment_alerts_stream(spark: SparkSession, source: str, store: TableStore,
                                 files_per_batch: int | None = None, endless_retries: bool = False) -> StreamingQuery:
    """One alert per invoice at its second failed attempt without an earlier success.

    Each alert is appended once to the ``payment_alerts`` table; what later attempts change
    about it goes to the ``payment_alert_updates`` log, of which ``current_alerts`` reads the
    latest row per invoice. Repeated deliveries are recognised however late they come.

    The state of an invoice is its set of failures and its earliest success. With
    ``endless_retries`` it has a constant size, for feeds with invoices of very many attempts;
    each invoice then takes a call of Python, and every payment id is kept as well.
    """
    attempts = feed(spark, source, "payments", files_per_batch).select("id", "invoice_id", "customer_id", "status", "processed_at")
    if endless_retries:
        changes = attempts.dropDuplicates(["id"]).groupBy("invoice_id").applyInPandasWithState(
            _alert_state, ALERT_UPDATE, ALERT_STATE, "update", GroupStateTimeout.NoTimeout
        )
    else:
        # Failures without a time come last.
        failure = F.struct(F.col("processed_at").isNull().alias("undated"), *ATTEMPT_ORDER, "customer_id")
        changes = attempts.groupBy("invoice_id").agg(
            F.collect_set(F.when(F.col("status") == "failed", failure)).alias("failures"),
            F.min(F.when(F.col("status").isin(*SUCCESS), F.col("processed_at"))).alias("success_at"))

    def write(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch{epoch}"
        update = T.StructType([*ALERT_LOG_SCHEMA.fields, T.StructField("raised_now", T.BooleanType())])

        def updates() -> DataFrame:
            alerts = batch if endless_retries else _alerts_due(store, batch)
            return alerts.withColumn("epoch", F.lit(epoch).cast("bigint"))

        changed = written_once(store, ALERT_LOG, tag, updates, update)
        written_once(store, ALERTS_RAISED, tag, lambda: changed.filter("raised_now").select(*ALERT_SCHEMA.fieldNames()), ALERT_SCHEMA)

    return _run(changes, store, "payment_alerts", write, output_mode="update")


def current_alerts(store: TableStore) -> DataFrame:
    """The latest alert of every invoice from the append-only update log.

    A micro-batch emits at most one row per invoice, so the row of the highest batch
    number is the current one; the per-invoice ``max_by`` combines map-side.
    """
    log = store.read(ALERT_LOG, ALERT_LOG_SCHEMA)
    rest = [f.name for f in ALERT_SCHEMA.fields if f.name != "invoice_id"]
    latest = log.groupBy("invoice_id").agg(F.max_by(F.struct(*rest), "epoch").alias("alert"))
    return latest.filter("alert.alerted_at IS NOT NULL").select("invoice_id", *[F.col(f"alert.{c}").alias(c) for c in rest])
