"""Invoices lost to payment failure, flagged when the time for retries is over."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.sources.store import TableStore
from ledgerline.streaming import SUCCESS, _run, feed, flag_changes, written_once

# Time for retries after an invoice's earliest failed attempt.
RETRY_DAYS = 12
RETRY_MICROS = RETRY_DAYS * 86_400_000_000

LOSS = "invoice_id string, customer_id string, first_failed_at timestamp, flagged_at timestamp, recovered_at timestamp"
# Invoices flagged, one row each, for whoever acts on them.
FLAGS_RAISED = "lost_invoices"
# What later attempts changed about a flag, tagged with the batch number.
LOSS_LOG = "lost_invoice_updates"
LOSS_UPDATE = f"{LOSS}, raised_now boolean"
LOSS_LOG_SCHEMA = f"{LOSS_UPDATE}, epoch long"
# Times are kept as microseconds, which no time zone setting can shift.
LOSS_STATE = "failed_at long, failed_id string, customer_id string, success_at long, raised boolean"


def _losses_at(store: TableStore, histories: DataFrame, as_of: int) -> DataFrame:
    """Flag updates from the earliest failure and the earliest success of invoices, with the clock at ``as_of``."""
    failed_at, success_at = F.unix_micros("failure.processed_at"), F.unix_micros("success_at")
    end = failed_at + F.lit(RETRY_MICROS)
    lost = (end <= F.lit(as_of)) & (success_at.isNull() | (success_at > end))
    return flag_changes(store, FLAGS_RAISED, histories, lost).select(
        "invoice_id", "failure.customer_id", F.col("failure.processed_at").alias("first_failed_at"),
        F.when(lost, F.timestamp_micros(end)).alias("flagged_at"), F.when(lost, F.col("success_at")).alias("recovered_at"), "raised_now")


def _loss_state():
    """The stateful step per invoice with a running clock.

    The state holds the earliest failure and the earliest success. Both are minima, so neither the order of arrival nor
    repeated deliveries matter. A timer is set to the end of the retries; when it rings, the invoice is flagged although
    nothing arrived.
    """

    def step(key, batches, state: GroupState):
        import pandas as pd

        def micros(at) -> int:
            return pd.Timestamp(at).value // 1000

        failed_at, failed_id, customer, success_at, raised = state.get if state.exists else (None, None, None, None, False)
        for part in batches:
            part = part[part["processed_at"].notna()]
            success = part.loc[part["status"].isin(SUCCESS), "processed_at"]
            if len(success):
                success_at = min(x for x in (success_at, micros(success.min())) if x is not None)
            failures = part[part["status"] == "failed"].sort_values(["processed_at", "id"]).head(1)
            for at, attempt, owner in failures[["processed_at", "id", "customer_id"]].itertuples(index=False):
                if failed_at is None or (micros(at), attempt) < (failed_at, failed_id):
                    failed_at, failed_id, customer = micros(at), attempt, owner

        now = state.getCurrentProcessingTimeMs() * 1000
        end = None if failed_at is None else failed_at + RETRY_MICROS
        unpaid = end is not None and (success_at is None or success_at > end)
        lost = unpaid and end <= now
        state.update((failed_at, failed_id, customer, success_at, raised or lost))
        if unpaid and not lost:
            state.setTimeoutDuration(max(1, -((now - end) // 1000)))
        if lost or raised:
            times = [failed_at, end if lost else None, success_at if lost else None]
            failed, flagged, recovered = (pd.NaT if x is None else pd.Timestamp(x, unit="us") for x in times)
            yield pd.DataFrame({"invoice_id": [key[0]], "customer_id": [customer], "first_failed_at": [failed], "flagged_at": [flagged],
                                "recovered_at": [recovered], "raised_now": [lost and not raised]})

    return step


def lost_invoices_stream(spark: SparkSession, source: str, store: TableStore, as_of: datetime | None = None,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Flag each invoice without a successful payment within ``RETRY_DAYS`` of its first failed one.

    Without ``as_of`` the stream runs on, and a flag is raised when its time comes, whether payments arrive or not. With
    ``as_of`` the clock stands at that instant, and the stream ends once it has read all files. Each flag is appended
    once to ``lost_invoices``; money that comes in after all, or a success that was in time but arrives late, goes to
    the log that ``current_losses`` reads. The state store keeps one small row per invoice. Only a running clock needs
    timers, for which each invoice takes a call of Python; to catch up with a long history, run with ``as_of`` in a store
    of its own.
    """
    running = as_of is None
    clock = None if running else int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    attempts = feed(spark, source, "payments", files_per_batch).where("invoice_id is not null").select(
        "id", "invoice_id", "customer_id", "status", "processed_at")
    if running:
        changes = attempts.groupBy("invoice_id").applyInPandasWithState(
            _loss_state(), LOSS_UPDATE, LOSS_STATE, "update", GroupStateTimeout.ProcessingTimeTimeout)
    else:
        dated = F.col("processed_at").isNotNull()
        changes = attempts.groupBy("invoice_id").agg(
            F.min(F.when(dated & (F.col("status") == "failed"), F.struct("processed_at", "id", "customer_id"))).alias("failure"),
            F.min(F.when(F.col("status").isin(*SUCCESS), F.col("processed_at"))).alias("success_at"))

    def write(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch{epoch}"
        if running and not store.tagged(LOSS_LOG, tag):
            # A running clock makes batches all the time; those without news leave no files.
            batch = batch.persist()
            if batch.isEmpty():
                batch.unpersist()
                return

        def updates() -> DataFrame:
            losses = batch if running else _losses_at(store, batch, clock)
            return losses.withColumn("epoch", F.lit(epoch).cast("long"))

        changed = written_once(store, LOSS_LOG, tag, updates, LOSS_LOG_SCHEMA)
        written_once(store, FLAGS_RAISED, tag, lambda: changed.where("raised_now").drop("raised_now", "epoch"), LOSS)
        batch.unpersist()

    return _run(changes, store, "lost_invoices", write, output_mode="update", available_now=not running)


def current_losses(store: TableStore) -> DataFrame:
    """Every invoice whose flag stands, by the latest row of the log."""
    rest = ["customer_id", "first_failed_at", "flagged_at", "recovered_at"]
    latest = store.read(LOSS_LOG, LOSS_LOG_SCHEMA).groupBy("invoice_id").agg(F.max_by(F.struct(*rest), "epoch").alias("loss"))
    return latest.where("loss.flagged_at is not null").select("invoice_id", "loss.*")
