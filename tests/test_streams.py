"""Streams over multi-file feeds, with a stop and restart between deliveries."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from ledgerline import streaming
from ledgerline.operators import metrics
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_tables


def split_feed(source: str, parts: int) -> tuple[str, list]:
    """Cut a table file into ``parts`` files in row order, as a feed delivers them."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="feed-")
    size = (table.num_rows + parts - 1) // parts
    pieces = [table.slice(i * size, size) for i in range(parts)]
    return folder, pieces


def deliver(folder: str, piece, n: int) -> None:
    pq.write_table(piece, os.path.join(folder, f"part-{n:03d}.parquet"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="stream-store-"))


def test_ingest_survives_restart_and_writes_each_id_once(spark, sf001, store):
    folder, pieces = split_feed(os.path.join(sf001, "payments.parquet"), 4)
    deliver(folder, pieces[0], 0)
    deliver(folder, pieces[1], 1)
    run(streaming.ingest_payments(spark, folder, store))
    # Restart: more files arrive, including a repeated delivery of the first one.
    deliver(folder, pieces[2], 2)
    deliver(folder, pieces[3], 3)
    deliver(folder, pieces[0], 4)
    run(streaming.ingest_payments(spark, folder, store))
    sink = store.read("payments_sink")
    expected = load_tables(spark, sf001).payments.dropDuplicates(["id"])
    assert sink.count() == sink.select("id").distinct().count() == expected.count()
    assert sink.exceptAll(expected).count() == 0


def test_revenue_by_country_stream_equals_batch(spark, sf001, store):
    folder, pieces = split_feed(os.path.join(sf001, "payments.parquet"), 3)
    t = load_tables(spark, sf001)
    for n, piece in enumerate(pieces[:2]):
        deliver(folder, piece, n)
    run(streaming.revenue_by_country_stream(spark, folder, t.customers, store))
    deliver(folder, pieces[2], 2)
    deliver(folder, pieces[1], 3)
    run(streaming.revenue_by_country_stream(spark, folder, t.customers, store))
    got = store.read("revenue_by_country", metrics.revenue_by_country(t).schema)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, metrics.revenue_by_country(t).collect()), key=str)


def test_event_counts_include_late_rows(spark, sf001, store):
    folder, pieces = split_feed(os.path.join(sf001, "lifecycle_events.parquet"), 3)
    for n, piece in enumerate(pieces):
        deliver(folder, piece, n)
    run(streaming.event_counts_stream(spark, folder, store))
    deliver(folder, pieces[0], 3)
    run(streaming.event_counts_stream(spark, folder, store))
    got = {(r.month, r.event_type): r.events for r in store.read("event_counts", "month date, event_type string, events bigint").collect()}
    ev = load_tables(spark, sf001).lifecycle_events
    expected = ev.groupBy(F.trunc(F.to_date("occurred_at"), "month").alias("m"), "event_type").agg(
        F.count_distinct("id").alias("n")
    )
    assert got == {(r.m, r.event_type): r.n for r in expected.collect()}


def test_failed_payment_alerts_match_attempt_history(spark, sf001, store):
    folder, pieces = split_feed(os.path.join(sf001, "payments.parquet"), 3)
    for n, piece in enumerate(pieces[:2]):
        deliver(folder, piece, n)
    run(streaming.failed_payment_alerts_stream(spark, folder, store))
    deliver(folder, pieces[2], 2)
    run(streaming.failed_payment_alerts_stream(spark, folder, store))
    current = streaming.current_alerts(store).collect()
    assert len({r.invoice_id for r in current}) == len(current)
    got = {r.invoice_id: (r.alerted_at, r.failed_attempts) for r in current}
    # Brute force over the whole attempt history of every invoice.
    attempts = load_tables(spark, sf001).payments.dropDuplicates(["id"]).collect()
    by_invoice = {}
    for a in attempts:
        by_invoice.setdefault(a.invoice_id, []).append(a)
    expected = {}
    for inv, rows in by_invoice.items():
        rows.sort(key=lambda r: (r.processed_at, r.id))
        failed = [r for r in rows if r.status == "failed"]
        if len(failed) < 2:
            continue
        second = failed[1].processed_at
        if any(r.status in ("succeeded", "refunded") and r.processed_at < second for r in rows):
            continue
        expected[inv] = (second, len(failed))
    assert got == expected


def test_late_files_count_like_early_ones(spark, sf001, store):
    """Newest file first, with a repeated delivery and a restart in between."""
    t = load_tables(spark, sf001)
    payments, pieces = split_feed(os.path.join(sf001, "payments.parquet"), 3)
    events, event_pieces = split_feed(os.path.join(sf001, "lifecycle_events.parquet"), 3)
    runs = [
        lambda: streaming.ingest_payments(spark, payments, store, "ingested"),
        lambda: streaming.revenue_by_country_stream(spark, payments, t.customers, store),
        lambda: streaming.failed_payment_alerts_stream(spark, payments, store),
        lambda: streaming.event_counts_stream(spark, events, store),
    ]
    for first, order in ((0, [2, 0]), (2, [1, 2])):
        for n, piece in enumerate(order, first):
            deliver(payments, pieces[piece], n)
            deliver(events, event_pieces[piece], n)
        for start in runs:
            run(start())
    once = t.payments.dropDuplicates(["id"])
    assert store.read("ingested", once.schema).exceptAll(once).count() == 0
    assert store.read("ingested", once.schema).count() == once.count()
    by_country = metrics.revenue_by_country(t)
    assert sorted(store.read("revenue_by_country", by_country.schema).collect(), key=str) == sorted(by_country.collect(), key=str)
    counted = store.read("event_counts", "month date, event_type string, events bigint")
    assert counted.agg(F.sum("events")).first()[0] == t.lifecycle_events.select("id").distinct().count()
    # The same alerts as from one batch of everything, each raised once.
    whole = TableStore(spark, tempfile.mkdtemp(prefix="stream-store-"))
    run(streaming.failed_payment_alerts_stream(spark, os.path.join(sf001, "payments.parquet*"), whole))
    assert sorted(streaming.current_alerts(store).collect()) == sorted(streaming.current_alerts(whole).collect())
    raised = store.read(streaming.ALERTS_RAISED, streaming.ALERT_SCHEMA)
    assert raised.count() == raised.select("invoice_id").distinct().count() >= streaming.current_alerts(store).count()


def test_a_backlog_of_small_files_is_one_batch(spark, sf001, store):
    payments, pieces = split_feed(os.path.join(sf001, "payments.parquet"), 5)
    events, event_pieces = split_feed(os.path.join(sf001, "lifecycle_events.parquet"), 5)
    for n in range(5):
        deliver(payments, pieces[n], n)
        deliver(events, event_pieces[n], n)
    run(streaming.ingest_payments(spark, payments, store, "ingested"))
    run(streaming.event_counts_stream(spark, events, store))
    assert [len(store.files(sink)[0]) for sink in ("ingested", "events_sink")] == [1, 1]


def test_growing_tables_are_not_gathered_for_broadcast(spark, sf001, store, monkeypatch):
    folder, pieces = split_feed(os.path.join(sf001, "payments.parquet"), 2)
    plans, append, replace = [], TableStore.append, TableStore.replace

    def planned(write):
        def run_write(self, name, df, *args, **kwargs):
            plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
            return write(self, name, df, *args, **kwargs)
        return run_write

    monkeypatch.setattr(TableStore, "append", planned(append))
    monkeypatch.setattr(TableStore, "replace", planned(replace))
    for n, piece in enumerate(pieces):
        deliver(folder, piece, n)
        run(streaming.revenue_by_country_stream(spark, folder, load_tables(spark, sf001).customers, store))
    assert len(plans) == 8
    assert [name for name, plan in plans if "BroadcastHashJoin" in plan] == []


@pytest.mark.parametrize("endless", [False, True])
def test_alerts_need_python_only_for_endless_retries(spark, store, monkeypatch, endless):
    # Made-up attempts: every third invoice fails twice.
    folder, calls, real = tempfile.mkdtemp(prefix="feed-"), [], PandasGroupedOpsMixin.applyInPandasWithState
    monkeypatch.setattr(PandasGroupedOpsMixin, "applyInPandasWithState", lambda *args: calls.append(1) or real(*args))
    rows = spark.range(60).toDF("n").selectExpr(
        "concat('p', n) as id", "concat('i', n % 30) as invoice_id", "concat('c', n) as customer_id", "cast(1 as decimal(10,2)) as amount",
        "'card' as payment_method", "if(n % 3 = 0, 'failed', 'succeeded') as status", "timestamp_seconds(1700000000 + n) as processed_at")
    rows.coalesce(1).write.mode("append").parquet(folder)
    for _ in range(2):
        rows.where("id >= 'p30'").coalesce(1).write.mode("append").parquet(folder)
        run(streaming.failed_payment_alerts_stream(spark, folder, store, endless_retries=endless))
    assert {(r.invoice_id, r.customer_id, r.failed_attempts) for r in streaming.current_alerts(store).collect()} == {
        (f"i{i}", f"c{i + 30}", 2) for i in range(0, 30, 3)}
    assert store.read(streaming.ALERTS_RAISED, streaming.ALERT_SCHEMA).count() == 10
    assert bool(calls) == endless
