"""Jobs that write: commit semantics, idempotent reruns and resumable refreshes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.model import AS_OF, TABLE_NAMES
from ledgerline.operators import metrics
from ledgerline.plans import refresh
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_tables


def fresh_store(spark, location=None):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    if location:
        store.seed(location, TABLE_NAMES)
    return store


def test_store_versions_are_visible_only_after_commit(spark):
    store = fresh_store(spark)
    first = spark.range(3).toDF("n")
    store.replace("numbers", first)
    # A folder written but never committed is not part of the table.
    first.write.parquet(os.path.join(store.root, "numbers", "replace-orphan"))
    assert sorted(r.n for r in store.read("numbers", "n long").collect()) == [0, 1, 2]
    store.append("numbers", spark.range(3, 5).toDF("n"))
    assert store.read("numbers", "n long").count() == 5
    store.replace("numbers", spark.range(10, 11).toDF("n"))
    assert [r.n for r in store.read("numbers", "n long").collect()] == [10]
    # A new store object on the same folder sees the same committed state.
    assert [r.n for r in TableStore(spark, store.root).read("numbers", "n long").collect()] == [10]


def test_billing_run_is_idempotent(spark, sf001):
    store = fresh_store(spark, sf001)
    source = load_tables(spark, sf001)
    first = refresh.billing_run(store, store.tables(source), AS_OF)
    assert first.filter("is_new").count() > 0
    keys = first.select("subscription_id", "period_start")
    assert keys.count() == keys.distinct().count()
    second = refresh.billing_run(store, store.tables(source), AS_OF)
    assert second.filter("is_new").count() == 0
    assert second.count() == first.count()
    invoices = store.read("invoices")
    assert invoices.count() == invoices.select("id").distinct().count()


def test_lifecycle_refresh_inserts_once(spark, sf001):
    store = fresh_store(spark, sf001)
    source = load_tables(spark, sf001)
    first = refresh.lifecycle_refresh(store, store.tables(source), AS_OF)
    inserted = first.filter(F.col("action") == "inserted").count()
    assert inserted > 0
    before = source.lifecycle_events.count()
    assert store.read("lifecycle_events").count() == before + inserted
    again = refresh.lifecycle_refresh(store, store.tables(source), AS_OF)
    assert again.filter(F.col("action") == "inserted").count() == 0
    assert store.read("lifecycle_events").count() == before + inserted


def test_validate_and_quarantine_partitions_the_input(spark, odd_dir):
    store = fresh_store(spark)
    t = load_tables(spark, odd_dir)
    summary = {(r.table_name, r.rule): r.rows for r in refresh.validate_and_quarantine(store, t).collect()}
    assert summary[("payments", "reference")] > 0
    for table in TABLE_NAMES:
        written = store.read(f"quarantine_{table}", None)
        assert written.count() == getattr(t, table).dropDuplicates().count()
        flagged = written.filter(F.col("quarantined").cast("boolean")).count()
        assert flagged == written.filter(F.size("rules") > 0).count()


def test_publish_metrics_reads_back(spark, sf001):
    store = fresh_store(spark)
    t = load_tables(spark, sf001)
    counts = {r.metric: r.rows for r in refresh.publish_metrics(store, t, AS_OF).collect()}
    assert set(counts) == set(refresh.PUBLISHED)
    folder = store.files("metrics")[0][0]
    churn = spark.read.json(os.path.join(folder, "monthly_churn"))
    assert churn.count() == counts["monthly_churn"] == metrics.monthly_churn(t).count()
    ltv = spark.read.json(os.path.join(folder, "customer_ltv")).collect()
    assert [float(r.lifetime_revenue) for r in ltv] == sorted((float(r.lifetime_revenue) for r in ltv), reverse=True)
    # NULL cancellation dates are written as explicit nulls.
    assert "cancelled_at" in spark.read.json(os.path.join(folder, "customer_ltv")).columns


def test_daily_refresh_resumes_and_reruns_insert_nothing(spark, sf001):
    interrupted = fresh_store(spark)
    # A run that stopped after its first two stages: they are recorded as complete.
    partial = refresh.daily_refresh(interrupted, sf001, AS_OF, until="validate_and_quarantine")
    assert partial.count() == 2
    resumed = {r.stage: r.rows_out for r in refresh.daily_refresh(interrupted, sf001, AS_OF).collect()}
    straight_store = fresh_store(spark)
    straight = {r.stage: r.rows_out for r in refresh.daily_refresh(straight_store, sf001, AS_OF).collect()}
    assert resumed == straight
    a, b = interrupted.read("invoices"), straight_store.read("invoices")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    again = refresh.daily_refresh(straight_store, sf001, AS_OF)
    assert again.count() == 5
    assert straight_store.read("invoices").count() == b.count()
    events = straight_store.read("lifecycle_events").count()
    refresh.lifecycle_refresh(straight_store, straight_store.tables(load_tables(spark, sf001)), AS_OF)
    assert straight_store.read("lifecycle_events").count() == events
