"""The forecast of collected money against what came, and against rows that it must not know."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F

from ledgerline.model import AS_OF
from ledgerline.operators.cash import WEEKS, cash_forecast
from ledgerline.sources.tables import load_tables

TEST_START = AS_OF - timedelta(weeks=WEEKS)


def past_forecast(t):
    rows = cash_forecast(t).where(F.col("known_until") == F.lit(TEST_START)).orderBy("week_start").collect()
    return [r.expected_collected for r in rows]


def test_forecast_is_close_to_what_was_collected(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.1"))
    expected = past_forecast(t)
    week = F.floor(F.datediff("processed_at", F.lit(TEST_START)) / 7)
    paid = t.payments.dropDuplicates(["id"]).where((F.col("status") == "succeeded") & F.col("processed_at").between(TEST_START, AS_OF))
    came = {r.week: float(r.amount) for r in paid.groupBy(week.alias("week")).agg(F.sum("amount").alias("amount")).collect()}
    error = sum(abs(x - came[i]) for i, x in enumerate(expected)) / sum(came[i] for i in range(WEEKS))
    assert len(expected) == WEEKS and error < 0.12, error


def test_later_rows_have_no_influence(spark, sf001):
    t = load_tables(spark, sf001)
    start = F.lit(TEST_START)
    known = t.with_table("payments", t.payments.where(F.col("processed_at") < start)).with_table(
        "subscriptions", t.subscriptions.where(F.col("started_at") < start).withColumn(
            "cancelled_at", F.when(F.col("cancelled_at") < start, F.col("cancelled_at"))))
    assert past_forecast(known) == past_forecast(t)


def test_empty_tables_give_zero(spark, sf001):
    t = load_tables(spark, sf001)
    for name in ("payments", "subscriptions", "plan_changes"):
        t = t.with_table(name, getattr(t, name).limit(0))
    assert past_forecast(t) == [0.0] * WEEKS
