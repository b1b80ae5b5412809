"""The time-bucketed per-key helpers agree with a plain window over the whole key.

The rows are built here: one hot key spread over many months with several rows inside
one hour, keys with a single row, a NULL key, NULL times, ties on time broken by id, and
NULL carried values. Hourly and monthly buckets are checked, and ranges of rows, which take their place
if one bucket is crowded.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.common import in_buckets, next_in_order, running_max_before


def line_rows():
    start = datetime(2024, 1, 1)
    rows = []
    # A hot key: one row every nine days over three years, with a tie every tenth row.
    for i in range(120):
        t = start + timedelta(days=9 * i)
        rows.append(("hot", f"h{i:03d}", t, i if i % 7 else None))
        if i % 10 == 0:
            rows.append(("hot", f"h{i:03d}b", t, -i))
    # Several rows of the hot key inside one hour.
    for m in range(0, 60, 7):
        rows.append(("hot", f"m{m:02d}", datetime(2025, 3, 3, 10, m), m % 5 or None))
    rows += [
        ("one", "o1", datetime(2024, 5, 5), 3),
        ("pair", "p2", datetime(2024, 6, 30, 23, 59), 1),
        ("pair", "p1", datetime(2024, 7, 1), 8),
        (None, "n1", datetime(2024, 2, 1), 4),
        (None, "n2", datetime(2024, 3, 1), None),
        ("nulltime", "t1", None, 2),
        ("nulltime", "t2", datetime(2024, 1, 2), 6),
        ("nulltime", "t0", None, 1),
    ]
    return rows


def frame(spark):
    return spark.createDataFrame(line_rows(), "key string, id string, t timestamp, v int")


UNITS = pytest.mark.parametrize("unit, crowded", [("hour", 1000), ("month", 1000), ("hour", 3)])


@UNITS
def test_next_in_order_matches_plain_lead(spark, unit, crowded):
    df = frame(spark)
    got = next_in_order(df, "key", "t", ["t", "id"], ["id", "v"], unit=unit, crowded=crowded)
    w = Window.partitionBy("key").orderBy("t", "id")
    want = df.select("*", F.lead("id").over(w).alias("next_id"), F.lead("v").over(w).alias("next_v"))
    cols = ["key", "id", "t", "v", "next_id", "next_v"]
    assert sorted(got.select(cols).collect(), key=repr) == sorted(want.select(cols).collect(), key=repr)
    assert got.count() == len(line_rows())


@UNITS
def test_running_max_before_matches_plain_window(spark, unit, crowded):
    df = frame(spark)
    got = running_max_before(df, "key", "t", ["t", "id"], "v", unit=unit, crowded=crowded)
    w = Window.partitionBy("key").orderBy("t", "id")
    want = df.select(
        "*",
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_max"),
        F.count("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("seen"),
    )
    cols = ["key", "id", "t", "v", "prev_max", "seen"]
    assert sorted(got.select(cols).collect(), key=repr) == sorted(want.select(cols).collect(), key=repr)
    assert got.count() == len(line_rows())


@UNITS
def test_next_in_order_keeps_repeated_rows_once(spark, unit, crowded):
    df = frame(spark)
    doubled = df.unionByName(df.filter(F.col("key") == "hot")).unionByName(df.filter(F.col("key").isNull()))
    got = next_in_order(doubled, "key", "t", ["t", "id"], ["id", "v"], distinct=True, unit=unit, crowded=crowded)
    want = next_in_order(df, "key", "t", ["t", "id"], ["id", "v"], unit=unit, crowded=crowded)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_rows_of_one_key_at_one_instant_are_spread(spark):
    rows = spark.range(20000).select(F.lit("hot").alias("key"), F.uuid().alias("id"), F.lit(datetime(2024, 1, 1)).alias("t"))
    buckets = in_buckets(rows, "key", "t", ["t", "id"], "hour", crowded=1000)
    sizes = [r["count"] for r in buckets.groupBy("_bucket").count().collect()]
    assert sum(sizes) == 20000 and max(sizes) < 6000
