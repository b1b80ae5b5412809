"""Joins and projections shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import annual_value
from ledgerline.session import new_work_dir


def plan_catalogue(plans: DataFrame) -> DataFrame:
    """Plans keyed for a join on ``plan_id``; the catalogue is a small dimension."""
    return plans.select(
        F.col("id").alias("plan_id"),
        F.col("name").alias("plan"),
        "price_monthly",
        "price_annual",
    )


def priced(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriptions whose plan_id matches a plan, with plan name and exact annual value.

    The plan catalogue is a few rows, so Spark broadcasts it by its measured size and
    the join needs no shuffle of the subscriptions.
    """
    return subscriptions.join(plan_catalogue(plans), "plan_id").withColumn(
        "annual_value", annual_value(F.col("billing_cycle"), F.col("price_monthly"), F.col("price_annual"))
    )


def customer_names(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"), "name", "country")


# Payment columns needed for collected revenue per customer.
REVENUE_COLUMNS = ("customer_id", "amount", "status")


def succeeded_by_customer(payments: DataFrame) -> DataFrame:
    """Collected revenue and payment count per customer from succeeded payments.

    Partial aggregation runs before the shuffle, so a customer holding a large share
    of payments reaches the reducer as one row per map task.
    """
    return (
        payments.filter(F.col("status") == "succeeded")
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )


def union_all(frames):
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def null_safe_key(df: DataFrame, cols: list, prefix: str = "_j") -> tuple[list, list]:
    """Columns that are equal exactly when ``cols`` are null-safe equal, with their
    names: per column, a NULL flag and the value with NULL replaced by a typed default.

    Joining on these plain columns, and partitioning the next window by them, lets the
    window reuse the join's partitioning instead of shuffling the joined rows again.
    """
    types = dict(df.dtypes)
    out, names = [], []
    for i, c in enumerate(cols):
        kind = types[c]
        if kind == "string":
            default = F.lit("")
        elif kind == "timestamp":
            default = F.timestamp_seconds(F.lit(0))
        elif kind == "date":
            default = F.to_date(F.lit("1970-01-01"))
        else:
            default = F.lit(0).cast(kind)
        out += [F.col(c).isNull().alias(f"{prefix}n{i}"), F.coalesce(F.col(c), default).alias(f"{prefix}v{i}")]
        names += [f"{prefix}n{i}", f"{prefix}v{i}"]
    return out, names


# Rows of one key in one bucket of time that a single task may take.
CROWDED = 1_000_000


def in_buckets(line: DataFrame, key: str, time_col: str, order: list, unit: str, crowded: int = CROWDED) -> DataFrame:
    """Rows with a ``_bucket`` that follows their order within a key: the calendar ``unit`` of ``time_col``.

    If one key has more than ``crowded`` rows in one unit, a bulk load at one instant for example, all rows are sorted
    into ranges of (key, order) of about equal size instead, and the range is the bucket. Spark finds the bounds of the
    ranges from a sample, so the rows are written with their range, which a repeated task could not find again.
    """
    timed = line.withColumn("_bucket", F.date_trunc(unit, F.col(time_col)))
    fullest = timed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if (fullest or 0) <= crowded:
        return timed
    spark = line.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = line.repartitionByRange(ranges, key, *order).withColumn("_bucket", F.spark_partition_id())
    path = new_work_dir(spark, "ordered")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def running_max_before(line: DataFrame, key: str, time_col: str, order: list, value: str,
                       count_value: str | None = None, unit: str = "hour", crowded: int = CROWDED) -> DataFrame:
    """Per ``key``, for every row ordered by ``order``: the maximum of ``value`` over the
    rows before it (``prev_max``) and, optionally, the number of non-NULL
    ``count_value`` up to and including it (``seen``).

    A plain window over ``key`` would put all rows of one key in one task. Instead the
    time line is cut into buckets (``in_buckets``; hours of ``time_col`` by default):
    one aggregation gives each (key, bucket) its maximum and count, a window over the
    bucket rows of a key gives the prefix before each bucket, and a window over (key,
    bucket) finishes the rows inside the bucket. A key holding a large share of rows is
    spread over its buckets; a key with few rows has about one row per bucket either
    way. Keys and buckets match null-safely, so NULL keys form one group, as in a plain
    window.
    """
    bucket = "_bucket"
    with_bucket = in_buckets(line, key, time_col, order, unit, crowded)
    join_key, join_cols = null_safe_key(with_bucket, [key, bucket])
    counted = count_value or value
    per_bucket = with_bucket.groupBy(key, bucket).agg(
        F.max(value).alias("_bmax"), F.count(counted).alias("_bcnt")
    )
    buckets = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        *join_key,
        F.max("_bmax").over(buckets).alias("_pmax"),
        F.coalesce(F.sum("_bcnt").over(buckets), F.lit(0)).alias("_pcnt"),
    )
    inside = Window.partitionBy(*join_cols).orderBy(*order)
    joined = with_bucket.select("*", *join_key).join(prefix, join_cols)
    return joined.select(
        *line.columns,
        F.greatest(F.col("_pmax"), F.max(value).over(inside.rowsBetween(Window.unboundedPreceding, -1))).alias(
            "prev_max"
        ),
        (F.col("_pcnt") + F.count(counted).over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("seen"),
    )


def next_in_order(line: DataFrame, key: str, time_col: str, order: list, carry: list,
                  distinct: bool = False, unit: str = "hour", crowded: int = CROWDED) -> DataFrame:
    """Per ``key``, for every row ordered by ``order`` (led by ``time_col``): the values
    of ``carry`` in the next row, as ``next_<column>`` (NULL after the last row).

    Like ``running_max_before``, the time line is cut into buckets of calendar
    ``unit``s (hours by default) so that one key never lands in one task: a window over
    (key, bucket) gives the next row inside the bucket, and the last row of a bucket
    takes the first row of the key's next bucket, found by one aggregation and a window
    over the bucket rows of the key. Keys and buckets match null-safely, so NULL keys
    form one group, as in a plain window.

    With ``distinct``, repeated identical rows are kept once. Copies share their key and
    bucket, so the deduplication runs inside the (key, bucket) partitioning that the
    join and the window need, and the line is shuffled once instead of twice.
    """
    bucket = "_bucket"
    with_bucket = in_buckets(line, key, time_col, order, unit, crowded)
    join_key, join_cols = null_safe_key(with_bucket, [key, bucket])
    keyed = with_bucket.select("*", *join_key)
    if distinct:
        keyed = keyed.repartition(*join_cols).distinct()
    first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                           *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]))
    per_bucket = with_bucket.groupBy(key, bucket).agg(first.alias("_first"))
    buckets = Window.partitionBy(key).orderBy(bucket)
    following = per_bucket.select(*join_key, F.lead("_first").over(buckets).alias("_next"))
    inside = Window.partitionBy(*join_cols).orderBy(*order)
    last_in_bucket = F.lead(F.lit(True)).over(inside).isNull()
    joined = keyed.join(following, join_cols)
    return joined.select(
        *line.columns,
        *[
            F.when(last_in_bucket, F.col(f"_next._c{i}")).otherwise(F.lead(c).over(inside)).alias(f"next_{c}")
            for i, c in enumerate(carry)
        ],
    )


def shuffled_anew(per_key: DataFrame, key: str) -> DataFrame:
    """An aggregate by ``key`` as one side of a join with that key's raw rows.

    Adaptive execution splits a hot key's rows only if both sides come straight from a
    shuffle, but an aggregate is already partitioned by its key and gets none. Recomputing
    the key makes Spark shuffle the aggregate, one row per key, once more.
    """
    return per_key.withColumn(key, F.concat(key, F.lit("")))
