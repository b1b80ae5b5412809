"""Checks of the lifecycle event log: impossible sequences, and what its payloads hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_of
from ledgerline.model import Tables
from ledgerline.session import shared_dir

ADDS, TAKES = ["signup", "reactivate", "upgrade", "downgrade"], ["churn", "upgrade", "downgrade"]


def event_type() -> Column:
    return F.lower(F.trim("event_type")).alias("event_type")


def below_zero(moves: DataFrame, key: list[str], at: str, order: list[Column]) -> DataFrame:
    """The moves (``step`` 1 or -1) that would take a count below 0, where the count stays at 0 instead.

    That happens exactly when the plain running sum reaches a new low below 0. Sum and low are first worked out within each month of a
    key and then carried over its months, so a busy key's rows are spread over tasks.
    """
    month = [*key, "month"]
    dated = moves.withColumn("month", month_of(F.col(at)))
    so_far = Window.partitionBy(month).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dated.withColumn("within", F.sum("step").over(so_far)).withColumn("low", F.min("within").over(so_far))
    before = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = summed.groupBy(month).agg(F.sum("step").alias("total"), F.min("within").alias("lowest")).withColumn(
        "earlier", F.coalesce(F.sum("total").over(before), F.lit(0)))
    months = months.withColumn("least", F.least(F.lit(0), F.min(F.col("earlier") + F.col("lowest")).over(before))).select(*month, "earlier", "least")
    previous = F.coalesce(F.lag("low").over(Window.partitionBy(month).orderBy(*order)), F.lit(0))
    level = F.col("earlier") + F.col("within")
    return summed.withColumn("previous", previous).join(months, month).where(
        (F.col("step") < 0) & (level < F.col("least")) & (level < F.col("earlier") + F.col("previous")))


def lifecycle_sequence_errors(t: Tables) -> DataFrame:
    """Events that can't have happened in their order.

    Each customer is on a number of plans and trials that events raise and lower. ``not_on_plan`` and ``no_trial`` are events that
    end what hadn't begun; ``no_earlier_churn`` is a reactivation of a customer who never left. At one instant, starts come before ends.
    """
    events = t.once("lifecycle_events", "customer_id", "event_type", "old_plan_id", "new_plan_id", "occurred_at").where(
        "customer_id is not null").select(F.col("id").alias("event_id"), "customer_id", event_type(), "old_plan_id", "new_plan_id", "occurred_at")

    def move(chosen: Column, count: str, plan: Column, step: int) -> Column:
        key = F.concat(F.lit(count), F.coalesce(F.concat(F.lit(":"), plan), F.lit("")))
        return F.when(chosen, F.struct(key.alias("counted"), F.lit(step).alias("step")))

    kind, none = F.col("event_type"), F.lit(None).cast("string")
    moves = F.array_compact(F.array(
        move(kind.isin(ADDS), "plan", F.col("new_plan_id"), 1), move(kind.isin(TAKES), "plan", F.col("old_plan_id"), -1),
        move(kind == "trial_start", "trial", none, 1), move(kind == "trial_end", "trial", none, -1)))
    columns = ["event_id", "customer_id", "event_type", "occurred_at"]
    changes = events.select(*columns, F.explode(moves).alias("m")).select(*columns, "m.*")
    too_low = below_zero(changes, ["customer_id", "counted"], "occurred_at", [F.col("occurred_at"), F.col("step").desc(), F.col("event_id")])
    rule = F.when(F.col("counted") == "trial", "no_trial").otherwise("not_on_plan").alias("rule")

    left = events.where("event_type = 'churn'").groupBy("customer_id").agg(F.min("occurred_at").alias("first_churn"))
    unfounded = events.where("event_type = 'reactivate'").join(left, "customer_id", "left").where(
        F.col("first_churn").isNull() | (F.col("first_churn") > F.col("occurred_at")))
    return too_low.select(*columns, rule).union(unfounded.select(*columns, F.lit("no_earlier_churn")))


def json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(F.is_variant_null(value), "null").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").otherwise("number"))


def event_payload_inventory(t: Tables) -> DataFrame:
    """Every field and type in the events' JSON payloads, with the number of events and when it was first and last seen.

    ``path`` is ``$`` for the whole payload, ``.name`` for a field and ``[]`` for the elements of a list. A payload that isn't valid JSON
    has the type ``invalid``. Payloads are opened one level at a time, each level in one pass, until none is nested deeper.
    """
    spark = t.lifecycle_events.sparkSession
    # As the only element of an array, so that nothing may follow the payload.
    alone = F.json_array_length(F.concat(F.lit("["), "metadata", F.lit("]"))) == 1
    payload = F.when(alone, F.try_parse_json("metadata")).alias("value")
    level = t.once("lifecycle_events", "event_type", "metadata", "occurred_at").where("metadata is not null").select(
        "id", event_type(), "occurred_at", F.lit("$").alias("path"), payload)
    found, shared = None, shared_dir(spark)
    while shared:
        typed = level.withColumn("json_type", F.coalesce(json_type(F.col("value")), F.lit("invalid")) if found is None else json_type(F.col("value")))
        typed = typed.withColumn("json_type", F.when(F.col("value").isNull(), "invalid").otherwise(F.col("json_type"))).checkpoint()
        per_event = typed.select("id", "event_type", "occurred_at", "path", "json_type")
        found = per_event if found is None else found.union(per_event)
        nested = typed.where("json_type in ('object', 'array')")
        if nested.isEmpty():
            break
        nested.createOrReplaceTempView("nested_payloads")
        level = spark.sql("""
            select id, event_type, occurred_at, concat(path, if(json_type = 'array', '[]', concat('.', part.key))) as path, part.value
            from nested_payloads, lateral variant_explode(value) as part""")
    # A path can occur several times in one event, as an element of a list.
    return found.distinct().groupBy("event_type", "path", "json_type").agg(
        F.count(F.lit(1)).alias("events"), F.min("occurred_at").alias("first_seen"), F.max("occurred_at").alias("last_seen"))
