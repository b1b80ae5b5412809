"""Formatting chats with tool calls for training.

Calls are joined with their results by identifier, put into an order in which every call
follows the results it needs, checked against the schemas of their tools, and written as
canonical JSON: keys sorted, no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import settle

# A tool's arguments: name -> type, with "?" at the end if the argument may be missing.
Schemas = dict[str, dict[str, str]]

# How a type of argument appears in parsed JSON.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "number": r"BIGINT|DOUBLE|DECIMAL.*"}


def canonical_json(json: Column) -> Column:
    """The same JSON with sorted keys and without white space; null if it can't be parsed."""
    return F.to_json(F.try_parse_json(json))


def fits_schema(tool: Column, arguments: Column, schemas: Schemas) -> Column:
    """Whether ``arguments`` is an object with the arguments of a known tool, all of the right types."""
    parsed = F.try_parse_json(arguments)
    fits = F.lit(False)
    for name, fields in schemas.items():
        right = F.schema_of_variant(parsed).startswith("OBJECT") & F.forall(
            F.json_object_keys(canonical_json(arguments)), lambda key: key.isin(list(fields)))
        for field, kind in fields.items():
            found = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
            typed = found.rlike(f"^({JSON_TYPES[kind.rstrip('?')]})$")
            right &= F.coalesce(typed, F.lit(kind.endswith("?")))
        fits = F.when(tool == name, F.coalesce(right, F.lit(False))).otherwise(fits)
    return fits


def call_order(calls: DataFrame) -> DataFrame:
    """``step`` of every call: 0 if it needs no other, else one more than the call it needs.

    Every round doubles the distance that a call looks back, so a chain of n calls takes log2(n)
    rounds. Calls that need each other in a circle, or need a call that doesn't exist, get no step.
    """
    ahead = settle(calls.select("conv_id", "call_id", F.col("needs").alias("next"), F.when(F.col("needs").isNull(), 0).otherwise(1).alias("step")))
    rounds, most = 0, ahead.count()
    while 2**rounds <= most and ahead.where("next is not null").limit(1).count():
        further = ahead.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("beyond"), F.col("step").alias("more"))
        joined = ahead.join(further, ["conv_id", "next"], "left")
        ahead = settle(joined.select(
            "conv_id", "call_id", F.when(F.col("more").isNull(), F.col("next")).otherwise(F.col("beyond")).alias("next"),
            (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")))
        rounds += 1
    return ahead.select("conv_id", "call_id", F.when(F.col("next").isNull(), F.col("step")).alias("step"))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """One canonical JSON message for each message, call and result.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``; ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool``,
    ``arguments`` (JSON) and ``needs`` (the call whose result it uses, or null); ``results`` has ``conv_id``,
    ``call_id``, ``content``. Returns ``conv_id``, ``turn``, ``step``, ``part``, ``call_id``, ``problem`` and ``message``; a
    conversation is its rows in order of turn, step, call and part. A call without a result, with arguments that
    break its schema, or without a place in the order keeps its row with ``problem`` set and no
    ``message``, and its result is left out, as are results without a call. Repeated rows count once; rows without identifiers go.
    """
    calls = calls.where("conv_id is not null and call_id is not null").dropDuplicates(["conv_id", "call_id"])
    results = results.where("conv_id is not null and call_id is not null").dropDuplicates(["conv_id", "call_id"]).select(
        "conv_id", "call_id", F.coalesce("content", F.lit("")).alias("content"), F.lit(True).alias("answered"))
    linked = calls.join(results, ["conv_id", "call_id"], "left").join(call_order(calls), ["conv_id", "call_id"])
    problem = (F.when(F.col("answered").isNull(), "no result").when(F.col("step").isNull(), "no order")
               .when(~fits_schema(F.col("tool"), F.col("arguments"), schemas), "arguments"))
    checked = linked.withColumn("problem", problem)

    def message(*fields: Column) -> Column:
        return canonical_json(F.to_json(F.struct(*fields)))

    called = F.concat(F.lit('{"arguments":'), canonical_json(F.col("arguments")), F.lit(","),
                      F.expr("substring(to_json(named_struct('id', cast(call_id as string), 'name', tool)), 2)"))
    call = F.concat(F.lit('{"role":"assistant","tool_call":'), called, F.lit("}"))
    result = message(F.col("content"), F.lit("tool").alias("role"), F.col("call_id").cast("string").alias("tool_call_id"))
    parts = F.when(F.col("problem").isNull(), F.array(F.struct(F.lit(1).alias("part"), call.alias("message")),
                                                      F.struct(F.lit(2).alias("part"), result.alias("message")))).otherwise(
        F.array(F.struct(F.lit(1).alias("part"), F.lit(None).cast("string").alias("message"))))
    tools = checked.withColumn("p", F.explode(parts)).select("conv_id", "turn", "step", "p.part", "call_id", "problem", "p.message")
    said = messages.where("conv_id is not null").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("content")).distinct()
    told = said.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit(0).alias("part"), F.lit(None).cast(dict(calls.dtypes)["call_id"]).alias("call_id"),
                       F.lit(None).cast("string").alias("problem"), message(F.col("content"), F.col("role")).alias("message"))
    return told.union(tools)
