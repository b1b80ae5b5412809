"""The rows behind the counts of the data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.model import ENUMS, LENGTHS, MONEY_COLUMNS, MONEY_LIMIT, REFERENCES, UNIQUE, Tables
from ledgerline.operators.common import union_all
from ledgerline.operators.quality import required_columns


def _row_rules(table: str) -> list[tuple]:
    """Rules that one row breaks by itself: (rule, column, condition)."""
    rules = [("not_null", c, F.col(c).isNull()) for c in required_columns(table)]
    rules += [("enum", c, ~F.col(c).isin(*domain)) for (name, c), domain in ENUMS.items() if name == table]
    rules += [("length", c, F.length(c) > limit) for (name, c), limit in LENGTHS.items() if name == table]
    return rules + [("length", c, F.abs(c) >= MONEY_LIMIT) for name, c in MONEY_COLUMNS if name == table]


def _counted(rows: DataFrame, table: str) -> DataFrame:
    return rows.groupBy("rule", "column_name", "row_id", "bad_value").agg(F.count(F.lit(1)).alias("copies")).withColumn("table_name", F.lit(table))


def _named(rule: str, column: str) -> list:
    return [F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col("id").alias("row_id"), F.col(column).cast("string").alias("bad_value")]


def audit_violations(t: Tables) -> DataFrame:
    """Every row that breaks a rule of the checks for nulls, repeats, allowed values, references and lengths.

    All rules that a row can break by itself are tested in one scan of its table. ``copies`` counts the
    stored rows of that id, so the copies of a column add up to the count of its check.
    """
    parts = []
    for table, df in t.items():
        broken = F.array(*[F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value")))
                           for rule, c, condition in _row_rules(table)])
        rows = df.select(F.col("id").alias("row_id"), F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("b"))
        parts.append(_counted(rows.select("row_id", "b.*"), table))
        repeated = _counted(df.where("id is not null").select(*_named("duplicate", "id")), table)
        parts.append(repeated.where("copies > 1"))
    for table, column in UNIQUE:
        df = getattr(t, table)
        repeated = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(column)
        parts.append(_counted(df.join(repeated, column, "left_semi").select(*_named("duplicate", column)), table))
    for table, column, target in REFERENCES:
        known = getattr(t, target).select(F.col("id").alias(column))
        orphans = getattr(t, table).where(F.col(column).isNotNull()).join(known, column, "left_anti")
        parts.append(_counted(orphans.select(*_named("reference", column)), table))
    return union_all(parts).select("rule", "table_name", "column_name", "row_id", "bad_value", "copies")
