"""Typed scans of the seven source tables.

Every table is read with its declared schema. The schema of each of its files (from the Parquet
footers, no data is scanned) must carry every declared column with the declared type,
otherwise the load fails: nothing is inferred or silently cast.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.model import EXCHANGE_RATES, SCHEMAS, TABLE_NAMES, Tables
from ledgerline.session import configure


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(location, f"{name}.{fmt}")


def _footer_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The schema in the footer of each Parquet file, as text."""

    def schema(path: str) -> str:
        try:
            files, name = pafs.FileSystem.from_uri(path)
        except (pa.ArrowException, OSError):
            return path  # a file system that only Spark can open: the file stands for itself
        return pq.read_schema(name, filesystem=files).remove_metadata().to_string()

    for batch in batches:
        yield pd.DataFrame({"path": batch["path"], "schema": batch["path"].map(schema)})


def one_file_per_schema(spark: SparkSession, paths: list[str]) -> list[str]:
    """One file for each different schema among Parquet files; the footers are read by the executors."""
    tasks = min(len(paths), 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(tasks)
    found = listed.mapInPandas(_footer_schemas, "path string, schema string")
    return [r.path for r in found.groupBy("schema").agg(F.min("path").alias("path")).collect()]


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", declared: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema, failing if any of its files has another one."""
    declared = declared or SCHEMAS[name]
    whole = spark.read.format(fmt).load(path)
    files = whole.inputFiles() if fmt == "parquet" else []
    examples = {path: whole} if len(files) < 2 else {
        file: spark.read.parquet(file) for file in one_file_per_schema(spark, files)}
    for place, example in examples.items():
        found = {f.name: f.dataType for f in example.schema.fields}
        problems = []
        for field in declared.fields:
            if field.name not in found:
                problems.append(f"{field.name} missing")
            elif found[field.name] != field.dataType:
                problems.append(f"{field.name} is {found[field.name].simpleString()}, not {field.dataType.simpleString()}")
        if problems:
            raise SchemaMismatch(f"{name} at {place}: " + "; ".join(problems))
    return spark.read.schema(declared).format(fmt).load(path)


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet", register: bool = False) -> Tables:
    """Load the seven tables stored as ``<location>/<name>.<fmt>``.

    Each table is read and checked when first used. The session gets the recommended settings:
    UTC, because months and dates are UTC calendar values, and the splitting of hot keys. With ``register=True`` each table is also a temporary view named after it.
    """
    configure(spark)

    def loader(name):
        return lambda: read_table(spark, table_path(location, name, fmt), name, fmt)

    tables = Tables(**{name: loader(name) for name in TABLE_NAMES})
    if register:
        tables.register()
    return tables


def load_exchange_rates(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The daily exchange rates stored as ``<location>/exchange_rates.<fmt>``."""
    return read_table(spark, table_path(location, "exchange_rates", fmt), "exchange_rates", fmt, EXCHANGE_RATES)


def table_counts(tables: Tables) -> DataFrame:
    """One row per table: rows read (repeats included) and distinct non-NULL ids."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_ids")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
