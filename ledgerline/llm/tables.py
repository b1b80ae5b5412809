"""Reading the corpus tables, keeping intermediate results, and joins with small tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

# Rows of a few numbers each that may be sent to every executor.
MOST_BROADCAST_ROWS = 1_000_000

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that ``stored`` wrote in this process, by their names, which are unique.
_written: dict[str, str] = {}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``<location>/<name>.parquet``, one file or a folder of part files."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute a table once into Parquet files in the shared folder and cut its lineage.

    A later loss of executors then costs no recomputation of what came before. The shuffle files
    behind the table are of no more use once it is written, so they are freed at once.
    """
    conf, path = df.sparkSession.conf, new_work_dir(df.sparkSession, name)
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        # Hashes of words recur, but a dictionary of the usual size is too small for them.
        df.write.option("parquet.dictionary.page.size", 8 << 20).parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    _written[os.path.basename(path)] = path
    return df.sparkSession.read.parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` wrote and that no later step reads.

    Other files are left alone, whatever a table was read from.
    """
    for table in tables:
        for name in {os.path.basename(os.path.dirname(file)) for file in table.inputFiles()} & _written.keys():
            jvm, conf = table.sparkSession._jvm, table.sparkSession._jsc.hadoopConfiguration()
            path = jvm.org.apache.hadoop.fs.Path(_written.pop(name))
            path.getFileSystem(conf).delete(path, True)


def settle(df: DataFrame) -> DataFrame:
    """``stored`` for the small tables between the steps of an operator."""
    return stored(df, "step")


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if a count shows that it is small; otherwise as it is."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of bounded size, so that long texts don't pile up in their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
