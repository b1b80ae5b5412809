"""A folder of tables with committed versions and appends.

Every write goes to a new sub-folder; it becomes part of a table only when a row is
appended to the store's commit log, after Spark has committed the data. Readers see the
files listed by the log, so a write that stops half-way is never read, and the previous
version stays readable until the new one commits. A ``replace`` starts a new file set;
an ``append`` adds a folder to the current set without copying the table. ``replace_changed``
keeps a table in parts and writes only those parts whose rows differ in the new version.

The log is a small JSON table; reading it is the only driver-side read. A store
object reads the log once and then tracks its own commits, so one job at a time
should write through a given store.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import SCHEMAS, Tables

LOG_SCHEMA = "name string, seq long, mode string, path string, format string, committed_at timestamp"


# Tables whose rows belong to a month, by the column that says which; others are cut by hashed ids.
MONTH_OF = {"invoices": "period_start", "payments": "processed_at", "lifecycle_events": "occurred_at", "plan_changes": "changed_at"}
KEY_PARTS = 64


def part_of(name: str) -> Column:
    """The part of a table that a row belongs to."""
    if name in MONTH_OF:
        return F.concat(F.lit("month-"), F.coalesce(F.date_format(MONTH_OF[name], "yyyy-MM"), F.lit("none")))
    return F.concat(F.lit("keys-"), F.pmod(F.xxhash64("id"), F.lit(KEY_PARTS)).cast("string"))


class TableStore:
    """Versioned tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list[tuple] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return None

    def _all_entries(self) -> list[tuple]:
        if self._known is None:
            log = self._log()
            rows = [] if log is None else log.select("name", "seq", "mode", "path", "format").collect()
            self._known = [(r.name, r.seq, r.mode, r.path, r.format) for r in rows]
        return self._known

    def _entries(self, name: str) -> list[tuple[int, str, str, str]]:
        return sorted(e[1:] for e in self._all_entries() if e[0] == name)

    def files(self, name: str) -> tuple[list[str], str | None]:
        """Folders of the current file set of a table and their format."""
        current, fmt, _ = self._current(name)
        return list(current.values()), fmt

    def _current(self, name: str) -> tuple[dict[str, str], str | None, bool]:
        """Folders of a table by part or path, their format, and whether all are parts."""
        current: dict[str, str] = {}
        fmt, parted = None, False
        for _, mode, path, f in self._entries(name):
            if mode in ("replace", "in parts"):
                current, parted = {}, mode == "in parts"
            key = path.rsplit("=", 1)[-1] if mode in ("part", "no part") else path
            if mode in ("replace", "append", "part"):
                current[key] = path
            elif mode == "no part":
                current.pop(key, None)
            fmt, parted = f, parted and mode != "append"
        return current, fmt, parted

    def exists(self, name: str) -> bool:
        return bool(self._entries(name))

    def read(self, name: str, schema=None) -> DataFrame:
        paths, fmt = self.files(name)
        if not paths and self.exists(name) and name in SCHEMAS:
            return self.spark.createDataFrame([], schema or SCHEMAS[name])
        if not paths:
            raise KeyError(f"table {name} has no committed data in {self.root}")
        reader = self.spark.read.format(fmt or "parquet")
        if schema is not None:
            reader = reader.schema(schema)
        elif name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.load(paths)

    def commit(self, name: str, mode: str, path: str, fmt: str) -> None:
        """Record a folder that is fully written as a replace or append of a table."""
        self.commit_all([(name, mode, path, fmt)])

    def commit_all(self, entries) -> None:
        """Append log rows for committed writes, in one small JSON file."""
        now = datetime.now(timezone.utc)
        base = int(now.timestamp() * 1_000_000)
        rows = [(name, base + i, mode, path, fmt, now) for i, (name, mode, path, fmt) in enumerate(entries)]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        self._all_entries().extend(r[:5] for r in rows)

    def tagged(self, name: str, tag: str) -> str | None:
        """Folder of the committed write tagged ``tag`` (for example a stream epoch), if there is one."""
        return next((path for _, _, path, _ in self._entries(name) if path.endswith(f"-{tag}")), None)

    def _save(self, name: str, df: DataFrame, mode: str, fmt: str, tag: str | None = None, parts: list[str] | None = None, **options) -> str:
        """Write a folder that no reader sees until it is committed."""
        suffix = f"{uuid.uuid4().hex[:8]}-{tag}" if tag else uuid.uuid4().hex[:16]
        path = f"{self.root}/{name}/{mode}-{suffix}"
        writer = df.write.mode("errorifexists").format(fmt).partitionBy(parts or [])
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(path)
        return path

    def _write(self, name: str, df: DataFrame, mode: str, fmt: str, tag: str | None = None, **options) -> str:
        path = self._save(name, df, mode, fmt, tag, **options)
        self.commit(name, mode, path, fmt)
        return path

    def _part_digests(self, name: str, df: DataFrame) -> dict[str, tuple]:
        """Rows and a sum of row hashes of every part: one small aggregate, no rows are shuffled."""
        hashes = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        found = df.groupBy(part_of(name).alias("part")).agg(F.count(F.lit(1)).alias("n"), hashes.alias("h"))
        return {r.part: (r.n, r.h) for r in found.collect()}

    def _save_parts(self, name: str, df: DataFrame, only: list[str] | None = None) -> str:
        """Write a table's parts, or ``only`` some, as sub-folders of a new folder."""
        rows = df.withColumn("_part", part_of(name))
        rows = rows if only is None else rows.where(F.col("_part").isin(only))
        return self._save(name, rows.hint("rebalance", "_part"), "parts", "parquet", parts=["_part"])

    def replace_changed(self, tables: dict[str, DataFrame], whole: dict[str, DataFrame] | None = None) -> None:
        """Bring tables to new versions by writing only the parts that differ.

        The first such write of a table writes all its parts. ``whole`` tables are replaced as they are. Readers
        see all changes or none.
        """
        entries = []
        for name, df in tables.items():
            if not self._current(name)[2]:
                # Nothing to compare with, so the new version is worked out once only.
                path = self._save_parts(name, df)
                written = self.spark.read.schema("_part string").parquet(path).distinct().collect()
                entries.append((name, "in parts", "", "parquet"))
                entries += [(name, "part", f"{path}/_part={part}", "parquet") for part in sorted(r["_part"] for r in written)]
                continue
            new = self._part_digests(name, df)
            old = self._part_digests(name, self.read(name).select(df.columns)) if self.files(name)[0] else {}
            changed = sorted(part for part in new if new[part] != old.get(part))
            if changed:
                path = self._save_parts(name, df, changed)
                entries += [(name, "part", f"{path}/_part={part}", "parquet") for part in changed]
            entries += [(name, "no part", f"_part={part}", "parquet") for part in sorted(old.keys() - new.keys())]
        entries += [(name, "replace", self._save(name, df, "replace", "parquet"), "parquet") for name, df in (whole or {}).items()]
        if entries:
            self.commit_all(entries)

    def replace(self, name: str, df: DataFrame, fmt: str = "parquet", tag: str | None = None, **options) -> str:
        """Write a new version of a table; it replaces the previous one once committed."""
        return self._write(name, df, "replace", fmt, tag, **options)

    def append(self, name: str, df: DataFrame, fmt: str = "parquet", tag: str | None = None, **options) -> str:
        """Add rows to the current version of a table."""
        return self._write(name, df, "append", fmt, tag, **options)

    def tables(self, source: Tables) -> Tables:
        """The source bundle with every table the store holds taken from the store."""
        out = source
        for name in source.names():
            if self.exists(name):
                out = out.with_table(name, self.read(name))
        return out

    def seed(self, location: str, names, fmt: str = "parquet") -> None:
        """Register source tables ``<location>/<name>.<fmt>`` as the first version of
        each table, without copying them."""
        missing = [n for n in names if not self.exists(n)]
        if missing:
            self.commit_all([(n, "replace", os.path.join(location, f"{n}.{fmt}"), fmt) for n in missing])
