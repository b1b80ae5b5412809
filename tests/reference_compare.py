"""Run a report and its reference SQL (DuckDB) over the same tables and compare rows."""

from __future__ import annotations

import datetime

import duckdb

from ledgerline import reports
from ledgerline.model import TABLE_NAMES
from ledgerline.operators.reference import reference_sql


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    res = con.sql(sql)
    return res.columns, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)


def spark_rows(spark, folder: str, name: str):
    df = getattr(reports, name)(spark, folder)
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def compare(spark, folder: str, name: str):
    sql = reference_sql()[name]
    s_cols, s_rows = spark_rows(spark, folder, name)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    only_spark = [r for r in s_rows if r not in d_rows][:5]
    only_duck = [r for r in d_rows if r not in s_rows][:5]
    assert s_rows == d_rows, {"spark_only": only_spark, "reference_only": only_duck, "n": (len(s_rows), len(d_rows))}
