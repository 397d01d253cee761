"""Comparison helpers: Spark rows against DuckDB rows or brute-force results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``data_dir`` as a view, times in UTC."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(records, digits: int = 9) -> list[tuple]:
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=_key)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> int:
    """The Spark result equals the SQL result as a multiset of rows, column by column name."""
    cols = spark_df.columns
    got = rows(spark_df.collect(), digits)
    want = rows(con.sql(sql).select(*[f'"{c}"' for c in cols]).fetchall(), digits)
    if got != want:
        extra = [r for r in got if r not in want][:3]
        missing = [r for r in want if r not in got][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; only in SQL: {missing}")
    return len(got)
