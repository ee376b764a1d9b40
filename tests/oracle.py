"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(tables_dir: str):
    """DuckDB connection with every table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        return round(v, digits) if v == v else "nan"
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = spark_rows - duck_rows
    only_d = duck_rows - spark_rows
    if not only_s and not only_d:
        return ""
    return (f"spark-only {sum(only_s.values())}: {list(only_s.items())[:limit]}\n"
            f"duckdb-only {sum(only_d.values())}: {list(only_d.items())[:limit]}")
