"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from estatelens.sources.schemas import TABLE_SCHEMAS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return norm(float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.10g}")
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def assert_same_rows(spark_df, sql: str, folder: str) -> int:
    got = normalized(spark_df.collect())
    con = duckdb_over(folder)
    try:
        rel = con.execute(sql)
        names = [d[0] for d in rel.description]
        want = normalized(rel.fetchall())
    finally:
        con.close()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
    return len(got)
