"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from airlake import schemas


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        cg, cw = Counter(got), Counter(want)
        assert cg == cw, _diff(got, want)
    return len(got)


def _diff(got, want) -> str:
    cg, cw = Counter(got), Counter(want)
    extra = list((cg - cw).elements())[:5]
    missing = list((cw - cg).elements())[:5]
    return f"rows spark={len(got)} duckdb={len(want)}; extra={extra}; missing={missing}"
