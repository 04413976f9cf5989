"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "startup_msgs",
    "order_msgs",
    "change_entries",
    "order_detail",
    "user_info",
    "sku_info",
    "base_province",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        raise TypeError("timestamps are compared as epoch microseconds")
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def duck_rows(con, sql: str, df: DataFrame) -> list[tuple]:
    names = df.columns
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            exprs.append(f'epoch_us("{field.name}") AS "{field.name}"')
        else:
            exprs.append(f'"{field.name}"')
    wrapped = f"SELECT {', '.join(exprs)} FROM ({sql}) AS q"
    rows = con.execute(wrapped).fetchall()
    assert len(names) == len(rows[0]) if rows else True
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert _close(a, e), f"row {a} != expected {e}"
