"""Compare a Spark result with DuckDB SQL over the same table folder, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("log_lines", "registrations", "app_loads", "status_flags")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return [tuple(_plain(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    sel = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ)
        if t.startswith("TIMESTAMP"):
            sel.append(f'epoch_us("{name}") AS "{name}"')
        elif t == "DATE":
            sel.append(f'CAST("{name}" AS VARCHAR) AS "{name}"')
        else:
            sel.append(f'"{name}"')
    return [tuple(_plain(x) for x in r) for r in con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    got = sorted(spark_rows(df), key=_key)
    want = sorted(duck_rows(con, sql), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"row {g} != expected {w}"
