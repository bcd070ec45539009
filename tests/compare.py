"""Helpers that compare a Spark result with expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ratings", "movies", "rating_lines", "movie_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalise(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in row) for row in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def sql_columns(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def diff(spark_df, con, sql, places=6):
    """Return None when equal, else a short description of the first difference."""
    cols = spark_df.columns
    want_cols = sql_columns(con, sql)
    if cols != want_cols:
        return f"columns {cols} != {want_cols}"
    got, want = normalise(spark_rows(spark_df), places), normalise(sql_rows(con, sql), places)
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        if g != w:
            return f"row {g} != {w}"
    return None
