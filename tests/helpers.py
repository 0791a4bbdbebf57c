"""Comparison of a Spark result with the SQL statement of its result, run on an embedded engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = (
    "book_sales", "sales_feed", "book_titles", "author_names", "genre_names",
    "language_names", "book_history", "run_events",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return (2, float(v)) if v != v.to_integral_value() or abs(v) < 2**53 else (2, str(v))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (2, str(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (6, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None) -> int:
    """Spark rows equal the SQL rows as a multiset (values normalised); returns the row count."""
    if columns is not None:
        spark_df = spark_df.select(*columns)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(con.execute(sql).fetchall())
    if got != want:
        g, w = set(got), set(want)
        extra = [r for r in got if r not in w][:5]
        missing = [r for r in want if r not in g][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
    return len(got)
