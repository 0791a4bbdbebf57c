"""Parallel extraction of a database table split on a numeric column.

Spark's ``column/lowerBound/upperBound`` reader drops no rows but cannot spread a
null split column, and it leaves the outer ranges unbounded without a way to add
the null rows to a partition of their own. Here each connection gets an explicit
predicate: contiguous ranges over [low, high], open at both ends, plus one
predicate for rows whose split column is null. Every row matches exactly one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, low: int, high: int, partitions: int) -> list[str]:
    """Disjoint predicates covering every value of ``column`` and its nulls."""
    partitions = max(1, partitions)
    span = max(1, high - low + 1)
    step = -(-span // partitions)
    cuts = [low + i * step for i in range(1, partitions) if low + i * step <= high]
    preds = []
    lower = None
    for cut in cuts + [None]:
        parts = []
        if lower is not None:
            parts.append(f"{column} >= {lower}")
        if cut is not None:
            parts.append(f"{column} < {cut}")
        preds.append(" AND ".join(parts) if parts else f"{column} IS NOT NULL")
        lower = cut
    preds.append(f"{column} IS NULL")
    return preds


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest value of the split column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     properties: dict[str, str]) -> DataFrame:
    """Read ``table`` over ``partitions`` + 1 connections, each row exactly once."""
    low, high = column_bounds(spark, url, table, column, properties)
    if low is None:
        predicates = ["1 = 1"]
    else:
        predicates = range_predicates(column, int(low), int(high), partitions)
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
