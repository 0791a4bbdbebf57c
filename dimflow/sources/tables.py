"""Readers for the warehouse tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimflow import schemas
from dimflow.functions.cleaning import parse_exported_timestamp, parse_turkish_decimal
from dimflow.operators.quality import coerce_sales
from dimflow.sources import fs
from dimflow.sources.csv_dialect import read_exported_csv


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_bundle(spark: SparkSession, folder: str,
                names: tuple[str, ...] = schemas.BUNDLE_TABLES) -> dict[str, DataFrame]:
    """The sales fact and its four lookups under their logical names."""
    return {name: read_table(spark, folder, name) for name in names}


def read_present_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The bundle's tables that exist, so that the gates can report the missing ones."""
    return read_bundle(spark, folder, tuple(
        t for t in schemas.BUNDLE_TABLES if fs.exists(spark, table_path(folder, t))))


def read_csv_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five tables from exported semicolon files, ``<name>.csv`` each.

    Dates are day-first and amounts Turkish style (``1.234,50``). A sales value that doesn't
    fit its form is null, so the row rules see it; a lookup id that isn't a number, another
    header or a line with missing or surplus fields fails the read.
    """
    base = folder.rstrip("/")
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.SALES.fields])
    sales = read_exported_csv(spark, f"{base}/{schemas.SALES_TABLE}.csv", text, multi_line=False)
    bundle = {schemas.SALES_TABLE: coerce_sales(sales.withColumns({
        "published_at": parse_exported_timestamp("published_at"),
        "sales_amount": parse_turkish_decimal("sales_amount")}))}
    for table, id_col, name_col in schemas.LOOKUPS:
        lookup = T.StructType([T.StructField(id_col, T.LongType()), T.StructField(name_col, T.StringType())])
        bundle[table] = read_exported_csv(spark, f"{base}/{table}.csv", lookup, multi_line=True)
    return bundle


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored type 2 book history."""
    return read_table(spark, folder, "book_history")


def read_run_events(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only audit events."""
    return read_table(spark, folder, "run_events")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered feed lines with an explicit all-text schema for the data fields."""
    return spark.read.schema(schemas.FEED).parquet(table_path(folder, "sales_feed"))
