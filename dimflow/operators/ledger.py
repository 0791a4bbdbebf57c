"""The account of a load: what became of every extracted sales row, and of its money."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.operators.quality import lookup_multiplicity, rule_conditions

CLASSES = ("rejected", "unmatched", "loaded")


def sales_ledger(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Rows and amounts per month of ``published_at``: extracted, rejected, unmatched and loaded.

    A rejected row breaks a row rule, an unmatched one is valid but a lookup lacks its key, the
    others are loaded; ``wide_rows`` counts the rows that loaded sales make in the wide table.
    Rows without a date have a line of their own, with null year and month.

    Sales are summed per keys and month before they meet the lookups, so a bestseller
    arrives there as a few rows a month.
    """
    broken = reduce(lambda a, b: a | b, rule_conditions().values())
    pairs = sales.groupBy(*schemas.GRAIN).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_amount").alias("amount"),
        *[F.first(c).alias(c) for c in (*schemas.ID_COLUMNS[1:], *schemas.MEASURES)])
    valid = (F.col("rows") == 1) & ~broken
    months = (F.year("published_at").alias("pub_year"), F.month("published_at").alias("pub_month"))
    entries = (pairs.groupBy(*months, valid.alias("valid"),
                             *[F.when(valid, F.col(c)).alias(c) for c in schemas.ID_COLUMNS])
               .agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount")))
    matched = lookup_multiplicity(entries, lookups)
    entry_class = (F.when(~F.col("valid"), "rejected").when(F.col("matches") == 0, "unmatched").otherwise("loaded"))

    def rows(condition: Column | None = None) -> Column:
        counted = F.col("rows") if condition is None else F.when(condition, F.col("rows"))
        return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")

    def amount(condition: Column | None = None) -> Column:
        counted = F.col("amount") if condition is None else F.when(condition, F.col("amount"))
        return F.coalesce(F.sum(counted), F.lit(0)).cast(schemas.TOTAL)

    is_class = {c: F.col("class") == c for c in CLASSES}
    return matched.withColumn("class", entry_class).groupBy("pub_year", "pub_month").agg(
        rows().alias("extracted_rows"), *[rows(is_class[c]).alias(f"{c}_rows") for c in CLASSES],
        F.sum(F.when(is_class["loaded"], F.col("rows") * F.col("matches")).otherwise(0)).cast("bigint").alias("wide_rows"),
        amount().alias("extracted_amount"), *[amount(is_class[c]).alias(f"{c}_amount") for c in CLASSES])
