"""Approximate and sampled summaries of the sales base rows.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are Spark's built-in
mergeable sketches: each task builds a partial sketch and only sketches shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions.money import unit_price


def approx_distinct_books_per_genre(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct books per genre by HyperLogLog++ (standard error ``rsd``, 1% by default)."""
    return base.groupBy("genre_id").agg(
        F.approx_count_distinct("book_id", rsd).cast("double").alias("books_estimate"))


def approx_price_quantiles(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile unit price per genre; rank error at most 1/accuracy."""
    prices = (base.where(F.col("units_sold") != 0)
              .select("genre_id", unit_price().alias("unit_price")))
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    return (prices.groupBy("genre_id").agg(q.alias("__q"))
            .select("genre_id", *[F.col("__q")[i].cast(schemas.PRICE).alias(name)
                                  for i, name in enumerate(("p50", "p90", "p99"))]))


def heavy_hitter_books(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Books holding at least ``min_share`` of all sales rows, with their row counts.

    Counting per book is a combined aggregate whose shuffle carries one partial count
    per book and task, so the exact count is as cheap as a frequency sketch here; the
    total row count is a scalar subquery.
    """
    total = sales.agg(F.count(F.lit(1))).scalar()
    per_book = (sales.where(F.col("book_id").isNotNull()).groupBy("book_id")
                .agg(F.count(F.lit(1)).alias("est_rows")))
    return (per_book.where(F.col("est_rows") >= F.lit(min_share) * total)
            .select("book_id", "est_rows", (F.col("est_rows") / total).cast("double").alias("share")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably for a seed.

    The draw is a 64-bit hash of the seed and the row's key, so it does not depend on
    how the rows are partitioned or ordered.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    u = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.where(u < fraction)
