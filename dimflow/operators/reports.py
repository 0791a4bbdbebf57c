"""Sales analytics over the base rows of the star (valid sales with every lookup matched).

Every report starts from ``period_totals``: valid sales reduced per ids and
period before any join. Windows apply only to aggregated rows, whose partitions
are bounded by books, authors or calendar months rather than by sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow import schemas



def period_totals(valid: DataFrame, lookups: dict[str, DataFrame],
                  keys: dict[str, Column]) -> DataFrame:
    """Valid sales reduced to totals per (the four ids, ``keys``), for ids every lookup has.

    The reduction runs before any join, combined map-side, so the lookup
    semi-joins shuffle one row per (book, author, genre, language, period) instead
    of one per sale, and a book holding a third of all sales arrives as a few rows.
    Only the ids' presence matters for the star, so totals filtered this way equal
    totals of the filtered sales.
    """
    grouped = valid.groupBy(*schemas.ID_COLUMNS, *[c.alias(n) for n, c in keys.items()]).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("units_sold").alias("units"),
        F.sum("sales_amount").alias("revenue"))
    for table, id_col, _ in schemas.LOOKUPS:
        grouped = grouped.join(lookups[table].select(id_col), id_col, "left_semi")
    return grouped


def year_key() -> dict[str, Column]:
    """Period keys for yearly totals."""
    return {"year": F.year("published_at").cast("int")}


def month_keys() -> dict[str, Column]:
    """Period keys for monthly totals."""
    return {"year": F.year("published_at").cast("int"), "month": F.month("published_at").cast("int")}


def day_key() -> dict[str, Column]:
    """Period key for daily totals."""
    return {"sale_date": F.to_date("published_at")}


def _sums() -> list:
    return [F.sum("sales").cast("bigint").alias("sales"), F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast(schemas.TOTAL).alias("revenue")]


def _revenue() -> Column:
    return F.sum("revenue").cast(schemas.TOTAL).alias("revenue")


def monthly_sales_by_genre(totals: DataFrame, genres: DataFrame) -> DataFrame:
    """``totals`` by month (``month_keys``) -> sales, units and revenue per month and genre."""
    per_month = totals.groupBy("year", "month", "genre_id").agg(*_sums())
    names = genres.select("genre_id", "genre")
    return (per_month.join(names, "genre_id", "left")
            .select("year", "month", "genre_id", "genre", "sales", "units", "revenue"))


def top_books_by_revenue(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue books of each year (``totals`` by year); ties to the smaller id.

    The row-number filter plans as a partial per-task top-k before the shuffle, so
    only ``k`` rows per year and task move.
    """
    per_book = (totals.groupBy("year", "book_id")
                .agg(_revenue(), F.sum("units").cast("bigint").alias("units")))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("revenue"), "book_id"))
    return (per_book.withColumn("book_rank", rank.cast("int")).where(F.col("book_rank") <= k)
            .select("year", "book_rank", "book_id", "revenue", "units"))


def author_revenue_rank(totals: DataFrame) -> DataFrame:
    """Rank of each author's revenue within a genre; ties share a rank."""
    per_author = totals.groupBy("genre_id", "author_id").agg(_revenue())
    rank = F.rank().over(Window.partitionBy("genre_id").orderBy(F.desc("revenue")))
    return per_author.withColumn("revenue_rank", rank.cast("int"))


def language_share_by_year(totals: DataFrame, languages: DataFrame) -> DataFrame:
    """Share of each language in a year's revenue (``totals`` by year); null for a zero year."""
    per_lang = totals.groupBy("year", "language_id").agg(_revenue())
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(year_total != 0, F.col("revenue").cast("double") / year_total.cast("double"))
    return (per_lang.join(languages.select("language_id", "language"), "language_id", "left")
            .withColumn("share", share)
            .select("year", "language_id", "language", "revenue", "share"))


def genre_yoy_growth(totals: DataFrame) -> DataFrame:
    """Revenue per genre and year against the year before (``totals`` by year)."""
    per_year = totals.groupBy("genre_id", "year").agg(_revenue())
    prev = per_year.select("genre_id", (F.col("year") + 1).alias("year"),
                           F.col("revenue").alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return (per_year.join(prev, ["genre_id", "year"], "left").withColumn("growth", growth)
            .select("genre_id", "year", "revenue", "prev_revenue", "growth"))


def rolling_12m_book_revenue(totals: DataFrame) -> DataFrame:
    """Monthly revenue per book and its trailing twelve calendar months (``totals`` by month)."""
    per_month = totals.groupBy("book_id", "year", "month").agg(_revenue())
    idx = F.col("year") * 12 + F.col("month") - 1
    trailing = Window.partitionBy("book_id").orderBy(idx).rangeBetween(-11, 0)
    return per_month.withColumn("revenue_12m", F.sum("revenue").over(trailing).cast(schemas.TOTAL))


def cumulative_author_units(totals: DataFrame) -> DataFrame:
    """Units per author and day with the running total to date (``totals`` by day)."""
    per_day = totals.groupBy("author_id", "sale_date").agg(F.sum("units").cast("bigint").alias("units"))
    running = (Window.partitionBy("author_id").orderBy("sale_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.withColumn("units_to_date", F.sum("units").over(running).cast("bigint"))


def sales_rollup_year_month(totals: DataFrame) -> DataFrame:
    """Totals by month, by year and overall (``totals`` by month)."""
    rolled = totals.rollup("year", "month").agg(*_sums(), F.grouping_id().alias("__g"))
    level = (F.when(F.col("__g") == 0, "month").when(F.col("__g") == 1, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "year", "month", "sales", "units", "revenue")


def sales_cube_language_genre(totals: DataFrame) -> DataFrame:
    """Totals over every combination of language and genre with all subtotals."""
    cubed = totals.cube("language_id", "genre_id").agg(*_sums(), F.grouping_id().alias("rolled"))
    return cubed.select(F.col("rolled").cast("int"), "language_id", "genre_id", "sales", "units",
                        "revenue")
