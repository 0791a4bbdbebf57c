"""The star as one release: sales fact, date dimension and the book dimension with its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import scd2, star
from dimflow.operators.history import current_book_dimension
from dimflow.plans.publish import read_release, release
from dimflow.plans.warehouse import BUILD_DIM_DATE_SQL, BUILD_FACT_SALES_SQL, DEFAULT_RUN_TS, SCD2_UPSERT_SQL
from dimflow.session import stage


def star_tables(bundle: dict[str, DataFrame], history: DataFrame, run_ts=DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """fact_sales, dim_date and dim_book of one bundle; dim_book continues ``history`` at ``run_ts``.

    All three come from the same valid sales with a match in every lookup, so every fact
    row finds its date and its book.
    """
    sales = stage(star.base_sales(bundle).drop("page_count"), "star_sales")
    wide = star.build_wide(bundle, star.latest_sales(sales))
    return {"fact_sales": star.fact_rows(sales), "dim_date": star.build_dim_date(sales),
            "dim_book": scd2.merge(history, scd2.book_snapshot(wide), run_ts).history}


def release_star(spark: SparkSession, bundle: dict[str, DataFrame], history: DataFrame, place: str,
                 run_ts=DEFAULT_RUN_TS) -> int:
    """Build the star and publish it under ``place``, replacing the star that was there."""
    return release(spark, place, star_tables(bundle, history, run_ts))


def read_star(spark: SparkSession, place: str) -> DataFrame:
    """The released facts, each with its date and its book's current version."""
    tables = read_release(spark, place)
    books = current_book_dimension(tables["dim_book"]).select("book_id", "title", "author", "genre", "language")
    return (tables["fact_sales"].join(books, "book_id").join(tables["dim_date"], "date_id")
            .select("book_id", "date_id", "year", "month", "day", "title", "author", "genre", "language",
                    "sales_amount", "quantity"))


READ_STAR_SQL = f"""
WITH fact_sales AS ({BUILD_FACT_SALES_SQL}), dim_date AS ({BUILD_DIM_DATE_SQL}), dim_book AS ({SCD2_UPSERT_SQL}),
books AS (
  SELECT * FROM dim_book WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY scd_id DESC) = 1
)
SELECT f.book_id, f.date_id, d.year, d.month, d.day, b.title, b.author, b.genre, b.language, f.sales_amount, f.quantity
FROM fact_sales f LEFT JOIN dim_date d USING (date_id) LEFT JOIN books b ON b.book_id = f.book_id"""
