"""Sales analytics jobs over the star's base rows, with SQL statements of the results that are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow import schemas
from dimflow.operators import reports, sketches
from dimflow.operators.quality import valid_sales
from dimflow.operators.star import base_sales
from dimflow.plans.sql_fragments import BASE_SALES_CTE, unit_price_sql
from dimflow.sources.tables import read_bundle, read_table

_SUMS = ("count(*) AS sales, CAST(sum(units_sold) AS BIGINT) AS units, "
         "CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue")


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return base_sales(read_bundle(spark, folder))


def _totals(spark: SparkSession, folder: str, keys) -> DataFrame:
    bundle = read_bundle(spark, folder)
    valid = valid_sales(bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames()))
    return reports.period_totals(valid, bundle, keys)


def monthly_sales_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales volume and revenue per genre."""
    return reports.monthly_sales_by_genre(_totals(spark, folder, reports.month_keys()),
                                          read_table(spark, folder, "genre_names"))


MONTHLY_SALES_BY_GENRE_SQL = "WITH " + BASE_SALES_CTE + f"""
SELECT CAST(year(published_at) AS INTEGER) AS year, CAST(month(published_at) AS INTEGER) AS month,
       b.genre_id, min(g.genre) AS genre, {_SUMS}
FROM base b LEFT JOIN genre_names g ON g.genre_id = b.genre_id
GROUP BY 1, 2, 3"""


def top_books_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling books by revenue in each publication year."""
    return reports.top_books_by_revenue(_totals(spark, folder, reports.year_key()))


TOP_BOOKS_BY_REVENUE_SQL = "WITH " + BASE_SALES_CTE + """,
per_book AS (
  SELECT CAST(year(published_at) AS INTEGER) AS year, book_id,
         CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units
  FROM base GROUP BY 1, 2
)
SELECT year, book_rank, book_id, revenue, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, book_id) AS INTEGER)
         AS book_rank FROM per_book)
WHERE book_rank <= 10"""


def author_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Authors ranked by revenue within each genre; ties share a rank."""
    return reports.author_revenue_rank(_totals(spark, folder, {}))


AUTHOR_REVENUE_RANK_SQL = "WITH " + BASE_SALES_CTE + """
SELECT genre_id, author_id, revenue,
       CAST(rank() OVER (PARTITION BY genre_id ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM (SELECT genre_id, author_id, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue
      FROM base GROUP BY 1, 2)"""


def language_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each book language in yearly revenue."""
    return reports.language_share_by_year(_totals(spark, folder, reports.year_key()),
                                          read_table(spark, folder, "language_names"))


LANGUAGE_SHARE_BY_YEAR_SQL = "WITH " + BASE_SALES_CTE + """,
per_lang AS (
  SELECT CAST(year(published_at) AS INTEGER) AS year, language_id,
         CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue
  FROM base GROUP BY 1, 2
)
SELECT p.year, p.language_id, l.language, p.revenue,
       CASE WHEN sum(p.revenue) OVER (PARTITION BY p.year) = 0 THEN NULL
            ELSE CAST(p.revenue AS DOUBLE) / CAST(sum(p.revenue) OVER (PARTITION BY p.year) AS DOUBLE)
       END AS share
FROM per_lang p LEFT JOIN language_names l ON l.language_id = p.language_id"""


def genre_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year revenue growth per genre."""
    return reports.genre_yoy_growth(_totals(spark, folder, reports.year_key()))


GENRE_YOY_GROWTH_SQL = "WITH " + BASE_SALES_CTE + """,
per_year AS (
  SELECT genre_id, CAST(year(published_at) AS INTEGER) AS year,
         CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue
  FROM base GROUP BY 1, 2
)
SELECT c.genre_id, c.year, c.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(c.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM per_year c LEFT JOIN per_year p ON p.genre_id = c.genre_id AND p.year = c.year - 1"""


def rolling_12m_book_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month revenue per book at each month it sold."""
    return reports.rolling_12m_book_revenue(_totals(spark, folder, reports.month_keys()))


ROLLING_12M_BOOK_REVENUE_SQL = "WITH " + BASE_SALES_CTE + """,
per_month AS (
  SELECT book_id, CAST(year(published_at) AS INTEGER) AS year, CAST(month(published_at) AS INTEGER) AS month,
         CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue
  FROM base GROUP BY 1, 2, 3
)
SELECT a.book_id, a.year, a.month, a.revenue, CAST(sum(b.revenue) AS DECIMAL(28,2)) AS revenue_12m
FROM per_month a JOIN per_month b
  ON b.book_id = a.book_id
 AND b.year * 12 + b.month BETWEEN a.year * 12 + a.month - 11 AND a.year * 12 + a.month
GROUP BY a.book_id, a.year, a.month, a.revenue"""


def cumulative_author_units(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of units sold per author by day."""
    return reports.cumulative_author_units(_totals(spark, folder, reports.day_key()))


CUMULATIVE_AUTHOR_UNITS_SQL = "WITH " + BASE_SALES_CTE + """
SELECT author_id, sale_date, units,
       CAST(sum(units) OVER (PARTITION BY author_id ORDER BY sale_date) AS BIGINT) AS units_to_date
FROM (SELECT author_id, CAST(published_at AS DATE) AS sale_date, CAST(sum(units_sold) AS BIGINT) AS units
      FROM base GROUP BY 1, 2)"""


def sales_rollup_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units by month with year subtotals and a grand total."""
    return reports.sales_rollup_year_month(_totals(spark, folder, reports.month_keys()))


SALES_ROLLUP_YEAR_MONTH_SQL = "WITH " + BASE_SALES_CTE + f"""
SELECT 'month' AS level, CAST(year(published_at) AS INTEGER) AS year,
       CAST(month(published_at) AS INTEGER) AS month, {_SUMS} FROM base GROUP BY 2, 3
UNION ALL
SELECT 'year', CAST(year(published_at) AS INTEGER), NULL, {_SUMS} FROM base GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, {_SUMS} FROM base HAVING count(*) > 0"""


def sales_cube_language_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue over every combination of language and genre, with all subtotals."""
    return reports.sales_cube_language_genre(_totals(spark, folder, {}))


SALES_CUBE_LANGUAGE_GENRE_SQL = "WITH " + BASE_SALES_CTE + f"""
SELECT 0 AS rolled, language_id, genre_id, {_SUMS} FROM base GROUP BY 2, 3
UNION ALL SELECT 1, language_id, NULL, {_SUMS} FROM base GROUP BY 2
UNION ALL SELECT 2, NULL, genre_id, {_SUMS} FROM base GROUP BY 3
UNION ALL SELECT 3, NULL, NULL, {_SUMS} FROM base HAVING count(*) > 0"""


def approx_distinct_books_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different books sold per genre (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_books_per_genre(_totals(spark, folder, {}))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile unit prices per genre."""
    return sketches.approx_price_quantiles(_base(spark, folder))


def heavy_hitter_books(spark: SparkSession, folder: str) -> DataFrame:
    """Books holding at least one percent of all sales rows."""
    return sketches.heavy_hitter_books(read_table(spark, folder, "book_sales"))


def stratified_sales_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A repeatable one-percent Bernoulli sample of base rows, independent per row in every genre."""
    return sketches.bernoulli_sample(_base(spark, folder), fraction, seed, ["book_id", "published_at"])


# Exact figures the approximate jobs are checked against.
EXACT_BOOKS_PER_GENRE_SQL = "WITH " + BASE_SALES_CTE + """
SELECT genre_id, count(DISTINCT book_id) AS books FROM base GROUP BY genre_id"""

PRICES_PER_GENRE_SQL = "WITH " + BASE_SALES_CTE + f"""
SELECT genre_id, {unit_price_sql()} AS unit_price FROM base WHERE units_sold <> 0"""
