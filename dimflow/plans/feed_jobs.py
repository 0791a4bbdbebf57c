"""Batch jobs over the delivered point-of-sale feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dimflow import schemas
from dimflow.functions.cleaning import parse_any_decimal
from dimflow.operators import feed as fd
from dimflow.plans.publish import read_release, release
from dimflow.session import stage, work_dir
from dimflow.sources.tables import read_feed

log = logging.getLogger(__name__)


def ingest_feed(spark: SparkSession, feed: DataFrame, place: str) -> None:
    """Clean the delivered lines and release the tables sales and quarantine under ``place``.

    The cleaned lines are staged once so both tables come from the same rows.
    """
    cleaned = stage(fd.clean_feed(feed), "cleaned_feed")
    number = release(spark, place, {"sales": fd.kept_lines(cleaned), "quarantine": fd.rejected_lines(cleaned)})
    log.info("feed ingest released sales and quarantine under %s (release %d)", place, number)


def ingest_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales from the delivered lines, each file line once; bad lines go to quarantine."""
    place = work_dir(spark, "sales_feed_ingest")
    ingest_feed(spark, read_feed(spark, folder), place)
    return read_release(spark, place)["sales"]


def recover_quarantined(spark: SparkSession, place: str) -> DataFrame:
    """Judge the quarantined lines again, now with dot-decimal amounts; returns those recovered.

    They move from quarantine to sales in one release, so a stopped run moves none of them
    and a repeated one none twice. The other lines stay with their reasons.
    """
    judged = stage(fd.judge_again(read_release(spark, place)["quarantine"], parse_any_decimal), "judged_lines")
    recovered = fd.kept_lines(judged)
    if not recovered.isEmpty():
        release(spark, place, {"quarantine": fd.rejected_lines(judged)}, added={"sales": recovered})
    return recovered


def reprocess_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed, then recover the lines that only a dot-decimal amount kept out."""
    place = work_dir(spark, "feed_quarantine")
    ingest_feed(spark, read_feed(spark, folder), place)
    return recover_quarantined(spark, place)


def clean_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct delivered date text with its timestamp under the day-first rules."""
    return fd.clean_dates(read_feed(spark, folder))


def clean_feed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct delivered amount text with its value under the Turkish number format."""
    return fd.clean_amounts(read_feed(spark, folder))


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return fd.kept_lines(fd.clean_feed(read_feed(spark, folder)))


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines received, copies, kept and rejected lines, delivery times."""
    return fd.file_summary(read_feed(spark, folder), _kept(spark, folder))


def late_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines delivered more than a week after the sale they record."""
    return fd.late_lines(_kept(spark, folder))


def dedupe_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """File lines received more than once, as exact copies or re-deliveries."""
    return fd.repeated_lines(read_feed(spark, folder))


def _int_sql(col: str, data_type: str = "BIGINT") -> str:
    t = f"nullif(trim({col}), '')"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {data_type}) END"


def _date_sql(col: str) -> str:
    t = f"nullif(trim({col}), '')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%d.%m.%Y') "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%d.%m.%Y %H:%M') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d') END")


def _amount_sql(col: str) -> str:
    t = f"nullif(trim({col}), '')"
    value = f"TRY_CAST(replace(replace({t}, '.', ''), ',', '.') AS DECIMAL(38,10))"
    return (f"CASE WHEN regexp_full_match({t}, '-?([0-9]{{1,3}}(\\.[0-9]{{3}})+|[0-9]+)(,[0-9]+)?') "
            f"THEN TRY_CAST(round({value}, 2) AS DECIMAL(18,2)) END")


CLEAN_FEED_DATES_SQL = f"""
SELECT published_text, {_date_sql('published_text')} AS published_at
FROM (SELECT DISTINCT published_text FROM sales_feed WHERE published_text IS NOT NULL)"""

CLEAN_FEED_AMOUNTS_SQL = f"""
SELECT amount_text, {_amount_sql('amount_text')} AS sales_amount
FROM (SELECT DISTINCT amount_text FROM sales_feed WHERE amount_text IS NOT NULL)"""

KEPT_FEED_CTE = f"""
first_copy AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at) AS rn
                 FROM sales_feed) WHERE rn = 1
),
typed AS (
  SELECT file_name, line_no, loaded_at,
         {_int_sql('book_id')} AS book_id, {_int_sql('author_id')} AS author_id,
         {_int_sql('genre_id')} AS genre_id, {_int_sql('language_id')} AS language_id,
         {_int_sql('page_count', 'INTEGER')} AS page_count,
         {_date_sql('published_text')} AS published_at,
         {_int_sql('units_text')} AS units_sold,
         {_amount_sql('amount_text')} AS sales_amount
  FROM first_copy
),
kept AS (
  SELECT * FROM typed
  WHERE book_id IS NOT NULL AND author_id IS NOT NULL AND genre_id IS NOT NULL
    AND language_id IS NOT NULL AND published_at IS NOT NULL AND units_sold IS NOT NULL
    AND sales_amount IS NOT NULL AND units_sold >= 0 AND sales_amount >= 0
)"""

INGEST_SALES_FEED_SQL = "WITH " + KEPT_FEED_CTE + "\nSELECT * FROM kept"

# The same lines once more with the amount read as dot-decimal, where it isn't Turkish.
REPROCESS_FEED_QUARANTINE_SQL = "WITH " + KEPT_FEED_CTE + """,
recovered AS (
  SELECT t.* REPLACE (TRY_CAST(round(TRY_CAST(replace(trim(f.amount_text), ',', '') AS DECIMAL(38,10)), 2)
                               AS DECIMAL(18,2)) AS sales_amount)
  FROM typed t JOIN first_copy f USING (file_name, line_no)
  WHERE t.sales_amount IS NULL
    AND regexp_full_match(trim(f.amount_text), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\\.[0-9]+')
)
SELECT * FROM recovered
WHERE book_id IS NOT NULL AND author_id IS NOT NULL AND genre_id IS NOT NULL AND language_id IS NOT NULL
  AND published_at IS NOT NULL AND units_sold >= 0 AND sales_amount >= 0"""

FEED_FILE_SUMMARY_SQL = "WITH " + KEPT_FEED_CTE + """
SELECT f.file_name, f.n_rows, f.lines, coalesce(k.kept, 0) AS kept,
       f.lines - coalesce(k.kept, 0) AS rejected, f.first_loaded_at, f.last_loaded_at
FROM (SELECT file_name, count(*) AS n_rows, count(DISTINCT line_no) AS lines,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM sales_feed GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS kept FROM kept GROUP BY file_name) k ON k.file_name = f.file_name"""

LATE_FEED_ROWS_SQL = "WITH " + KEPT_FEED_CTE + """
SELECT file_name, line_no, published_at, loaded_at,
       CAST(trunc((epoch_us(loaded_at) - epoch_us(published_at)) / 86400000000.0) AS INTEGER) AS delay_days
FROM kept WHERE epoch_us(loaded_at) - epoch_us(published_at) > 604800000000"""

_TEXTS = ", ".join(schemas.FEED_TEXT_COLUMNS)

DEDUPE_FEED_ROWS_SQL = f"""
SELECT file_name, line_no, count(*) AS copies, count(DISTINCT loaded_at) AS deliveries,
       min(loaded_at) AS first_loaded_at, count(DISTINCT row({_TEXTS})) = 1 AS same_text
FROM sales_feed GROUP BY file_name, line_no HAVING count(*) >= 2"""
