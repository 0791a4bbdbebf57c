"""Jobs over the versioned book dimension: point-in-time reads, audits, repairs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.operators import history as h
from dimflow.operators.quality import valid_sales
from dimflow.plans.publish import publish
from dimflow.plans.sql_fragments import VALID_SALES_CTE, md5_sql
from dimflow.sources.tables import read_history, read_table

# Standard report instants.
AS_OF_TS = "2024-07-01 00:00:00"
PRICE_CHANGE_FROM_TS = "2024-01-01 00:00:00"
PRICE_CHANGE_TO_TS = "2025-01-01 00:00:00"
DIFF_FROM_TS = "2025-01-01 00:00:00"
DIFF_TO_TS = "2025-12-15 00:00:00"
INFLATION_FROM = "2022-01-01"
INFLATION_TO = "2026-01-01"
STALE_CUTOFF_TS = "2025-01-01 00:00:00"

_H_COLS = ", ".join(schemas.HISTORY_COLUMNS)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_sales(read_table(spark, folder, "book_sales").select(*schemas.SALES.fieldNames()))


def _valid_at_sql(t: str, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"({p}effective_from <= {t} AND ({p}effective_to IS NULL OR {t} < {p}effective_to))"


def history_as_of(spark: SparkSession, folder: str, t: str = AS_OF_TS) -> DataFrame:
    """The book dimension as it stood at a past instant."""
    return h.as_of(read_history(spark, folder), t)


HISTORY_AS_OF_SQL = (f"SELECT {_H_COLS} FROM book_history WHERE "
                     + _valid_at_sql(f"TIMESTAMP '{AS_OF_TS}'"))


def sales_with_version_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid sale with every book version valid when it was published (or none)."""
    sales = _valid(spark, folder).select("book_id", "published_at", "units_sold", "sales_amount")
    versions = read_history(spark, folder).withColumnRenamed("unit_price", "hist_unit_price")
    return h.versions_at_sale(sales, versions, ("scd_id", "title", "hist_unit_price"))


SALES_WITH_VERSION_AT_SALE_SQL = "WITH " + VALID_SALES_CTE + """
SELECT v.book_id, v.published_at, v.units_sold, v.sales_amount, h.scd_id, h.title,
       h.unit_price AS hist_unit_price
FROM valid v LEFT JOIN book_history h
  ON h.book_id = v.book_id AND """ + _valid_at_sql("v.published_at", "h")


def price_change_report(spark: SparkSession, folder: str, t1: str = PRICE_CHANGE_FROM_TS,
                        t2: str = PRICE_CHANGE_TO_TS) -> DataFrame:
    """Books whose stored price changed between two instants, with both versions."""
    return h.price_change_report(read_history(spark, folder), t1, t2)


def _single_at_sql(t: str, suffix: str) -> str:
    return f"""
  SELECT book_id, max(scd_id) AS scd_id_{suffix}, max(title) AS title_{suffix},
         max(unit_price) AS price_{suffix}
  FROM book_history WHERE {_valid_at_sql(f"TIMESTAMP '{t}'")}
  GROUP BY book_id HAVING count(*) = 1"""


PRICE_CHANGE_REPORT_SQL = f"""
WITH a AS ({_single_at_sql(PRICE_CHANGE_FROM_TS, 'before')}),
b AS ({_single_at_sql(PRICE_CHANGE_TO_TS, 'after')})
SELECT a.book_id, scd_id_before, title_before, price_before, scd_id_after, title_after, price_after
FROM a JOIN b ON a.book_id = b.book_id
WHERE scd_id_before <> scd_id_after AND price_before IS DISTINCT FROM price_after"""


def version_counts_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """Versions and open versions per book."""
    return h.version_counts_per_book(read_history(spark, folder))


VERSION_COUNTS_PER_BOOK_SQL = """
SELECT book_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions,
       min(effective_from) AS first_from, max(effective_from) AS last_from
FROM book_history GROUP BY book_id"""


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every book breaking a law of the type 2 history, with the law broken."""
    return h.integrity_problems(read_history(spark, folder))


_SAME_VALUES_SQL = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in h.VALUE_COLUMNS)
_NON_EMPTY = "({p}.effective_to IS NULL OR {p}.effective_to > {p}.effective_from)"

HISTORY_INTEGRITY_AUDIT_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY effective_from, scd_id) AS rn FROM book_history
),
problems AS (
  SELECT book_id, 'several_current' AS problem FROM book_history WHERE is_current
    GROUP BY book_id HAVING count(*) >= 2
  UNION ALL SELECT book_id, 'flag_mismatch' FROM book_history
    WHERE (is_current AND effective_to IS NOT NULL) OR (NOT is_current AND effective_to IS NULL)
  UNION ALL SELECT book_id, 'bad_interval' FROM book_history WHERE effective_to <= effective_from
  UNION ALL SELECT a.book_id, 'overlap' FROM book_history a JOIN book_history b
    ON a.book_id = b.book_id AND a.scd_id < b.scd_id
    WHERE {_NON_EMPTY.format(p='a')} AND {_NON_EMPTY.format(p='b')}
      AND a.effective_from < coalesce(b.effective_to, TIMESTAMP '9999-12-31 23:59:59')
      AND b.effective_from < coalesce(a.effective_to, TIMESTAMP '9999-12-31 23:59:59')
  UNION ALL SELECT a.book_id, 'repeated_values' FROM o a JOIN o b
    ON a.book_id = b.book_id AND b.rn = a.rn + 1 WHERE {_SAME_VALUES_SQL}
  UNION ALL SELECT book_id, 'bad_hash' FROM book_history WHERE record_hash IS DISTINCT FROM {md5_sql()}
)
SELECT DISTINCT book_id, problem FROM problems"""


def price_hold_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days each stored version held before it was replaced."""
    return h.price_hold_durations(read_history(spark, folder))


PRICE_HOLD_DURATIONS_SQL = """
SELECT scd_id, book_id, unit_price,
       CAST(trunc((epoch_us(effective_to) - epoch_us(effective_from)) / 86400000000.0) AS INTEGER)
         AS held_days
FROM book_history"""


def revenue_by_historical_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by the genre each book carried when its sale was published."""
    sales = _valid(spark, folder).select("book_id", "published_at", "sales_amount")
    tagged = h.latest_version_at_sale(sales, read_history(spark, folder), ("scd_id", "genre"))
    return (tagged.groupBy(F.year("published_at").cast("int").alias("year"), "genre")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("sales_amount").cast(schemas.TOTAL).alias("revenue")))


_LATEST_VERSION_CTE = VALID_SALES_CTE + """,
m AS (
  SELECT v.*, h.genre, h.unit_price AS list_price,
         row_number() OVER (PARTITION BY v.book_id, v.published_at ORDER BY h.scd_id DESC NULLS LAST) AS rn
  FROM valid v LEFT JOIN book_history h ON h.book_id = v.book_id AND """ + _valid_at_sql(
    "v.published_at", "h") + """
)"""

REVENUE_BY_HISTORICAL_GENRE_SQL = "WITH " + _LATEST_VERSION_CTE + """
SELECT CAST(year(published_at) AS INTEGER) AS year, genre, count(*) AS sales,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue
FROM m WHERE rn = 1 GROUP BY 1, 2"""


def discount_vs_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """What buyers paid per unit against the dimension's price valid at the sale."""
    sales = (_valid(spark, folder).where(F.col("units_sold") > 0)
             .select("book_id", "published_at", "units_sold", "sales_amount"))
    tagged = h.latest_version_at_sale(sales, read_history(spark, folder),
                                      ("scd_id", "genre", "unit_price"))
    priced = tagged.where(F.col("unit_price") > 0)
    paid = F.sum("sales_amount").cast(schemas.TOTAL)
    listed = F.sum(F.col("units_sold") * F.col("unit_price")).cast(schemas.TOTAL)
    return (priced.groupBy("genre", F.year("published_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("sales"), paid.alias("paid"), listed.alias("list_value"))
            .withColumn("paid_ratio", F.col("paid").cast("double") / F.col("list_value").cast("double")))


DISCOUNT_VS_LIST_PRICE_SQL = "WITH " + _LATEST_VERSION_CTE + """
SELECT genre, CAST(year(published_at) AS INTEGER) AS year, count(*) AS sales,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS paid,
       CAST(sum(units_sold * list_price) AS DECIMAL(28,2)) AS list_value,
       CAST(sum(sales_amount) AS DOUBLE) / CAST(sum(units_sold * list_price) AS DOUBLE) AS paid_ratio
FROM m WHERE rn = 1 AND units_sold > 0 AND list_price > 0 GROUP BY 1, 2"""


def snapshot_diff_between_loads(spark: SparkSession, folder: str, t1: str = DIFF_FROM_TS,
                                t2: str = DIFF_TO_TS) -> DataFrame:
    """Each book as added, removed, changed or unchanged between two instants."""
    return h.snapshot_diff(read_history(spark, folder), t1, t2)


SNAPSHOT_DIFF_BETWEEN_LOADS_SQL = f"""
WITH v AS (
  SELECT book_id, record_hash, {_valid_at_sql(f"TIMESTAMP '{DIFF_FROM_TS}'")} AS a,
         {_valid_at_sql(f"TIMESTAMP '{DIFF_TO_TS}'")} AS b
  FROM book_history
),
per AS (
  SELECT book_id, list_sort(list_distinct(list(record_hash) FILTER (WHERE a))) AS h1,
         list_sort(list_distinct(list(record_hash) FILTER (WHERE b))) AS h2,
         count(*) FILTER (WHERE a) AS versions_before, count(*) FILTER (WHERE b) AS versions_after
  FROM v WHERE a OR b GROUP BY book_id
)
SELECT book_id,
       CASE WHEN versions_before = 0 THEN 'added' WHEN versions_after = 0 THEN 'removed'
            WHEN h1 = h2 THEN 'unchanged' ELSE 'changed' END AS status,
       versions_before, versions_after
FROM per"""


def stale_current_books(spark: SparkSession, folder: str, cutoff: str = STALE_CUTOFF_TS) -> DataFrame:
    """Open versions of books without a sale since the cut-off (deletes are never detected)."""
    return h.stale_current_books(read_history(spark, folder), read_table(spark, folder, "book_sales"),
                                 cutoff)


STALE_CURRENT_BOOKS_SQL = f"""
SELECT h.scd_id, h.book_id, h.effective_from, s.last_sale
FROM book_history h
LEFT JOIN (SELECT book_id, max(published_at) AS last_sale FROM book_sales
           WHERE book_id IS NOT NULL GROUP BY book_id) s ON s.book_id = h.book_id
WHERE h.is_current AND (s.last_sale IS NULL OR s.last_sale < TIMESTAMP '{STALE_CUTOFF_TS}')"""


def history_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Versions inserted and closed, and books touched, at each load instant of the history."""
    return h.load_summary(read_history(spark, folder))


HISTORY_LOAD_SUMMARY_SQL = """
SELECT load_ts, CAST(sum(ins) AS BIGINT) AS inserted, CAST(sum(cls) AS BIGINT) AS closed,
       count(DISTINCT book_id) AS books
FROM (SELECT effective_from AS load_ts, book_id, 1 AS ins, 0 AS cls FROM book_history
      UNION ALL
      SELECT effective_to, book_id, 0, 1 FROM book_history WHERE effective_to IS NOT NULL)
GROUP BY load_ts"""


def collapse_redundant_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The history with consecutive versions of identical stored values merged, committed."""
    return publish(spark, "book_history_collapsed", h.collapse_redundant_versions(read_history(spark, folder)))


_LAGS = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in ("scd_id",) + h.VALUE_COLUMNS)
_SAME_AS_PREV = " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in h.VALUE_COLUMNS)

COLLAPSE_REDUNDANT_VERSIONS_SQL = f"""
WITH o AS (
  SELECT *, {_LAGS} FROM book_history
  WINDOW w AS (PARTITION BY book_id ORDER BY effective_from, scd_id)
),
s AS (SELECT *, CASE WHEN p_scd_id IS NULL OR NOT ({_SAME_AS_PREV}) THEN 1 ELSE 0 END AS st FROM o),
r AS (SELECT *, sum(st) OVER (PARTITION BY book_id ORDER BY effective_from, scd_id
                              ROWS UNBOUNDED PRECEDING) AS run FROM s),
f AS (
  SELECT *, row_number() OVER (PARTITION BY book_id, run ORDER BY effective_from, scd_id) AS rf,
         row_number() OVER (PARTITION BY book_id, run ORDER BY effective_from DESC, scd_id DESC) AS rl
  FROM r
)
SELECT a.scd_id, a.book_id, a.title, a.author, a.genre, a.language, a.unit_price, a.record_hash,
       a.effective_from, b.effective_to, b.is_current
FROM f a JOIN f b ON a.book_id = b.book_id AND a.run = b.run AND a.rf = 1 AND b.rl = 1"""


def repair_duplicate_current(spark: SparkSession, folder: str) -> DataFrame:
    """The history with one open version per book (the largest id stays open), committed."""
    return publish(spark, "book_history_repaired", h.repair_duplicate_current(read_history(spark, folder)))


REPAIR_DUPLICATE_CURRENT_SQL = """
WITH k AS (
  SELECT book_id, max(scd_id) AS keep_id FROM book_history WHERE is_current
  GROUP BY book_id HAVING count(*) > 1
),
kf AS (SELECT k.book_id, k.keep_id, h.effective_from AS keep_from
       FROM k JOIN book_history h ON h.scd_id = k.keep_id)
SELECT h.scd_id, h.book_id, h.title, h.author, h.genre, h.language, h.unit_price, h.record_hash,
       h.effective_from,
       CASE WHEN h.is_current AND kf.keep_id IS NOT NULL AND h.scd_id <> kf.keep_id THEN kf.keep_from
            ELSE h.effective_to END AS effective_to,
       CASE WHEN h.is_current AND kf.keep_id IS NOT NULL AND h.scd_id <> kf.keep_id THEN false
            ELSE h.is_current END AS is_current
FROM book_history h LEFT JOIN kf ON kf.book_id = h.book_id"""


def rehash_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored digest against the digest recomputed from the stored values."""
    return h.rehash(read_history(spark, folder))


REHASH_HISTORY_SQL = f"""
SELECT scd_id, book_id, record_hash AS stored_hash, {md5_sql()} AS computed_hash,
       coalesce(record_hash = {md5_sql()}, false) AS matches
FROM book_history"""


def current_book_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One open version per book for reporting."""
    return h.current_book_dimension(read_history(spark, folder))


CURRENT_BOOK_DIMENSION_SQL = f"""
SELECT {_H_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY scd_id DESC) AS rn
  FROM book_history WHERE is_current)
WHERE rn = 1"""


def price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue of a book in the 90 days before and after each of its price changes."""
    return h.sales_around(h.price_changes(read_history(spark, folder)), _valid(spark, folder))


PRICE_CHANGE_EFFECT_SQL = "WITH " + VALID_SALES_CTE + """,
versions AS (
  SELECT book_id, effective_from AS changed_at, unit_price AS new_price FROM book_history
  QUALIFY row_number() OVER (PARTITION BY book_id, effective_from ORDER BY scd_id DESC) = 1
),
changes AS (
  SELECT * FROM (SELECT *, lag(new_price) OVER (PARTITION BY book_id ORDER BY changed_at) AS old_price FROM versions)
  WHERE old_price <> new_price
)
SELECT c.book_id, c.changed_at, c.old_price, c.new_price,
       CAST(coalesce(sum(units_sold) FILTER (WHERE published_at < changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE published_at < changed_at), 0) AS DECIMAL(28,2)) AS revenue_before,
       CAST(coalesce(sum(units_sold) FILTER (WHERE published_at >= changed_at), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE published_at >= changed_at), 0) AS DECIMAL(28,2)) AS revenue_after
FROM changes c LEFT JOIN valid v ON v.book_id = c.book_id
  AND v.published_at >= c.changed_at - INTERVAL 90 DAY AND v.published_at < c.changed_at + INTERVAL 90 DAY
GROUP BY ALL"""


def repair_book_history(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the whole history so that it keeps its own laws; write it and read it back."""
    return publish(spark, "book_history", h.repaired(read_history(spark, folder)))


REPAIR_BOOK_HISTORY_SQL = f"""
WITH single AS (
  SELECT * FROM book_history QUALIFY row_number() OVER (PARTITION BY book_id, effective_from ORDER BY scd_id DESC) = 1
),
kept AS (
  SELECT * FROM single WINDOW w AS (PARTITION BY book_id ORDER BY effective_from)
  QUALIFY lag(scd_id) OVER w IS NULL OR row(title, author, genre, language, unit_price)
          IS DISTINCT FROM lag(row(title, author, genre, language, unit_price)) OVER w
)
SELECT scd_id, book_id, title, author, genre, language, unit_price, {md5_sql()} AS record_hash, effective_from,
       lead(effective_from) OVER w AS effective_to, lead(effective_from) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY book_id ORDER BY effective_from)"""


def book_price_inflation(spark: SparkSession, folder: str, first_month: str = INFLATION_FROM,
                         last_month: str = INFLATION_TO) -> DataFrame:
    """Yearly book price inflation per genre and month, as the mean ratio of each book's own prices."""
    return h.yearly_price_change(read_history(spark, folder), first_month, last_month)


BOOK_PRICE_INFLATION_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '{INFLATION_FROM}', DATE '{INFLATION_TO}', INTERVAL 1 MONTH)) AS DATE) AS month
),
now AS (
  SELECT m.month, h.* FROM months m JOIN book_history h ON {_valid_at_sql('m.month', 'h')}
  QUALIFY count(*) OVER (PARTITION BY m.month, book_id) = 1
),
before AS (
  SELECT m.month, h.* FROM months m JOIN book_history h ON {_valid_at_sql("(m.month - INTERVAL 1 YEAR)", 'h')}
  QUALIFY count(*) OVER (PARTITION BY m.month, book_id) = 1
)
SELECT n.month, n.genre, count(*) AS books, count(*) FILTER (n.unit_price > b.unit_price) AS raised,
       exp(avg(ln(CAST(n.unit_price AS DOUBLE) / CAST(b.unit_price AS DOUBLE)))) AS price_ratio
FROM now n JOIN before b ON b.month = n.month AND b.book_id = n.book_id
WHERE n.unit_price > 0 AND b.unit_price > 0 GROUP BY n.month, n.genre"""
