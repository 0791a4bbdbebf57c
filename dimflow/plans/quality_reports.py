"""Data-quality jobs: the gate report and the evidence behind each gate and row rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions import text
from dimflow.operators import quality
from dimflow.operators.ledger import sales_ledger
from dimflow.plans.publish import publish
from dimflow.plans.sql_fragments import WIDE_CTE
from dimflow.sources.tables import read_bundle, read_present_bundle, read_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, schemas.SALES_TABLE)


def _lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_bundle(spark, folder, schemas.LOOKUP_TABLES)


def validate_sales_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Every input gate with its violations, in firing order, marking the one that stops a run."""
    return quality.gate_report(spark, read_present_bundle(spark, folder))


_GATE_ROWS = """(VALUES (1, 'required_tables'), (2, 'required_columns'), (3, 'not_null'),
  (4, 'unique_key'), (5, 'non_negative'), (6, 'coercion'), (7, 'output_grain')) AS g(gate_order, gate)"""

VALIDATE_SALES_BUNDLE_SQL = f"""
WITH grain AS (
  SELECT s.book_id, s.published_at
  FROM book_sales s
  JOIN book_titles t ON t.book_id = s.book_id
  JOIN author_names a ON a.author_id = s.author_id
  JOIN genre_names gn ON gn.genre_id = s.genre_id
  JOIN language_names l ON l.language_id = s.language_id
  GROUP BY s.book_id, s.published_at HAVING count(*) > 1
),
counts AS (
  SELECT 1 AS gate_order, 0 AS violations
  UNION ALL SELECT 2, 0
  UNION ALL SELECT 3, count(*) FROM book_sales
    WHERE book_id IS NULL OR author_id IS NULL OR genre_id IS NULL OR language_id IS NULL
  UNION ALL SELECT 4, count(*) FROM (SELECT book_id, published_at FROM book_sales
    GROUP BY book_id, published_at HAVING count(*) > 1)
  UNION ALL SELECT 5, count(*) FROM book_sales WHERE units_sold < 0 OR sales_amount < 0
  UNION ALL SELECT 6, count(*) FROM book_sales
    WHERE published_at IS NULL OR units_sold IS NULL OR sales_amount IS NULL
  UNION ALL SELECT 7, count(*) FROM grain
),
report AS (
  SELECT CAST(g.gate_order AS INTEGER) AS gate_order, g.gate, CAST(c.violations AS BIGINT) AS violations,
         c.violations = 0 AS passed
  FROM {_GATE_ROWS} JOIN counts c ON c.gate_order = g.gate_order
)
SELECT gate_order, gate, violations, passed,
       gate_order = (SELECT min(gate_order) FROM report WHERE NOT passed) AND NOT passed AS stops_run
FROM report"""


def fk_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows with a null in each foreign key column."""
    return quality.fk_null_counts(_sales(spark, folder))


FK_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows "
    f"FROM book_sales" for c in schemas.ID_COLUMNS)


def unmatched_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact ids without a lookup row, with the sales rows each loses in the star join."""
    return quality.unmatched_fact_keys(_sales(spark, folder), _lookups(spark, folder))


UNMATCHED_FACT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS lookup, s.{id_col} AS missing_id, count(*) AS sale_rows FROM book_sales s "
    f"WHERE s.{id_col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {table} x WHERE x.{id_col} = s.{id_col}) GROUP BY s.{id_col}"
    for table, id_col, _ in schemas.LOOKUPS)


def lookup_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup ids held by several rows, which fan out the star join."""
    return quality.lookup_duplicate_keys(_lookups(spark, folder))


LOOKUP_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS lookup, {id_col} AS id, count(*) AS n_rows, "
    f"count(DISTINCT {name_col}) + max(CASE WHEN {name_col} IS NULL THEN 1 ELSE 0 END) AS names "
    f"FROM {table} WHERE {id_col} IS NOT NULL GROUP BY {id_col} HAVING count(*) >= 2"
    for table, id_col, name_col in schemas.LOOKUPS)


def duplicate_sale_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(book, instant) pairs held by several rows, separating exact copies from corrections."""
    return quality.duplicate_sale_keys(_sales(spark, folder))


_ALL_SALES_COLUMNS = ", ".join(schemas.SALES.fieldNames())

DUPLICATE_SALE_KEYS_SQL = f"""
SELECT book_id, published_at, count(*) AS occurrences,
       count(DISTINCT row({_ALL_SALES_COLUMNS})) AS distinct_rows
FROM book_sales GROUP BY book_id, published_at HAVING count(*) > 1"""


def duplicate_key_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The five smallest duplicated pairs, the sample a failed uniqueness gate reports."""
    return quality.duplicate_key_sample(_sales(spark, folder))


DUPLICATE_KEY_SAMPLE_SQL = """
SELECT book_id, published_at, count(*) AS occurrences
FROM book_sales GROUP BY book_id, published_at HAVING count(*) > 1
ORDER BY book_id ASC NULLS FIRST, published_at ASC NULLS FIRST LIMIT 5"""


def negative_measure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows breaking the non-negative rule on units or amount."""
    return quality.negative_measure_rows(_sales(spark, folder))


NEGATIVE_MEASURE_ROWS_SQL = f"""
SELECT {_ALL_SALES_COLUMNS}, coalesce(units_sold < 0, false) AS negative_units,
       coalesce(sales_amount < 0, false) AS negative_amount
FROM book_sales WHERE units_sold < 0 OR sales_amount < 0"""


def coercion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose date or measures are missing after typing."""
    return quality.coercion_failures(_sales(spark, folder))


COERCION_FAILURES_SQL = f"""
SELECT {_ALL_SALES_COLUMNS},
       list_filter([CASE WHEN published_at IS NULL THEN 'published_at' END,
                    CASE WHEN units_sold IS NULL THEN 'units_sold' END,
                    CASE WHEN sales_amount IS NULL THEN 'sales_amount' END], lambda x: x IS NOT NULL) AS missing
FROM book_sales WHERE published_at IS NULL OR units_sold IS NULL OR sales_amount IS NULL"""


def wide_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs occurring more than once in the star join of all sales rows."""
    return quality.wide_grain_violations(_sales(spark, folder), _lookups(spark, folder))


WIDE_GRAIN_VIOLATIONS_SQL = """
SELECT s.book_id, s.published_at, count(*) AS joined_rows
FROM book_sales s
JOIN book_titles t ON t.book_id = s.book_id
JOIN author_names a ON a.author_id = s.author_id
JOIN genre_names g ON g.genre_id = s.genre_id
JOIN language_names l ON l.language_id = s.language_id
GROUP BY s.book_id, s.published_at HAVING count(*) > 1"""


def reject_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows breaking a row rule, with every reason, written to a quarantine table."""
    return publish(spark, "sales_quarantine", quality.reject_invalid_rows(_sales(spark, folder)))


REASONS_SQL_CTE = f"""
flagged AS (
  SELECT {_ALL_SALES_COLUMNS},
    list_filter([
      CASE WHEN book_id IS NULL OR author_id IS NULL OR genre_id IS NULL OR language_id IS NULL
           THEN 'null_key' END,
      CASE WHEN published_at IS NULL THEN 'null_published_at' END,
      CASE WHEN units_sold IS NULL THEN 'null_units' END,
      CASE WHEN sales_amount IS NULL THEN 'null_amount' END,
      CASE WHEN units_sold < 0 THEN 'negative_units' END,
      CASE WHEN sales_amount < 0 THEN 'negative_amount' END,
      CASE WHEN count(*) OVER (PARTITION BY book_id, published_at) > 1 THEN 'duplicate_key' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM book_sales
)"""

REJECT_INVALID_ROWS_SQL = "WITH " + REASONS_SQL_CTE + "\nSELECT * FROM flagged WHERE len(reasons) > 0"


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected sales rows per reason, the quarantine's monitoring figure."""
    return quality.rejection_reason_counts(quality.reject_invalid_rows(_sales(spark, folder)))


REJECTION_REASON_COUNTS_SQL = "WITH " + REASONS_SQL_CTE + """
SELECT reason, count(*) AS n_rows FROM (SELECT unnest(reasons) AS reason FROM flagged) GROUP BY reason"""


def column_profile_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, distinct values and range of every sales column."""
    return quality.column_profile(_sales(spark, folder).select(*schemas.SALES.fieldNames()))


def _profile_sql(col: str, kind: str) -> str:
    if kind == "ts":
        lo, hi = (f"strftime(min({col}), '%Y-%m-%d %H:%M:%S')", f"strftime(max({col}), '%Y-%m-%d %H:%M:%S')")
    else:
        lo, hi = f"CAST(min({col}) AS VARCHAR)", f"CAST(max({col}) AS VARCHAR)"
    return (f"SELECT '{col}' AS column_name, count(*) AS n_rows, count(*) - count({col}) AS null_rows, "
            f"count(DISTINCT {col}) AS distinct_values, {lo} AS min_value, {hi} AS max_value "
            f"FROM book_sales")


COLUMN_PROFILE_SALES_SQL = "\nUNION ALL\n".join(
    _profile_sql(f.name, "ts" if f.name == "published_at" else "plain") for f in schemas.SALES.fields)


def _lookup_names(spark: SparkSession, folder: str) -> DataFrame:
    parts = [read_table(spark, folder, table).select(
        F.lit(table).alias("lookup"), F.col(id_col).alias("id"), F.col(name_col).alias("name"))
        for table, id_col, name_col in schemas.LOOKUPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_lookup_names(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup names in NFC form with trimmed, collapsed white space; empty as null; case kept."""
    return _lookup_names(spark, folder).withColumn("clean_name", text.clean_name("name"))


def _clean_sql(col: str) -> str:
    squeezed = (f"regexp_replace(regexp_replace(nfc_normalize({col}), '^\\s+|\\s+$', '', 'g'), "
                f"'\\s+', ' ', 'g')")
    return f"nullif({squeezed}, '')"


def _match_key_sql(col: str) -> str:
    return f"lower(translate({_clean_sql(col)}, 'İI', 'iı'))"


NORMALIZE_LOOKUP_NAMES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS lookup, {id_col} AS id, {name_col} AS name, {_clean_sql(name_col)} AS clean_name "
    f"FROM {table}" for table, id_col, name_col in schemas.LOOKUPS)


def _name_groups(df: DataFrame, id_col: str, name_col: str, count_name: str) -> DataFrame:
    keyed = df.select(id_col, name_col, text.match_key(name_col).alias("match_key"))
    return (keyed.where(F.col("match_key").isNotNull()).groupBy("match_key")
            .agg(F.count_distinct(name_col).alias("variants"),
                 F.count_distinct(id_col).alias(count_name))
            .where((F.col("variants") >= 2) | (F.col(count_name) >= 2)))


def normalized_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that differ only by case, spacing or Unicode form, grouped under one key."""
    return _name_groups(read_table(spark, folder, "book_titles"), "book_id", "title", "books")


def normalized_author_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Authors recorded under several ids or spellings that differ only by case, spacing or form."""
    return _name_groups(read_table(spark, folder, "author_names"), "author_id", "author", "authors")


def _groups_sql(table: str, id_col: str, name_col: str, count_name: str) -> str:
    return f"""
SELECT match_key, count(DISTINCT {name_col}) AS variants, count(DISTINCT {id_col}) AS {count_name}
FROM (SELECT {id_col}, {name_col}, {_match_key_sql(name_col)} AS match_key FROM {table})
WHERE match_key IS NOT NULL GROUP BY match_key
HAVING count(DISTINCT {name_col}) >= 2 OR count(DISTINCT {id_col}) >= 2"""


NORMALIZED_TITLE_GROUPS_SQL = _groups_sql("book_titles", "book_id", "title", "books")
NORMALIZED_AUTHOR_GROUPS_SQL = _groups_sql("author_names", "author_id", "author", "authors")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every sales row and its money, per month: loaded, rejected or lost at a lookup."""
    return sales_ledger(_sales(spark, folder), _lookups(spark, folder))


LOAD_RECONCILIATION_SQL = "WITH " + WIDE_CTE + """,
judged AS (
  SELECT year(published_at) AS y, month(published_at) AS m, sales_amount AS amount,
         CASE WHEN pair_rows > 1 OR book_id IS NULL OR author_id IS NULL OR genre_id IS NULL OR language_id IS NULL
                OR published_at IS NULL OR units_sold IS NULL OR sales_amount IS NULL
                OR units_sold < 0 OR sales_amount < 0 THEN 'rejected'
              WHEN book_id IN (SELECT book_id FROM book_titles) AND author_id IN (SELECT author_id FROM author_names)
               AND genre_id IN (SELECT genre_id FROM genre_names)
               AND language_id IN (SELECT language_id FROM language_names) THEN 'loaded' ELSE 'unmatched' END AS class
  FROM (SELECT *, count(*) OVER (PARTITION BY book_id, published_at) AS pair_rows FROM book_sales)
),
wide_months AS (SELECT pub_year AS y, pub_month AS m, count(*) AS n FROM wide GROUP BY ALL)
SELECT CAST(j.y AS INTEGER) AS pub_year, CAST(j.m AS INTEGER) AS pub_month, count(*) AS extracted_rows,
       count(*) FILTER (class = 'rejected') AS rejected_rows, count(*) FILTER (class = 'unmatched') AS unmatched_rows,
       count(*) FILTER (class = 'loaded') AS loaded_rows, coalesce(any_value(w.n), 0) AS wide_rows,
       coalesce(sum(amount), 0) AS extracted_amount, coalesce(sum(amount) FILTER (class = 'rejected'), 0) AS rejected_amount,
       coalesce(sum(amount) FILTER (class = 'unmatched'), 0) AS unmatched_amount,
       coalesce(sum(amount) FILTER (class = 'loaded'), 0) AS loaded_amount
FROM judged j LEFT JOIN wide_months w ON w.y = j.y AND w.m = j.m
GROUP BY j.y, j.m"""
