"""Shared pieces of the SQL that states, in plain SQL, what the jobs return.

The SQL runs on an embedded SQL engine over the same tables registered as views
under their names; the tests compare each job with it. Nothing here runs on Spark.
"""

from __future__ import annotations


def unit_price_sql(amount: str = "sales_amount", units: str = "units_sold") -> str:
    """Exact half-away-from-zero rounding of amount / units to cents, in whole-cent integers."""
    cents = f"CAST({amount} * 100 AS BIGINT)"
    return (f"CASE WHEN {units} = 0 THEN NULL ELSE CAST(CAST("
            f"sign({cents}) * sign({units}) * ((2 * abs({cents}) + abs({units})) // (2 * abs({units})))"
            f" AS BIGINT) * 0.01 AS DECIMAL(12,2)) END")


def md5_sql(prefix: str = "") -> str:
    cols = ["title", "author", "genre", "language"]
    parts = [f"coalesce({prefix}{c}, '')" for c in cols]
    parts.append(f"coalesce(CAST({prefix}unit_price AS VARCHAR), '')")
    return f"md5(concat_ws('||', {', '.join(parts)}))"


def sha256_sql(prefix: str = "") -> str:
    return md5_sql(prefix).replace("md5(", "sha256(", 1)


# Sales rows valid under the load's row rules (all ids, date and measures present,
# measures not negative, a (book_id, published_at) pair no other row holds).
VALID_SALES_CTE = """
valid AS (
  SELECT book_id, author_id, genre_id, language_id, page_count, published_at, units_sold, sales_amount
  FROM (SELECT *, count(*) OVER (PARTITION BY book_id, published_at) AS pair_rows FROM book_sales)
  WHERE pair_rows = 1
    AND book_id IS NOT NULL AND author_id IS NOT NULL AND genre_id IS NOT NULL
    AND language_id IS NOT NULL AND published_at IS NOT NULL
    AND units_sold IS NOT NULL AND sales_amount IS NOT NULL
    AND units_sold >= 0 AND sales_amount >= 0
)"""

WIDE_CTE = VALID_SALES_CTE + """,
wide AS (
  SELECT v.book_id, t.title, a.author, g.genre, l.language, v.published_at,
         CAST(year(v.published_at) AS INTEGER) AS pub_year,
         CAST(month(v.published_at) AS INTEGER) AS pub_month,
         v.units_sold, v.sales_amount, """ + unit_price_sql("v.sales_amount", "v.units_sold") + """ AS unit_price
  FROM valid v
  JOIN book_titles t ON t.book_id = v.book_id
  JOIN author_names a ON a.author_id = v.author_id
  JOIN genre_names g ON g.genre_id = v.genre_id
  JOIN language_names l ON l.language_id = v.language_id
)"""

# Valid sales with at least one row in every lookup, each once.
BASE_SALES_CTE = VALID_SALES_CTE + """,
base AS (
  SELECT * FROM valid v
  WHERE EXISTS (SELECT 1 FROM book_titles t WHERE t.book_id = v.book_id)
    AND EXISTS (SELECT 1 FROM author_names a WHERE a.author_id = v.author_id)
    AND EXISTS (SELECT 1 FROM genre_names g WHERE g.genre_id = v.genre_id)
    AND EXISTS (SELECT 1 FROM language_names l WHERE l.language_id = v.language_id)
)"""

SNAPSHOT_CTE = WIDE_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id
           ORDER BY published_at DESC, title ASC NULLS FIRST, author ASC NULLS FIRST) AS rn
  FROM wide
),
snap AS (
  SELECT book_id, title, author, genre, language, unit_price, """ + md5_sql() + """ AS record_hash
  FROM ranked WHERE rn = 1
)"""

CLASSIFIED_CTE = SNAPSHOT_CTE + """,
cur AS (
  SELECT book_id, count(*) AS current_rows, min(record_hash) AS lo, max(record_hash) AS hi
  FROM book_history WHERE is_current GROUP BY book_id
),
cls AS (
  SELECT s.*, CAST(coalesce(c.current_rows, 0) AS BIGINT) AS current_rows,
         CASE WHEN c.current_rows IS NULL THEN 'new'
              WHEN c.lo = s.record_hash AND c.hi = s.record_hash THEN 'unchanged'
              ELSE 'changed' END AS outcome
  FROM snap s LEFT JOIN cur c ON c.book_id = s.book_id
)"""


def upserted_history_sql(run_ts: str) -> str:
    """The whole history after one merge at ``run_ts``."""
    return "WITH " + CLASSIFIED_CTE + f""",
top AS (SELECT coalesce(max(scd_id), 0) AS m FROM book_history)
SELECT h.scd_id, h.book_id, h.title, h.author, h.genre, h.language, h.unit_price, h.record_hash,
       h.effective_from,
       CASE WHEN h.is_current AND ch.book_id IS NOT NULL THEN TIMESTAMP '{run_ts}' ELSE h.effective_to END
         AS effective_to,
       CASE WHEN h.is_current AND ch.book_id IS NOT NULL THEN false ELSE h.is_current END AS is_current
FROM book_history h
LEFT JOIN (SELECT book_id FROM cls WHERE outcome = 'changed') ch ON ch.book_id = h.book_id
UNION ALL
SELECT CAST((SELECT m FROM top) + row_number() OVER (ORDER BY book_id) AS BIGINT), book_id, title,
       author, genre, language, unit_price, record_hash, TIMESTAMP '{run_ts}', CAST(NULL AS TIMESTAMP),
       true
FROM cls WHERE outcome IN ('new', 'changed')"""
