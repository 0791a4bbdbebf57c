"""Warehouse jobs over a folder of tables: the wide table, the star, and one dimension load.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state in plain SQL, over the same tables, what
each job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.operators import quality, scd2, star
from dimflow.operators.history import backdated, rolled_back
from dimflow.plans.sql_fragments import (
    BASE_SALES_CTE, CLASSIFIED_CTE, SNAPSHOT_CTE, WIDE_CTE, md5_sql, sha256_sql,
    unit_price_sql, upserted_history_sql,
)
from dimflow.plans.loads import load_snapshot
from dimflow.session import materialize, work_dir
from dimflow.plans.publish import load_wide_table, publish
from dimflow.sources.committed import HistoryStore, VersionedTable
from dimflow.sources.tables import read_bundle, read_history, read_table, table_path

# The run time of the standard monthly load and of its repeat a month later.
DEFAULT_RUN_TS = "2026-01-01 02:00:00"
RERUN_TS = "2026-02-01 02:00:00"
# The run time of a load that was missed and is made up for later.
MISSED_TS = "2024-06-15 02:00:00"


def wide_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table as a lazy plan (not written)."""
    return star.build_wide(read_bundle(spark, folder))


def build_wide_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales joined with their four lookups, written as the wide table and read back."""
    table = VersionedTable(spark, f"{work_dir(spark, 'wide')}/wide", schemas.WIDE)
    load_wide_table(read_bundle(spark, folder), table)
    return table.read()


BUILD_WIDE_SALES_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM wide"


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact of the star (valid sales matched in every lookup, never multiplied), written."""
    return publish(spark, "fact_sales", star.build_fact_sales(read_bundle(spark, folder)))


BUILD_FACT_SALES_SQL = "WITH " + BASE_SALES_CTE + """
SELECT book_id, CAST(year(published_at) * 10000 + month(published_at) * 100 + day(published_at) AS INTEGER)
         AS date_id, sales_amount, units_sold AS quantity
FROM base"""


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension (one row per calendar date with a wide-table sale), written."""
    return publish(spark, "dim_date", star.build_dim_date(wide_sales(spark, folder)))


BUILD_DIM_DATE_SQL = "WITH " + WIDE_CTE + """
SELECT DISTINCT CAST(year(published_at) * 10000 + month(published_at) * 100 + day(published_at) AS INTEGER)
         AS date_id, CAST(year(published_at) AS INTEGER) AS year,
       CAST(month(published_at) AS INTEGER) AS month, CAST(day(published_at) AS INTEGER) AS day
FROM wide"""


def derive_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Average selling price per unit of every sales row, null for zero units."""
    return star.derive_unit_price(read_table(spark, folder, schemas.SALES_TABLE))


DERIVE_UNIT_PRICE_SQL = f"""
SELECT book_id, published_at, units_sold, sales_amount, {unit_price_sql()} AS unit_price
FROM book_sales WHERE units_sold IS NOT NULL AND sales_amount IS NOT NULL"""


def _hashed_wide(spark: SparkSession, folder: str, algorithm: str) -> DataFrame:
    return scd2.add_record_hash(wide_sales(spark, folder), algorithm).select(
        "book_id", "published_at", "title", "author", "genre", "language", "unit_price",
        "record_hash")


def record_hash_md5(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide row with its MD5 change-detection digest."""
    return _hashed_wide(spark, folder, "md5")


def record_hash_sha256(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide row with the SHA-256 variant of the digest."""
    return _hashed_wide(spark, folder, "sha256")


RECORD_HASH_MD5_SQL = "WITH " + WIDE_CTE + f"""
SELECT book_id, published_at, title, author, genre, language, unit_price, {md5_sql()} AS record_hash
FROM wide"""

RECORD_HASH_SHA256_SQL = "WITH " + WIDE_CTE + f"""
SELECT book_id, published_at, title, author, genre, language, unit_price, {sha256_sql()} AS record_hash
FROM wide"""


def book_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One latest wide row per book, hashed: the input of a dimension load."""
    bundle = read_bundle(spark, folder)
    valid = quality.valid_sales_by_book(bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames()))
    return scd2.book_snapshot(star.build_wide(bundle, star.latest_sales(valid)))


BOOK_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + "\nSELECT * FROM snap"


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Key and digest of every open version of the history."""
    return scd2.current_versions(read_history(spark, folder))


CURRENT_VERSIONS_SQL = "SELECT scd_id, book_id, record_hash FROM book_history WHERE is_current"


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    history = read_history(spark, folder)
    return scd2.classify(history, book_snapshot(spark, folder))


def scd2_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot book as new, changed or unchanged against the current history."""
    return _classified(spark, folder).select("book_id", "record_hash", "current_rows", "outcome")


SCD2_CLASSIFY_SQL = "WITH " + CLASSIFIED_CTE + "\nSELECT book_id, record_hash, current_rows, outcome FROM cls"


def scd2_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose current versions the next load closes."""
    return scd2.changed_keys(_classified(spark, folder))


SCD2_CHANGED_KEYS_SQL = "WITH " + CLASSIFIED_CTE + "\nSELECT book_id FROM cls WHERE outcome = 'changed'"


def scd2_expire(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The history with the current versions of changed books closed at the run time."""
    history = read_history(spark, folder)
    keys = scd2.changed_keys(scd2.classify(history, book_snapshot(spark, folder)))
    return scd2.expire(history, keys, run_ts)


SCD2_EXPIRE_SQL = "WITH " + CLASSIFIED_CTE + f"""
SELECT h.scd_id, h.book_id, h.title, h.author, h.genre, h.language, h.unit_price, h.record_hash,
       h.effective_from,
       CASE WHEN h.is_current AND ch.book_id IS NOT NULL THEN TIMESTAMP '{DEFAULT_RUN_TS}'
            ELSE h.effective_to END AS effective_to,
       CASE WHEN h.is_current AND ch.book_id IS NOT NULL THEN false ELSE h.is_current END AS is_current
FROM book_history h
LEFT JOIN (SELECT book_id FROM cls WHERE outcome = 'changed') ch ON ch.book_id = h.book_id"""


def scd2_assign_ids(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Surrogate ids of the versions to insert, dense after the largest existing id."""
    history = read_history(spark, folder)
    classified = scd2.classify(history, book_snapshot(spark, folder))
    return scd2.versions_to_insert(classified, history, run_ts).select("book_id", "scd_id")


SCD2_ASSIGN_IDS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT book_id, CAST((SELECT coalesce(max(scd_id), 0) FROM book_history)
                     + row_number() OVER (ORDER BY book_id) AS BIGINT) AS scd_id
FROM cls WHERE outcome IN ('new', 'changed')"""


def scd2_counts(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """New, changed and inserted versions of the load, as the audit records them."""
    return scd2.counts(_classified(spark, folder), run_ts)


SCD2_COUNTS_SQL = "WITH " + CLASSIFIED_CTE + f"""
SELECT TIMESTAMP '{DEFAULT_RUN_TS}' AS run_ts,
       CAST(count(*) FILTER (WHERE outcome = 'new') AS BIGINT) AS new_count,
       CAST(count(*) FILTER (WHERE outcome = 'changed') AS BIGINT) AS changed_count,
       CAST(count(*) FILTER (WHERE outcome IN ('new', 'changed')) AS BIGINT) AS inserted_count
FROM cls"""


def _store(spark: SparkSession, folder: str, name: str) -> HistoryStore:
    """A history store in the shared work folder whose base is the folder's stored history."""
    return HistoryStore(spark, f"{work_dir(spark, name)}/book_history",
                        base_path=table_path(folder, "book_history"))


def scd2_upsert(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Merge the latest snapshot of every sold book, commit it as one load, read the history back."""
    store = _store(spark, folder, "scd2_upsert")
    load_snapshot(store, book_snapshot(spark, folder), run_ts)
    return store.read()


SCD2_UPSERT_SQL = upserted_history_sql(DEFAULT_RUN_TS)


def scd2_idempotent_rerun(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                          rerun_ts: str = RERUN_TS) -> DataFrame:
    """Two loads of the same snapshot; the second reports zero changes and writes nothing."""
    store = _store(spark, folder, "scd2_idempotent_rerun")
    snapshot = materialize(book_snapshot(spark, folder))
    load_snapshot(store, snapshot, run_ts)
    second = load_snapshot(store, snapshot, rerun_ts)
    if second.new_count or second.changed_count or second.inserted_count or second.version:
        raise AssertionError(f"a repeated load changed the history: {second}")
    return store.read()


SCD2_IDEMPOTENT_RERUN_SQL = SCD2_UPSERT_SQL


def refuse_repeated_snapshot_books(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Offer the whole wide table as a snapshot; return the repeated books for which the load refuses it."""
    store = _store(spark, folder, "refuse_repeated_snapshot_books")
    snapshot = scd2.add_record_hash(wide_sales(spark, folder)).select(*schemas.SNAPSHOT.fieldNames())
    try:
        load_snapshot(store, snapshot, run_ts)
    except scd2.RepeatedBooksError as refused:
        return refused.books
    return scd2.repeated_books(snapshot)


REFUSE_REPEATED_SNAPSHOT_BOOKS_SQL = "WITH " + WIDE_CTE + f"""
SELECT book_id, count(*) AS snapshot_rows, count(DISTINCT {md5_sql()}) AS distinct_hashes
FROM wide GROUP BY book_id HAVING count(*) > 1"""


def rollback_history_load(spark: SparkSession, folder: str, cut: str = "2025-07-01 00:00:00") -> DataFrame:
    """Undo every load after ``cut``: write the history as it was then, and read it back."""
    return publish(spark, "book_history", rolled_back(read_history(spark, folder), cut))


ROLLBACK_HISTORY_LOAD_SQL = """
SELECT scd_id, book_id, title, author, genre, language, unit_price, record_hash, effective_from,
       CASE WHEN effective_to > TIMESTAMP '2025-07-01' THEN NULL ELSE effective_to END AS effective_to,
       coalesce(effective_to > TIMESTAMP '2025-07-01', false) OR is_current AS is_current
FROM book_history WHERE effective_from IS NULL OR effective_from <= TIMESTAMP '2025-07-01'"""


def backdated_history_load(spark: SparkSession, folder: str, run_ts: str = MISSED_TS) -> DataFrame:
    """Make up for a missed load: fit each book's latest sale before it between the stored versions."""
    bundle = read_bundle(spark, folder)
    valid = quality.valid_sales_by_book(bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames()))
    before = valid.where(F.col("published_at") < scd2.ts_literal(run_ts))
    snapshot = scd2.book_snapshot(star.build_wide(bundle, star.latest_sales(before)))
    return publish(spark, "book_history", backdated(read_history(spark, folder), snapshot, run_ts))


BACKDATED_HISTORY_LOAD_SQL = "WITH " + WIDE_CTE + f""",
snap AS (
  SELECT book_id, title, author, genre, language, unit_price, {md5_sql()} AS record_hash
  FROM wide WHERE published_at < TIMESTAMP '{MISSED_TS}'
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY published_at DESC, title ASC NULLS FIRST,
                             author ASC NULLS FIRST) = 1
),
stored AS (
  SELECT *, effective_from <= TIMESTAMP '{MISSED_TS}'
            AND (effective_to IS NULL OR effective_to > TIMESTAMP '{MISSED_TS}') AS in_force
  FROM book_history
),
changed AS (
  SELECT * FROM snap s
  WHERE NOT EXISTS (SELECT 1 FROM stored h WHERE h.book_id = s.book_id AND in_force)
     OR EXISTS (SELECT 1 FROM stored h WHERE h.book_id = s.book_id AND in_force AND h.record_hash <> s.record_hash)
),
later AS (
  SELECT book_id, min(t) AS t
  FROM (SELECT book_id, effective_from AS t FROM stored UNION ALL SELECT book_id, effective_to FROM stored)
  WHERE t > TIMESTAMP '{MISSED_TS}' GROUP BY book_id
)
SELECT h.scd_id, h.book_id, h.title, h.author, h.genre, h.language, h.unit_price, h.record_hash, h.effective_from,
       CASE WHEN in_force AND c.book_id IS NOT NULL THEN TIMESTAMP '{MISSED_TS}' ELSE h.effective_to END AS effective_to,
       h.is_current AND NOT (in_force AND c.book_id IS NOT NULL) AS is_current
FROM stored h LEFT JOIN changed c ON c.book_id = h.book_id
UNION ALL
SELECT CAST((SELECT coalesce(max(scd_id), 0) FROM book_history) + row_number() OVER (ORDER BY c.book_id) AS BIGINT),
       c.book_id, title, author, genre, language, unit_price, record_hash, TIMESTAMP '{MISSED_TS}', l.t, l.t IS NULL
FROM changed c LEFT JOIN later l ON l.book_id = c.book_id"""


# Column names of the book dimension under SHA-256, by those of the history.
DIM_BOOK_NAMES = {"unit_price": "price", "record_hash": "hash_sha256", "effective_from": "start_date",
                  "effective_to": "end_date", "is_current": "is_active"}


def migrate_dimension_to_sha256(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                                next_ts: str = RERUN_TS) -> DataFrame:
    """Load the history, give it SHA-256 digests, and run the next load on the new dimension.

    Digests are computed from the stored values, so the change of digest alone makes no book
    look changed. dim_book appears with migration and load done; the history stays as it was.
    """
    snapshot = materialize(book_snapshot(spark, folder))
    loaded = scd2.merge(read_history(spark, folder), snapshot, run_ts).history
    moved = scd2.merge(scd2.add_record_hash(loaded, "sha256"), scd2.add_record_hash(snapshot, "sha256"), next_ts)
    order = ["scd_id", "book_id", "title", "author", "genre", "language", *DIM_BOOK_NAMES.values()]
    return publish(spark, "dim_book", moved.history.withColumnsRenamed(DIM_BOOK_NAMES).select(*order))


MIGRATE_DIMENSION_TO_SHA256_SQL = f"""
WITH loaded AS (SELECT * REPLACE ({sha256_sql()} AS record_hash) FROM ({SCD2_UPSERT_SQL})),
snapshot AS (SELECT * REPLACE ({sha256_sql()} AS record_hash) FROM ({BOOK_SNAPSHOT_SQL})),
changed AS (
  SELECT * FROM snapshot s
  WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.is_current AND l.book_id = s.book_id)
     OR EXISTS (SELECT 1 FROM loaded l WHERE l.is_current AND l.book_id = s.book_id AND l.record_hash <> s.record_hash)
)
SELECT l.scd_id, l.book_id, l.title, l.author, l.genre, l.language, l.unit_price AS price, l.record_hash AS hash_sha256,
       l.effective_from AS start_date,
       CASE WHEN l.is_current AND c.book_id IS NOT NULL THEN TIMESTAMP '{RERUN_TS}' ELSE l.effective_to END AS end_date,
       l.is_current AND c.book_id IS NULL AS is_active
FROM loaded l LEFT JOIN changed c ON c.book_id = l.book_id
UNION ALL
SELECT CAST((SELECT max(scd_id) FROM loaded) + row_number() OVER (ORDER BY book_id) AS BIGINT), book_id, title, author,
       genre, language, unit_price, record_hash, TIMESTAMP '{RERUN_TS}', NULL, true
FROM changed"""
