"""Hash-based type 2 slowly changing dimension: snapshot, classify, expire, insert.

The merge is a pure function (history, snapshot, run time) -> new history built
from aggregates and joins; writing it is the caller's single step. Merge rule per
snapshot book:

* no current row -> insert (new);
* some current row's hash differs from the snapshot's -> close every current row
  at the run time and insert (changed);
* otherwise nothing. Books absent from the snapshot stay as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions.hashing import record_hash
from dimflow.functions.timestamps import wall_micros
from dimflow.operators.ids import assign_dense_ids
from dimflow.session import materialize


def ts_literal(ts: dt.datetime | str | Column) -> Column:
    """A run time as a ``timestamp_ntz`` literal."""
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    if isinstance(ts, dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(ts).cast("timestamp_ntz")


def add_record_hash(wide: DataFrame, algorithm: str = "md5") -> DataFrame:
    """Adds the change-detection digest of the tracked columns."""
    return wide.withColumn("record_hash", record_hash(*schemas.TRACKED, algorithm=algorithm))


def latest_per_key(df: DataFrame, key: str | tuple[str, ...], order_desc: str, tie_asc: tuple[str, ...],
                   keep: tuple[str, ...]) -> DataFrame:
    """One row per ``key``, of one column or several: the greatest ``order_desc``, ties to the smallest ``tie_asc``, nulls first.

    A ``min`` over a struct led by the negated order column is a plain aggregate,
    combined map-side, so even a key holding a third of all rows is reduced in
    every task before the shuffle.
    """
    neg = -wall_micros(order_desc)
    best = F.min(F.struct(neg.alias("__o"), *[F.col(c) for c in tie_asc],
                          *[F.col(c) for c in keep if c not in tie_asc]))
    keys = (key,) if isinstance(key, str) else key
    picked = df.groupBy(*keys).agg(best.alias("__best"))
    return picked.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])


def book_snapshot(wide: DataFrame, algorithm: str = "md5") -> DataFrame:
    """The latest wide row per book (ties: smallest title, then author), hashed."""
    snap = latest_per_key(wide, "book_id", "published_at", ("title", "author"),
                          ("title", "author", "genre", "language", "unit_price"))
    return add_record_hash(snap, algorithm).select(*schemas.SNAPSHOT.fieldNames())


def current_versions(history: DataFrame) -> DataFrame:
    """Key and digest of every open version."""
    return history.where(F.col("is_current")).select("scd_id", "book_id", "record_hash")


def classify(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each snapshot book as new, changed or unchanged against the current history rows.

    Current rows are reduced per book to (count, smallest hash, largest hash); all of
    them carry the snapshot hash exactly when both extremes equal it.
    """
    current = (history.where(F.col("is_current")).groupBy("book_id")
               .agg(F.count(F.lit(1)).alias("current_rows"),
                    F.min("record_hash").alias("__lo"), F.max("record_hash").alias("__hi")))
    joined = snapshot.join(current, "book_id", "left")
    same = (F.col("__lo") == F.col("record_hash")) & (F.col("__hi") == F.col("record_hash"))
    outcome = (F.when(F.col("current_rows").isNull(), F.lit("new"))
               .when(F.coalesce(same, F.lit(False)), F.lit("unchanged"))
               .otherwise(F.lit("changed")))
    return (joined.withColumn("outcome", outcome)
            .withColumn("current_rows", F.coalesce(F.col("current_rows"), F.lit(0)).cast("long"))
            .drop("__lo", "__hi"))


def changed_keys(classified: DataFrame) -> DataFrame:
    """Books whose open versions a load closes."""
    return classified.where(F.col("outcome") == "changed").select("book_id")


class RepeatedBooksError(ValueError):
    """A snapshot holds books more than once; ``books`` has their rows and different digests."""

    def __init__(self, examples: list[int], books: DataFrame):
        super().__init__(f"the snapshot repeats books, among them {', '.join(map(str, examples))}")
        self.books = books


def repeated_books(snapshot: DataFrame) -> DataFrame:
    """Books that several snapshot rows hold, with those rows and their different digests."""
    return (snapshot.groupBy("book_id", "record_hash").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("book_id").agg(F.sum("n").alias("snapshot_rows"), F.count("record_hash").alias("distinct_hashes"))
            .where(F.col("snapshot_rows") > 1))


def refuse_repeated_books(snapshot: DataFrame) -> None:
    """Raise ``RepeatedBooksError`` if a book has several rows: one load opens one version a book."""
    repeated = snapshot.groupBy("book_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    examples = [r.book_id for r in repeated.orderBy("book_id").limit(5).collect()]
    if examples:
        raise RepeatedBooksError(examples, repeated_books(snapshot))


def expire(history: DataFrame, keys: DataFrame, run_ts) -> DataFrame:
    """Close the current rows of ``keys`` at the run time; every other row is unchanged."""
    marked = history.join(keys.select("book_id", F.lit(True).alias("__close")), "book_id", "left")
    closing = F.col("is_current") & F.col("__close").isNotNull()
    t = ts_literal(run_ts)
    return marked.select(
        *[F.when(closing, t).otherwise(F.col(c)).alias(c) if c == "effective_to"
          else F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
          else F.col(c) for c in schemas.HISTORY_COLUMNS])


def counts(classified: DataFrame, run_ts) -> DataFrame:
    """New, changed and inserted versions of one load (inserted = new + changed)."""
    new = F.count_if(F.col("outcome") == "new")
    changed = F.count_if(F.col("outcome") == "changed")
    return classified.agg(ts_literal(run_ts).alias("run_ts"), new.alias("new_count"),
                          changed.alias("changed_count"), (new + changed).alias("inserted_count"))


def max_scd_id(history: DataFrame) -> Column:
    """Largest existing surrogate id (0 for an empty history) as a scalar subquery."""
    return history.agg(F.coalesce(F.max("scd_id"), F.lit(0)).cast("long")).scalar()


def versions_to_insert(classified: DataFrame, history: DataFrame, run_ts) -> DataFrame:
    """Snapshot rows of new and changed books as open versions with ids after the largest one."""
    rows = (classified.where(F.col("outcome").isin("new", "changed"))
            .select(*schemas.SNAPSHOT.fieldNames()))
    with_ids = assign_dense_ids(rows, [F.col("book_id")], "scd_id", start=max_scd_id(history))
    return with_ids.select(
        "scd_id", *schemas.SNAPSHOT.fieldNames(),
        ts_literal(run_ts).alias("effective_from"),
        F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        F.lit(True).alias("is_current")).select(*schemas.HISTORY_COLUMNS)


@dataclass
class MergeResult:
    """One load: the whole new history, the part a committed load stores, and its figures."""

    history: DataFrame
    stored_part: DataFrame
    inserted: DataFrame
    classified: DataFrame
    counts: DataFrame


def merge(history: DataFrame, snapshot: DataFrame, run_ts, current: DataFrame | None = None,
          id_source: DataFrame | None = None) -> MergeResult:
    """Apply one load of ``snapshot`` at ``run_ts`` to ``history``.

    Only open versions take part: closed versions pass through untouched and are
    never joined or shuffled. ``current`` (the open versions) and ``id_source`` (rows
    holding the largest id) may be given when the caller keeps them apart from the
    whole history. The classification (one row per snapshot book) is checkpointed
    once because the expiry, the inserts and the counts all read it. A snapshot with
    several rows for a book is refused as a whole.
    """
    history = history.select(*schemas.HISTORY_COLUMNS)
    if current is None:
        current = history.where(F.col("is_current"))
    closed = history.where(~F.col("is_current"))
    classified = materialize(classify(current.select(*schemas.HISTORY_COLUMNS), snapshot))
    refuse_repeated_books(classified)
    expired = expire(current.select(*schemas.HISTORY_COLUMNS), changed_keys(classified), run_ts)
    inserted = versions_to_insert(classified, history if id_source is None else id_source, run_ts)
    # A committed load stores every version that was open before it: still open,
    # or closed by this load; plus the versions it inserts.
    stored = expired.unionByName(inserted)
    return MergeResult(history=closed.unionByName(stored), stored_part=stored,
                       inserted=inserted, classified=classified,
                       counts=counts(classified, run_ts))
