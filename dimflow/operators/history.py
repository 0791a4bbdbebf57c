"""Reads and repairs of the type 2 book history.

Validity intervals are half-open, ``[effective_from, effective_to)``, with a null
end open. Windows here are partitioned by book; a book has at most one version
per load, so a window partition is bounded by the number of loads, not by data.
Joins of sales to versions are equi-joins on the book with the interval as a
filter; adaptive execution splits the partition of a hot book.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions.hashing import record_hash
from dimflow.functions.timestamps import whole_days_between
from dimflow.operators.ids import assign_dense_ids
from dimflow.operators.scd2 import max_scd_id, refuse_repeated_books, ts_literal
from dimflow.session import materialize

VALUE_COLUMNS = ("title", "author", "genre", "language", "unit_price")


def valid_at(t: Column, start: Column = None, end: Column = None) -> Column:
    """True for versions whose half-open interval [start, end) contains ``t``."""
    start = F.col("effective_from") if start is None else start
    end = F.col("effective_to") if end is None else end
    return (start <= t) & (end.isNull() | (t < end))


def as_of(history: DataFrame, t) -> DataFrame:
    """The rows valid at instant ``t``."""
    return history.where(valid_at(ts_literal(t)))


def _versions(history: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return history.select(F.col("book_id").alias("__h_book"),
                          F.col("effective_from").alias("__h_from"),
                          F.col("effective_to").alias("__h_to"), *cols)


def versions_at_sale(sales: DataFrame, history: DataFrame, cols: tuple[str, ...],
                     how: str = "left") -> DataFrame:
    """Each sale paired with every version of its book valid at ``published_at``."""
    h = _versions(history, cols)
    cond = ((F.col("book_id") == F.col("__h_book"))
            & valid_at(F.col("published_at"), F.col("__h_from"), F.col("__h_to")))
    return sales.join(h, cond, how).drop("__h_book", "__h_from", "__h_to")


def disjoint_versions(history: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Intervals per book that do not overlap, each with the valid version of largest ``scd_id``.

    Returns book_id, effective_from, effective_to and ``__v``, a struct of scd_id and
    ``cols``. A book has at most one version per load, which bounds its list.
    """
    version = F.struct("scd_id", *cols, F.col("effective_from").alias("__from"), F.col("effective_to").alias("__to"))
    books = history.groupBy("book_id").agg(F.collect_list(version).alias("__all"))
    edges = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.transform(
        "__all", lambda v: F.array(v["__from"], v["__to"]))))))

    def piece(start: Column, i: Column) -> Column:
        valid = F.filter("__all", lambda v: valid_at(start, v["__from"], v["__to"]))
        return F.struct(start.alias("effective_from"), F.get("__edges", i + 1).alias("effective_to"),
                        F.array_max(valid).alias("__v"))

    return (books.withColumn("__edges", edges).select("book_id", F.inline(F.transform("__edges", piece)))
            .where(F.col("__v").isNotNull()))


def latest_version_at_sale(sales: DataFrame, history: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Each sale with the valid version of largest ``scd_id``.

    A sale with no valid version keeps null version columns. Sales meet intervals that do
    not overlap, so they are not grouped again and a hot book's join can be split.
    """
    keep = tuple(c for c in cols if c != "scd_id")
    paired = versions_at_sale(sales, disjoint_versions(history, keep), ("__v",))
    return paired.select(*sales.columns, *[F.col(f"__v.{c}").alias(c) for c in ("scd_id",) + keep])


def rolled_back(history: DataFrame, cut) -> DataFrame:
    """The history as it was after the last load up to ``cut``.

    Versions that start later are gone and those closed later are open again; every other
    row stays as stored.
    """
    t = ts_literal(cut)
    reopened = F.coalesce(F.col("effective_to") > t, F.lit(False))
    kept = history.where(F.coalesce(F.col("effective_from") <= t, F.lit(True)))
    return kept.withColumns({"effective_to": F.when(~reopened, F.col("effective_to")),
                             "is_current": reopened | F.col("is_current")})


def backdated(history: DataFrame, snapshot: DataFrame, run_ts) -> DataFrame:
    """The history after a load of ``snapshot`` that comes late: at ``run_ts``, between stored versions.

    A book changes unless all its versions in force at that time have the snapshot's digest.
    Those versions then end at ``run_ts`` and the snapshot's version starts; it ends when the
    next stored version starts or ends. All other rows stay as stored, so the same load
    again changes nothing.
    """
    t = ts_literal(run_ts)
    in_force = valid_at(t)
    later = [F.min(F.when(F.col(c) > t, F.col(c))) for c in ("effective_from", "effective_to")]
    stored = history.groupBy("book_id").agg(
        F.min(F.when(in_force, F.col("record_hash"))).alias("__low"),
        F.max(F.when(in_force, F.col("record_hash"))).alias("__high"),
        F.least(*later).alias("effective_to"))
    same = (F.col("__low") == F.col("record_hash")) & (F.col("__high") == F.col("record_hash"))
    judged = materialize(snapshot.join(stored, "book_id", "left")
                         .withColumn("__same", F.coalesce(same, F.lit(False))).drop("__low", "__high"))
    refuse_repeated_books(judged)
    changed = judged.where(~F.col("__same"))
    ending = F.col("__changed").isNotNull() & in_force
    kept = history.join(changed.select("book_id", F.lit(True).alias("__changed")), "book_id", "left").withColumns({
        "effective_to": F.when(ending, t).otherwise(F.col("effective_to")),
        "is_current": F.col("is_current") & ~ending})
    fitted = assign_dense_ids(changed, [F.col("book_id")], "scd_id", start=max_scd_id(history)).withColumns({
        "effective_from": t, "is_current": F.col("effective_to").isNull()})
    return kept.select(*schemas.HISTORY_COLUMNS).unionByName(fitted.select(*schemas.HISTORY_COLUMNS))


def version_counts_per_book(history: DataFrame) -> DataFrame:
    """Versions, open versions and first and last start per book."""
    return history.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("open_versions"),
        F.min("effective_from").alias("first_from"),
        F.max("effective_from").alias("last_from"))


def price_hold_durations(history: DataFrame) -> DataFrame:
    """Whole days each version held; null while it is open."""
    return history.select(
        "scd_id", "book_id", "unit_price",
        whole_days_between("effective_from", "effective_to").cast("int").alias("held_days"))


def current_book_dimension(history: DataFrame) -> DataFrame:
    """One open version per book: among its current rows, the largest ``scd_id``."""
    best = F.max(F.struct(*[F.col(c) for c in schemas.HISTORY_COLUMNS]))
    # The grouped book_id itself is kept: joins by book then find the rows dealt out already.
    return (history.where(F.col("is_current")).groupBy("book_id").agg(best.alias("__v"))
            .select(*["book_id" if c == "book_id" else F.col(f"__v.{c}").alias(c) for c in schemas.HISTORY_COLUMNS]))


def rehash(history: DataFrame) -> DataFrame:
    """Stored digest against the digest recomputed from the stored values."""
    computed = record_hash(*schemas.TRACKED)
    return history.select(
        "scd_id", "book_id", F.col("record_hash").alias("stored_hash"),
        computed.alias("computed_hash"),
        F.coalesce(F.col("record_hash") == computed, F.lit(False)).alias("matches"))


def _same_values(prev_prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"{prev_prefix}{c}")) for c in VALUE_COLUMNS])


def _by_book() -> Window:
    return Window.partitionBy("book_id").orderBy("effective_from", "scd_id")


def integrity_problems(history: DataFrame) -> DataFrame:
    """(book_id, problem) for every law of the history a book breaks."""
    w = _by_book()
    end_or_max = F.coalesce(F.col("effective_to"), F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"))
    non_empty = F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from"))
    running_end = F.max(F.when(non_empty, end_or_max)).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    rows = history.select(
        "book_id", "scd_id", "effective_from", "effective_to", "is_current", "record_hash",
        *VALUE_COLUMNS,
        *[F.lag(c).over(w).alias(f"__p_{c}") for c in VALUE_COLUMNS],
        F.lag("scd_id").over(w).alias("__p_scd"),
        running_end.alias("__prev_end"),
        non_empty.alias("__non_empty"))
    row_flags = {
        "flag_mismatch": (F.col("is_current") & F.col("effective_to").isNotNull())
        | (~F.col("is_current") & F.col("effective_to").isNull()),
        "bad_interval": F.col("effective_to") <= F.col("effective_from"),
        "overlap": F.col("__non_empty") & (F.col("__prev_end") > F.col("effective_from")),
        "repeated_values": F.col("__p_scd").isNotNull() & _same_values("__p_"),
        "bad_hash": ~F.coalesce(F.col("record_hash") == record_hash(*schemas.TRACKED), F.lit(False)),
    }
    flagged = rows.select("book_id", "is_current", *[
        F.coalesce(c, F.lit(False)).alias(name) for name, c in row_flags.items()])
    per_book = flagged.groupBy("book_id").agg(
        (F.count_if(F.col("is_current")) >= 2).alias("several_current"),
        *[F.max(F.col(name)).alias(name) for name in row_flags])
    names = ["several_current"] + list(row_flags)
    problems = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]))
    return per_book.select("book_id", F.explode(problems).alias("problem"))


def collapse_redundant_versions(history: DataFrame) -> DataFrame:
    """Merge each run of consecutive versions with equal stored values into its first row.

    The merged row keeps the first row's columns and takes ``effective_to`` and
    ``is_current`` from the run's last row.
    """
    w = _by_book()
    starts_run = F.lag("scd_id").over(w).isNull() | ~_same_values("__p_")
    marked = history.select(
        *schemas.HISTORY_COLUMNS, *[F.lag(c).over(w).alias(f"__p_{c}") for c in VALUE_COLUMNS])
    marked = marked.withColumn("__start", starts_run.cast("int"))
    runs = marked.withColumn(
        "__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    order = [F.col("effective_from").alias("__o1"), F.col("scd_id").alias("__o2")]
    first = F.min(F.struct(*order, *[F.col(c) for c in schemas.HISTORY_COLUMNS]))
    last = F.max(F.struct(*order, F.col("effective_to"), F.col("is_current")))
    merged = runs.groupBy("book_id", "__run").agg(first.alias("__f"), last.alias("__l"))
    return merged.select(*[
        F.col(f"__l.{c}").alias(c) if c in ("effective_to", "is_current") else F.col(f"__f.{c}").alias(c)
        for c in schemas.HISTORY_COLUMNS])


def repair_duplicate_current(history: DataFrame) -> DataFrame:
    """Keep the largest ``scd_id`` open per book; close the other open rows at its start."""
    keep = (history.where(F.col("is_current")).groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("__n"),
                 F.max(F.struct("scd_id", "effective_from")).alias("__k"))
            .where(F.col("__n") > 1)
            .select("book_id", F.col("__k.scd_id").alias("__keep_id"),
                    F.col("__k.effective_from").alias("__keep_from")))
    joined = history.join(keep, "book_id", "left")
    closing = F.col("is_current") & F.col("__keep_id").isNotNull() & (F.col("scd_id") != F.col("__keep_id"))
    return joined.select(*[
        F.when(closing, F.col("__keep_from")).otherwise(F.col(c)).alias(c) if c == "effective_to"
        else F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
        else F.col(c) for c in schemas.HISTORY_COLUMNS])


def repaired(history: DataFrame) -> DataFrame:
    """A history that keeps its own laws: per book, versions that differ and follow each other without gap.

    Of versions with the same start the one of largest ``scd_id`` stays, of neighbours with
    equal values the first. Each ends where the next one starts and the last is open, since a
    load closes a version only to insert the next. Digests are computed anew.
    """
    values = F.struct(*schemas.HISTORY_COLUMNS)
    single = history.groupBy("book_id", "effective_from").agg(F.max_by(values, "scd_id").alias("__v")).select("__v.*")
    by_book = Window.partitionBy("book_id").orderBy("effective_from")
    marked = single.withColumns({f"__p_{c}": F.lag(c).over(by_book) for c in ("scd_id", *VALUE_COLUMNS)})
    kept = marked.where(F.col("__p_scd_id").isNull() | ~_same_values("__p_"))
    following = F.lead("effective_from").over(by_book)
    return (kept.withColumns({"effective_to": following, "is_current": following.isNull(),
                              "record_hash": record_hash(*schemas.TRACKED)}).select(*schemas.HISTORY_COLUMNS))


def yearly_price_change(history: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """How prices moved within a year, per month and genre, each book compared with itself.

    A book counts in a month if exactly one version is valid at its start and exactly one a
    year before, both with a price above zero. A version is listed under every month that it
    is valid for, so one grouping by book and month finds both.
    """
    months = F.sequence(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"), F.make_ym_interval(months=F.lit(1)))

    def months_at(years_before: int) -> Column:
        valid = F.filter(months, lambda m: valid_at(F.add_months(m, -12 * years_before).cast("timestamp_ntz")))
        return F.transform(valid, lambda m: F.struct(m.alias("month"), F.lit(years_before).alias("before")))

    listed = history.select("book_id", "genre", F.col("unit_price").alias("price"),
                            F.inline(F.concat(months_at(0), months_at(1))))
    now, then = F.col("before") == 0, F.col("before") == 1
    books = (listed.groupBy("book_id", "month")
             .agg(F.count_if(now).alias("n"), F.count_if(then).alias("n_then"), F.max(F.when(now, F.col("genre"))).alias("genre"),
                  F.max(F.when(now, F.col("price"))).alias("price"), F.max(F.when(then, F.col("price"))).alias("price_then"))
             .where("n = 1 AND n_then = 1 AND price > 0 AND price_then > 0"))
    ratio = F.log(F.col("price").cast("double") / F.col("price_then").cast("double"))
    return books.groupBy("month", "genre").agg(
        F.count(F.lit(1)).alias("books"), F.count_if(F.col("price") > F.col("price_then")).alias("raised"),
        F.exp(F.avg(ratio)).alias("price_ratio"))


def price_change_report(history: DataFrame, t1, t2) -> DataFrame:
    """Books with exactly one version at each instant whose versions and prices differ."""
    def single(t, suffix: str) -> DataFrame:
        valid = as_of(history, t)
        return (valid.groupBy("book_id")
                .agg(F.count(F.lit(1)).alias("__n"),
                     F.max(F.struct("scd_id", "title", "unit_price")).alias("__v"))
                .where(F.col("__n") == 1)
                .select("book_id", F.col("__v.scd_id").alias(f"scd_id_{suffix}"),
                        F.col("__v.title").alias(f"title_{suffix}"),
                        F.col("__v.unit_price").alias(f"price_{suffix}")))
    joined = single(t1, "before").join(single(t2, "after"), "book_id")
    return joined.where((F.col("scd_id_before") != F.col("scd_id_after"))
                        & ~F.col("price_before").eqNullSafe(F.col("price_after")))


def price_changes(history: DataFrame) -> DataFrame:
    """book_id, changed_at, old_price and new_price wherever a book's next version has another price.

    Of versions with the same start only the one of largest ``scd_id`` counts; a version
    without a price is never compared.
    """
    versions = (history.groupBy("book_id", F.col("effective_from").alias("changed_at"))
                .agg(F.max_by("unit_price", "scd_id").alias("new_price")))
    by_book = Window.partitionBy("book_id").orderBy("changed_at")
    return (versions.withColumn("old_price", F.lag("new_price").over(by_book))
            .where(F.col("old_price") != F.col("new_price"))
            .select("book_id", "changed_at", "old_price", "new_price"))


def sales_around(changes: DataFrame, sales: DataFrame, days: int = 90) -> DataFrame:
    """Adds units and revenue of the book's sales in the ``days`` before and after each change.

    The edges of all a book's windows cut time into pieces. A sale is added to the one piece
    it falls into, and a window adds up its pieces, so sales aren't repeated for windows that
    overlap. A book has a few pieces per version. Pieces are summed under a key of their own:
    sales of a hot book needn't meet in one task, neither for the join nor for the sums.
    """
    span = F.make_dt_interval(F.lit(days))
    edges = [F.col("changed_at") - span, F.col("changed_at"), F.col("changed_at") + span]
    books = changes.groupBy("book_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array(*edges))))).alias("edges"))
    passed = F.size(F.filter("edges", lambda edge: edge <= F.col("published_at")))
    pieces = (sales.join(books, "book_id").select(F.struct("book_id", passed.alias("piece")).alias("key"),
                                                  "units_sold", "sales_amount")
              .groupBy("key").agg(F.sum("units_sold").alias("units"), F.sum("sales_amount").alias("revenue")))
    sold = (pieces.groupBy("key.book_id")
            .agg(F.collect_list(F.struct("key.piece", "units", "revenue")).alias("pieces")).join(books, "book_id"))

    def total(measure: str, start: Column, end: Column, kind) -> Column:
        low, high = F.array_position("edges", start), F.array_position("edges", end)
        inside = F.filter("pieces", lambda p: (p["piece"] >= low) & (p["piece"] < high))
        added = F.aggregate(inside, F.lit(0).cast(kind), lambda sum_, p: (sum_ + p[measure]).cast(kind))
        return F.coalesce(added, F.lit(0).cast(kind))

    before, at, after = edges
    return changes.join(sold, "book_id", "left").select(
        *changes.columns,
        total("units", before, at, "bigint").alias("units_before"),
        total("revenue", before, at, schemas.TOTAL).alias("revenue_before"),
        total("units", at, after, "bigint").alias("units_after"),
        total("revenue", at, after, schemas.TOTAL).alias("revenue_after"))


def snapshot_diff(history: DataFrame, t1, t2) -> DataFrame:
    """Each book valid at either instant as added, removed, changed or unchanged."""
    a, b = ts_literal(t1), ts_literal(t2)
    at1, at2 = valid_at(a), valid_at(b)
    per_book = (history.where(at1 | at2).groupBy("book_id")
                .agg(F.array_sort(F.collect_set(F.when(at1, F.col("record_hash")))).alias("__h1"),
                     F.array_sort(F.collect_set(F.when(at2, F.col("record_hash")))).alias("__h2"),
                     F.count_if(at1).alias("versions_before"),
                     F.count_if(at2).alias("versions_after")))
    status = (F.when(F.col("versions_before") == 0, "added")
              .when(F.col("versions_after") == 0, "removed")
              .when(F.col("__h1") == F.col("__h2"), "unchanged").otherwise("changed"))
    return per_book.select("book_id", status.alias("status"), "versions_before", "versions_after")


def load_summary(history: DataFrame) -> DataFrame:
    """Per load instant: versions it inserted, versions it closed, and books it touched.

    Load instants are the distinct ``effective_from`` and ``effective_to`` values;
    the figures reconcile the dimension with the new, changed and inserted counts
    the audit recorded for each load.
    """
    starts = history.select(F.col("effective_from").alias("load_ts"), "book_id",
                            F.lit(1).alias("__ins"), F.lit(0).alias("__cls"))
    ends = (history.where(F.col("effective_to").isNotNull())
            .select(F.col("effective_to").alias("load_ts"), "book_id",
                    F.lit(0).alias("__ins"), F.lit(1).alias("__cls")))
    return (starts.unionByName(ends).groupBy("load_ts")
            .agg(F.sum("__ins").cast("bigint").alias("inserted"),
                 F.sum("__cls").cast("bigint").alias("closed"),
                 F.count_distinct("book_id").alias("books")))


def stale_current_books(history: DataFrame, sales: DataFrame, cutoff) -> DataFrame:
    """Open versions of books with no sale at or after ``cutoff``, with their latest sale."""
    last = (sales.where(F.col("book_id").isNotNull()).groupBy("book_id")
            .agg(F.max("published_at").alias("last_sale")))
    current = history.where(F.col("is_current")).select("scd_id", "book_id", "effective_from")
    joined = current.join(last, "book_id", "left")
    return (joined.where(F.col("last_sale").isNull() | (F.col("last_sale") < ts_literal(cutoff)))
            .select("scd_id", "book_id", "effective_from", "last_sale"))
