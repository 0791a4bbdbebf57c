"""Small invented tables with their expected results written out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from test_rules import BASE_SALES, make_bundle

from dimflow import schemas
from dimflow.operators import history, quality, scd2, star
from dimflow.plans.loads import load_snapshot
from dimflow.plans.quality_reports import validate_sales_bundle
from dimflow.sources.committed import HistoryStore


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def version(scd_id: int, start: int, end: int | None, book: int = 1, genre: str = "g"):
    return (scd_id, book, "t", "a", genre, "l", Decimal("1.00"), "h", day(start), end and day(end), end is None)


def test_snapshot_with_a_repeated_book_is_refused_whole(spark, tmp_dir):
    store = HistoryStore(spark, tmp_dir + "/history")
    first = scd2.book_snapshot(star.build_wide(make_bundle(spark)))
    load_snapshot(store, first, "2024-01-01 00:00:00")
    before = sorted(store.read().collect())
    again = first.union(first.where("book_id = 2"))
    with pytest.raises(scd2.RepeatedBooksError, match="2") as refused:
        load_snapshot(store, again, "2024-02-01 00:00:00")
    assert [tuple(r) for r in refused.value.books.collect()] == [(2, 2, 1)]
    assert sorted(store.read().collect()) == before


def test_sale_meets_the_newest_of_overlapping_versions(spark):
    versions = spark.createDataFrame(
        [version(1, 1, 10, genre="old"), version(2, 5, None, genre="new"), version(3, 6, 8, genre="brief")],
        schemas.HISTORY)
    sales = spark.createDataFrame([(1, day(d)) for d in (1, 5, 6, 8, 20)] + [(1, dt.datetime(2023, 1, 1)), (2, day(5))],
                                  "book_id long, published_at timestamp_ntz")
    got = history.latest_version_at_sale(sales, versions, ("scd_id", "genre"))
    assert sorted((r.book_id, r.published_at, r.scd_id or 0, r.genre or "") for r in got.collect()) == [
        (1, dt.datetime(2023, 1, 1), 0, ""), (1, day(1), 1, "old"), (1, day(5), 2, "new"), (1, day(6), 3, "brief"),
        (1, day(8), 2, "new"), (1, day(20), 2, "new"), (2, day(5), 0, "")]


def test_rollback_reopens_what_later_loads_closed(spark):
    rows = [version(1, 1, 5), version(2, 5, 9), version(3, 9, None), version(4, 2, None, book=2)]
    back = history.rolled_back(spark.createDataFrame(rows, schemas.HISTORY), day(5))
    assert sorted((r.scd_id, r.effective_to, r.is_current) for r in back.collect()) == [
        (1, day(5), False), (2, None, True), (4, None, True)]
    assert sorted(history.rolled_back(back, day(5)).collect()) == sorted(back.collect())


def test_missing_tables_are_reported(spark, tmp_dir):
    for name, table in make_bundle(spark, drop=("genre_names", "book_titles")).items():
        table.write.parquet(f"{tmp_dir}/{name}.parquet")
    first = validate_sales_bundle(spark, tmp_dir).orderBy("gate_order").first()
    assert (first.gate, first.violations, first.passed, first.stops_run) == ("required_tables", 2, False, True)


def test_profile_keeps_wall_clock_times_and_counts_an_empty_table(spark):
    gap = dt.datetime(2024, 3, 31, 2, 30)  # does not exist on Berlin's clocks
    sales = spark.createDataFrame([(*BASE_SALES[0][:5], gap, *BASE_SALES[0][6:])], schemas.SALES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        profile = {r.column_name: r for r in quality.column_profile(sales).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert profile["published_at"].min_value == "2024-03-31 02:30:00"
    assert {r.n_rows for r in quality.column_profile(sales.limit(0)).collect()} == {0}


def test_late_load_is_fitted_between_versions(spark):
    stored = [version(1, 1, 5), version(2, 5, 20), version(3, 20, None),  # changed in between
              version(4, 12, None, book=2),  # first sold before its first version
              version(5, 1, None, book=3),  # unchanged
              version(6, 1, 15, book=4), version(7, 1, None, book=4),  # two in force, one with another digest
              version(8, 1, 8, book=5)]  # out of the dimension since
    digests = {6: "other"}
    rows = [(*v[:7], digests.get(v[0], v[7]), *v[8:]) for v in stored]
    snapshot = spark.createDataFrame(
        [(b, "new", "a", "g", "l", Decimal("2.00"), "h" if b in (3, 4) else "n") for b in (1, 2, 3, 4, 5, 6)], schemas.SNAPSHOT)
    once = history.backdated(spark.createDataFrame(rows, schemas.HISTORY), snapshot, day(10))
    got = sorted((r.book_id, r.effective_from, r.effective_to or day(31), r.title, r.is_current) for r in once.collect())
    assert got == sorted([
        (1, day(1), day(5), "t", False), (1, day(5), day(10), "t", False), (1, day(10), day(20), "new", False),
        (1, day(20), day(31), "t", True), (2, day(10), day(12), "new", False), (2, day(12), day(31), "t", True),
        (3, day(1), day(31), "t", True), (4, day(1), day(10), "t", False), (4, day(1), day(10), "t", False),
        (4, day(10), day(15), "new", False), (5, day(1), day(8), "t", False), (5, day(10), day(31), "new", True),
        (6, day(10), day(31), "new", True)])
    assert sorted(r.scd_id for r in once.collect()) == list(range(1, 14))
    assert sorted(history.backdated(once, snapshot, day(10)).collect()) == sorted(once.collect())


def test_sales_in_overlapping_windows_count_in_each(spark):
    prices = {1: "1.00", 2: "1.50", 3: "1.50", 4: None, 5: "2.00", 6: "9.00", 7: "3.00"}
    starts = {1: 1, 2: 10, 3: 12, 4: 13, 5: 14, 6: 16, 7: 16}
    rows = [(k, 1, *[None] * 4, p and Decimal(p), "h", day(starts[k]), None, False) for k, p in prices.items()]
    changes = history.price_changes(spark.createDataFrame(rows, schemas.HISTORY))
    assert sorted((r.changed_at, str(r.old_price), str(r.new_price)) for r in changes.collect()) == [
        (day(10), "1.00", "1.50"), (day(16), "2.00", "3.00")]
    sales = spark.createDataFrame([(1, day(d), 1 << k, Decimal(1)) for k, d in enumerate((1, 2, 8, 10, 15, 16, 18, 24))]
                                  + [(2, day(10), 999, Decimal(1))],
                                  "book_id long, published_at timestamp_ntz, units_sold long, sales_amount decimal(18,2)")
    got = {r.changed_at: (r.units_before, r.units_after) for r in history.sales_around(changes, sales, days=8).collect()}
    assert got == {day(10): (0b110, 0b11000 + 0b100000), day(16): (0b11100, 0b1100000)}
