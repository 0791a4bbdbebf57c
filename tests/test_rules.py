"""Hand-written cases: every gate, every line of the merge rule, and the audit fold.

All rows here are made up for the tests: two books, one author, genre and language.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.operators import audit, quality, scd2, star
from dimflow.plans.loads import RunTimeError, load_snapshot
from dimflow.sources.committed import HistoryStore

BASE_SALES = [
    (1, 1, 1, 1, 100, dt.datetime(2019, 8, 15), 4, Decimal("100.00")),
    (2, 1, 1, 1, 100, dt.datetime(2020, 2, 29), 3, Decimal("10.00")),
]


def make_bundle(spark, sales=None, titles=None, authors=None, genres=None, languages=None, drop=()):
    tables = {
        "book_sales": spark.createDataFrame(BASE_SALES if sales is None else sales, schemas.SALES),
        "book_titles": spark.createDataFrame(titles or [(1, "Öykü"), (2, "Deniz")],
                                             "book_id bigint, title string"),
        "author_names": spark.createDataFrame(authors or [(1, "Ada Işık")], "author_id bigint, author string"),
        "genre_names": spark.createDataFrame(genres or [(1, "Roman")], "genre_id bigint, genre string"),
        "language_names": spark.createDataFrame(languages or [(1, "Türkçe")],
                                                "language_id bigint, language string"),
    }
    return {k: v for k, v in tables.items() if k not in drop}


def first_failure(spark, **kw):
    return quality.check_gates(make_bundle(spark, **kw))


def test_base_passes_and_builds_the_wide_rows(spark):
    bundle = make_bundle(spark)
    assert quality.check_gates(bundle).failed_gate is None
    wide = sorted(star.build_wide(bundle).select("book_id", "pub_year", "pub_month", "unit_price").collect())
    assert [tuple(r) for r in wide] == [(1, 2019, 8, Decimal("25.00")), (2, 2020, 2, Decimal("3.33"))]


def test_missing_table(spark):
    outcome = first_failure(spark, drop=("language_names",))
    assert outcome.failed_gate == "required_tables"
    with pytest.raises(quality.GateError):
        outcome.raise_if_failed()


def test_missing_columns(spark):
    bundle = make_bundle(spark)
    bundle["book_sales"] = bundle["book_sales"].drop("page_count")
    assert quality.check_gates(bundle).failed_gate == "required_columns"
    bundle = make_bundle(spark)
    bundle["book_titles"] = bundle["book_titles"].drop("title")
    assert quality.check_gates(bundle).failed_gate == "required_columns"


@pytest.mark.parametrize("column", range(4))
def test_null_foreign_key(spark, column):
    row = list(BASE_SALES[0])
    row[column] = None
    assert first_failure(spark, sales=[tuple(row), BASE_SALES[1]]).failed_gate == "not_null"


def test_repeated_sale_and_its_sample(spark):
    outcome = first_failure(spark, sales=BASE_SALES + [BASE_SALES[0]])
    assert outcome.failed_gate == "unique_key"
    assert "(book_id=1, published_at=2019-08-15 00:00:00, rows=2)" in outcome.message


@pytest.mark.parametrize("units,amount", [(-1, Decimal("100.00")), (4, Decimal("-0.01"))])
def test_negative_measures(spark, units, amount):
    row = BASE_SALES[0][:6] + (units, amount)
    assert first_failure(spark, sales=[row, BASE_SALES[1]]).failed_gate == "non_negative"


@pytest.mark.parametrize("index", [5, 7])
def test_missing_date_or_amount(spark, index):
    row = list(BASE_SALES[0])
    row[index] = None
    assert first_failure(spark, sales=[tuple(row), BASE_SALES[1]]).failed_gate == "coercion"


def test_all_gates_are_reported_together(spark):
    row = (None,) + BASE_SALES[0][1:6] + (-1, Decimal("100.00"))
    outcome = first_failure(spark, sales=[row, BASE_SALES[1]])
    assert outcome.failed_gate == "not_null"
    violations = {r["gate"]: r["violations"] for r in outcome.report}
    assert violations["not_null"] == 1 and violations["non_negative"] == 1
    assert [r["stops_run"] for r in outcome.report].count(True) == 1


def test_lookup_fan_out(spark):
    assert first_failure(spark, authors=[(1, "Ada Işık"), (1, "A. Işık")]).failed_gate == "output_grain"
    assert first_failure(spark, authors=[(1, "Ada Işık"), (9, "X"), (9, "Y")]).failed_gate is None


def test_unmatched_lookup_drops_the_sale(spark):
    sales = [BASE_SALES[0], BASE_SALES[1][:1] + (99,) + BASE_SALES[1][2:]]
    bundle = make_bundle(spark, sales=sales)
    assert quality.check_gates(bundle).failed_gate is None
    assert star.build_wide(bundle).count() == 1


def test_zero_units_and_no_sales(spark):
    sales = [BASE_SALES[0][:6] + (0, Decimal("100.00")), BASE_SALES[1]]
    bundle = make_bundle(spark, sales=sales)
    assert quality.check_gates(bundle).failed_gate is None
    prices = {r.book_id: r.unit_price for r in star.build_wide(bundle).collect()}
    assert prices[1] is None
    empty = make_bundle(spark, sales=[])
    assert quality.check_gates(empty).failed_gate is None
    assert star.build_wide(empty).count() == 0


def _sale(book, units, amount, day=None):
    base = BASE_SALES[book - 1]
    return base[:5] + (day or base[5], units, Decimal(amount))


SEQUENCE = [
    # (sales, titles, new, changed, history rows, current rows)
    (BASE_SALES, None, 2, 0, 2, 2),
    (BASE_SALES, None, 0, 0, 2, 2),
    ([_sale(1, 8, "200.00"), BASE_SALES[1]], None, 0, 0, 2, 2),
    ([_sale(1, 8, "240.00"), BASE_SALES[1]], None, 0, 1, 3, 2),
    ([_sale(1, 8, "240.00")], None, 0, 0, 3, 2),
    (BASE_SALES, None, 0, 1, 4, 2),
    ([BASE_SALES[0], _sale(2, 100, "333.00")], None, 0, 0, 4, 2),
    ([BASE_SALES[0], _sale(2, 100, "333.00")], [(1, "Öykü"), (2, None)], 0, 1, 5, 2),
    ([BASE_SALES[0], _sale(2, 100, "333.00")], [(1, "Öykü"), (2, "")], 0, 0, 5, 2),
]


def test_merge_sequence(spark, tmp_dir):
    store = HistoryStore(spark, os.path.join(tmp_dir, "history"))
    for i, (sales, titles, new, changed, rows, current) in enumerate(SEQUENCE, start=1):
        bundle = make_bundle(spark, sales=sales, titles=titles)
        snapshot = scd2.book_snapshot(star.build_wide(bundle))
        outcome = load_snapshot(store, snapshot, dt.datetime(2021, i, 1, 2, 0))
        history = store.read()
        assert (outcome.new_count, outcome.changed_count) == (new, changed), i
        assert history.count() == rows, i
        assert history.where("is_current").count() == current, i
    history = store.read()
    ids = [r.scd_id for r in history.collect()]
    assert len(set(ids)) == len(ids)
    # Intervals abut: each closed version ends where the next one of its book starts.
    for book in (1, 2):
        versions = history.where(F.col("book_id") == book).orderBy("effective_from").collect()
        for a, b in zip(versions, versions[1:]):
            assert a.effective_to == b.effective_from and not a.is_current
        assert versions[-1].is_current and versions[-1].effective_to is None


def test_latest_row_per_book_makes_reloads_idempotent(spark, tmp_dir):
    sales = [_sale(1, 1, "10.00", dt.datetime(2019, 1, d)) for d in (1, 2, 3)]
    sales = [s[:7] + (Decimal(10 * (i + 1)),) for i, s in enumerate(sales)]
    store = HistoryStore(spark, os.path.join(tmp_dir, "history"))
    inserted = []
    for i in range(3):
        snapshot = scd2.book_snapshot(star.build_wide(make_bundle(spark, sales=sales)))
        inserted.append(load_snapshot(store, snapshot, dt.datetime(2022, i + 1, 1)).inserted_count)
    assert inserted == [1, 0, 0]
    assert store.read().first().unit_price == Decimal("30.00")


def test_load_time_must_advance_when_rows_change(spark, tmp_dir):
    store = HistoryStore(spark, os.path.join(tmp_dir, "history"))
    snap = scd2.book_snapshot(star.build_wide(make_bundle(spark)))
    load_snapshot(store, snap, dt.datetime(2022, 5, 1))
    changed = scd2.book_snapshot(star.build_wide(make_bundle(spark, sales=[_sale(1, 8, "240.00")])))
    with pytest.raises(RunTimeError):
        load_snapshot(store, changed, dt.datetime(2022, 4, 1))
    assert load_snapshot(store, snap, dt.datetime(2022, 4, 1)).inserted_count == 0


def _event(eid, run, etype, t, status, **kw):
    row = {f.name: None for f in schemas.RUN_EVENTS.fields}
    row.update(event_id=eid, run_id=run, pipeline_name="p", event_type=etype, event_time=t, status=status)
    row.update(kw)
    return row


def test_run_log_fold(spark):
    t0 = dt.datetime(2024, 1, 1)
    counts = dict(extract_rows=2, transform_rows=2, scd_new_count=2, scd_changed_count=0,
                  scd_inserted_count=2)
    events = [
        _event(1, "a", "START", t0, "RUNNING"),
        _event(2, "b", "START", t0 + dt.timedelta(microseconds=900000), "RUNNING"),
        _event(3, "b", "END", t0 + dt.timedelta(seconds=2, microseconds=100000), "success", **counts),
        _event(4, "c", "START", t0, "RUNNING"),
        _event(5, "c", "END", t0 + dt.timedelta(seconds=5), "SUCCESS"),
        _event(6, "c", "END", t0 + dt.timedelta(seconds=9), "FAILED", fail_stage="load",
               error_message="disk full\nat line 3"),
    ]
    log = {r.run_id: r for r in audit.run_log_from_events(
        spark.createDataFrame(events, schemas.RUN_EVENTS)).collect()}
    assert log["a"].status == "RUNNING" and log["a"].end_time is None and log["a"].duration_sec is None
    assert log["b"].status == "SUCCESS" and log["b"].duration_sec == 1
    assert (log["b"].extract_rows, log["b"].scd_inserted_count) == (2, 2)
    assert log["c"].status == "FAILED" and log["c"].duration_sec == 9 and log["c"].fail_stage == "load"
    heads = audit.failure_stage_summary(audit.run_log_from_events(
        spark.createDataFrame(events, schemas.RUN_EVENTS))).collect()
    assert [(r.fail_stage, r.error_head, r.failed_runs) for r in heads] == [("load", "disk full", 1)]


def test_text_extract_is_coerced(spark):
    # Made-up text rows: a fractional unit count, a non-date and an unrounded amount.
    text = [("1", "1", "1", "1", "100", "2019-08-15 00:00:00", "4", "100.004"),
            ("2", "1", "1", "1", "100", "not a date", "1.5", "10")]
    schema = ", ".join(f"{f.name} string" for f in schemas.SALES.fields)
    typed = quality.coerce_sales(spark.createDataFrame(text, schema))
    assert typed.schema == schemas.SALES
    rows = typed.orderBy("book_id").collect()
    assert rows[0].published_at == dt.datetime(2019, 8, 15) and rows[0].sales_amount == Decimal("100.00")
    assert rows[1].published_at is None and rows[1].units_sold is None
    bundle = make_bundle(spark)
    bundle["book_sales"] = typed
    assert quality.check_gates(bundle).failed_gate == "coercion"
