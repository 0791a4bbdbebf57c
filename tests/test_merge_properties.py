"""Laws of the type 2 history over random sequences of snapshots (made-up books and prices)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimflow import schemas
from dimflow.operators import scd2
from dimflow.plans.loads import load_snapshot
from dimflow.sources.committed import HistoryStore

PRICES = [Decimal("10.00"), Decimal("12.50"), None]
TITLES = ["A", "B", None, ""]

snapshot_rows = st.dictionaries(
    keys=st.integers(min_value=1, max_value=4),
    values=st.tuples(st.sampled_from(TITLES), st.sampled_from(PRICES)),
    max_size=4)


def _snapshot(spark, rows: dict):
    data = [(book, title, "Yazar", "Roman", "Türkçe", price) for book, (title, price) in rows.items()]
    df = spark.createDataFrame(
        data, "book_id bigint, title string, author string, genre string, language string, "
              "unit_price decimal(12,2)")
    return scd2.add_record_hash(df).select(*schemas.SNAPSHOT.fieldNames())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(loads=st.lists(snapshot_rows, min_size=1, max_size=3))
def test_history_laws(spark, tmp_dir, loads):
    store = HistoryStore(spark, os.path.join(tmp_dir, f"h{abs(hash(str(loads)))}"))
    seen: set[int] = set()
    closed_before: set = set()
    for i, rows in enumerate(loads):
        load_snapshot(store, _snapshot(spark, rows), dt.datetime(2020, 1 + i, 1, 2))
        seen |= set(rows)
        history = [r.asDict() for r in store.read().collect()]
        closed_now = {tuple(sorted(r.items())) for r in history if not r["is_current"]}
        assert closed_before <= closed_now, "a closed version changed"
        closed_before = closed_now
        ids = [r["scd_id"] for r in history]
        assert len(ids) == len(set(ids))
        for book in seen:
            versions = sorted((r for r in history if r["book_id"] == book),
                              key=lambda r: r["effective_from"])
            assert sum(r["is_current"] for r in versions) == 1
            for a, b in zip(versions, versions[1:]):
                assert a["effective_to"] == b["effective_from"]
                assert a["record_hash"] != b["record_hash"]
                assert a["scd_id"] < b["scd_id"]
            for r in versions:
                assert r["is_current"] == (r["effective_to"] is None)
    # Loading the last snapshot again inserts nothing.
    again = load_snapshot(store, _snapshot(spark, loads[-1]), dt.datetime(2021, 1, 1, 2))
    assert again.inserted_count == 0 and again.version is None
