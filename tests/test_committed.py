"""Committed layouts: stopped writes stay invisible, retries never overwrite, repeats are skipped."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from dimflow.sources.committed import VersionedTable
from dimflow.streaming.state import BatchTable

SCHEMA = T.StructType([T.StructField("x", T.LongType())])


def test_retry_of_a_stopped_version_writes_a_fresh_attempt(spark, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    table = VersionedTable(spark, root, SCHEMA)
    assert table.commit(spark.createDataFrame([(1,)], SCHEMA)) == 1
    # A stopped attempt at version 2: files without the commit marker.
    spark.createDataFrame([(99,)], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table.path(2))
    assert [r.x for r in table.read().collect()] == [1]
    assert table.commit(spark.createDataFrame([(2,)], SCHEMA), version=2) == 2
    assert [r.x for r in table.read().collect()] == [2]
    assert os.path.exists(table.path(2))
    # A repeated commit of a committed version is skipped.
    table.commit(spark.createDataFrame([(3,)], SCHEMA), version=2)
    assert [r.x for r in table.read().collect()] == [2]
    assert table.next_version() == 3


def test_batch_table_keeps_one_attempt_per_batch(spark, tmp_dir):
    table = BatchTable(spark, os.path.join(tmp_dir, "b"), SCHEMA)
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1,), (2,)], SCHEMA), 0)
    table.write(spark.createDataFrame([(9,)], SCHEMA), 0)
    table.write(spark.createDataFrame([(3,)], SCHEMA), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 0), (2, 0), (3, 1)]
    assert sorted(r.x for r in table.read(before=1).collect()) == [1, 2]
    assert [r.x for r in table.read_batch(1).collect()] == [3]
    assert table.latest_batch(before=5) == 1


def test_compacted_history_reads_the_same_and_keeps_loading(spark, tmp_dir):
    import datetime as dt

    from test_rules import BASE_SALES, _sale, make_bundle

    from dimflow.operators import scd2, star
    from dimflow.plans.loads import load_snapshot
    from dimflow.sources.committed import HistoryStore

    def rows(store):
        return sorted(tuple(r) for r in store.read().collect())

    plain = HistoryStore(spark, os.path.join(tmp_dir, "plain"))
    packed = HistoryStore(spark, os.path.join(tmp_dir, "packed"))
    inputs = [BASE_SALES, [_sale(1, 8, "240.00"), BASE_SALES[1]], BASE_SALES]
    for i, sales in enumerate(inputs):
        snap = scd2.book_snapshot(star.build_wide(make_bundle(spark, sales=sales)))
        for store in (plain, packed):
            load_snapshot(store, snap, dt.datetime(2022, i + 1, 1))
        if i == 1:
            packed.compact()
            assert rows(packed) == rows(plain)
    assert rows(packed) == rows(plain)
    assert len(rows(plain)) == 4


def test_line_registry_keeps_only_the_horizon(spark, tmp_dir):
    import datetime as dt

    from dimflow import schemas
    from dimflow.streaming.feed_stream import LineRegistry

    registry = LineRegistry(spark, os.path.join(tmp_dir, "keys"), dt.timedelta(days=2))

    def lines(name, day):
        # Made-up delivered lines: one file line per delivery day.
        row = (name, 2, dt.datetime(2024, 1, day, 1, 15)) + ("1",) * 8
        return spark.createDataFrame([row], schemas.FEED)

    first = registry.fresh_lines(lines("a.csv", 1), 0)
    assert first.count() == 1
    registry.record(first, 0)
    again = registry.fresh_lines(lines("a.csv", 2), 1)
    assert again.count() == 0
    registry.record(again, 1)
    later = registry.fresh_lines(lines("b.csv", 9), 2)
    registry.record(later, 2)
    kept = [r.file_name for r in registry.table.read().collect()]
    assert kept == ["b.csv"]
