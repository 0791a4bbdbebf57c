from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.operators.audit import run_log_from_events
from dimflow.sources.committed import HistoryStore
from dimflow.streaming import daily_revenue, run_status
from dimflow.streaming.feed_stream import read_feed_stream, refuse_new_checkpoint

HISTORY_ROW = (1, 9, "Title", "Author", "Genre", "Language", None, "0" * 32, dt.datetime(2024, 1, 1), None, True)


def test_a_batch_is_told_by_its_label_not_by_its_number(spark, tmp_dir):
    store = HistoryStore(spark, f"{tmp_dir}/history")
    row = spark.createDataFrame([HISTORY_ROW], store.loads.schema)
    store.commit_load(row, label="batch0")
    store.compact()
    assert store.loads.is_labelled_committed("batch0")
    assert not store.loads.is_labelled_committed("batch1")
    store.commit_load(row.withColumn("title", F.lit("New")), label="batch1")
    assert [r.title for r in store.read_current().collect()] == ["New"]


def test_a_new_checkpoint_over_output_is_refused(spark, tmp_dir):
    refuse_new_checkpoint(spark, f"{tmp_dir}/none", False)
    with pytest.raises(ValueError, match="another checkpoint"):
        refuse_new_checkpoint(spark, f"{tmp_dir}/none", True)


class Stopped(Exception):
    pass


def stopping_after(sink):
    """The sink, stopped between its own commit and the stream's."""
    def call(batch, batch_id):
        sink(batch, batch_id)
        raise Stopped("made-up failure of the test")
    return call


def land_events(spark, folder, name, rows) -> None:
    """Made-up audit events of the test: (event id, run, type, minute, status)."""
    events = [{"event_id": i, "run_id": run, "pipeline_name": "p", "event_type": kind, "status": status,
               "event_time": dt.datetime(2024, 1, 1, 2, minute)} for i, run, kind, minute, status in rows]
    filled = [{f: e.get(f) for f in schemas.RUN_EVENTS.fieldNames()} for e in events]
    spark.createDataFrame(filled, schemas.RUN_EVENTS).coalesce(1).write.parquet(f"{folder}/{name}")


def test_run_status_resumes_after_a_stop_between_the_commits(spark, tmp_dir):
    sink, landing = run_status.RunLogSink(spark, f"{tmp_dir}/log"), f"{tmp_dir}/in"

    def run(to):
        stream = run_status.read_events_stream(spark, f"{landing}/*")
        to.spark, to.changes = sink.spark, sink.changes
        run_status.start_run_status(stream, to, f"{tmp_dir}/checkpoint").awaitTermination()

    land_events(spark, landing, "a", [(1, "one", "START", 0, "RUNNING"), (2, "two", "START", 1, "RUNNING")])
    with pytest.raises(Exception, match="made-up failure"):
        run(stopping_after(sink))
    run(sink)
    land_events(spark, landing, "b", [(3, "one", "END", 5, "SUCCESS")])
    run(sink)
    expected = run_log_from_events(spark.read.schema(schemas.RUN_EVENTS).parquet(f"{landing}/*"))
    assert sorted(map(str, sink.result().collect())) == sorted(map(str, expected.collect()))
    assert [sink.changes.read_batch(b).count() for b in sink.changes.batches()] == [2, 1]

    with pytest.raises(ValueError, match="another checkpoint"):
        run_status.start_run_status(run_status.read_events_stream(spark, f"{landing}/*"), sink, f"{tmp_dir}/new")


def test_daily_revenue_refuses_a_new_checkpoint_over_its_output(spark, tmp_dir):
    line = ("f", 1, dt.datetime(2024, 1, 3), "1", "1", "1", "1", "9", "02.01.2024", "2", "10,00")
    spark.createDataFrame([line], schemas.FEED).write.parquet(f"{tmp_dir}/in/a")
    sink = daily_revenue.DailyRevenueSink(spark, f"{tmp_dir}/out")
    feed = read_feed_stream(spark, f"{tmp_dir}/in/*")
    daily_revenue.start_daily_revenue(feed, sink, f"{tmp_dir}/checkpoint").awaitTermination()
    assert [r.lines for r in sink.result().collect()] == [1]
    with pytest.raises(ValueError, match="another checkpoint"):
        daily_revenue.start_daily_revenue(feed, sink, f"{tmp_dir}/new")
