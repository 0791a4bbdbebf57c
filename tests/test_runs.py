"""Audited runs: the fail-fast run stops at the first gate; the quarantine run loads the rest."""

from __future__ import annotations

import os

from helpers import assert_same_rows, duck, sf_dir
from pyspark.sql import functions as F

from dimflow.plans import etl_run, quality_reports, warehouse
from dimflow.sources.committed import AuditLog, HistoryStore, VersionedTable
from dimflow.sources.tables import read_bundle, table_path


def test_fail_fast_run_records_failure_and_leaves_history(spark, tmp_dir):
    folder = sf_dir("sf0.001")
    store = HistoryStore(spark, os.path.join(tmp_dir, "history"), table_path(folder, "book_history"))
    audit_log = AuditLog(spark, os.path.join(tmp_dir, "events"))
    run = etl_run.BookEtlRun(spark, lambda: read_bundle(spark, folder), store, audit_log, "p1")
    try:
        run.run()
        raise AssertionError("the run should have failed")
    except ValueError as exc:
        assert "book_sales.book_id" in str(exc)
    row = run.log_row().first()
    assert row.status == "FAILED" and row.fail_stage == "transform"
    assert row.pipeline_name == "p1" and row.transform_rows is None
    assert row.extract_rows == spark.read.parquet(table_path(folder, "book_sales")).count()
    assert "book_sales.book_id" in row.error_message
    assert store.loads.committed_versions() == []
    events = audit_log.read().orderBy("event_time").select("event_type").collect()
    assert [e.event_type for e in events] == ["START", "END"]


def test_quarantine_run_equals_one_merge(spark):
    folder = sf_dir("sf0.001")
    history = etl_run.book_etl_run_quarantine(spark, folder)
    assert_same_rows(history, duck(folder), warehouse.SCD2_UPSERT_SQL)


def test_quarantine_run_audits_counts(spark, tmp_dir):
    folder = sf_dir("odd")
    store = HistoryStore(spark, os.path.join(tmp_dir, "history"), table_path(folder, "book_history"))
    audit_log = AuditLog(spark, os.path.join(tmp_dir, "events"))
    quarantine = VersionedTable(spark, os.path.join(tmp_dir, "quarantine"))
    run = etl_run.BookEtlRun(spark, lambda: read_bundle(spark, folder), store, audit_log,
                             quarantine=quarantine)
    counts = run.run()
    con = duck(folder)
    wide_rows = con.execute("SELECT count(*) FROM (" + warehouse.BUILD_WIDE_SALES_SQL + ")").fetchone()[0]
    new, changed = con.execute(
        "SELECT count(*) FILTER (WHERE outcome = 'new'), count(*) FILTER (WHERE outcome = 'changed') "
        "FROM (" + warehouse.SCD2_CLASSIFY_SQL + ")").fetchone()
    assert counts == {"extract_rows": con.execute("SELECT count(*) FROM book_sales").fetchone()[0],
                      "transform_rows": wide_rows, "scd_new_count": new,
                      "scd_changed_count": changed, "scd_inserted_count": new + changed}
    row = run.log_row().first()
    assert row.status == "SUCCESS" and row.scd_inserted_count == new + changed
    rejected = quarantine.read()
    assert rejected.where(F.size("reasons") == 0).count() == 0
    assert rejected.count() == con.execute(
        "WITH " + quality_reports.REASONS_SQL_CTE + " SELECT count(*) FROM flagged WHERE len(reasons) > 0").fetchone()[0]
    assert_same_rows(store.read(), con, warehouse.SCD2_UPSERT_SQL)


def test_fail_fast_run_succeeds_on_clean_input(spark, tmp_dir):
    from test_rules import make_bundle

    store = HistoryStore(spark, os.path.join(tmp_dir, "history"))
    audit_log = AuditLog(spark, os.path.join(tmp_dir, "events"))
    run = etl_run.BookEtlRun(spark, lambda: make_bundle(spark), store, audit_log, "p2",
                             run_ts="2024-01-01 02:00:00")
    counts = run.run()
    assert counts == {"extract_rows": 2, "transform_rows": 2, "scd_new_count": 2,
                      "scd_changed_count": 0, "scd_inserted_count": 2}
    row = run.log_row().first()
    assert row.status == "SUCCESS" and row.fail_stage is None and row.error_message is None
    assert store.read().count() == 2
