"""The audited book-sales load: extract, gate or quarantine, build the wide table, merge, audit.

A run appends a START event before extraction and an END event with its outcome,
stage and counts; a failure is recorded and then re-raised. All gates run before
any write, so a failed run leaves the history untouched. The extract is staged
once so that gates, counts and load all see the same rows even if the source
changes or executors are lost mid-run. Nothing else of the fact's size is written:
the wide rows are counted from the lookups' matches, and the dimension needs only
the latest sale of each combination of ids.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.operators import audit, quality, scd2, star
from dimflow.plans.loads import load_snapshot
from dimflow.session import stage, work_dir
from dimflow.sources.committed import AuditLog, HistoryStore, VersionedTable
from dimflow.sources.tables import read_present_bundle, table_path

log = logging.getLogger(__name__)

PIPELINE_NAME = "book_dimension_load"
DEFAULT_RUN_TS = "2026-01-01 02:00:00"


class BookEtlRun:
    """One run of the load against a history store, recorded in an audit log."""

    def __init__(self, spark: SparkSession, bundle_reader: Callable[[], dict[str, DataFrame]],
                 store: HistoryStore, audit_log: AuditLog, pipeline_name: str = PIPELINE_NAME,
                 run_ts=DEFAULT_RUN_TS, quarantine: VersionedTable | None = None,
                 clock: Callable[[], dt.datetime] = dt.datetime.now):
        self.spark = spark
        self.bundle_reader = bundle_reader
        self.store = store
        self.audit_log = audit_log
        self.pipeline_name = pipeline_name
        self.run_ts = run_ts
        self.quarantine = quarantine
        self.clock = clock
        self.run_id = str(uuid.uuid4())
        self.counts: dict = {}
        self.stage = "start"

    def _event(self, event_type: str, status: str, **fields) -> dict:
        return {"event_id": uuid.uuid4().int >> 65, "run_id": self.run_id,
                "pipeline_name": self.pipeline_name, "event_type": event_type,
                "event_time": self.clock(), "status": status, **fields}

    def run(self) -> dict:
        """Execute the run; returns its counts. Failures are audited, then re-raised."""
        self.audit_log.append([self._event("START", "RUNNING")])
        try:
            self._execute()
        except Exception as exc:
            self.audit_log.append([self._event(
                "END", "FAILED", fail_stage=self.stage, error_message=str(exc),
                **{k: self.counts.get(k) for k in schemas.RUN_COUNTS})])
            raise
        self.audit_log.append([self._event("END", "SUCCESS", **self.counts)])
        return self.counts

    def _execute(self) -> None:
        self.stage = "extract"
        bundle = dict(self.bundle_reader())
        self.stage = "transform"
        if self.quarantine is None:
            if schemas.SALES_TABLE in bundle:
                bundle[schemas.SALES_TABLE] = stage(bundle[schemas.SALES_TABLE], "extract")
            outcome = quality.check_gates(bundle)
            if outcome.details:
                self.counts["extract_rows"] = int(outcome.details["rows"])
            outcome.raise_if_failed()
            # Every gate passed, so every row is valid: no second uniqueness shuffle.
            valid = bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames())
            self.counts["transform_rows"] = int(outcome.details["joined_rows"])
        else:
            # One pass judges every row; the staged rows are the fixed extract for all that follows.
            judged = stage(quality.with_reasons(bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames())), "extract")
            self.counts["extract_rows"] = judged.count()
            self.quarantine.commit(judged.where(F.size("reasons") > 0))
            valid = judged.where(F.size("reasons") == 0).drop("reasons")
            self.counts["transform_rows"] = quality.joined_rows(valid, bundle)
        wide = star.build_wide(bundle, star.latest_sales(valid))
        self.stage = "load"
        loaded = load_snapshot(self.store, scd2.book_snapshot(wide), self.run_ts)
        self.counts.update(scd_new_count=loaded.new_count, scd_changed_count=loaded.changed_count,
                           scd_inserted_count=loaded.inserted_count)

    def log_row(self) -> DataFrame:
        """This run's row of the run log, folded from the audit events."""
        return audit.run_log_from_events(
            self.audit_log.read().where(F.col("run_id") == self.run_id))


def _workspace(spark: SparkSession, folder: str, name: str) -> tuple[HistoryStore, AuditLog, str]:
    root = work_dir(spark, name)
    store = HistoryStore(spark, f"{root}/book_history", base_path=table_path(folder, "book_history"))
    return store, AuditLog(spark, f"{root}/run_events"), root


def book_etl_run(spark: SparkSession, folder: str, pipeline_name: str = PIPELINE_NAME,
                 run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The fail-fast run over the folder's tables; returns the run's log row.

    The stored history of the folder is the base of a new history store; the
    folder itself is never written.
    """
    store, audit_log, root = _workspace(spark, folder, "book_etl_run")
    run = BookEtlRun(spark, lambda: read_present_bundle(spark, folder), store, audit_log,
                     pipeline_name, run_ts)
    try:
        run.run()
    except quality.GateError as exc:  # the failure is in the audit row returned below
        log.warning("run %s failed in stage %s: %s", run.run_id, run.stage, exc)
    return run.log_row()


def book_etl_run_quarantine(spark: SparkSession, folder: str, pipeline_name: str = PIPELINE_NAME,
                            run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The run with invalid rows quarantined instead of stopping it; returns the new history."""
    store, audit_log, root = _workspace(spark, folder, "book_etl_run_quarantine")
    quarantine = VersionedTable(spark, f"{root}/sales_quarantine")
    run = BookEtlRun(spark, lambda: read_present_bundle(spark, folder), store, audit_log,
                     pipeline_name, run_ts, quarantine=quarantine)
    run.run()
    return store.read()
