"""Jobs over the append-only run audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import audit
from dimflow.sources.tables import read_run_events


def run_log_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """One log row per run: final status, times, duration, failure details and counts."""
    return audit.run_log_from_events(read_run_events(spark, folder))


def _seconds_sql(a: str, b: str) -> str:
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 1000000.0) AS BIGINT)"


RUN_LOG_CTE = f"""
runs AS (SELECT DISTINCT run_id FROM run_events),
starts AS (
  SELECT run_id, pipeline_name, event_time,
         row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) AS rn
  FROM run_events WHERE event_type = 'START'
),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY run_id) AS n_ends
  FROM run_events WHERE event_type = 'END'
),
log AS (
  SELECT r.run_id, coalesce(s.pipeline_name, e.pipeline_name) AS pipeline_name,
         s.event_time AS start_time, e.event_time AS end_time,
         {_seconds_sql('s.event_time', 'e.event_time')} AS duration_sec,
         coalesce(upper(e.status), 'RUNNING') AS status, e.fail_stage, e.error_message,
         e.extract_rows, e.transform_rows, e.scd_new_count, e.scd_changed_count, e.scd_inserted_count,
         coalesce(e.n_ends, 0) AS n_ends, s.run_id IS NOT NULL AS has_start
  FROM runs r
  LEFT JOIN starts s ON s.run_id = r.run_id AND s.rn = 1
  LEFT JOIN ends e ON e.run_id = r.run_id AND e.rn = 1
)"""

RUN_LOG_FROM_EVENTS_SQL = "WITH " + RUN_LOG_CTE + """
SELECT run_id, pipeline_name, start_time, end_time, duration_sec, status, fail_stage, error_message,
       extract_rows, transform_rows, scd_new_count, scd_changed_count, scd_inserted_count
FROM log"""


def audit_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-second durations of runs with both a START and an END."""
    return audit.audit_duration(read_run_events(spark, folder))


AUDIT_DURATION_SQL = "WITH " + RUN_LOG_CTE + """
SELECT run_id, start_time, end_time, duration_sec FROM log
WHERE start_time IS NOT NULL AND end_time IS NOT NULL"""


def open_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that started and never ended, which read as still running."""
    return audit.open_runs(read_run_events(spark, folder))


OPEN_RUNS_SQL = "WITH " + RUN_LOG_CTE + """
SELECT run_id, pipeline_name, start_time FROM log WHERE has_start AND n_ends = 0"""


def load_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly operations report per pipeline: runs, outcomes and successful durations."""
    return audit.load_run_stats(run_log_from_events(spark, folder))


LOAD_RUN_STATS_SQL = "WITH " + RUN_LOG_CTE + """
SELECT pipeline_name, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       avg(duration_sec) FILTER (WHERE status = 'SUCCESS' AND duration_sec >= 0) AS avg_success_sec,
       max(duration_sec) FILTER (WHERE status = 'SUCCESS' AND duration_sec >= 0) AS max_success_sec
FROM log WHERE start_time IS NOT NULL GROUP BY 1, 2"""


def failure_stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs grouped by stage and first line of the error, for triage."""
    return audit.failure_stage_summary(run_log_from_events(spark, folder))


FAILURE_STAGE_SUMMARY_SQL = "WITH " + RUN_LOG_CTE + """
SELECT fail_stage, regexp_extract(error_message, '^([^\\r\\n]*)', 1) AS error_head,
       count(*) AS failed_runs, max(end_time) AS last_failure
FROM log WHERE status = 'FAILED' GROUP BY 1, 2"""


def run_consistency_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose audit rows contradict themselves, with the rule broken."""
    return audit.run_consistency_checks(read_run_events(spark, folder))


RUN_CONSISTENCY_CHECKS_SQL = "WITH " + RUN_LOG_CTE + """
SELECT run_id, 'end_before_start' AS problem FROM log WHERE end_time < start_time
UNION ALL SELECT run_id, 'inserted_mismatch' FROM log
  WHERE status = 'SUCCESS'
    AND NOT coalesce(scd_inserted_count = scd_new_count + scd_changed_count, false)
UNION ALL SELECT run_id, 'rows_grew' FROM log WHERE transform_rows > extract_rows
UNION ALL SELECT run_id, 'several_ends' FROM log WHERE n_ends > 1"""


def load_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a load kept failing: when each began, the runs it took and the recovery."""
    return audit.outages(audit.run_log_from_events(read_run_events(spark, folder)))


LOAD_OUTAGES_SQL = "WITH " + RUN_LOG_CTE + f""",
ordered AS (
  SELECT *, row_number() OVER w AS place, lag(status) OVER w AS before FROM log WHERE start_time IS NOT NULL
  WINDOW w AS (PARTITION BY pipeline_name ORDER BY start_time, run_id)
),
begun AS (SELECT * FROM ordered WHERE status <> 'SUCCESS' AND (before IS NULL OR before = 'SUCCESS')),
ended AS (
  SELECT b.*, (SELECT min(o.place) FROM ordered o WHERE o.pipeline_name = b.pipeline_name
                 AND o.status = 'SUCCESS' AND o.place > b.place) AS recovery,
         (SELECT max(o.place) FROM ordered o WHERE o.pipeline_name = b.pipeline_name) AS newest
  FROM begun b
)
SELECT e.pipeline_name, e.run_id AS first_run_id, e.start_time AS outage_start,
       coalesce(e.recovery, e.newest + 1) - e.place AS lost_runs, o.end_time AS recovered_at,
       {_seconds_sql('e.start_time', 'o.end_time')} AS outage_sec
FROM ended e LEFT JOIN ordered o ON o.pipeline_name = e.pipeline_name AND o.place = e.recovery"""
