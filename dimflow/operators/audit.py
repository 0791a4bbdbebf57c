"""The run audit: append-only START/END events folded into one log row per run.

A run's row comes from one grouped aggregate over its events (``min_by``/``max_by``
are combined map-side), so no run's events are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions.timestamps import whole_seconds_between

END_FIELDS = ("status", "fail_stage", "error_message") + schemas.RUN_COUNTS


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero; null if either is null."""
    return whole_seconds_between(start, end)


def fold_events(events: DataFrame) -> DataFrame:
    """Per run: earliest START, deciding END (latest time, ties to larger id) and END count."""
    is_start = F.col("event_type") == "START"
    is_end = F.col("event_type") == "END"
    order = F.struct("event_time", "event_id")
    end_row = F.struct(F.col("event_time").alias("end_time"), "pipeline_name", *END_FIELDS)
    return events.groupBy("run_id").agg(
        F.min(F.when(is_start, F.col("event_time"))).alias("start_time"),
        F.min_by(F.col("pipeline_name"), F.when(is_start, order)).alias("start_pipeline"),
        F.count_if(is_start).alias("n_starts"),
        F.count_if(is_end).alias("n_ends"),
        F.max_by(end_row, F.when(is_end, order)).alias("end"),
    )


def run_log(folded: DataFrame) -> DataFrame:
    """The run log: final status, times, duration, failure details and counts per run."""
    has_end = F.col("n_ends") > 0
    end_time = F.col("end.end_time")
    return folded.select(
        "run_id",
        F.coalesce(F.col("start_pipeline"), F.col("end.pipeline_name")).alias("pipeline_name"),
        "start_time",
        end_time.alias("end_time"),
        whole_seconds(F.col("start_time"), end_time).cast("bigint").alias("duration_sec"),
        F.when(has_end, F.upper(F.col("end.status"))).otherwise(F.lit("RUNNING")).alias("status"),
        *[F.col(f"end.{c}").alias(c) for c in END_FIELDS[1:]],
    )


def run_log_from_events(events: DataFrame) -> DataFrame:
    """Fold raw audit events into the run log."""
    return run_log(fold_events(events))


def audit_duration(events: DataFrame) -> DataFrame:
    """Whole-second durations of runs that have both a START and an END."""
    log = run_log_from_events(events)
    return (log.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
            .select("run_id", "start_time", "end_time", "duration_sec"))


def open_runs(events: DataFrame) -> DataFrame:
    """Runs with a START and no END, which read as still running."""
    folded = fold_events(events)
    return (folded.where((F.col("n_starts") > 0) & (F.col("n_ends") == 0))
            .select("run_id", F.col("start_pipeline").alias("pipeline_name"), "start_time"))


def load_run_stats(log: DataFrame) -> DataFrame:
    """Runs, outcomes and durations of successful runs per pipeline and start month."""
    ok = F.col("status") == "SUCCESS"
    ok_duration = F.when(ok & (F.col("duration_sec") >= 0), F.col("duration_sec"))
    return (log.where(F.col("start_time").isNotNull())
            .groupBy("pipeline_name", F.trunc(F.to_date("start_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(ok).alias("succeeded"),
                 F.count_if(F.col("status") == "FAILED").alias("failed"),
                 F.count_if(F.col("status") == "RUNNING").alias("running"),
                 F.avg(ok_duration).cast("double").alias("avg_success_sec"),
                 F.max(ok_duration).cast("bigint").alias("max_success_sec")))


def error_head(message: str | Column = "error_message") -> Column:
    """The message up to its first line break (all of it if none); null stays null."""
    message = F.col(message) if isinstance(message, str) else message
    return F.regexp_extract(message, r"^([^\r\n]*)", 1)


def failure_stage_summary(log: DataFrame) -> DataFrame:
    """Failed runs per stage and first line of the error, with the latest failure time."""
    failed = log.where(F.col("status") == "FAILED").withColumn("error_head", error_head())
    return (failed.groupBy("fail_stage", "error_head")
            .agg(F.count(F.lit(1)).alias("failed_runs"), F.max("end_time").alias("last_failure")))


def outages(log: DataFrame) -> DataFrame:
    """Unbroken series of runs without success per pipeline: first run, runs lost, and the recovery.

    Runs that follow the same number of successes belong together: an outage and the run
    that ended it. A pipeline's runs are sorted in one task; there is one per load.
    """
    order = Window.partitionBy("pipeline_name").orderBy("start_time", "run_id")
    success = F.col("status") == "SUCCESS"
    before = F.count_if(success).over(order.rowsBetween(Window.unboundedPreceding, -1))
    lost = F.when(~success, F.struct("start_time", "run_id"))
    series = (log.where(F.col("start_time").isNotNull()).withColumn("series", F.coalesce(before, F.lit(0)))
              .groupBy("pipeline_name", "series")
              .agg(F.min(lost).alias("first"), F.count_if(~success).alias("lost_runs"),
                   F.max(F.when(success, F.col("end_time"))).alias("recovered_at"))
              .where(F.col("lost_runs") > 0))
    return series.select(
        "pipeline_name", F.col("first.run_id").alias("first_run_id"), F.col("first.start_time").alias("outage_start"),
        "lost_runs", "recovered_at",
        whole_seconds(F.col("first.start_time"), F.col("recovered_at")).cast("bigint").alias("outage_sec"))


def run_consistency_checks(events: DataFrame) -> DataFrame:
    """One row per run and rule it breaks."""
    folded = fold_events(events)
    log = run_log(folded).join(folded.select("run_id", "n_ends"), "run_id")
    counts_ok = (F.col("scd_inserted_count") ==
                 F.col("scd_new_count") + F.col("scd_changed_count"))
    rules = {
        "end_before_start": F.col("end_time") < F.col("start_time"),
        "inserted_mismatch": (F.col("status") == "SUCCESS") & ~F.coalesce(counts_ok, F.lit(False)),
        "rows_grew": F.col("transform_rows") > F.col("extract_rows"),
        "several_ends": F.col("n_ends") > 1,
    }
    problems = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name))
                                         for name, c in rules.items()]))
    return log.select("run_id", F.explode(problems).alias("problem"))
