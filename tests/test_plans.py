"""Physical plans of the jobs use no Python UDFs and no cartesian or nested-loop joins."""

from __future__ import annotations

import pytest
from helpers import sf_dir

from dimflow.operators import quality, star
from dimflow.plans import audit_reports, feed_jobs, history_reports, quality_reports, sales_reports, warehouse
from dimflow.sources.tables import read_bundle, read_table


def fact_sales(spark, folder):
    return star.build_fact_sales(read_bundle(spark, folder))


def rejected_rows(spark, folder):
    return quality.reject_invalid_rows(read_table(spark, folder, "book_sales"))


JOBS = [
    warehouse.wide_sales, fact_sales, rejected_rows, warehouse.book_snapshot,
    warehouse.scd2_classify, warehouse.scd2_expire, quality_reports.fk_null_counts,
    quality_reports.wide_grain_violations,
    quality_reports.column_profile_sales, quality_reports.normalized_title_groups,
    sales_reports.top_books_by_revenue, sales_reports.rolling_12m_book_revenue,
    sales_reports.sales_cube_language_genre, sales_reports.heavy_hitter_books,
    history_reports.sales_with_version_at_sale, history_reports.history_integrity_audit,
    history_reports.revenue_by_historical_genre,
    audit_reports.run_log_from_events, audit_reports.run_consistency_checks,
    feed_jobs.clean_feed_dates, feed_jobs.feed_file_summary, feed_jobs.dedupe_feed_rows,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_only_and_keyed(spark, job):
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for name in FORBIDDEN:
        assert name not in plan, name


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = history_reports.history_as_of(spark, sf_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(effective_from), LessThanOrEqual(effective_from" in plan
    plan = quality_reports.fk_null_counts(spark, sf_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<book_id:bigint,author_id:bigint,genre_id:bigint,language_id:bigint>" in plan
