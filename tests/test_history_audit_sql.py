"""History and audit jobs equal the SQL statements of their results on the small and the irregular tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck, sf_dir

from dimflow.operators.history import integrity_problems, repaired
from dimflow.plans import audit_reports as a
from dimflow.plans import history_reports as h

CASES = [
    (h.history_as_of, h.HISTORY_AS_OF_SQL),
    (h.sales_with_version_at_sale, h.SALES_WITH_VERSION_AT_SALE_SQL),
    (h.price_change_report, h.PRICE_CHANGE_REPORT_SQL),
    (h.version_counts_per_book, h.VERSION_COUNTS_PER_BOOK_SQL),
    (h.history_integrity_audit, h.HISTORY_INTEGRITY_AUDIT_SQL),
    (h.price_hold_durations, h.PRICE_HOLD_DURATIONS_SQL),
    (h.revenue_by_historical_genre, h.REVENUE_BY_HISTORICAL_GENRE_SQL),
    (h.discount_vs_list_price, h.DISCOUNT_VS_LIST_PRICE_SQL),
    (h.snapshot_diff_between_loads, h.SNAPSHOT_DIFF_BETWEEN_LOADS_SQL),
    (h.stale_current_books, h.STALE_CURRENT_BOOKS_SQL),
    (h.collapse_redundant_versions, h.COLLAPSE_REDUNDANT_VERSIONS_SQL),
    (h.repair_duplicate_current, h.REPAIR_DUPLICATE_CURRENT_SQL),
    (h.rehash_history, h.REHASH_HISTORY_SQL),
    (h.current_book_dimension, h.CURRENT_BOOK_DIMENSION_SQL),
    (h.history_load_summary, h.HISTORY_LOAD_SUMMARY_SQL),
    (h.price_change_effect, h.PRICE_CHANGE_EFFECT_SQL),
    (h.repair_book_history, h.REPAIR_BOOK_HISTORY_SQL),
    (h.book_price_inflation, h.BOOK_PRICE_INFLATION_SQL),
    (a.load_outages, a.LOAD_OUTAGES_SQL),
    (a.run_log_from_events, a.RUN_LOG_FROM_EVENTS_SQL),
    (a.audit_duration, a.AUDIT_DURATION_SQL),
    (a.open_runs, a.OPEN_RUNS_SQL),
    (a.load_run_stats, a.LOAD_RUN_STATS_SQL),
    (a.failure_stage_summary, a.FAILURE_STAGE_SUMMARY_SQL),
    (a.run_consistency_checks, a.RUN_CONSISTENCY_CHECKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = sf_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_history_keeps_its_laws(spark, folder):
    once = h.repair_book_history(spark, sf_dir(folder))
    assert integrity_problems(once).count() == 0
    assert once.where("is_current").count() == once.select("book_id").distinct().count()
    assert sorted(map(str, repaired(once).collect())) == sorted(map(str, once.collect()))
