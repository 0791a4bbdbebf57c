"""Quality jobs equal the SQL statements of their results on the small and the irregular tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck, sf_dir

from dimflow.plans import quality_reports as q

CASES = [
    (q.validate_sales_bundle, q.VALIDATE_SALES_BUNDLE_SQL),
    (q.fk_null_counts, q.FK_NULL_COUNTS_SQL),
    (q.unmatched_fact_keys, q.UNMATCHED_FACT_KEYS_SQL),
    (q.lookup_duplicate_keys, q.LOOKUP_DUPLICATE_KEYS_SQL),
    (q.duplicate_sale_keys, q.DUPLICATE_SALE_KEYS_SQL),
    (q.duplicate_key_sample, q.DUPLICATE_KEY_SAMPLE_SQL),
    (q.negative_measure_rows, q.NEGATIVE_MEASURE_ROWS_SQL),
    (q.coercion_failures, q.COERCION_FAILURES_SQL),
    (q.wide_grain_violations, q.WIDE_GRAIN_VIOLATIONS_SQL),
    (q.reject_invalid_rows, q.REJECT_INVALID_ROWS_SQL),
    (q.rejection_reason_counts, q.REJECTION_REASON_COUNTS_SQL),
    (q.column_profile_sales, q.COLUMN_PROFILE_SALES_SQL),
    (q.normalize_lookup_names, q.NORMALIZE_LOOKUP_NAMES_SQL),
    (q.normalized_title_groups, q.NORMALIZED_TITLE_GROUPS_SQL),
    (q.normalized_author_groups, q.NORMALIZED_AUTHOR_GROUPS_SQL),
    (q.load_reconciliation, q.LOAD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = sf_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_account_balances(spark, folder):
    for r in q.load_reconciliation(spark, sf_dir(folder)).collect():
        assert r.extracted_rows == r.rejected_rows + r.unmatched_rows + r.loaded_rows <= r.rejected_rows + r.unmatched_rows + r.wide_rows
        assert r.extracted_amount == r.rejected_amount + r.unmatched_amount + r.loaded_amount
