"""Each warehouse job equals the SQL statement of its result on the small and the irregular tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck, sf_dir

from dimflow.plans import warehouse as w

CASES = [
    (w.build_wide_sales, w.BUILD_WIDE_SALES_SQL),
    (w.build_fact_sales, w.BUILD_FACT_SALES_SQL),
    (w.build_dim_date, w.BUILD_DIM_DATE_SQL),
    (w.derive_unit_price, w.DERIVE_UNIT_PRICE_SQL),
    (w.record_hash_md5, w.RECORD_HASH_MD5_SQL),
    (w.record_hash_sha256, w.RECORD_HASH_SHA256_SQL),
    (w.backdated_history_load, w.BACKDATED_HISTORY_LOAD_SQL),
    (w.migrate_dimension_to_sha256, w.MIGRATE_DIMENSION_TO_SHA256_SQL),
    (w.book_snapshot, w.BOOK_SNAPSHOT_SQL),
    (w.current_versions, w.CURRENT_VERSIONS_SQL),
    (w.scd2_classify, w.SCD2_CLASSIFY_SQL),
    (w.scd2_changed_keys, w.SCD2_CHANGED_KEYS_SQL),
    (w.scd2_expire, w.SCD2_EXPIRE_SQL),
    (w.scd2_assign_ids, w.SCD2_ASSIGN_IDS_SQL),
    (w.scd2_counts, w.SCD2_COUNTS_SQL),
    (w.scd2_upsert, w.SCD2_UPSERT_SQL),
    (w.scd2_idempotent_rerun, w.SCD2_IDEMPOTENT_RERUN_SQL),
    (w.refuse_repeated_snapshot_books, w.REFUSE_REPEATED_SNAPSHOT_BOOKS_SQL),
    (w.rollback_history_load, w.ROLLBACK_HISTORY_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = sf_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)
