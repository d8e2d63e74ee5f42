"""Ingest, publish and cleaning jobs."""


import pytest

from compare import assert_same, duck
from shoplens.operators import cleaning
from shoplens.plans import load_jobs as jobs

CASES = [
    (jobs.table_counts, jobs.TABLE_COUNTS_SQL),
    (jobs.key_violations, jobs.KEY_VIOLATIONS_SQL),
    (jobs.session_chunk_ingest, jobs.SESSION_CHUNK_INGEST_SQL),
    (jobs.json_export, jobs.JSON_EXPORT_SQL),
    (jobs.publish_table, jobs.PUBLISH_TABLE_SQL),
    (jobs.publish_clustered, jobs.PUBLISH_CLUSTERED_SQL),
    (jobs.catalog_store_load, jobs.CATALOG_STORE_LOAD_SQL),
    (jobs.clean_and_publish, jobs.CLEAN_AND_PUBLISH_SQL),
    (jobs.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    (jobs.clean_sessions, cleaning.CLEAN_SESSIONS_SQL),
    (jobs.data_quality_report, jobs.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = str(data_root / folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
