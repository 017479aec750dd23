"""Feed-to-store jobs against their reference SQL on the generated tables and the odd-row tables."""

from __future__ import annotations

import pytest

from creditmart.plans import etl, etl_sql
from tests.conftest import assert_same_rows

CASES = [
    ("silver_loans", etl.silver_loans, etl_sql.SILVER_LOANS),
    ("loan_snapshot_upsert", etl.loan_snapshot_upsert, etl_sql.LOAN_SNAPSHOT_UPSERT),
    ("label_store", etl.label_store, etl_sql.LABEL_STORE),
    ("cohort_bad_rate_m6", etl.cohort_bad_rate_m6, etl_sql.COHORT_BAD_RATE_M6),
    ("vintage_curve", etl.vintage_curve, etl_sql.VINTAGE_CURVE),
    ("final_outcomes", etl.final_outcomes, etl_sql.FINAL_OUTCOMES),
    ("delinquency_transitions", etl.delinquency_transitions, etl_sql.DELINQUENCY_TRANSITIONS),
    ("label_revisions", etl.label_revisions, etl_sql.LABEL_REVISIONS),
    ("silver_attributes", etl.silver_attributes, etl_sql.SILVER_ATTRIBUTES),
    ("silver_financials", etl.silver_financials, etl_sql.SILVER_FINANCIALS),
    ("silver_clickstream", etl.silver_clickstream, etl_sql.SILVER_CLICKSTREAM),
    ("clickstream_lookback", etl.clickstream_lookback, etl_sql.CLICKSTREAM_LOOKBACK),
    ("loan_feed_quality", etl.loan_feed_quality, etl_sql.LOAN_FEED_QUALITY),
    ("profile_key_quality", etl.profile_key_quality, etl_sql.PROFILE_KEY_QUALITY),
    ("table_summary", etl.table_summary, etl_sql.TABLE_SUMMARY),
    ("month_spine", etl.month_spine, etl_sql.MONTH_SPINE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
