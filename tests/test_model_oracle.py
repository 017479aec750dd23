"""Model-registry, training-data, scoring and performance jobs against their reference SQL."""

from __future__ import annotations

import pytest

from creditmart.plans import etl, modeling, modeling_sql, monitoring, monitoring_sql
from tests.conftest import assert_same_rows

CASES = [
    ("family_choice", modeling.family_choice, modeling_sql.FAMILY_CHOICE),
    ("family_lead", modeling.family_lead, modeling_sql.FAMILY_LEAD),
    ("promotion_timeline", modeling.promotion_timeline, modeling_sql.PROMOTION_TIMELINE),
    ("promotion_replay", modeling.promotion_replay, modeling_sql.PROMOTION_REPLAY),
    ("champion_as_of", modeling.champion_as_of, modeling_sql.CHAMPION_AS_OF),
    ("top_coefficients", modeling.top_coefficients, modeling_sql.TOP_COEFFICIENTS),
    ("split_calendar", modeling.split_calendar, modeling_sql.SPLIT_CALENDAR),
    ("gold_feature_store", etl.gold_feature_store, modeling_sql.FEATURE_STORE),
    ("cohort_profile", modeling.cohort_profile, modeling_sql.COHORT_PROFILE),
    ("temporal_split", modeling.temporal_split, modeling_sql.TEMPORAL_SPLIT),
    ("describe_features", modeling.describe_features, modeling_sql.DESCRIBE_FEATURES),
    ("preprocessor_fit", modeling.preprocessor_fit, modeling_sql.PREPROCESSOR_FIT),
    ("batch_scoring", monitoring.batch_scoring, monitoring_sql.BATCH_SCORING),
    ("score_checks", monitoring.score_checks, monitoring_sql.SCORE_CHECKS),
    ("matured_cohorts", monitoring.matured_cohorts, monitoring_sql.MATURED_COHORTS),
    ("auc_ks_by_cohort", monitoring.auc_ks_by_cohort, monitoring_sql.AUC_KS_BY_COHORT),
    ("roc_curve", monitoring.roc_curve, monitoring_sql.ROC_CURVE),
    ("cohort_performance", monitoring.cohort_performance, monitoring_sql.COHORT_PERFORMANCE),
    ("performance_status", monitoring.performance_status, monitoring_sql.PERFORMANCE_STATUS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
