"""Monitoring tables, alerts and explanations on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from creditmart.operators import champions, drift, explain, metrics, monitoring
from creditmart.operators.preprocess import InputStats
from creditmart.operators.scoring import LinearModel
from creditmart.plans import monitoring as jobs

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))
PSI = "snapshot_date date, model_version string, feature string, psi double, status string"
COVERAGE = "snapshot_date date, model_version string, no_clickstream_share double, reference_no_clickstream_share double, status string"


@pytest.fixture(scope="module")
def stability(spark):
    """January has drifted inputs, scores and coverage; February is calm."""
    inputs = [(JAN, "v1", f"f{i}", 0.3 + i / 10, "act") for i in range(6)] + [(JAN, "v1", "w", 0.2, "watch"), (JAN, "v1", "n", None, "act"), (FEB, "v2", "f0", 0.01, "ok"), (FEB, "v2", "w", 0.11, "watch")]
    scores = [(JAN, "v1", 0.26, "act"), (FEB, "v2", 0.02, "ok")]
    return (
        spark.createDataFrame(inputs, PSI), spark.createDataFrame(scores, PSI.replace("feature string, ", "")),
        spark.createDataFrame([(JAN, "v1", 0.5, 0.125, "act"), (FEB, "v2", 0.1, 0.1, "ok")], COVERAGE),
    )


def test_stability_report(stability):
    report = {(r.snapshot_date, r.metric, r.feature): (r.model_version, r.value, r.status) for r in monitoring.stability_report(*stability).collect()}
    assert len(report) == 10 + 2 + 2 + 6
    assert report[JAN, "psi", "f5"] == ("v1", 0.8, "act") and report[JAN, "psi", "model_score"] == ("v1", 0.26, "act")
    assert report[FEB, "share", "no_clickstream"] == ("v2", 0.1, "ok")
    assert [report[JAN, "summary", x] for x in ("max_feature_psi", "n_features_watch", "n_features_act")] == [("v1", 0.8, "act"), ("v1", 1.0, "n/a"), ("v1", 7.0, "n/a")]
    assert [report[FEB, "summary", x] for x in ("max_feature_psi", "n_features_watch", "n_features_act")] == [("v2", 0.11, "watch"), ("v2", 1.0, "n/a"), ("v2", 0.0, "n/a")]


def test_stability_alerts_name_causes_and_worst_inputs(stability):
    inputs, _, coverage = stability
    (alert,) = monitoring.stability_alerts(monitoring.stability_report(*stability), inputs, coverage).collect()
    assert (alert.snapshot_date, alert.overall_status, alert.score_psi) == (JAN, "act", 0.26)
    assert [t.feature for t in alert.top_features] == ["n", "f5", "f4", "f3", "f2"]
    assert alert.reason == "7 input(s) with PSI above 0.25; score PSI 0.26 above 0.25; no-clickstream share rose from 0.12 to 0.5"


def test_performance_alerts_and_feed(spark, stability):
    graded = spark.createDataFrame(
        [(JAN, JAN, 0.7, 0.05, 0.75, None, None, "ok", False), (FEB, JAN, 0.65, 0.1, 0.75, 0.7, 0.0714, "act", True), (MAR, JAN, 0.6, 0.01, 0.61, 0.65, 0.0769, "ok", True)],
        "snapshot_date date, cohort_month date, auc double, auc_gap double, expected_auc double, previous_auc double, mom_drop_pct double, status string, alert boolean",
    )
    alerts = monitoring.performance_alerts(graded)
    fell = "cohort AUC fell {}% vs previous month (limit 5.0%)"
    assert {r.snapshot_date: r.reason for r in alerts.collect()} == {FEB: fell.format(7.1) + "; performance status act: cohort AUC 0.65 vs expected 0.75", MAR: fell.format(7.7)}
    feed = monitoring.alert_feed(monitoring.stability_alerts(monitoring.stability_report(*stability), stability[0], stability[2]), alerts)
    assert sorted((r.snapshot_date, r.kind, r.status) for r in feed.collect()) == [(JAN, "stability", "act"), (FEB, "performance", "act"), (MAR, "performance", "ok")]


def test_coverage_drift(spark):
    current = [(m, "v", i >= n) for m, n in ((JAN, 2), (FEB, 4), (MAR, 6)) for i in range(10)]
    reference = spark.createDataFrame([("v", i >= 2) for i in range(10)], "model_version string, has_clickstream_history boolean")
    found = drift.coverage_drift(spark.createDataFrame(current, "snapshot_date date, model_version string, has_clickstream_history boolean"), reference)
    assert sorted((r.snapshot_date, r.no_clickstream_share, r.status) for r in found.collect()) == [(JAN, 0.2, "ok"), (FEB, 0.4, "watch"), (MAR, 0.6, "act")]


def test_score_drift_by_segment(spark):
    """Doctors' scores move from half and half to all high; teachers only start to appear, and lawyers are gone."""
    reference = spark.createDataFrame([("v", "job", "doctor", x) for x in (0.1, 0.9) * 5] + [("v", "job", "lawyer", 0.5)] * 10, "model_version string, segment_type string, segment string, value double")
    current = spark.createDataFrame([(JAN, "v", "job", "doctor", 0.9)] * 6 + [(JAN, "v", "job", "teacher", 0.5)] * 2, "snapshot_date date, model_version string, segment_type string, segment string, value double")
    found = {r.segment: (r.n, r.reference_n, r.share, r.reference_share, r.psi and round(r.psi, 9), r.status) for r in drift.psi_by_segment(current, reference).collect()}
    psi = (1 - 0.5) * math.log(1 / 0.5) + (1e-4 - 0.5) * math.log(1e-4 / 0.5)
    assert found == {"doctor": (6, 10, 0.75, 0.5, round(psi, 9), "act"), "lawyer": (0, 10, 0.0, 0.5, None, "act"), "teacher": (2, 0, 0.25, 0.0, None, "act")}


def test_segments_cover_all_scores(spark, small_dir):
    found = jobs.stability_by_segment(spark, small_dir).groupBy("snapshot_date", "segment_type").agg(F.sum("n").alias("n"), F.sum("share").alias("share")).collect()
    scored = {r.snapshot_date: r["count"] for r in jobs.batch_scoring(spark, small_dir).groupBy("snapshot_date").count().collect()}
    assert {(r.snapshot_date, r.segment_type): r.n for r in found} == {(m, t): n for m, n in scored.items() for t in ("occupation", "credit_mix")}
    assert all(r.share == pytest.approx(1) for r in found)


def test_calibration_deciles(spark):
    scored = spark.createDataFrame([(int(i >= 15), i / 20) for i in range(20)], "label int, model_predictions double")
    edges = metrics.decile_edges(scored)
    assert edges == pytest.approx([0.095 * k for k in range(1, 10)])
    rows = {r.decile: (round(r.predicted, 9), r.actual, r.n) for r in metrics.calibration(scored, edges).collect()}
    assert rows[0] == (0.475, 0.25, 20) and rows[1] == (0.025, 0.0, 2) and rows[8] == (0.725, 0.5, 2) and rows[10] == (0.925, 1.0, 2)
    assert sorted(rows) == list(range(11))


def test_version_switch(spark):
    live = spark.createDataFrame([(JAN, None), (FEB, "v1"), (MAR, "v2"), (dt.date(2024, 4, 1), "v1")], "snapshot_date date, model_version string")
    (switch,) = champions.version_switch(live).collect()
    assert tuple(switch) == (FEB, MAR, dt.datetime(2024, 2, 15, 12), "v1", "v2")
    assert champions.version_switch(live.where("model_version = 'v1'")).count() == 0


MODEL = LinearModel("v", -1.0, (InputStats("fe_1", 0.0, 10.0, 1.0, 2.0, 2.0), InputStats("spend_high", None, None, 0.0, 0.0, 1.0), InputStats("emi_to_salary", 0.0, 1.0, 0.5, 0.0, 1.0)), (0.5, -2.0, 0.0))


@pytest.fixture(scope="module")
def explained(spark):
    """z of the three inputs: -1, 1, 3 (a value above its bound counts as the bound), then 0, 1, 1, then 0.5 throughout."""
    rows = spark.createDataFrame([(1, 0.0, 0, None), (2, 4.0, 1, 0.5), (3, 8.0, 1, 0.5)], "loan_id int, fe_1 double, spend_high int, emi_to_salary double")
    wide = explain.z_wide(rows, MODEL, ["loan_id"])
    return wide, explain.explain_means(wide, MODEL)


def test_linear_contributions(explained):
    wide, means = explained
    assert means == pytest.approx({"fe_1": 1.0, "spend_high": 2 / 3, "emi_to_salary": 0.5})
    found = {(r.loan_id, r.feature): (r.z, r.contribution) for r in explain.linear_contributions(wide, MODEL, ["loan_id"], means).collect()}
    assert found[1, "fe_1"] == (-1.0, -1.0) and found[3, "fe_1"] == (3.0, 1.0)
    assert found[1, "spend_high"] == (0.0, pytest.approx(4 / 3)) and found[2, "spend_high"] == (1.0, pytest.approx(-2 / 3))
    assert {v for (_, name), v in found.items() if name == "emi_to_salary"} == {(0.5, 0.0)}
    assert explain.base_value(MODEL, means) == pytest.approx(-1 + 0.5 * 1 - 2 * 2 / 3)


def test_global_driver_tables(explained):
    wide, means = explained
    contributions = explain.linear_contributions(wide, MODEL, ["loan_id"], means)
    importance = explain.feature_importance(contributions)
    # Mean absolute contributions: (1 + 0 + 1) / 3 and (4/3 + 2/3 + 2/3) / 3.
    rows = [(r.feature, round(r.mean_abs_contribution, 9), round(r.share, 9), r.rank, round(r.cumulative_share, 9), r.higher_value_raises_risk, r.group) for r in importance.orderBy("rank").collect()]
    assert rows == [
        ("spend_high", round(8 / 9, 9), round(4 / 7, 9), 1, round(4 / 7, 9), False, "Credit and payment flags"),
        ("fe_1", round(2 / 3, 9), round(3 / 7, 9), 2, 1.0, True, "Clickstream (anonymous)"),
        ("emi_to_salary", 0.0, 0.0, 3, 1.0, False, "Engineered ratios"),
    ]
    assert {r.feature: r.higher_value_raises_risk for r in explain.risk_direction(contributions).collect()} == {"spend_high": False, "fe_1": True, "emi_to_salary": False}
    assert [(r.group, round(r.share, 9), r.inputs) for r in explain.group_importance(importance).collect()] == [(g, s, 1) for _, _, s, _, _, _, g in rows]
    (whole,) = explain.importance_concentration(importance).collect()
    assert (whole.inputs, round(whole.top10_share, 9), whole.top15, whole.inputs_for_80) == (3, 1.0, ["spend_high", "fe_1", "emi_to_salary"], 2)
