"""Reruns replace what they should, and broken inputs are reported."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart.operators.datasets import check_split
from creditmart.operators.features import FLAG_RULES, pattern_flags
from creditmart.operators.metrics import roc_curve
from creditmart.operators.preprocess import approx_quantiles
from creditmart.plans import monitoring, backfill, etl
from creditmart.sources.store import write_snapshot
from tests.conftest import TABLES


@pytest.fixture
def feeds(spark, small_dir, tmp_path):
    """A copy of the small tables that a test may change."""
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def change_loans(spark, feeds, change) -> None:
    loans = change(spark.read.parquet(f"{feeds}/loan_daily.parquet")).checkpoint()
    loans.write.mode("overwrite").parquet(f"{feeds}/loan_daily.parquet")


def test_backfill_takes_a_changed_feed(spark, feeds):
    def rows() -> int:
        done = backfill.monthly_backfill(spark, feeds, "2023-03-01", "2023-03-01")
        return max(r["rows"] for r in done.collect() if r["table_name"] == "silver_loans")

    before = rows()
    change_loans(spark, feeds, lambda loans: loans.unionAll(loans))
    assert rows() == 2 * before > 0


def test_labels_of_any_month_are_kept(spark, feeds):
    before = etl.label_store(spark, feeds).count()
    later = F.add_months("snapshot_date", 24)
    change_loans(spark, feeds, lambda loans: loans.withColumn("snapshot_date", later).withColumn("loan_start_date", F.add_months("loan_start_date", 24)))
    labels = etl.label_store(spark, feeds)
    assert labels.count() == before > 0
    assert labels.agg(F.min("snapshot_date")).first()[0] >= dt.date(2025, 1, 1)


def test_whole_table_write_empties_other_months(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 2, 1))], "x int, snapshot_date date")
    path = f"{tmp_path}/table"
    write_snapshot(rows, path)
    write_snapshot(rows.where("x = 2"), path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [2]


def test_broken_split_is_an_error():
    with pytest.raises(ValueError):
        check_split([], 10)


def test_quantiles_of_an_input_without_values(spark):
    rows = spark.createDataFrame([(None, 1.0)], "a double, b double")
    got = {(r.feature, r.q): (r.value, r.n) for r in approx_quantiles(rows, ["a", "b"], [0.1, 0.5]).collect()}
    assert got == {("a", 0.1): (None, 0), ("a", 0.5): (None, 0), ("b", 0.1): (1.0, 1), ("b", 0.5): (1.0, 1)}


def test_roc_points_run_from_the_highest_threshold(spark):
    rows = spark.createDataFrame([(1, 0.9), (0, 0.2), (1, 0.5), (0, 0.7)], "label int, model_predictions double")
    assert [(r.threshold, r.tpr, r.fpr) for r in roc_curve(rows).collect()] == [(0.9, 0.5, 0.0), (0.7, 0.5, 0.5), (0.5, 1.0, 0.5), (0.2, 1.0, 1.0)]


def test_flags_match_whole_values_or_patterns(spark):
    rows = spark.createDataFrame(
        [("Media_Manager", "Good", "NM", "High_spent_Small_value_payments"), ("Manager ", None, "N", "!@9#%8")],
        "Occupation string, Credit_Mix string, Payment_of_Min_Amount string, Payment_Behaviour string",
    )
    first, second = (r.asDict() for r in rows.select(*pattern_flags(FLAG_RULES)).collect())
    assert {k for k, v in first.items() if v} == {"occupation_media_manager", "credit_mix_good", "payment_of_min_amount_nm", "spend_high", "payment_small"}
    assert set(second.values()) == {0}


def test_drift_reference_is_written_once(spark, small_dir, tmp_path):
    first = monitoring.MonitoringWorkspace(spark, small_dir, str(tmp_path))
    rows = sorted(map(str, first.baseline.collect()))
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    again = monitoring.MonitoringWorkspace(spark, small_dir, str(tmp_path))
    assert rows and sorted(map(str, again.baseline.collect())) == rows
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == files


def test_drift_reference_follows_a_corrected_feed(spark, feeds, tmp_path):
    def reference(folder) -> list[str]:
        return sorted(map(str, monitoring.MonitoringWorkspace(spark, feeds, f"{tmp_path}/{folder}").baseline.collect()))

    before = reference("kept")
    change_loans(spark, feeds, lambda loans: loans.where(F.pmod(F.xxhash64("loan_id"), F.lit(2)) == 0))
    after = reference("kept")
    assert 0 < len(after) < len(before) and after == reference("fresh")


def test_monitoring_without_any_champion(spark, feeds):
    log = spark.read.parquet(f"{feeds}/promotion_log.parquet").limit(0).checkpoint()
    log.write.mode("overwrite").parquet(f"{feeds}/promotion_log.parquet")
    ws = monitoring.MonitoringWorkspace(spark, feeds)
    for table in (ws.baseline, ws.coverage_drift, ws.report):
        assert table.columns and table.count() == 0
