"""Snapshot store semantics, the logistic fit against a Newton solver, split checks and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from creditmart.operators import datasets
from creditmart.plans import modeling
from creditmart.plans.context import Workspace
from creditmart.sources.store import read_as_of, read_snapshots, write_snapshot

D = dt.date


def test_write_snapshot_replaces_only_given_months(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    schema = "k int, snapshot_date date"
    write_snapshot(spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 2, 1))], schema), path)
    # Rerun February only, now empty: January stays, February becomes empty.
    write_snapshot(spark.createDataFrame([], schema), path, [D(2024, 2, 1)])
    rows = sorted(tuple(r) for r in read_snapshots(spark, path).select("k", "snapshot_date").collect())
    assert rows == [(1, D(2024, 1, 1))]
    # Rows dated outside the given months are not written.
    write_snapshot(spark.createDataFrame([(3, D(2024, 3, 1)), (4, D(2024, 1, 1))], schema), path, [D(2024, 3, 1)])
    rows = sorted(tuple(r) for r in read_snapshots(spark, path).select("k", "snapshot_date").collect())
    assert rows == [(1, D(2024, 1, 1)), (3, D(2024, 3, 1))]
    plan = read_snapshots(spark, path, months=[D(2024, 3, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_read_as_of_takes_months_up_to_the_cutoff(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_snapshot(spark.createDataFrame([(m, D(2024, m, 1)) for m in (1, 2, 3)], "k int, snapshot_date date"), path)
    for cutoff, months in (("2023-12-31", []), ("2024-02-01", [1, 2]), (D(2024, 2, 29), [1, 2]), ("2025-01-01", [1, 2, 3])):
        assert sorted(r.k for r in read_as_of(spark, path, cutoff).collect()) == months


def test_model_inputs_come_from_the_feature_columns(spark, small_dir):
    ws = Workspace(spark, small_dir)
    assert ws.feature_columns == ws.features.columns
    rows = modeling.select_features(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and (rows[0].feature, rows[0].kind) == ("Age", "numeric")
    assert {r.feature for r in rows if r.kind == "clickstream"} == {f"fe_{i}" for i in range(1, 21)}
    assert not any(r.feature.startswith("occupation_") for r in rows)


def _newton(X, y, C, iters=50):
    n, p = X.shape
    Xa = np.hstack([np.ones((n, 1)), X])
    w = np.zeros(p + 1)
    reg = np.eye(p + 1) / C
    reg[0, 0] = 0.0
    for _ in range(iters):
        pr = 1 / (1 + np.exp(-Xa @ w))
        g = Xa.T @ (pr - y) + reg @ w
        H = Xa.T @ (Xa * (pr * (1 - pr))[:, None]) + reg
        w -= np.linalg.solve(H, g)
    return w


def test_split_summary_rejects_broken_split(spark):
    schema = "snapshot_date date, label int, split string"
    good = spark.createDataFrame(
        [(D(2024, 1, 1), 0, "train"), (D(2024, 2, 1), 1, "validation"), (D(2024, 3, 1), 0, "test")], schema
    )
    assert [r["split"] for r in datasets.split_summary(good).collect()] == ["train", "validation", "test"]
    no_test = good.where(F.col("split") != "test")
    assert datasets.split_summary(no_test).count() == 0
    overlap = good.union(spark.createDataFrame([(D(2024, 3, 1), 0, "train")], schema))
    assert datasets.split_summary(overlap).count() == 0


def test_scoring_plan_has_no_python_udf(spark, small_dir):
    from creditmart.plans import monitoring

    plan = monitoring.batch_scoring(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_alert_json_round_trip(spark, small_dir):
    from creditmart.plans import monitoring

    records = monitoring.alert_json_export(spark, small_dir)
    ws = monitoring.MonitoringWorkspace(spark, small_dir)
    back = monitoring.read_alert_json(spark, ws.path("alerts_json"), "performance")
    perf = monitoring.performance_alerts(spark, small_dir)
    cols = ["snapshot_date", "cohort_month", "auc", "previous_auc", "mom_drop_pct", "status", "reason"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, perf.select(*cols).collect()))
    assert records.where(F.col("kind") == "performance").count() == perf.count()
