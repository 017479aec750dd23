"""Population stability index on cases worked by hand."""

from __future__ import annotations

from math import log

import pytest
from pyspark.sql import functions as F

from creditmart.operators.drift import column_profile, psi_by_group, psi_from_profile, reference_profile
from creditmart.plans import monitoring

FLOOR = 1e-4  # least share of a bin

CASES = {
    # Two values, half and half before, a quarter and three quarters now.
    "values": ([0.0] * 50 + [1.0] * 50, [0.0] * 25 + [1.0] * 75, -0.25 * log(0.5) + 0.25 * log(1.5)),
    # Half of the rows have become null: one bin halves, the bin of nulls appears.
    "nulls": ([1.0] * 100, [1.0] * 50 + [None] * 50, -0.5 * log(0.5) + (0.5 - FLOOR) * log(0.5 / FLOOR)),
    # A hundred distinct values have ten bins of ten; all rows now lie in the lowest.
    "deciles": ([float(i) for i in range(100)], [float(i) for i in range(10)], 0.9 * log(10) + 9 * (FLOOR - 0.1) * log(FLOOR / 0.1)),
    "same": ([1.0, 2.0, None], [2.0, None, 1.0], 0.0),
}


def test_psi_of_hand_worked_cases(spark):
    before = [("v1", name, v) for name, (ref, _, _) in CASES.items() for v in ref]
    now = [("v1", "2024-01-01", name, v) for name, (_, cur, _) in CASES.items() for v in cur]
    ref = spark.createDataFrame(before, "model_version string, feature string, value double")
    cur = spark.createDataFrame(now, "model_version string, month string, feature string, value double")
    got = {r.feature: r.psi for r in psi_by_group(ref, cur, ["model_version"], ["model_version", "month"]).collect()}
    assert got == pytest.approx({name: psi for name, (_, _, psi) in CASES.items()}, abs=1e-9)


def test_approx_psi_agrees_on_value_binned_inputs(spark, small_dir):
    ws = monitoring.MonitoringWorkspace(spark, small_dir)
    exact = {(r["snapshot_date"], r["feature"]): r["psi"] for r in ws.feature_drift.collect()}
    for r in ws.feature_psi(approx_accuracy=10_000).collect():
        if len(r["edges"]) == 0:
            assert r["psi"] == pytest.approx(exact[(r["snapshot_date"], r["feature"])], abs=1e-12)


def test_profile_of_columns_equals_that_of_single_values(spark):
    """Few values, many, close and missing ones, and rows that an input leaves out."""
    rows = spark.range(20_000, numPartitions=4).select(
        F.randn(1).alias("normal"), (F.col("id") % 7).cast("double").alias("few"), (F.col("id") % 90).cast("double").alias("whole"),
        F.when(F.rand(2) < 0.3, 1 + F.rand(3) * 1e-12).alias("close"), F.lit(None).cast("double").alias("none"), (F.col("id") % 3 == 0).alias("flag"),
    ).checkpoint()
    names = rows.columns[:-1]
    entries = F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in names))
    single = rows.select("flag", F.inline(entries)).where("flag or feature != 'normal'").select("feature", "value")
    found = column_profile(rows, {n: F.col(n) for n in names}, {"normal": F.col("flag")})

    def plain(table):
        return sorted((*r[:4], sorted(r[4]), sorted(tuple(b) for b in r[5])) for r in table)

    expected = reference_profile(single, []).select("feature", "ref_total", "by_value", "edges", "known", "bins").collect()
    assert plain(found) == plain(expected)


def test_current_values_are_not_shuffled(spark):
    """Rows are put into bins where they are read: what is dealt out is counts of bins, at most eleven for an input."""
    ref = spark.range(1000).selectExpr("'v1' AS model_version", "'a' AS feature", "id + 0.5D AS value")
    cur = spark.range(5000).selectExpr("'v1' AS model_version", "'m' AS month", "'a' AS feature", "id + 0.25D AS value")
    profile = reference_profile(ref, ["model_version"]).checkpoint()
    plan = psi_from_profile(profile, cur, ["model_version"], ["model_version", "month"])._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("value#" in line for line in dealt)
