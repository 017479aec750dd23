"""The loan feed is merged once for all that is made from it, and a month's rows are binned once."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditmart.operators import drift, features, loans
from creditmart.plans import backfill
from creditmart.plans.context import ModelWorkspace


def reads_feed(df) -> bool:
    return any("loan_daily" in file for file in df.inputFiles())


def test_features_and_labels_share_stored_loans(spark, small_dir, monkeypatch):
    seen = []
    for module, name in ((features, "feature_store"), (loans, "label_store")):
        build = getattr(module, name)
        monkeypatch.setattr(module, name, lambda merged, *rest, build=build: seen.append(reads_feed(merged)) or build(merged, *rest))
    ws = ModelWorkspace(spark, small_dir)
    assert ws.stored_features.count() and ws.stored_labels.count()
    assert seen == [False, False]


def test_backfill_makes_labels_and_features_from_stored_loans(spark, small_dir, monkeypatch):
    write, seen = backfill.write_snapshot, {}

    def spy(df, path, months):
        seen[path.rsplit("/", 1)[-1]] = reads_feed(df)
        return write(df, path, months)

    monkeypatch.setattr(backfill, "write_snapshot", spy)
    backfill.monthly_backfill(spark, small_dir, "2024-01-01", "2024-02-01")
    assert seen["merged_loans"]
    assert not seen["label_store"] and not seen["feature_store"]


def test_rows_are_binned_once(spark, tmp_path):
    keys = ["version"]
    spark.range(40).select(F.lit("v").alias("version"), F.lit("x").alias("feature"), F.col("id").cast("double").alias("value")).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    profile = spark.createDataFrame(drift.reference_profile(rows, keys).collect(), drift.reference_profile(rows, keys).schema)
    psi = drift.psi_from_profile(profile, rows, keys, keys)
    assert psi.inputFiles() == []
    assert psi.first().psi == 0
