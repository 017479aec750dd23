"""Upserts of streamed batches into partitioned tables."""

from __future__ import annotations

import glob
from datetime import date as D
from datetime import datetime as T

from pyspark.sql import functions as F

from creditmart.sources.generations import read_current
from creditmart.sources.tables import LOAN_SCHEMA
from creditmart.streaming.loan_stream import read_labels, run_labels, upsert_keys


def test_a_batch_writes_few_files_however_many_tasks_it_has(spark, tmp_path):
    path = str(tmp_path / "state")
    rows = spark.range(0, 400, 1, 16).select(F.col("id").alias("loan"), F.lit(1).alias("n"), (F.col("id") % 5).alias("bucket"))
    upsert_keys(rows.withColumn("_keep", F.lit(True)), path, ["loan"], "bucket")
    changed = rows.where("loan < 100").withColumn("n", F.lit(2)).withColumn("_keep", F.col("loan") >= 10)
    upsert_keys(changed, path, ["loan"], "bucket")
    stored = {r.loan: r.n for r in read_current(spark, path, rows.schema, "bucket").collect()}
    assert stored == {i: 2 if i < 100 else 1 for i in range(10, 400)}
    assert len(glob.glob(f"{path}/rows/*/*/*.parquet")) == 2 * 5


def test_labels_stay_right_when_reports_arrive_late_and_the_stream_is_stopped(spark, tmp_path):
    """Made-up reports: later files correct earlier ones, one older report comes last, and no state is kept by the stream."""
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing here", "labels", "checkpoint"))

    def arrive(*reports):
        rows = [(loan, "c", D(2024, 1, 1), 10, mob, 100.0, 10.0, 0.0, late, 50.0, D(2024, 7, 1), T(2024, 7, day)) for loan, mob, late, day in reports]
        spark.createDataFrame(rows, LOAN_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_labels(spark, landing, table, checkpoint).awaitTermination()
        return {r.loan_id: r.label for r in read_labels(spark, table).collect()}

    assert arrive(("a", 6, 0.0, 2), ("b", 6, 0.0, 2), ("c", 5, 0.0, 9), ("d", 6, 30.0, 2)) == {"a": 0, "b": 0, "d": 1}
    assert arrive(("a", 6, 30.0, 3), ("b", 5, 0.0, 3), ("c", 6, 0.0, 4)) == {"a": 1, "d": 1}
    assert arrive(("a", 6, 0.0, 1), ("b", 6, 30.0, 4)) == {"a": 1, "b": 1, "d": 1}
    assert not (tmp_path / "checkpoint" / "state").exists()
