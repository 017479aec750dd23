"""Bronze ingest, the multi-month backfill and the monthly schedule of one run date.

Every store is partitioned by ``snapshot_date`` and written for a list of
months at once: one Spark job per table covers the whole range, and rerunning
any month replaces exactly that month.  The backfill records each finished
(table, month) in a progress table; a restarted backfill skips what is done
and resumes with the first incomplete month of each table.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.functions.dates import add_months_py, python_months
from creditmart.operators.features import feature_store
from creditmart.operators.loans import label_store
from creditmart.operators.scoring import score_checks
from creditmart.plans.context import Workspace
from creditmart.session import cut_lineage
from creditmart.sources.store import PARTITION_COL, read_snapshots, write_snapshot
from creditmart.sources.tables import FEEDS

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-01"

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def _month_counts(spark: SparkSession, path: str, months: list[dt.date]) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.where(F.col(PARTITION_COL).isin(months)).groupBy(PARTITION_COL).agg(
        F.count(F.lit(1)).alias("rows")
    )


def ingest_bronze(ws: Workspace, months: list[dt.date], feeds=FEEDS) -> DataFrame:
    """Write each feed's rows dated in ``months`` to bronze, unchanged; rows per feed and month."""
    parts = []
    for feed in feeds:
        path = ws.path(f"bronze/{feed}")
        write_snapshot(ws.inputs.table(feed), path, months)
        spine = ws.spark.createDataFrame([(feed, m) for m in months], "feed string, snapshot_date date")
        counts = _month_counts(ws.spark, path, months)
        parts.append(
            spine.join(counts, PARTITION_COL, "left").select(
                "feed", PARTITION_COL, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def bronze_snapshot_ingest(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Raw rows of the four feeds dated in the run months, stored per feed and month."""
    ws = Workspace(spark, data_dir)
    return ingest_bronze(ws, python_months(start, end))


# Logged in place of a table's name once a whole run is done.
RUN_DONE = "(run)"


def _finished(spark: SparkSession, progress_path: str) -> list:
    """(table_name, snapshot_date) pairs that an unfinished run has done; none when the last run was completed."""
    try:
        log = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
        last = log.where(F.col("table_name") == RUN_DONE).agg(F.max("finished_at")).first()[0]
        if last is not None:
            log = log.where(F.col("finished_at") > F.lit(last))
        return log.select("table_name", "snapshot_date").distinct().collect()
    except AnalysisException:
        return []


def _backfill_tables(ws: Workspace, months: list[dt.date]) -> list[tuple[str, Callable[[], DataFrame], str]]:
    """(table name, function giving the rows to store, folder) in dependency order.

    Labels and features of a month come from its merged loans and profiles, which are read back from their stores.
    Activity is also needed from the months before the range, so it comes from the feed.
    """

    def stored(folder: str, like: DataFrame) -> DataFrame:
        return read_snapshots(ws.spark, ws.path(folder), like.schema, months)

    def labels() -> DataFrame:
        return label_store(stored("merged_loans", ws.merged_loans))

    def features() -> DataFrame:
        profiles = (stored("silver_attributes", ws.silver_attributes), stored("silver_financials", ws.silver_financials))
        return feature_store(stored("merged_loans", ws.merged_loans), *profiles, ws.silver_clickstream)

    tables = [(f"bronze_{feed}", partial(ws.inputs.table, feed), f"bronze/{feed}") for feed in FEEDS]
    tables += [
        ("silver_loans", lambda: ws.silver_loans, "silver_loans"),
        ("silver_attributes", lambda: ws.silver_attributes, "silver_attributes"),
        ("silver_financials", lambda: ws.silver_financials, "silver_financials"),
        ("silver_clickstream", lambda: ws.silver_clickstream, "silver_clickstream"),
        ("loan_snapshot_upsert", lambda: ws.merged_loans, "merged_loans"),
        ("label_store", labels, "label_store"),
        ("gold_feature_store", features, "feature_store"),
    ]
    return tables


def monthly_backfill(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Bronze, silver, merged loans, labels and features for a range of months.

    A run replaces all its months.  One that was stopped is resumed where it stopped.

    Returns rows written per table and month (0 for empty months).
    """
    ws = Workspace(spark, data_dir)
    months = python_months(start, end)
    progress_path = ws.path("backfill_progress")
    done: dict[str, set] = {}
    for r in _finished(spark, progress_path):
        done.setdefault(r["table_name"], set()).add(r["snapshot_date"])
    for name, rows, folder in _backfill_tables(ws, months):
        todo = [m for m in months if m not in done.get(name, set())]
        if not todo:
            continue
        path = ws.path(folder)
        write_snapshot(rows(), path, todo)
        counts = {r[PARTITION_COL]: r["rows"] for r in _month_counts(spark, path, todo).collect()}
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        finished = [(name, m, int(counts.get(m, 0)), now) for m in todo]
        spark.createDataFrame(finished, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress_path)
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(RUN_DONE, months[-1], 0, ended)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress_path)
    log = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
    latest = log.where(F.col("snapshot_date").isin(months) & (F.col("table_name") != RUN_DONE)).groupBy("table_name", "snapshot_date").agg(
        F.max_by("rows", "finished_at").alias("rows")
    )
    return latest.select("table_name", "snapshot_date", F.col("rows").cast("long").alias("rows"))


def monthly_run(spark: SparkSession, data_dir: str, run_date="2024-12-01", train: bool = True) -> DataFrame:
    """The whole schedule of one run month, one status row per step.

    Steps: source check, bronze, silver, gold, output check, train and
    promote, score, monitor and alert.  Each step writes its month of the
    stores; a step that fails stops the schedule and is reported.  All steps
    share one set of features and labels.
    """
    from creditmart.plans.monitoring import MonitoringWorkspace
    from creditmart.plans.training import live_scores, train_and_promote

    month = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    ws = MonitoringWorkspace(spark, data_dir)
    steps: list[tuple] = []

    def step(name: str, fn):
        t = time.time()
        try:
            rows, ok = fn()
            steps.append((name, "ok" if ok else "failed", int(rows), round(time.time() - t, 3)))
            return ok
        except Exception as e:  # a failed step is reported in the run summary
            steps.append((name, f"error: {type(e).__name__}", 0, round(time.time() - t, 3)))
            return False

    def source_check():
        counts = [ws.inputs.table(f).where(F.col(PARTITION_COL) == F.lit(month)).count() for f in FEEDS]
        return sum(counts), all(counts)

    def bronze():
        rows = ingest_bronze(ws, [month]).agg(F.sum("rows")).first()[0] or 0
        return rows, True

    def silver():
        total = 0
        for name, df in (
            ("silver_loans", ws.silver_loans),
            ("silver_attributes", ws.silver_attributes),
            ("silver_financials", ws.silver_financials),
            ("silver_clickstream", ws.silver_clickstream),
        ):
            total += ws.write(df, name, [month]).count()
        return total, True

    def gold():
        merged = ws.write(ws.merged_loans, "merged_loans", [month]).count()
        labels = ws.write(ws.stored_labels, "label_store", [month]).count()
        feats = ws.write(ws.stored_features, "feature_store", [month]).count()
        return merged + labels + feats, True

    def output_check():
        feats, labels = (
            spark.read.schema("snapshot_date date").parquet(ws.path(t)).where(F.col(PARTITION_COL) == F.lit(month)).count()
            for t in ("feature_store", "label_store")
        )
        # Loans are labelled six months after they start, so the feed's first months have no labels.
        labelled = month >= add_months_py(ws.loan_month_bounds()[0].replace(day=1), ws.LABEL_LAG)
        return feats + labels, feats > 0 and (labels > 0 or not labelled)

    def train_step():
        d = train_and_promote(spark, data_dir, month, ws).first()
        return int(bool(d["promoted"])), True

    def score():
        scores = live_scores(ws, month)
        if scores is None:
            return 0, False
        scores = cut_lineage(scores)
        live = scores.select("snapshot_date", "model_version").distinct()
        checks = ws.write(score_checks(ws.stored_features, scores, live), "score_checks", [month]).first()
        return ws.write(scores, "model_predictions", [month]).count(), checks is not None and checks["passed"]

    def monitor():
        report = ws.write(ws.report, "stability", [month]).count()
        perf = ws.write(ws.graded_table, "performance_status", [month]).count()
        return report + perf, True

    def alert():
        from creditmart.operators import monitoring as mon

        fd, _, cov, report = ws.stability_parts()
        feed = mon.alert_feed(mon.stability_alerts(report, fd, cov), mon.performance_alerts(ws.graded_table))
        return ws.write(feed, "alerts", [month]).count(), True

    plan = [
        ("source_check", source_check),
        ("bronze", bronze),
        ("silver", silver),
        ("gold", gold),
        ("output_check", output_check),
    ]
    if train:
        plan.append(("train_and_promote", train_step))
    plan += [("score", score), ("monitor", monitor), ("alert", alert)]
    for name, fn in plan:
        if not step(name, fn):
            break
    return spark.createDataFrame(
        [(month, *s) for s in steps], "run_date date, step string, status string, rows bigint, seconds double"
    )


