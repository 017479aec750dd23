"""Structured Streaming jobs over the loan feed.

The feed arrives as Parquet files in a landing folder, read with the declared
schema in arrival order.  Restatement and lateness are handled by ``max`` over a
struct whose leading fields are the precedence order: it keeps, per key, exactly
the report the batch merge would keep.  Labels and scores keep the reports of each batch
in a table beside their own, and a batch is merged with those that share its keys, so no executor
holds the feed's history in memory.  Sinks are
``foreachBatch`` upserts that replace whole keys inside the partitions a batch
touches.  Such a write shows at once or not at all, and replaying a batch gives the
same rows, so the output is exactly-once wherever a stream is stopped.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditmart.functions.dates import is_first_of_month
from creditmart.operators.loans import label_store
from creditmart.operators.silver import DERIVED_LOAN_COLS, LOAN_COLS, delinquency_columns, fill_loan_columns
from creditmart.session import store_rows
from creditmart.sources.generations import read_current, replace
from creditmart.sources.store import PARTITION_COL
from creditmart.sources.tables import LOAN_SCHEMA

PRECEDENCE = ["received_at", "overdue_amt"] + [c for c in LOAN_COLS if c not in ("received_at", "overdue_amt")]
STATUS = (
    "loan_id string, Customer_ID string, snapshot_date date, installment_num int, overdue_amt double, balance double, "
    "installments_missed int, dpd int, received_at timestamp"
)
STATUS_COLS = [column.split()[0] for column in STATUS.split(", ")]
STATUS_BUCKETS = 64
LABELS = "loan_id string, Customer_ID string, label int, label_def string, snapshot_date date"
SCORES = "loan_id string, Customer_ID string, snapshot_date date, model_version string, model_predictions double"


def read_loan_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The loan feed as a stream of Parquet files, read with the declared schema."""
    return (
        spark.readStream.schema(LOAN_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _winner(order: list[str]) -> F.Column:
    return F.max(F.struct(*[F.col(c).alias(c) for c in order])).alias("w")


def current_reports(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The winning report of each (loan_id, snapshot_date) in ``batch`` under the restatement rule.

    The table at ``path`` holds the winners of earlier batches and gets those of this one.  ``restated`` tells
    whether a key was known before; only such keys can have left rows in other tables.
    """
    spark, keys = batch.sparkSession, ["loan_id", "snapshot_date"]
    arrived = batch.where(is_first_of_month("snapshot_date")).select(*LOAN_COLS)
    months = [r[0] for r in arrived.select("snapshot_date").distinct().collect()]
    stored = arrived.withColumn("restated", F.lit(False)).withColumn("batch", F.lit(batch_id).cast("long"))
    known = read_current(spark, path, stored.schema, "batch").where(F.col("snapshot_date").isin(months))
    known = known.join(arrived.select(*keys), keys, "left_semi").select(*LOAN_COLS, F.lit(True).alias("restated"))
    # Dealt out before they are merged: a batch comes in few files, and merging is most of the work.
    both = stored.drop("batch").unionByName(known).repartition(*keys)
    merged = both.groupBy(*keys).agg(_winner(PRECEDENCE), F.bool_or("restated").alias("restated"))
    merged = merged.select(*(F.col(f"w.{c}").alias(c) for c in LOAN_COLS), "restated", F.lit(batch_id).cast("long").alias("batch"))
    # In order of months, so that later batches read only the pages of theirs.
    replace(merged.sortWithinPartitions("batch", "snapshot_date"), path, "batch", [batch_id])
    return read_current(spark, path, stored.schema, "batch", [batch_id]).drop("batch")


def latest_reports(stream: DataFrame) -> DataFrame:
    """Streaming: per loan, the winning report of its greatest snapshot_date."""
    order = ["snapshot_date"] + [c for c in PRECEDENCE if c != "snapshot_date"]
    return (
        stream.where(is_first_of_month("snapshot_date"))
        .groupBy("loan_id")
        .agg(_winner(order))
        .select(*[F.col(f"w.{c}").alias(c) for c in LOAN_COLS])
    )


def upsert_keys(batch: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Replace, inside the partitions ``batch`` touches, every row whose key is in ``batch``.

    ``batch`` rows carry a boolean ``_keep``: kept rows are written, the
    others only delete their key (for example a restated report that is no
    longer a label).  Rewriting a partition from its old rows and the batch is
    deterministic, so replaying a batch leaves the table unchanged.

    Rows are dealt out by partition before they are written: otherwise every task
    would write a file of its own in each partition.
    """
    spark = batch.sparkSession
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return
    new_rows = batch.where(F.col("_keep")).drop("_keep")
    old = read_current(spark, path, new_rows.schema, partition_col, touched)
    rows = old.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(new_rows)
    replace(rows.hint("rebalance", partition_col), path, partition_col, touched)


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "update") -> StreamingQuery:
    """Drain the stream into ``sink``.

    A stream's own session fixes the number of tasks of every shuffle.  Batches are therefore stored and
    handed to the session that started the stream, where Spark fits tasks to the rows.
    """
    spark = df.sparkSession

    def stored(batch: DataFrame, batch_id: int) -> None:
        sink(store_rows(batch, spark), batch_id)

    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(stored)
        .trigger(availableNow=True)
        .start()
    )


def _start_files(spark: SparkSession, landing: str, sink, checkpoint: str) -> StreamingQuery:
    """Drain the stream into ``sink``, which reads the files of each batch in the session that started the stream."""

    def arrived(batch: DataFrame, batch_id: int) -> None:
        files = batch.agg(F.collect_set("file_path")).first()[0]  # few: a batch takes a fixed number of files
        if files:
            sink(spark.read.schema(LOAN_SCHEMA).parquet(*map(unquote, files)), batch_id)

    stream = read_loan_stream(spark, landing).select("_metadata.file_path")
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(arrived).trigger(availableNow=True).start()


def run_ingest(spark: SparkSession, landing: str, bronze: str, quarantine: str, checkpoint: str) -> list[StreamingQuery]:
    """Append first-of-month rows to bronze by month and set other rows aside, exactly once.

    Both outputs are Spark file sinks, whose commit log makes every batch
    visible exactly once across restarts.
    """
    stream = read_loan_stream(spark, landing)
    kept = (
        stream.where(is_first_of_month("snapshot_date"))
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint, "bronze"))
        .partitionBy(PARTITION_COL)
        .trigger(availableNow=True)
        .start(bronze)
    )
    aside = (
        stream.where(~is_first_of_month("snapshot_date"))
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
        .trigger(availableNow=True)
        .start(quarantine)
    )
    return [kept, aside]


def ingest_counts(spark: SparkSession, bronze: str, quarantine: str) -> DataFrame:
    """Rows kept per snapshot_date, plus one row with NULL date counting the rows set aside."""
    kept = spark.read.parquet(bronze).groupBy(PARTITION_COL).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    aside = spark.read.schema(LOAN_SCHEMA).parquet(quarantine).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return kept.unionByName(aside.select(F.lit(None).cast("date").alias(PARTITION_COL), "rows"))


def run_status(spark: SparkSession, landing: str, table: str, checkpoint: str) -> StreamingQuery:
    """Maintain the current delinquency state of every loan, keyed by loan_id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = delinquency_columns(fill_loan_columns(batch)).select(
            *STATUS_COLS,
            F.pmod(F.xxhash64("loan_id"), F.lit(STATUS_BUCKETS)).alias("bucket"),
            F.lit(True).alias("_keep"),
        )
        upsert_keys(rows, table, ["loan_id"], "bucket")

    return _start(latest_reports(read_loan_stream(spark, landing)), sink, checkpoint)


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """The state that ``run_status`` maintains."""
    return read_current(spark, table, _schema(spark, f"{STATUS}, bucket long"), "bucket").drop("bucket")


def read_labels(spark: SparkSession, table: str) -> DataFrame:
    """The labels that ``run_labels`` maintains."""
    return read_current(spark, table, _schema(spark, LABELS), PARTITION_COL)


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """The scores that ``run_scoring`` maintains."""
    return read_current(spark, table, _schema(spark, SCORES), PARTITION_COL)


def _schema(spark: SparkSession, columns: str):
    return spark.createDataFrame([], columns).schema


def _merged(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Current reports with the delinquency columns; those that the table at ``table`` was made from are kept beside it."""
    reports = current_reports(batch, f"{table}-reports", batch_id)
    return delinquency_columns(fill_loan_columns(reports)).select(*LOAN_COLS, *DERIVED_LOAN_COLS, "restated")


def _removed(merged: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows that only delete the key of a report."""
    return merged.select(*(F.col(f.name) if f.name in LOAN_COLS else F.lit(None).cast(f.dataType).alias(f.name) for f in schema), F.lit(False).alias("_keep"))


def run_labels(spark: SparkSession, landing: str, table: str, checkpoint: str, dpd: int = 30, mob: int = 6) -> StreamingQuery:
    """Maintain the label store: winners at month on book ``mob`` are upserted, others removed."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merged = _merged(batch, table, batch_id)
        labels = label_store(merged, dpd, mob)
        gone = _removed(merged.where(F.col("restated") & (F.col("mob") != mob)), labels.schema)
        upsert_keys(labels.withColumn("_keep", F.lit(True)).unionByName(gone), table, ["loan_id", "snapshot_date"], PARTITION_COL)

    return _start_files(spark, landing, sink, checkpoint)


def run_scoring(spark: SparkSession, landing: str, table: str, checkpoint: str, score_batch) -> StreamingQuery:
    """Score origination reports as they arrive; ``score_batch`` maps merged reports to score rows.

    A restated report removes the earlier score of its loan and month.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        merged = _merged(batch, table, batch_id)
        scored = store_rows(score_batch(merged.drop("restated")))
        gone = _removed(merged.where("restated"), scored.schema)
        upsert_keys(scored.withColumn("_keep", F.lit(True)).unionByName(gone), table, ["loan_id", "snapshot_date"], PARTITION_COL)

    return _start_files(spark, landing, sink, checkpoint)
