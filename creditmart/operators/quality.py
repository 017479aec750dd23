"""Data-quality reports on the feeds: repeats, restatements, late rows, key conflicts, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.functions.dates import first_of_month, is_first_of_month, month_sequence

PARTS_PER_SPLIT = 32  # a split of a compressed file holds some million reports


def loan_feed_quality(loans: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per month of the loan feed: repeats, restated keys, off-month, missing and late rows.

    The feed is clustered once by (loan_id, snapshot_date); the row-level
    distinct and the per-key count then reuse that clustering, so the whole
    report costs one shuffle of the feed plus a tiny per-month aggregation.
    The shuffle has more parts for a larger feed, as a task holds the distinct rows of its part.
    """
    parts = PARTS_PER_SPLIT * max(1, loans.rdd.getNumPartitions())
    cols = loans.columns
    amounts = ["installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]
    late = F.unix_micros("received_at") > (
        (F.unix_date("snapshot_date").cast("long") + lateness_days) * 86_400_000_000
    )
    flagged = loans.select(
        *cols,
        F.when(~is_first_of_month("snapshot_date"), 1).otherwise(0).alias("_off"),
        F.when(F.col("Customer_ID").isNull(), 1).otherwise(0).alias("_nocust"),
        F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in amounts]) == 1, 1)
        .otherwise(0)
        .alias("_noamt"),
        F.when(late, 1).otherwise(0).alias("_late"),
    )
    distinct_rows = (
        flagged.repartition(parts, "loan_id", "snapshot_date")
        .groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("_off").alias("_off"),
            F.max("_nocust").alias("_nocust"),
            F.max("_noamt").alias("_noamt"),
            F.max("_late").alias("_late"),
        )
    )
    per_key = distinct_rows.groupBy("loan_id", "snapshot_date").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") * F.col("_off")).alias("off"),
        F.sum(F.col("_n") * F.col("_nocust")).alias("nocust"),
        F.sum(F.col("_n") * F.col("_noamt")).alias("noamt"),
        F.sum(F.col("_n") * F.col("_late")).alias("late"),
    )
    return (
        per_key.groupBy(first_of_month("snapshot_date").alias("month"))
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
            F.count_if(F.col("distinct_rows") >= 2).cast("long").alias("restated_keys"),
            F.sum("off").cast("long").alias("off_month_rows"),
            F.sum("nocust").cast("long").alias("null_customer"),
            F.sum("noamt").cast("long").alias("null_amounts"),
            F.sum("late").cast("long").alias("late_rows"),
        )
    )


def key_quality(df: DataFrame, table_name: str, keys=("Customer_ID", "snapshot_date")) -> DataFrame:
    """Per month: rows, keys, keys repeated with identical rows and keys with conflicting rows."""
    cols = df.columns
    keys = list(keys)
    distinct_rows = (
        df.repartition(*keys).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    )
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.groupBy("snapshot_date").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count_if((F.col("rows") >= 2) & (F.col("distinct_rows") == 1)).cast("long").alias("repeated_keys"),
        F.count_if(F.col("distinct_rows") >= 2).cast("long").alias("conflicting_keys"),
    ).select("table_name", "snapshot_date", "rows", "keys", "repeated_keys", "conflicting_keys")


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Per date and column of a feed: rows, non-NULL and distinct values, and characters of text columns.

    Values are counted before they are compared, so no date's values meet in one task.
    """
    entries = []
    for i, field in enumerate(df.schema):
        value = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            value = F.unix_micros(value)
        entries.append(F.struct(F.lit(i).alias("i"), value.cast("string").alias("value")))
    texts = [i for i, field in enumerate(df.schema) if isinstance(field.dataType, T.StringType)]
    keys = ["snapshot_date", "i"]
    counts = df.select("snapshot_date", F.inline(F.array(*entries))).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    characters = F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0))
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
        F.count("value").alias("distinct_values"),
        characters.alias("characters"),
    ).select(
        F.lit(name).alias("feed"), "snapshot_date", F.lit(df.columns)[F.col("i")].alias("column_name"), "rows", "non_null", "distinct_values",
        F.when(F.col("i").isin(texts), F.col("characters")).alias("characters"),
    )


def table_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct months, first and last month and column count of one table."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("snapshot_date").cast("long").alias("months"),
        F.min("snapshot_date").alias("first_month"),
        F.max("snapshot_date").alias("last_month"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def month_spine_of(df: DataFrame, start=None, end=None, date_col: str = "snapshot_date") -> DataFrame:
    """First-of-month calendar from ``start``'s month through ``end``.

    Missing bounds default to the earliest and latest ``date_col`` of ``df``;
    only that one-row aggregate is computed, never a scan of other columns.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    lo = F.col("lo") if start is None else F.lit(start).cast("date")
    hi = F.col("hi") if end is None else F.lit(end).cast("date")
    return bounds.select(F.explode(month_sequence(lo, hi)).alias("snapshot_date"))


def coverage(expected: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join expected (table_name, snapshot_date) pairs to observed row counts."""
    return (
        expected.join(counts, ["table_name", "snapshot_date"], "left")
        .select(
            "table_name",
            "snapshot_date",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
        .withColumn("present", F.col("rows") > 0)
    )
