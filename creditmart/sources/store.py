"""Partitioned snapshot store: Parquet tables partitioned by ``snapshot_date``.

A month is the unit of replacement.  ``write_snapshot`` rewrites exactly the
months it is given - also months that have become empty - and leaves every
other month alone, so any sequence of reruns gives the same table as one run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COL = "snapshot_date"


def _as_dates(months: Iterable) -> list[dt.date]:
    out = []
    for m in months:
        if isinstance(m, str):
            m = dt.date.fromisoformat(m)
        elif isinstance(m, dt.datetime):
            m = m.date()
        out.append(m)
    return sorted(set(out))


def stored_months(spark: SparkSession, path: str) -> list[dt.date]:
    """Months that the table at ``path`` has rows for; none if there is no table yet."""
    try:
        stored = spark.read.schema(f"{PARTITION_COL} date").parquet(path)
        return _as_dates(r[0] for r in stored.distinct().collect())
    except AnalysisException:
        return []


def write_snapshot(df: DataFrame, path: str, months: Iterable | None = None) -> list[dt.date]:
    """Replace the given months of the table at ``path`` with the rows of ``df``.

    Rows dated outside ``months`` are not written.  Months in ``months`` with no
    rows are replaced by an empty partition.  With ``months=None`` the whole table is
    replaced: stored months that ``df`` lacks are emptied too.  Returns the months that
    received rows.
    """
    spark = df.sparkSession
    if months is not None:
        month_list = _as_dates(months)
        df = df.where(F.col(PARTITION_COL).isin(month_list))
    else:
        month_list = stored_months(spark, path)
    seen = Observation(f"months-{uuid.uuid4().hex[:8]}")
    observed = df.observe(seen, F.collect_set(PARTITION_COL).alias("months"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COL)
        .parquet(path)
    )
    written = _as_dates(seen.get.get("months") or [])
    empty_schema = T.StructType([f for f in df.schema.fields if f.name != PARTITION_COL])
    for month in sorted(set(month_list) - set(written)):
        # Overwriting the month's folder with no rows empties that month only.
        (
            spark.createDataFrame([], empty_schema)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(os.path.join(path, f"{PARTITION_COL}={month.isoformat()}"))
        )
    return written


def read_snapshots(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    months: Iterable | None = None,
) -> DataFrame:
    """Read a snapshot table; ``months`` prunes partitions, missing months are skipped."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if months is not None:
        df = df.where(F.col(PARTITION_COL).isin(_as_dates(months)))
    return df


def read_as_of(spark: SparkSession, path: str, cutoff, schema: T.StructType | None = None) -> DataFrame:
    """All months of a snapshot table dated on or before ``cutoff`` (partition-pruned)."""
    df = read_snapshots(spark, path, schema)
    return df.where(F.col(PARTITION_COL) <= F.lit(cutoff).cast("date"))


# Doubled quotes escape quotes, blanks at both ends stay, and times keep their microseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Stands for a quoted empty field while a file is read; Unicode keeps this code point out of all text.
EMPTY_FIELD = "\ufdd0"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Headered CSV sink, readable by common CSV tools; NULL is an empty field, empty text a quoted one."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV source read with a declared schema; values may hold line breaks.

    A file is read by one task, as line breaks inside quotes rule out cutting it.
    """
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, emptyValue=EMPTY_FIELD, mode="FAILFAST").csv(path)
    return rows.select(
        *(
            F.when(F.col(f.name) == EMPTY_FIELD, "").otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema
        )
    )
