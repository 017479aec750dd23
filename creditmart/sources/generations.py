"""Tables whose partitions are replaced as a whole, with no moment at which rows are missing.

New rows go to a folder of their own, a generation.  A manifest names the generation that each
partition value is read from.  A write takes effect when one small file is added to the manifest, so one that stops
half-way changes nothing and can simply be run again.  A table has one writer at a time.  Earlier
generations stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "entry long, value string, generation string"


def _manifest(spark: SparkSession, path: str) -> dict[str, tuple[int, str | None]]:
    """Newest entry and generation of each partition value, as text; no generation if it has no rows."""
    try:
        log = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    except AnalysisException:  # nothing was written yet
        return {}
    newest = log.groupBy("value").agg(F.max(F.struct("entry", "generation")).alias("e"))
    return {r.value: (r.e.entry, r.e.generation) for r in newest.collect()}


def read_current(spark: SparkSession, path: str, schema: T.StructType, column: str, values: Iterable | None = None) -> DataFrame:
    """Rows of the given partition values of ``column``, of all when None; empty where nothing was written."""
    wanted = None if values is None else {str(v) for v in values}
    folders = [
        f"{path}/rows/generation={generation}/{column}={value}"
        for value, (_, generation) in _manifest(spark, path).items()
        if generation and (wanted is None or value in wanted)
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    read = T.StructType([*schema.fields, T.StructField("generation", T.StringType())])
    return spark.read.schema(read).option("basePath", f"{path}/rows").parquet(*folders).select(schema.names)


def replace(rows: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Make ``rows`` all that the table holds of these partition values; rows with other values are left out."""
    spark, values, generation = rows.sparkSession, list(values), uuid.uuid4().hex
    if not values:
        return
    folder = f"{path}/rows/generation={generation}"
    rows.where(F.col(column).isin(values)).write.partitionBy(column).parquet(folder)
    kind = T.StructType([T.StructField(column, rows.schema[column].dataType)])
    filled = {str(r[0]) for r in spark.read.schema(kind).parquet(folder).distinct().collect()}
    _publish(spark, path, {str(v): generation if str(v) in filled else None for v in values})


def _publish(spark: SparkSession, path: str, generations: dict[str, str | None]) -> None:
    """Add the entries to the manifest in one file, which appears at once or not at all."""
    entry = 1 + max((e for e, _ in _manifest(spark, path).values()), default=0)
    entries = [(entry, value, generation) for value, generation in generations.items()]
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifest")
