"""Session-level helpers: storage roots and checkpoints.

Jobs never change session settings.  The only exception is
``ensure_checkpoint_dir``: when the session names no ``spark.checkpoint.dir``
and runs in local mode (tests, laptops) it provides a scratch folder, because
a cluster must always name a shared folder itself.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.creditmart.warehouse"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = value.get() if value.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster must name a shared folder for it"
        )
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a scratch one only in local mode."""
    try:
        value = checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        value = tempfile.mkdtemp(prefix="creditmart-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def warehouse_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder for tables written by the jobs.

    ``spark.creditmart.warehouse`` wins when set; otherwise a folder under the
    shared checkpoint folder.  Each input folder gets its own sub-folder, so
    reruns over the same input replace their own months and nothing else.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = os.path.join(ensure_checkpoint_dir(spark), "creditmart-warehouse")
    if data_dir is not None:
        tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
        root = os.path.join(root, f"{os.path.basename(os.path.normpath(data_dir))}-{tag}")
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own, not made yet, under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the stored copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and return the stored rows, read by ``spark``.

    Later steps read only the columns and rows that they need.
    """
    spark = spark or df.sparkSession
    folder = new_folder(spark, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
