"""Vectors in array columns: numpy views of Arrow batches, and sums over all vectors of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists without nulls, one row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def finite(vector: Column) -> Column:
    """The vector, or null where it is null, empty, or holds null, infinite or NaN entries."""
    entries = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) > 0) & entries, vector)


def commonest_length(vectors: DataFrame) -> int:
    """Length of most vectors in the column ``x``, the smallest such; 0 without any."""
    most = vectors.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return most.d if most else 0


def gram(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], dims: int) -> np.ndarray:
    """Sum of ``v v'``, where ``prepare`` makes the rows ``v``, of ``dims`` entries, from rows of the column ``x``.

    Each task returns one such matrix, and Spark adds them up entry by entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                rows = prepare(matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": np.arange(dims), "row": list(total)})

    sums = vectors.select("x").mapInArrow(add, "i long, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    found = np.zeros((dims, dims))
    for i, j, v in sums.groupBy("i", "j").agg(F.sum("v")).collect():
        found[i, j] = v
    return found
