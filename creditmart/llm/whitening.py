"""Whitening of vectors: their leading principal components, each scaled to unit variance.

Vectors are whole numbers, so counts and sums are exact and don't depend on how rows are split among tasks.
The statistics count each distinct vector once, and copies can't tilt them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.llm.eigen import leading_eigenpairs
from creditmart.llm.vectors import commonest_length, finite, gram, matrix
from creditmart.session import new_folder

WORD = 32  # bits; sums are made of halves, as whole values could overflow


class Whitening(NamedTuple):
    """Exact count and sums of the fitted vectors, and what makes components of a centred vector."""

    n: int
    sums: list[int]
    axes: np.ndarray  # a column for each component, divided by its deviation
    explained: list[float]  # each component's share of the variance
    error: float  # largest entry of the whitened vectors' covariance minus the identity


def whole_numbers(vector: Column, scale: int, offset: int) -> Column:
    """Entries times ``scale``, rounded down, plus ``offset``; null for vectors that aren't finite or leave the range of a long."""
    whole = F.transform(finite(vector), lambda c: F.try_add(F.floor(scale * c.cast("double")), F.lit(offset)))
    return F.when(F.forall(whole, lambda x: x.isNotNull()), whole)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exactly: in 64 bits where these suffice, else in Python's integers."""
    if n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0) >= 1 << 62:
        x = x.astype(object)
    return n * x - np.array(sums, x.dtype)


def squares(rows: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row, None where a long can't hold it."""
    if (rows.astype(float) ** 2).sum(axis=1).max(initial=0) >= 1 << 62:
        rows = rows.astype(object)
    return [int(v) if v < 1 << 63 else None for v in (rows * rows).sum(axis=1)]


def totals(vectors: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of the vectors in the column ``x`` and their exact sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(dims, np.int64), np.zeros(dims, np.int64)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                n, high, low = n + len(x), high + (x >> WORD).sum(axis=0), low + (x & (1 << WORD) - 1).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(dims), "n": np.full(dims, n), "high": high, "low": low})

    parts = vectors.select("x").mapInArrow(add, "i long, n long, high long, low long")
    sums = parts.groupBy("i").agg(*(F.sum(F.col(c).cast("decimal(19,0)")).alias(c) for c in ("n", "high", "low"))).orderBy("i").collect()
    return int(sums[0].n), [(int(r.high) << WORD) + int(r.low) for r in sums]


def fit(vectors: DataFrame, count: int) -> Whitening | None:
    """Whitening to ``count`` components of the distinct vectors in the column ``x`` of longs; None without any.

    Vectors of another length than most are left out.  Components without variance are not numbered.
    Only matrices of the vectors' length reach the driver.
    """
    folder = new_folder(vectors.sparkSession, "distinct-vectors")
    vectors.select("x").where("x is not null").distinct().write.parquet(folder)
    distinct = vectors.sparkSession.read.schema("x array<long>").parquet(folder)
    if not (dims := commonest_length(distinct)):
        return None
    distinct = distinct.where(F.size("x") == dims)
    n, sums = totals(distinct, dims)
    covariance = gram(distinct, lambda x: centred(x, n, sums).astype(float) / n, dims) / n
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, count)
    real = values > 1e-12 * max(values.max(initial=0), 0)
    axes, total = vectors[:, real] / np.sqrt(values[real]), covariance.trace()
    whitened = gram(distinct, lambda x: centred(x, n, sums).astype(float) / n @ axes, axes.shape[1]) / n
    return Whitening(n, sums, axes, (values[real] / total).tolist(), float(np.abs(whitened - np.eye(len(whitened))).max(initial=0)))


def whiten(rows: DataFrame, vector: Column, count: int = 16) -> DataFrame:
    """Rows as ``row`` (their columns), with ``deviation`` and the array ``whitened`` of up to ``count`` components.

    ``vector`` gives an array of longs; rows where it is null or has another length than most are left out.
    ``n`` is the number of distinct vectors, ``deviation`` the squared distance to their mean times ``n`` squared
    (null beyond a long), ``explained`` each component's share of the variance, and ``identity_error`` how far
    the whitened covariance is from the identity.  If all vectors are equal there are no components.
    """
    vectors = rows.select(F.struct("*").alias("row"), vector.alias("x"))
    model = fit(vectors, count)
    dims = len(model.sums) if model else 0

    @F.arrow_udf("deviation long, whitened array<double>")
    def components(x: pa.Array) -> pa.Array:
        found = centred(matrix(x), model.n, model.sums) if len(x) else np.zeros((0, dims), int)
        whitened = pa.array(list(found.astype(float) / model.n @ model.axes), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(squares(found), pa.int64()), whitened], ["deviation", "whitened"])

    if model is None:
        found, n, explained, error = F.lit(None).cast("struct<deviation:long,whitened:array<double>>"), 0, [], 0.0
    else:
        found, n, explained, error = components("x"), model.n, model.explained, model.error
    return (
        vectors.where(F.col("x").isNotNull() & (F.size("x") == dims)).select("row", found.alias("found"))
        .select("row", "found.*", F.lit(n).cast("long").alias("n"), F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
    )
