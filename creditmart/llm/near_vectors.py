"""Near-duplicate vectors by cosine: an epsilon grid order join.

Unit vectors with a cosine of c are ``sqrt(2 - 2c)``, epsilon, apart.  They are projected on their leading
principal components and sorted by the cells of a grid as wide as epsilon.  Intervals of
that sequence have narrow bounds.  The join starts with the whole sequence against itself and goes on with
parts of the pairs of intervals that may be near; pairs farther apart than epsilon are left out with all they hold.
In the end blocks of vectors meet, and all their cosines are computed.

The pairs of blocks left depend on the data: few where vectors form clusters, nearly all where they
spread evenly in many dimensions.  Links are counted where they are found, so a group of near copies gives a few rows
for each vector and pair of blocks, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.components import components
from creditmart.llm.text import hash_pair
from creditmart.llm.vectors import commonest_length, finite, gram, matrix
from creditmart.session import cut_lineage

BLOCK = 2048  # vectors that are compared with as many others at once
FANOUT = 16  # parts of an interval
GRID = 8  # leading components with a grid
CHUNK = 256


def units(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; first divided by their largest entry, so that squares stay in range."""
    rows = rows.astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grid_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """The leading principal components of the unit vectors, as columns."""
    sums = gram(vectors, lambda x: np.column_stack([units(x), np.ones(len(x))]), dims + 1)
    n, mean = max(sums[-1, -1], 1), sums[-1, :-1] / max(sums[-1, -1], 1)
    return np.linalg.eigh(sums[:-1, :-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :GRID]


def in_grid_order(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """The vectors with ``place``, their coordinates in the grid, and ``node``, their rank in grid order."""

    @F.arrow_udf("array<double>")
    def place(x: pa.Array) -> pa.Array:
        return pa.array(list(units(matrix(x)) @ axes) if len(x) else [], pa.list_(pa.float64()))

    # Vectors of one cell are ordered too, so that a full cell can be split.
    order = F.transform("place", lambda p: F.floor(p / epsilon)), F.col("place"), F.col("h1")
    ordered = vectors.withColumn("place", place("x")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = cut_lineage(ordered.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    starts, before = [], 0
    for r in ordered.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first")).orderBy("part").collect():
        starts.append((r.part, before - r.first))
        before += r.n
    starts = F.broadcast(vectors.sparkSession.createDataFrame(starts, "part int, shift long"))  # one row for each partition
    return ordered.join(starts, "part").withColumn("node", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def blocks_of(ordered: DataFrame, size: int) -> DataFrame:
    """``block, low, high, copies, vectors``: so many vectors that follow each other, with the bounds of their places."""

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        places, x = np.stack(rows.place), np.stack(rows.x)
        return pd.DataFrame([(rows.node.iloc[0] // size, places.min(axis=0), places.max(axis=0), rows.copies.to_numpy("<i8").tobytes(), x.tobytes())])

    rows = ordered.select("node", "place", "copies", "x").groupBy(F.floor(F.col("node") / size))
    return rows.applyInPandas(gather, "block long, low array<double>, high array<double>, copies binary, vectors binary")


def near_blocks(blocks: DataFrame, n: int, dims: int, epsilon: float) -> DataFrame:
    """Pairs ``a, b`` of the blocks 0 to n - 1, a block with itself too, that may hold vectors within epsilon of each other."""
    levels = [blocks.select("block", "low", "high")]
    while (n := -(-n // FANOUT)) >= 1:
        bounds = (F.array(*(f(F.col(c)[i]) for i in range(dims))).alias(c) for c, f in (("low", F.min), ("high", F.max)))
        levels.append(levels[-1].groupBy(F.floor(F.col("block") / FANOUT).alias("block")).agg(*bounds))
        if n == 1:
            break
    gaps = (F.greatest(F.lit(0.0), F.col("x.low")[i] - F.col("y.high")[i], F.col("y.low")[i] - F.col("x.high")[i]) for i in range(dims))
    near = sum(g * g for g in gaps) <= epsilon**2 + 1e-9
    pairs = levels.pop().select(F.col("block").alias("a"), F.col("block").alias("b"))
    for level in reversed(levels):
        x, y = (level.withColumn("inside", F.floor(F.col("block") / FANOUT)).alias(side) for side in "xy")
        pairs = cut_lineage(
            pairs.join(x, F.col("a") == F.col("x.inside")).join(y, (F.col("b") == F.col("y.inside")) & (F.col("x.block") <= F.col("y.block")) & near)
            .select(F.col("x.block").alias("a"), F.col("y.block").alias("b"))
        )
    return pairs


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``, pair by pair; ``root`` has each member's smallest member."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def compare(batches: Iterator[pa.RecordBatch], size: int, dims: int, kind: str, cosine: float) -> Iterator[pa.RecordBatch]:
    """``node, links, root`` of the vectors in each pair of blocks that are linked there."""
    for batch in batches:
        for pair in batch.to_pylist():
            a, b = (units(np.frombuffer(pair[f"{side}_vectors"], kind).reshape(-1, dims)) for side in "xy")
            n_a, n_b = (np.frombuffer(pair[f"{side}_copies"], "<i8") for side in "xy")
            same = pair["a"] == pair["b"]
            shift = 0 if same else len(a)
            links, root = np.zeros(shift + len(b)), np.arange(shift + len(b))
            for start in range(0, len(a), CHUNK):
                i, j = np.nonzero(a[start : start + CHUNK] @ b.T >= cosine)
                i += start
                if same:
                    i, j = i[i != j], j[i != j]
                links += np.bincount(i, n_b[j], len(links))
                if not same:
                    links += np.bincount(j + shift, n_a[i], len(links))
                unite(root, i, j + shift)
            nodes = np.concatenate([size * pair["a"] + np.arange(shift), size * pair["b"] + np.arange(len(b))]).astype(np.int64)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"node": nodes[found], "links": links[found].astype(np.int64), "root": nodes[root[found]]})


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95, size: int = BLOCK) -> DataFrame:
    """``key, n_links, component_id, kept`` of every row; rows are linked from this cosine on.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest key reachable, and
    ``kept`` marks the rows that have it.  Rows whose vector is null, zero, not finite or of another
    length than most are alone.  Rows without a key are linked like others; alone, they are kept.
    ``size`` vectors are compared with as many others at a time.
    """
    kind = rows.schema[vector].dataType.elementType.typeName()
    # Adding 0 makes -0 and 0 the same.
    clean = F.transform(finite(rows[vector]), lambda c: c + F.lit(0).cast(kind))
    given = rows.select(rows[key].alias("key"), F.when(F.exists(clean, lambda c: c != 0), clean).alias("x"))
    vectors = given.where("x is not null").groupBy("x").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    vectors = cut_lineage(vectors.select("x", "copies", "first", *(h.alias(f"h{i}") for i, h in enumerate(hash_pair("x"), 1))))
    dims, epsilon = commonest_length(vectors), (2 - 2 * cosine) ** 0.5
    vectors = vectors.where(F.size("x") == dims)
    ordered = in_grid_order(vectors, grid_axes(vectors, dims), epsilon)
    blocks = cut_lineage(blocks_of(ordered, size))
    pairs = near_blocks(blocks, -(-ordered.count() // size), min(dims, GRID), epsilon)
    # Each block is on either side of about half its pairs, which evens out the work.
    turned = (F.col("a") + F.col("b")) % 2 == 1
    pairs = pairs.select(F.when(turned, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(turned, F.col("a")).otherwise(F.col("b")).alias("b"))
    x, y = (blocks.select(F.col("block").alias(at), F.col("copies").alias(f"{side}_copies"), F.col("vectors").alias(f"{side}_vectors")) for side, at in (("x", "a"), ("y", "b")))
    kind = {"float": "<f4", "double": "<f8"}[kind]
    found = cut_lineage(pairs.join(x, "a").join(y, "b").mapInArrow(lambda batches: compare(batches, size, dims, kind, cosine), "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = ordered.select("node", "h1", "h2", "copies", "first").join(links, "node", "left").join(roots, "node", "left")
    nodes = cut_lineage(nodes.withColumn("root", F.coalesce("root", "node")))
    smallest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(smallest, "root").select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    hashed = given.select("key", *(F.when(F.col("x").isNotNull(), h).alias(f"h{i}") for i, h in enumerate(hash_pair("x"), 1)))
    component = F.coalesce("component_id", "key")
    return hashed.join(nodes, ["h1", "h2"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )
