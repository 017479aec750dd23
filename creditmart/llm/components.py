"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the long columns ``a, b``; ``root`` is the component's smallest node.

    Alternates two steps until no edge changes: every node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones.  Each step keeps components whole and
    at most as many edges as before, and chains shrink geometrically.  Minima are combined before
    they are shuffled, and a node's neighbours are never gathered in one place.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while (now := _digest(edges)) != state:
        state = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = cut_lineage(small.unionAll(low.select("u", F.col("low").alias("v"))).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges."""
    half = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(half, 32)), F.sum(half.bitwiseAND(0xFFFFFFFF))).first())
