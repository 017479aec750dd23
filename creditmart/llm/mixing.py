"""Mixing sources to target weights without repeating any source too often.

Targets are found by capped water-filling: sources share the total by weight, those above
their cap are clamped to it, and the excess is shared again by weight until none is above.
A source's documents are then taken a whole number of times, and once more where the seeded
hash of the document lies under its source's cut, chosen so that the words taken meet the target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.text import filled, hash_pair
from creditmart.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# A table of so many sources (under 100 bytes each) is sent to every task; a longer one is joined by shuffling.
SHORT_TABLE = 100_000
# Hashes are summed in so many ranges first, so that a large source is never sorted whole.
RANGE_BITS = 12


def fill(sources: DataFrame, total: float) -> DataFrame:
    """``sources`` (with ``weight`` and ``cap``) plus ``target``; only sums reach the driver.

    Targets are the caps if those do not add up to ``total``.  A source of weight 0 gets nothing.
    """
    level, before = 0.0, None
    while level != before:
        above = F.col("cap") < level * F.col("weight")
        held, weights = sources.agg(F.sum(F.when(above, F.col("cap")).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, (total - held) / weights if weights else math.inf
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least("cap", F.lit(level) * F.col("weight"))).otherwise(0.0))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, epochs: float = 2, seed: int = 42, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every row as ``doc`` (its columns) with ``size`` (words), ``source_size``, ``target`` and ``repeats``.

    Sources in code-point order, null last, get the weights in turn.  Together they get
    ``share`` of all words, and none more than ``epochs`` times its own.  Documents
    without words are taken like others.  Equal rows are taken alike, and reruns agree.
    """
    rows = docs.select(F.struct("*").alias("doc"), docs[source].alias("source"), docs[key].alias("id"), F.regexp_count(filled(docs[text]), F.lit(WORD)).cast("long").alias("size"))
    h1, h2 = hash_pair("source")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 1)
    rows = rows.select("doc", "source", "size", h1.alias("s1"), h2.alias("s2"), draw.alias("draw"))
    sized = cut_lineage(rows.select("source", "s1", "s2", "draw", "size"))

    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sized.groupBy("source", "s1", "s2").agg(F.sum("size").alias("source_size")).withColumn("place", place)
    weight = F.array(*(F.lit(float(w)) for w in weights))[F.col("place") % len(weights)]
    sources = cut_lineage(sources.select("s1", "s2", "source_size", weight.alias("weight"), (F.col("source_size") * float(epochs)).alias("cap")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = fill(sources, share * total).withColumn("whole", F.floor(rate)).withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))

    # The range of hashes where a source's running size meets what is wanted, then the cut within it.
    ranges = sized.groupBy("s1", "s2", F.shiftright("draw", 63 - RANGE_BITS).alias("range")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("s1", "s2").orderBy("range"))
    met = (
        ranges.withColumn("upto", upto).join(sources, ["s1", "s2"]).where("upto >= wanted and wanted > 0")
        .groupBy("s1", "s2").agg(F.min_by(F.struct("range", (F.col("upto") - F.col("size")).alias("before"), "wanted"), "range").alias("met"))
        .select("s1", "s2", "met.*")
    )
    near = sized.withColumn("range", F.shiftright("draw", 63 - RANGE_BITS)).join(met, ["s1", "s2", "range"])
    running = F.col("before") + F.sum("size").over(Window.partitionBy("s1", "s2").orderBy("draw"))
    none = met.select("s1", "s2", (F.shiftleft("range", 63 - RANGE_BITS) - 1).alias("draw"), (F.col("wanted") - F.col("before")).alias("miss"))
    cuts = (
        near.select("s1", "s2", "draw", F.abs(running - F.col("wanted")).alias("miss")).unionAll(none)
        .groupBy("s1", "s2").agg(F.min(F.struct("miss", "draw")).alias("best")).select("s1", "s2", F.col("best.draw").alias("cut"))
    )
    table = cut_lineage(sources.join(cuts, ["s1", "s2"], "left").select("s1", "s2", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")))
    if table.count() <= SHORT_TABLE:
        table = F.broadcast(table)
    repeats = F.col("whole") + (F.col("draw") <= F.col("cut")).cast("long")
    return rows.join(table, ["s1", "s2"]).select("doc", "size", "source_size", "target", repeats.alias("repeats"))
