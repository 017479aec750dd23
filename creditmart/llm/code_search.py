"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments, and each segment value is an index key.  A search looks up
all keys within a radius of its own segments, starting at 0.  Two codes at most
``segments * (radius + 1) - 1`` bits apart have a segment within the radius, so a query is
done once its k-th neighbour found lies within that distance; the others go on with a larger radius.
The number of keys within a radius grows fast.  Queries that would need more than a fixed number are compared
with every code in blocks, and only codes as near as the neighbours found by then are kept.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.simhash import signed
from creditmart.session import cut_lineage

COMPARISONS = 1 << 25  # codes compared by one task


def sign_code(vector: Column, bits: int) -> Column:
    """Code of a vector: bit i is set where component i is above 0.  Null if one of them is missing."""
    return reduce(Column.bitwiseOR, (F.shiftleft((F.get(vector, F.lit(i)) > 0).cast("long"), i) for i in range(bits)))


def flip_masks(segment: tuple[int, int], radius: int) -> Column:
    """Array of the masks that flip exactly so many bits of a segment."""
    masks = (str(signed(sum(1 << b for b in chosen))) for chosen in combinations(range(*segment), radius))
    return F.filter(F.split(F.lit(",".join(masks)), ","), lambda m: m != "").cast("array<long>")


def compare_all(active: DataFrame, members: DataFrame, n_codes: int) -> DataFrame:
    """``query, code, first, distance`` of all codes within each active query's bound.

    Both sides are cut into blocks by their row counts, and each pair of blocks is a task of about the same size.
    """
    n_queries = active.count()
    tasks = -(-n_queries * n_codes // COMPARISONS) or 1
    across = min(tasks, math.ceil(math.sqrt(tasks * n_codes / max(n_queries, 1))))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
    blocks = active.repartition(-(-tasks // across)).join(members.repartition(across), distance <= F.col("bound"))
    return blocks.select("query", "code", "first", distance.alias("distance"))


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10, bits: int = 32, keys: int = 512) -> DataFrame:
    """``query_id, rank, id, distance`` of each query's k nearest rows, itself left out; equal distances go by id.

    Both inputs have ``id`` and ``code``, a long of which the lowest ``bits`` (64 at most) are used and
    the others are 0; rows without either are left out.  A query among k rows or fewer gets all the
    others.  Equal codes are searched once and stand for their k + 1 smallest ids, as no other can be
    among the k nearest.  A query looks up ``keys`` keys at most for each radius.
    """
    held = codes.select("id", "code").dropna().distinct()
    by_id = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    members = cut_lineage(
        held.withColumn("n", by_id).where(F.col("n") <= k + 1)
        .groupBy("code").agg(F.min("id").alias("first"), F.collect_list("id").alias("ids"))
    )
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna().distinct()
    # Segments as wide as the logarithm of the number of codes have keys of a few codes each.
    n_codes = members.count()
    parts = max(1, round(bits / math.log2(n_codes + 2)))
    edges = [bits * i // parts for i in range(parts + 1)]
    segments = list(zip(edges, edges[1:]))
    masks = F.array(*(F.lit(signed((1 << b) - (1 << a))).cast("long") for a, b in segments))
    values = F.transform(masks, lambda m: F.col("code").bitwiseAND(m))
    index = members.select("code", "first", F.posexplode(values).alias("part", "value"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
    closest = F.row_number().over(Window.partitionBy("query").orderBy("distance", "first"))
    # ``bound``: the farthest that a code can still be to matter.
    active = cut_lineage(asked.select("query").distinct().withColumn("bound", F.lit(bits)))
    found, done = None, []
    for radius in range(max(b - a for a, b in segments) + 1):
        if radius > 0 and sum(math.comb(b - a, radius) for a, b in segments) > keys:
            found = cut_lineage(compare_all(active, members, n_codes).withColumn("n", closest).where(F.col("n") <= k + 1).drop("n"))
            break
        flips = F.array(*(flip_masks(s, radius) for s in segments))
        probes = active.select("query", "bound", F.posexplode(flips).alias("part", "flips")).select("query", "bound", "part", F.explode("flips").alias("flip"))
        value = F.col("query").bitwiseAND(masks[F.col("part")]).bitwiseXOR(F.col("flip"))
        near = (
            probes.withColumn("value", value).alias("p")
            .join(index.alias("x"), (F.col("p.part") == F.col("x.part")) & (F.col("p.value") == F.col("x.value")) & (distance <= F.col("bound")))
            .select("query", "code", "first", distance.alias("distance"))
        )
        if found is not None:
            near = near.unionAll(found.join(active, "query", "left_semi"))
        # Each code brings an id of its own, so k + 1 of them are enough.
        found = cut_lineage(near.distinct().withColumn("n", closest).where(F.col("n") <= k + 1).drop("n"))
        last = found.groupBy("query").agg(F.max("distance").alias("far"), F.count("*").alias("n"))
        covered = (F.col("n") > k) & (F.col("far") <= parts * (radius + 1) - 1)
        state = active.join(last, "query", "left").select("query", F.when(F.col("n") > k, F.col("far")).otherwise(bits).alias("bound"), F.coalesce(covered, F.lit(False)).alias("covered"))
        active = cut_lineage(state.where("not covered").drop("covered"))
        done.append(found.join(active, "query", "left_anti"))
        if active.isEmpty():
            break
    # Every code was compared with what is still active, so that is complete too.
    codes_near = reduce(DataFrame.unionAll, [*done, found.join(active, "query", "left_semi")])
    by_distance = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    ids_near = (
        codes_near.join(members.select("code", "ids"), "code").select("query", "distance", F.explode("ids").alias("id"))
        .withColumn("n", by_distance).where(F.col("n") <= k + 1)
        .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return asked.join(ids_near, "query").select("query_id", F.posexplode(others).alias("rank", "x")).select("query_id", (F.col("rank") + 1).alias("rank"), "x.id", "x.distance")
