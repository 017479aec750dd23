"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Links are found by the generalised pigeonhole principle.  The 64 bits are grouped into
parts, correlated bits together, and each part i gets a threshold t_i with
``sum(t_i) = distance - parts + 1``: two fingerprints within the distance agree on at least
one part i up to t_i bits.  A part at -1 is never probed.  Dynamic programming picks the
thresholds with the fewest estimated probes and candidates.

A part value that very many fingerprints hold would make all pairs among them candidates.
Fingerprints that touch such a value are linked through midpoints instead: each
names all fingerprints within half the distance of it, and those that name the same one
are within the whole distance.  Half of an odd distance is rounded up for one of the two and down for the other.  That finds the same links with rows in proportion to the
number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.components import components
from creditmart.session import cut_lineage

BITS = 64
# Part values held by more fingerprints than this are linked through midpoints, which cost
# about as many rows for each fingerprint.
CROWDED = 32


def simhash(text: str | None, words: int, seed: int = 42) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes."""
    found = (text or "").encode().lower().split()  # of bytes, both know ASCII only
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    votes, total = np.zeros(BITS, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles), np.uint64)
    for start in range(0, len(hashes), 1 << 14):
        block = hashes[start : start + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
        total += len(block)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc_id, fp`` of every row.  Null and empty texts have fingerprint zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return docs.select(docs[key].alias("doc_id"), of(docs[text]).alias("fp"))


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def bit_counts(nodes: DataFrame) -> np.ndarray:
    """64 x 64 matrix: fingerprints that have both bits set."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.fp.to_numpy("<i8")
            for start in range(0, len(values), 1 << 16):
                part = values[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(part, axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "n": total[i, j].astype("int64")})

    both = np.zeros((BITS, BITS))
    for i, j, n in nodes.select("fp").mapInPandas(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        both[i, j] = n
    return both


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Bits in groups of nearly equal size; each group grows by the free bit most correlated with it."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group: list[int] = []
        for _ in range((BITS + k) // parts):
            near = tie[:, group].sum(axis=1) if group else tie[:, sorted(free)].sum(axis=1)
            group.append(max(sorted(free), key=lambda b: near[b]))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds with the pigeonhole sum; ``costs[i][t + 1]`` is part i's cost at t."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, more in enumerate(cost, start=-1):
                if total + t not in step or spent + more < step[total + t][0]:
                    step[total + t] = (spent + more, [*chosen, t])
        best = step
    return best[distance - len(costs) + 1]


def plan(nodes: DataFrame, distance: int, choices: tuple[int, ...] = (2, 3, 4)) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, -1 left out; all statistics cover all fingerprints.

    Pairs that agree on a whole part are counted exactly.  Those that differ in t of its bits
    are estimated from each bit's odds of differing, as if bits were independent.
    """
    total = nodes.count()
    both = bit_counts(nodes)
    p = np.diag(both) / max(total, 1)
    odds = 2 * p * (1 - p) / (p**2 + (1 - p) ** 2)
    groupings = {m: group_bits(both, total, m) for m in choices}
    masks = [(m, i, sum(1 << b for b in g)) for m, groups in groupings.items() for i, g in enumerate(groups)]
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), F.col("fp").bitwiseAND(signed(mask)).alias("value")) for m, i, mask in masks)))
    held = nodes.select(values.alias("x")).groupBy("x").count().groupBy("x.m", "x.i").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
    pairs = {(r.m, r.i): r.pairs for r in held.collect()}
    found = []
    for m, groups in groupings.items():
        costs = []
        for i, group in enumerate(groups):
            near = np.zeros(distance + 1)
            near[0] = 1
            for b in group:
                near[1:] += near[:-1] * odds[b]
            candidates, probes = np.cumsum(near) * pairs.get((m, i), 0), np.cumsum([comb(len(group), t) for t in range(distance + 1)]) * total
            costs.append([0.0, *(candidates + probes)])
        cost, thresholds = allocate(costs, distance)
        found.append((cost, m, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(found)[2]


def flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip at most so many of the bits."""
    return [signed(sum(1 << b for b in c)) for t in range(most + 1) for c in combinations(bits, t)]


def links(nodes: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that connect all those within the distance of each other.

    Two fingerprints within the distance are linked directly or through others that are also
    within it of their neighbour, so components are exact.
    """
    index, probes = [], []
    for i, (group, t) in enumerate(plan(nodes, distance)):
        value = F.col("fp").bitwiseAND(signed(sum(1 << b for b in group)))
        index.append(F.struct(F.lit(i).alias("part"), value.alias("value")))
        probes += [F.struct(F.lit(i).alias("part"), value.bitwiseXOR(F.lit(f)).alias("value")) for f in flips(group, t)]
    index = nodes.select("fp", F.explode(F.array(*index)).alias("x")).select("fp", "x.*")
    probes = nodes.select("fp", F.explode(F.array(*probes)).alias("x")).select("fp", "x.*")
    crowded = cut_lineage(index.groupBy("part", "value").count().where(F.col("count") > CROWDED).drop("count"))
    found = (
        probes.join(crowded, ["part", "value"], "left_anti").alias("p")
        .join(
            index.join(crowded, ["part", "value"], "left_anti").alias("x"),
            (F.col("p.part") == F.col("x.part")) & (F.col("p.value") == F.col("x.value")) & (F.col("p.fp") < F.col("x.fp"))
            & (F.bit_count(F.col("p.fp").bitwiseXOR(F.col("x.fp"))) <= distance),
        )
        .select(F.col("p.fp").alias("a"), F.col("x.fp").alias("b"))
    )
    # At most as many fingerprints name a midpoint as there are flips, so its list is short.
    near = F.explode(F.array(*(F.lit(f) for f in flips(list(range(BITS)), (distance + 1) // 2))))
    midpoints = (
        probes.join(crowded, ["part", "value"], "left_semi").select("fp").distinct()
        .select("fp", near.alias("flip"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"))
        .agg(F.min(F.when(F.bit_count("flip") <= distance // 2, F.col("fp"))).alias("a"), F.collect_list("fp").alias("members"))
        .where(F.col("a").isNotNull() & (F.size("members") > 1))
        .select("a", F.explode("members").alias("b"))
        .where("a <> b")
    )
    return found.unionAll(midpoints)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` of every row; ``component_id`` is the smallest id reachable over links.

    Equal fingerprints are linked, those of empty texts (zero) too.  Rows without an id get
    their group's smallest id, null if none has one.
    """
    rows = cut_lineage(fingerprints(docs, key, text, words))
    nodes = cut_lineage(rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id")))
    roots = components(links(nodes, distance)).withColumnRenamed("node", "fp")
    rooted = nodes.join(roots, "fp", "left").select("fp", "doc_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(rooted.select("fp", "root").join(smallest, "root").drop("root"), "fp").select("doc_id", "fp", "component_id")
