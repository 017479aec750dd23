"""Exact percentiles of many columns without gathering a column anywhere.

Doubles are read as whole numbers in the same order.  A pass counts values by their leading bits, which tells the
range that holds each wanted rank, and the next pass looks into these ranges only.  Once a range
holds few values they are fetched.  Columns with few different values are done after the first pass.
Tasks keep counts of a fixed size, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.session import cut_lineage

BITS = 12  # looked at in one pass
FEW = 4096  # values that are fetched from a range
KINDS = 256  # different values of a column that are counted one by one
COUNTS = "i long, whole boolean, key long, n long"
Counts = tuple[np.ndarray, np.ndarray]  # keys in order, and their number


def ordered_keys(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned whole numbers in the same order; -0 equals 0."""
    bits = (values + 0.0).view(np.uint64)
    top = np.uint64(1 << 63)
    return np.where(bits & top, ~bits, bits | top)


def value_of(key: int) -> float:
    """The double with this key."""
    bits = key ^ (1 << 63) if key >> 63 else key ^ ((1 << 64) - 1)
    return float(np.array([bits], np.uint64).view(np.float64)[0])


@dataclass(frozen=True)
class Ranges:
    """Ranges of a column's keys, each by its ``known`` leading bits, in order."""

    column: int
    known: int
    fetch: bool
    starts: tuple[int, ...]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys inside a range, and the number of their range."""
        starts, lead = np.array(self.starts, np.uint64), keys >> np.uint64(64 - self.known)
        at = np.minimum(np.searchsorted(starts, lead), len(starts) - 1)
        inside = starts[at] == lead
        return keys[inside], at[inside]


@dataclass
class Ranked:
    """Number of values of each column, the values at the wanted ranks, and all values with their number where they are few."""

    sizes: dict[int, int] = field(default_factory=dict)
    values: dict[tuple[int, int], float] = field(default_factory=dict)
    counts: dict[int, dict[float, int]] = field(default_factory=dict)

    def around(self, column: int, p: float) -> tuple[float, float, float]:
        """Position of a percentile among the sorted values, and its neighbours there."""
        at = p * (self.sizes[column] - 1)
        return at, self.values[column, math.floor(at)], self.values[column, math.ceil(at)]


def column_keys(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return ordered_keys(batch.column(column).drop_null().to_numpy(zero_copy_only=False))


def _records(i: int, whole: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = {"i": np.full(len(keys), i), "whole": np.full(len(keys), whole), "key": keys.astype(np.uint64).view(np.int64), "n": n.astype(np.int64)}
    return pa.RecordBatch.from_pydict(columns)


def _first_counts(rows: DataFrame, columns: int) -> tuple[dict[int, Counts], dict[int, Counts]]:
    """For each column the leading bits of its keys with their number, and whole keys where they are at most ``KINDS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leads = np.zeros((columns, 1 << BITS), np.int64)
        kinds: list[tuple[np.ndarray, np.ndarray] | None] = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * columns
        for batch in batches:
            for i in range(columns):
                keys = column_keys(batch, i)
                leads[i] += np.bincount((keys >> np.uint64(64 - BITS)).astype(np.int64), minlength=1 << BITS)
                if kinds[i] is not None:
                    found, n = np.unique(keys, return_counts=True)
                    merged, at = np.unique(np.concatenate([kinds[i][0], found]), return_inverse=True)
                    total = np.zeros(len(merged), np.int64)
                    np.add.at(total, at, np.concatenate([kinds[i][1], n]))
                    # One more than allowed shows that there are too many.
                    kinds[i] = (merged, total) if len(merged) <= KINDS else None
        for i in range(columns):
            used = np.flatnonzero(leads[i])
            yield _records(i, False, used, leads[i][used])
            found, n = kinds[i] or (np.arange(KINDS + 1), np.zeros(KINDS + 1))
            yield _records(i, True, found, n)

    merged = rows.mapInArrow(count, COUNTS).groupBy("i", "whole", "key").agg(F.sum("n").alias("n"))
    pairs = merged.groupBy("i", "whole").agg(F.count("*").alias("kinds"), F.collect_list(F.struct("key", "n")).alias("pairs"))
    found: tuple[dict[int, Counts], dict[int, Counts]] = ({}, {})
    for r in pairs.where(~F.col("whole") | (F.col("kinds") <= KINDS)).collect():
        keys, n = (np.array(c, np.int64) for c in zip(*r.pairs))
        order = np.argsort(keys.view(np.uint64))
        found[r.whole][r.i] = keys.view(np.uint64)[order], n[order]
    return found


def _counts(rows: DataFrame, ranges: list[Ranges]) -> dict[tuple[int, int], Counts]:
    """For each range, by number of its ``ranges`` and place there: its keys, or their leading bits up to the next ones, in order, with their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [[] if r.fetch else np.zeros(len(r.starts) << min(BITS, 64 - r.known), np.int64) for r in ranges]
        for batch in batches:
            columns = {c: column_keys(batch, c) for c in {r.column for r in ranges}}
            for r, total in zip(ranges, totals):
                keys, at = r.find(columns[r.column])
                if r.fetch:
                    total.append(keys)
                else:
                    bits = min(BITS, 64 - r.known)
                    digits = keys << np.uint64(r.known) >> np.uint64(64 - bits)
                    total += np.bincount((at << bits) + digits.astype(np.int64), minlength=len(total))
        for i, (r, total) in enumerate(zip(ranges, totals)):
            if r.fetch:
                yield _records(i, True, *np.unique(np.concatenate([np.zeros(0, np.uint64), *total]), return_counts=True))
            else:
                bits, used = min(BITS, 64 - r.known), np.flatnonzero(total)
                leads = np.array(r.starts, np.uint64)[used >> bits] << np.uint64(bits) | (used & ((1 << bits) - 1)).astype(np.uint64)
                yield _records(i, False, leads, total[used])

    table = rows.mapInArrow(count, COUNTS).groupBy("i", "key").agg(F.sum("n").alias("n")).toArrow()
    number, keys, n = (table.column(c).to_numpy() for c in ("i", "key", "n"))
    keys = keys.view(np.uint64)
    found: dict[tuple[int, int], Counts] = {}
    for i, r in enumerate(ranges):
        mine = np.flatnonzero(number == i)
        mine = mine[np.argsort(keys[mine])]
        starts, first = np.unique(keys[mine] >> np.uint64(64 - r.known if r.fetch else min(BITS, 64 - r.known)), return_index=True)
        found |= {(i, int(start)): (keys[part], n[part]) for start, part in zip(starts, np.split(mine, first[1:]))}
    return found


def ranked_values(rows: DataFrame, ps: list[float]) -> Ranked:
    """The values next to each percentile of every column of ``rows``, all doubles; nulls are left out.

    ``rows`` are read a few times and should be stored.
    """
    result = Ranked()
    following: dict[tuple[int, int, bool, int], set[tuple[int, int]]] = {}  # range: ranks in it, with their rank in the column

    def look(column: int, counts: Counts, ranks: set[tuple[int, int]], known: int) -> None:
        """Find the ranks among counted keys, of which ``known`` leading bits are given."""
        keys, n = counts
        upto = n.cumsum()
        for rank, whole in ranks:
            at = np.searchsorted(upto, rank, "right")
            key = int(keys[at])
            if known == 64:
                result.values[column, whole] = value_of(key)
            else:
                following.setdefault((column, known, bool(n[at] <= FEW), key), set()).add((rank - int(upto[at] - n[at]), whole))

    leads, kinds = _first_counts(rows, len(rows.columns))
    for i in range(len(rows.columns)):
        n = result.sizes[i] = int(leads[i][1].sum()) if i in leads else 0
        ranks = {(f(p * (n - 1)),) * 2 for p in ps for f in (math.floor, math.ceil)} if n else set()
        if not n:
            result.counts[i] = {}
        elif i in kinds:
            result.counts[i] = {value_of(key): count for key, count in zip(*(c.tolist() for c in kinds[i]))}
            look(i, kinds[i], ranks, 64)
        else:
            look(i, leads[i], ranks, BITS)
    while following:
        wanted, following = following, {}
        alike: dict[tuple[int, int, bool], list[int]] = {}
        for column, known, fetch, start in wanted:
            alike.setdefault((column, known, fetch), []).append(start)
        ranges = [Ranges(*kind, tuple(sorted(starts))) for kind, starts in alike.items()]
        for (i, start), counts in _counts(rows, ranges).items():
            r = ranges[i]
            look(r.column, counts, wanted[r.column, r.known, r.fetch, start], 64 if r.fetch else min(r.known + BITS, 64))
    return result


def doubles(df: DataFrame, cols: list[str]) -> DataFrame:
    """The columns as doubles, stored."""
    return cut_lineage(df.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols))))


def exact_percentiles(df: DataFrame, cols: list[str], ps: list[float]) -> dict[str, list[float] | None]:
    """Percentiles of each column, interpolated linearly between neighbours; nulls are left out, None without values."""
    found = ranked_values(doubles(df, cols), ps)

    def percentile(column: int, p: float) -> float:
        at, a, b = found.around(column, p)
        return a if a == b else (math.ceil(at) - at) * a + (at - math.floor(at)) * b

    return {c: [percentile(i, p) for p in ps] if found.sizes[i] else None for i, c in enumerate(cols)}
