"""Population stability (PSI) of model inputs and scores, for every month and input in one plan.

The reference is first reduced to a profile: the binning rule of each input and the
rows in each bin.  Current rows are put into these bins where they are read, so that
only counts are shuffled.  A reference group is a model version; a current
group is a scored month together with the version live in it.

Binning follows one rule for every input: when the reference has at most 10
distinct non-NULL values, one bin per value plus one for unseen values;
otherwise inner edges from the reference deciles (duplicates and both ends
removed) with a value's bin the number of edges <= it.  NULL always has its
own bin.  Shares are counts over all rows of a side, floored at 1e-4;
``psi = sum((cur - ref) * ln(cur / ref))`` over all bins, NULL if a side is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.operators.quantiles import doubles, ranked_values
from creditmart.session import cut_lineage

PSI_WATCH = 0.10
PSI_ACT = 0.25
SHARE_FLOOR = 1e-4
MAX_DISCRETE = 10
# Decile positions 0, 0.1, ..., 1 as an evenly spaced grid start + i * step, the
# way array libraries build them (0.30000000000000004, 0.6000000000000001, ...).
DECILES = [0.0 + i * 0.1 if i < 10 else 1.0 for i in range(11)]
SLICES = 64
COVERAGE_WATCH = 0.10
COVERAGE_ACT = 0.25


def psi_status(psi: Column) -> Column:
    """'ok' below 0.10, 'watch' up to 0.25 inclusive, otherwise (or NULL) 'act'."""
    return (
        F.when(psi < PSI_WATCH, F.lit("ok")).when(psi <= PSI_ACT, F.lit("watch")).otherwise(F.lit("act"))
    )


def exact_quantiles(counts: DataFrame, keys: list[str], qs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles per group from value counts, as an array ``q``.

    Position ``q * (n - 1)`` splits into an order-statistic index ``i`` and a
    fraction ``t``; the result is ``a + (b - a) * t`` for ``t < 0.5`` and
    ``b - (b - a) * (1 - t)`` otherwise, with ``a``, ``b`` the order statistics at
    ``i`` and ``i + 1``.  Order statistics come from running counts over the
    distinct values, so ties cost nothing.  These run within slices of a group, cut at
    approximate quantiles, and start from the total of the slices before; no task sorts a whole group.
    """
    values = counts.where(F.col("value").isNotNull())
    cuts = values.groupBy(*keys).agg(F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)], 1000).alias("cuts"))
    sliced = values.join(cuts, keys).select(*keys, "value", "c", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("slice"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*keys, "slice").agg(F.sum("c").alias("total")).select(
        *keys, "slice", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"), F.sum("total").over(group).alias("n")
    )
    ordered = Window.partitionBy(*keys, "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sliced.join(totals, [*keys, "slice"]).select(
        *keys, "value", (F.col("before") + F.sum("c").over(ordered)).alias("upto"), "n"
    )
    aggs = []
    for j, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - 1).cast("double")
        i = F.floor(pos)
        nxt = F.least(i + 1, F.col("n") - 1)
        aggs += [
            F.min(F.when(F.col("upto") > i, F.col("value"))).alias(f"a{j}"),
            F.min(F.when(F.col("upto") > nxt, F.col("value"))).alias(f"b{j}"),
            F.first(pos - i).alias(f"t{j}"),
        ]
    stats = ranked.groupBy(*keys).agg(*aggs)
    out = []
    for j in range(len(qs)):
        a, b, t = F.col(f"a{j}"), F.col(f"b{j}"), F.col(f"t{j}")
        out.append(F.when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (F.lit(1.0) - t)))
    return stats.select(*keys, F.array(*out).alias("q"))


def _edges_from_quantiles(q: Column) -> Column:
    d = F.array_sort(F.array_distinct(q))
    return F.when(F.size(d) > 2, F.slice(d, 2, F.size(d) - 2)).otherwise(F.array().cast("array<double>"))


def reference_bins(ref_long: DataFrame, ref_keys: list[str], approx_accuracy: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Binning rule and counts of the reference side.

    ``ref_long`` has ``ref_keys`` + (feature, value).  Returns (info, values):
    info per (keys, feature) with ref_total, n_distinct and edges; values the
    distinct non-NULL reference values of inputs binned by value.
    """
    k = [*ref_keys, "feature"]
    counts = ref_long.groupBy(*k, "value").agg(F.count(F.lit(1)).alias("c"))
    if approx_accuracy:
        quant = ref_long.groupBy(*k).agg(
            F.percentile_approx("value", DECILES, approx_accuracy).alias("q")
        )
    else:
        quant = exact_quantiles(counts, k, DECILES)
    info = (
        counts.groupBy(*k)
        .agg(F.sum("c").alias("ref_total"), F.count("value").alias("n_distinct"))
        .join(quant, k, "left")
        .select(
            *k,
            "ref_total",
            "n_distinct",
            (F.col("n_distinct") <= MAX_DISCRETE).alias("by_value"),
            F.when(
                F.col("n_distinct") <= MAX_DISCRETE, F.array().cast("array<double>")
            ).otherwise(F.coalesce(_edges_from_quantiles(F.col("q")), F.array().cast("array<double>"))).alias("edges"),
        )
    )
    values = (
        counts.where(F.col("value").isNotNull())
        .join(info.where(F.col("by_value")).select(*k), k, "inner")
        .select(*k, "value", F.lit(True).alias("known"))
    )
    return info, values


def _bin_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum value counts into bins; ``counts`` has keys, feature, value, c and the binning rule of its input."""
    value, by_value = F.col("value"), F.col("by_value")
    unseen = by_value & ~F.array_contains("known", value)
    bin_kind = F.when(value.isNull(), 0).when(unseen, 2).otherwise(1)
    bin_key = (
        F.when(value.isNull() | unseen, F.lit(0.0))
        .when(by_value, value)
        .otherwise(F.size(F.filter("edges", lambda e: e <= value)).cast("double"))
    )
    return counts.groupBy(*keys, "feature", bin_kind.alias("bin_kind"), bin_key.alias("bin_key")).agg(F.sum("c").alias("n"))


def reference_profile(ref_long: DataFrame, ref_keys: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """One row per reference group and input: its binning rule and the reference rows in each bin.

    All that a later comparison needs of the reference, in a few numbers.
    """
    k = [*ref_keys, "feature"]
    info, values = reference_bins(ref_long, ref_keys, approx_accuracy)
    known = values.groupBy(*k).agg(F.collect_list("value").alias("known"))  # up to MAX_DISCRETE values
    info = info.join(known, k, "left").withColumn("known", F.coalesce("known", F.array().cast("array<double>"))).drop("n_distinct")
    counts = ref_long.groupBy(*k, "value").agg(F.count(F.lit(1)).alias("c"))
    bins = _bin_counts(counts.join(info, k), ref_keys).groupBy(*k).agg(F.collect_list(F.struct("bin_kind", "bin_key", "n")).alias("bins"))
    return info.join(bins, k)


def _rows_in_bins(rows: DataFrame, edges: dict[int, np.ndarray]) -> dict[int, dict[int, int]]:
    """For each of these columns, its values by the number of edges up to them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {i: np.zeros(len(e) + 1, np.int64) for i, e in edges.items()}
        for batch in batches:
            for i, e in edges.items():
                values = batch.column(i).drop_null().to_numpy(zero_copy_only=False)
                totals[i] += np.bincount(np.searchsorted(e, values, "right"), minlength=len(e) + 1)
        for i, total in totals.items():
            yield pa.RecordBatch.from_pydict({"i": np.full(len(total), i), "bin": np.arange(len(total)), "n": total})

    found: dict[int, dict[int, int]] = {i: {} for i in edges}
    if edges:
        for i, place, n in rows.mapInArrow(count, "i long, bin long, n long").groupBy("i", "bin").agg(F.sum("n")).where("sum(n) > 0").collect():
            found[i][place] = n
    return found


PROFILE = """
    feature string, ref_total long, by_value boolean, edges array<double>, known array<double>,
    bins array<struct<bin_kind: int, bin_key: double, n: long>>
"""


def column_profile(df: DataFrame, values: dict[str, Column], used: dict[str, Column]) -> list[tuple]:
    """Rows of ``PROFILE``, the same as ``reference_profile`` finds, for one reference group with a column for each input.

    An input counts only the rows that its condition in ``used`` holds for, all rows without one.  Values are never shuffled.
    """
    names = list(values)
    conditions = [used.get(name, F.lit(True)) for name in names]
    rows = doubles(df.select(*(F.when(c, values[name]).alias(name) for name, c in zip(names, conditions))), names)
    totals = df.agg(*(F.count_if(c).alias(f"n{i}") for i, c in enumerate(conditions))).first()
    found = ranked_values(rows, DECILES)

    def decile(i: int, q: float) -> float:
        at, a, b = found.around(i, q)
        t = at - int(at)
        return a + (b - a) * t if t < 0.5 else b - (b - a) * (1.0 - t)

    by_value = [len(found.counts.get(i, range(MAX_DISCRETE + 1))) <= MAX_DISCRETE for i in range(len(names))]
    edges = {i: np.unique([decile(i, q) for q in DECILES])[1:-1] for i in range(len(names)) if not by_value[i]}
    binned = _rows_in_bins(rows, edges)
    profile = []
    for i, name in enumerate(names):
        if not totals[i]:
            continue
        inside = found.counts[i] if by_value[i] else binned[i]
        bins = [(1, float(key), n) for key, n in inside.items()]
        if missing := totals[i] - found.sizes[i]:
            bins.append((0, 0.0, missing))
        known = list(found.counts[i]) if by_value[i] else []
        profile.append((name, totals[i], by_value[i], edges[i].tolist() if i in edges else [], known, bins))
    return profile


def psi_from_profile(profile: DataFrame, cur_long: DataFrame, ref_keys: list[str], cur_keys: list[str]) -> DataFrame:
    """PSI per current group and input against a reference profile; see ``psi_by_group``."""
    k = [*ref_keys, "feature"]
    rules = F.broadcast(profile.select(*k, "by_value", "edges", "known"))  # a row for each reference group and input
    # Stored, as these few counts are read twice.
    now = cut_lineage(_bin_counts(cur_long.select(*cur_keys, "feature", "value", F.lit(1).alias("c")).join(rules, k, "left"), cur_keys))
    groups = now.groupBy(*cur_keys, "feature").agg(F.sum("n").alias("cur_total")).join(profile, k, "left")
    then = groups.select(*cur_keys, "feature", F.inline("bins"))
    b = [*cur_keys, "feature", "bin_kind", "bin_key"]
    both = then.select(*b, F.col("n").alias("rn"), F.lit(0).alias("cn")).unionByName(now.select(*b, F.lit(0).alias("rn"), F.col("n").alias("cn")))
    both = both.groupBy(*b).agg(F.sum("rn").alias("rn"), F.sum("cn").alias("cn"))
    with_totals = both.join(groups.select(*cur_keys, "feature", "ref_total", "cur_total"), [*cur_keys, "feature"])
    r = F.greatest(F.try_divide("rn", "ref_total"), F.lit(SHARE_FLOOR))
    c = F.greatest(F.try_divide("cn", "cur_total"), F.lit(SHARE_FLOOR))
    sums = with_totals.groupBy(*cur_keys, "feature").agg(F.sum((c - r) * F.log(c / r)).alias("psi_sum"))
    return groups.join(sums, [*cur_keys, "feature"], "left").select(
        *cur_keys,
        "feature",
        F.coalesce(F.col("edges"), F.array().cast("array<double>")).alias("edges"),
        F.when((F.col("ref_total") > 0) & (F.col("cur_total") > 0), F.coalesce(F.col("psi_sum"), F.lit(0.0))).alias("psi"),
    )


def psi_by_group(
    ref_long: DataFrame,
    cur_long: DataFrame,
    ref_keys: list[str],
    cur_keys: list[str],
    approx_accuracy: int | None = None,
) -> DataFrame:
    """PSI per current group and input.

    ``ref_long``: ``ref_keys`` + (feature, value).  ``cur_long``: ``cur_keys``
    + (feature, value), where ``cur_keys`` includes every ``ref_keys`` column
    (the reference each current group is compared with).  Returns ``cur_keys``
    + (feature, edges, psi).
    """
    return psi_from_profile(reference_profile(ref_long, ref_keys, approx_accuracy), cur_long, ref_keys, cur_keys)


def psi_by_segment(current: DataFrame, reference: DataFrame) -> DataFrame:
    """Per month and segment on either side: rows and shares of both sides, and the PSI of ``value`` within the segment.

    Both sides have ``model_version, segment_type, segment, value``, and ``current`` has ``snapshot_date``.  Every
    row is in one segment of each type.  A month is compared with the rows of its model version.
    """
    segment, month = ["model_version", "segment_type", "segment"], ["snapshot_date", "model_version"]
    side = [df.withColumn("feature", F.lit("value")) for df in (reference, current)]
    psi = psi_by_group(*side, segment, [*month, "segment_type", "segment"])
    n = current.groupBy(*month, "segment_type", "segment").agg(F.count("*").alias("n"))
    reference_n = reference.groupBy(*segment).agg(F.count("*").alias("reference_n"))
    expected = n.select(*month).distinct().join(reference_n, "model_version")  # months and segments, both few
    keys = ["snapshot_date", *segment]
    both = expected.join(n, keys, "full").join(psi.select(*keys, "psi"), keys, "left").na.fill(0, ["n", "reference_n"])
    whole = Window.partitionBy("snapshot_date", "segment_type")
    return both.select(
        "snapshot_date", *segment, "n", "reference_n", F.try_divide("n", F.sum("n").over(whole)).alias("share"),
        F.try_divide("reference_n", F.sum("reference_n").over(whole)).alias("reference_share"), "psi", psi_status(F.col("psi")).alias("status"),
    )


def coverage_drift(
    current: DataFrame, reference: DataFrame, flag: str = "has_clickstream_history"
) -> DataFrame:
    """Share of rows without history per month against the champion's training share.

    ``current``: (snapshot_date, model_version, flag) rows of scored months;
    ``reference``: (model_version, flag) training rows per version.
    """
    cur = current.groupBy("snapshot_date", "model_version").agg(
        F.avg(F.when(F.col(flag), 0.0).otherwise(1.0)).alias("no_clickstream_share")
    )
    ref = reference.groupBy("model_version").agg(
        F.avg(F.when(F.col(flag), 0.0).otherwise(1.0)).alias("reference_no_clickstream_share")
    )
    rise = F.col("no_clickstream_share") - F.col("reference_no_clickstream_share")
    return cur.join(ref, "model_version", "left").select(
        "snapshot_date",
        "model_version",
        "no_clickstream_share",
        "reference_no_clickstream_share",
        F.when(rise > COVERAGE_ACT, F.lit("act")).when(rise > COVERAGE_WATCH, F.lit("watch")).otherwise(F.lit("ok")).alias(
            "status"
        ),
    )


def worst_status(statuses: Column) -> Column:
    """'act' above 'watch' above 'ok' over an array of statuses."""
    return (
        F.when(F.array_contains(statuses, "act"), F.lit("act"))
        .when(F.array_contains(statuses, "watch"), F.lit("watch"))
        .otherwise(F.lit("ok"))
    )
