"""Discrimination and calibration metrics as grouped Spark aggregations.

ROC points, exact AUC (ties count half) and one-sided KS come from class
counts at each distinct score and their running sums in descending score
order.  The running sum is computed in two levels so that no group is sorted
in one task: scores are cut into ``resolution`` ordered buckets, bucket
totals are prefix-summed (a table of at most ``resolution`` rows per group),
and each bucket then sums its own few distinct scores and adds its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.operators.quantiles import exact_percentiles

DEFAULT_RESOLUTION = 4096


def _as_list(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def roc_points(
    df: DataFrame, label: str = "label", score: str = "model_predictions", by=None, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Per group and distinct score t: positives and negatives at t and with score >= t, and class totals.

    Scores are expected in [0, 1] for bucketing; any other range still gives
    exact results, only with uneven buckets.
    """
    keys = _as_list(by)
    pts = df.groupBy(*keys, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    bucket = F.floor(F.col(score) * F.lit(resolution)).cast("long")
    pts = pts.withColumn("bucket", bucket)
    totals = pts.groupBy(*keys, "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    grp = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = grp.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "bucket",
        F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("off_neg"),
        F.sum("bpos").over(grp).alias("P"),
        F.sum("bneg").over(grp).alias("N"),
    )
    within = Window.partitionBy(*keys, "bucket").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        pts.join(offsets, [*keys, "bucket"], "inner")
        .select(
            *keys,
            F.col(score).alias("threshold"),
            "pos",
            "neg",
            (F.sum("pos").over(within) + F.col("off_pos")).alias("cum_pos"),
            (F.sum("neg").over(within) + F.col("off_neg")).alias("cum_neg"),
            "P",
            "N",
        )
    )


def roc_curve(df: DataFrame, label: str = "label", score: str = "model_predictions", by=None) -> DataFrame:
    """True- and false-positive rate at each distinct score threshold, highest first; NULL rate for a missing class."""
    keys = _as_list(by)
    pts = roc_points(df, label, score, keys)
    return pts.select(
        *keys,
        "threshold",
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
    ).orderBy(*keys, F.desc("threshold"))


def auc_ks(df: DataFrame, label: str = "label", score: str = "model_predictions", by=None) -> DataFrame:
    """Per group: n, positives, exact AUC, Gini and one-sided KS; NULL metrics with one class."""
    keys = _as_list(by)
    pts = roc_points(df, label, score, keys)
    pairs_won = F.col("neg") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))
    agg = pts.groupBy(*keys).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(pairs_won).alias("won"),
        F.max(F.try_divide(F.col("cum_pos"), F.col("P")) - F.try_divide(F.col("cum_neg"), F.col("N"))).alias("ks_raw"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    auc = F.when(both, F.try_divide(F.col("won"), F.col("P").cast("double") * F.col("N")))
    return agg.select(
        *keys,
        (F.col("P") + F.col("N")).cast("long").alias("n"),
        F.col("P").cast("long").alias("positives"),
        auc.alias("auc"),
        (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        F.when(both, F.greatest(F.col("ks_raw"), F.lit(0.0))).alias("ks"),
    )


def decile_edges(df: DataFrame, score: str = "model_predictions") -> list[float]:
    """The 10th..90th percentiles of the score, linearly interpolated (nine numbers)."""
    return exact_percentiles(df, [score], [i / 10 for i in range(1, 10)])[score] or []


def calibration(df: DataFrame, edges: list[float], label: str = "label", score: str = "model_predictions") -> DataFrame:
    """Mean score, actual rate and count per right-closed score decile, plus decile 0 over all rows."""
    edge_arr = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    decile = (F.lit(1) + F.size(F.filter(edge_arr, lambda e: e < F.col(score)))).cast("int")
    stats = [
        F.avg(score).alias("predicted"),
        F.avg(F.col(label).cast("double")).alias("actual"),
        F.count(F.lit(1)).cast("long").alias("n"),
    ]
    per_bin = df.groupBy(decile.alias("decile")).agg(*stats)
    overall = df.agg(*stats).where(F.col("n") > 0).select(F.lit(0).alias("decile"), "predicted", "actual", "n")
    return per_bin.unionByName(overall)
