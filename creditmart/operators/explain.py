"""Additive explanations of the logistic champion and the global driver tables built from them.

For a linear model the exact Shapley value of input f on a row is
``coef_f * (z_f - mean z_f)`` with the mean over the explained rows, and the
base value is ``intercept + sum coef_f * mean z_f``.  The per-input means are
one aggregation (a few statistics read back); contributions are then a
projection of each explained row, and the driver tables group by input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.operators.scoring import LinearModel

ENGINEERED = ("num_fin_products", "emi_to_salary", "debt_to_salary")
GROUP_CLICKSTREAM = "Clickstream (anonymous)"
GROUP_ENGINEERED = "Engineered ratios"
GROUP_FLAGS = "Credit and payment flags"
GROUP_PROFILE = "Profile and financial numbers"


def z_wide(rows: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one preprocessed column ``z__<input>`` per model input."""
    available = set(rows.columns)
    return rows.select(
        *keep,
        *[
            s.z(F.col(s.feature) if s.feature in available else F.lit(None).cast("double")).alias(f"z__{s.feature}")
            for s in model.inputs
        ],
    )


def explain_means(wide: DataFrame, model: LinearModel) -> dict[str, float | None]:
    """Mean z of every input over the explained rows (a few numbers, one aggregation)."""
    row = wide.agg(*[F.avg(f"z__{s.feature}").alias(s.feature) for s in model.inputs]).first()
    return {s.feature: row[s.feature] for s in model.inputs}


def base_value(model: LinearModel, means: dict[str, float | None]) -> float | None:
    """intercept + sum coef * mean z; None when there are no explained rows."""
    if any(means[s.feature] is None for s in model.inputs):
        return None
    return float(model.intercept) + sum(
        float(c) * means[s.feature] for s, c in zip(model.inputs, model.coefficients)
    )


def _lit(v):
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def contribution_entries(model: LinearModel, means: dict) -> F.Column:
    """Array with an entry for each input of a row: z and contribution = coef * (z - mean z)."""
    return F.array(
        *[
            F.struct(
                F.lit(s.feature).alias("feature"),
                F.col(f"z__{s.feature}").alias("z"),
                (F.lit(float(c)) * (F.col(f"z__{s.feature}") - _lit(means[s.feature]))).alias("contribution"),
                F.lit(s.lower is None).alias("is_flag"),
            )
            for s, c in zip(model.inputs, model.coefficients)
        ]
    )


def linear_contributions(wide: DataFrame, model: LinearModel, keep: list[str], means: dict) -> DataFrame:
    """Per explained row and input: z, contribution and the shared base."""
    entries = contribution_entries(model, means)
    return wide.select(*keep, F.inline(entries)).withColumn("base", _lit(base_value(model, means)))


def additivity(wide: DataFrame, model: LinearModel, means: dict, tolerance: float = 1e-6) -> DataFrame:
    """Rows explained and the largest gap between base + contributions and ``margin``, the scored log-odds."""
    total = F.aggregate(
        contribution_entries(model, means), _lit(base_value(model, means)), lambda done, entry: done + entry["contribution"]
    )
    return (
        wide.select(F.abs(total - F.col("margin")).alias("gap"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.max("gap").alias("max_abs_gap"))
        .select("rows", "max_abs_gap", F.coalesce(F.col("max_abs_gap") < tolerance, F.lit(True)).alias("passed"))
    )


def input_group(feature: str, is_flag) -> F.Column:
    """Input family: clickstream, engineered ratios, flags (no caps), else profile numbers."""
    return (
        F.when(F.col(feature).startswith("fe_"), F.lit(GROUP_CLICKSTREAM))
        .when(F.col(feature).isin(*ENGINEERED), F.lit(GROUP_ENGINEERED))
        .when(is_flag, F.lit(GROUP_FLAGS))
        .otherwise(F.lit(GROUP_PROFILE))
    )


def feature_importance(contributions: DataFrame) -> DataFrame:
    """Mean absolute contribution, share, rank, cumulative share, risk direction and group per input."""
    per = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        (F.covar_pop("z", "contribution") > 0).alias("higher_value_raises_risk"),
        F.first("is_flag").alias("is_flag"),
    )
    whole = Window.partitionBy()
    ranked = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    with_share = per.withColumn(
        "share", F.try_divide(F.col("mean_abs_contribution"), F.sum("mean_abs_contribution").over(whole))
    ).withColumn("rank", F.row_number().over(ranked).cast("int"))
    return with_share.select(
        "feature",
        "mean_abs_contribution",
        "share",
        "rank",
        F.sum("share").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_share"),
        F.coalesce("higher_value_raises_risk", F.lit(False)).alias("higher_value_raises_risk"),
        input_group("feature", F.col("is_flag")).alias("group"),
    )


def risk_direction(contributions: DataFrame) -> DataFrame:
    """True when input value and contribution co-vary positively; false for constant inputs."""
    return contributions.groupBy("feature").agg(
        F.coalesce(F.covar_pop("z", "contribution") > 0, F.lit(False)).alias("higher_value_raises_risk")
    )


def group_importance(importance: DataFrame) -> DataFrame:
    """Share of explained risk and number of inputs per input family, largest first."""
    return (
        importance.groupBy("group")
        .agg(F.sum("share").alias("share"), F.count(F.lit(1)).cast("long").alias("inputs"))
        .orderBy(F.col("share").desc(), F.col("group"))
    )


def importance_concentration(importance: DataFrame) -> DataFrame:
    """Top-10 share, the top-15 inputs in rank order and the inputs needed to reach 80%."""
    return importance.agg(
        F.count(F.lit(1)).cast("long").alias("inputs"),
        F.sum(F.when(F.col("rank") <= 10, F.col("share")).otherwise(F.lit(0.0))).alias("top10_share"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("rank") <= 15, F.struct("rank", "feature")))),
            lambda s: s["feature"],
        ).alias("top15"),
        (F.count_if(F.col("cumulative_share") < 0.8) + 1).cast("long").alias("inputs_for_80"),
    )
