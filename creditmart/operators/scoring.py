"""Batch scoring with stored logistic models.

A model version is its registry intercept plus one coefficient row per input
with the fitted preprocessing (caps, median, mean, scale).  The versions a job
needs are read once - they are model artefacts, a few numbers per input - and
compiled into one arithmetic expression per version, so scoring is a single
projection in whole-stage code generation: no UDF, no per-row lookup, and a
broadcast join only for the month-to-version schedule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.operators.preprocess import InputStats, stats_from_rows


@dataclass(frozen=True)
class LinearModel:
    """A stored logistic model: intercept and (coefficient, preprocessing) per input."""

    version: str
    intercept: float | None
    inputs: tuple[InputStats, ...]
    coefficients: tuple[float, ...]

    def margin(self, available: set[str]) -> Column:
        """Log-odds: intercept + sum of coefficient times preprocessed input."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        total = F.lit(float(self.intercept))
        for stats, coef in zip(self.inputs, self.coefficients):
            value = F.col(stats.feature) if stats.feature in available else F.lit(None).cast("double")
            total = total + F.lit(float(coef)) * stats.z(value)
        return total


def load_models(registry: DataFrame, coefficients: DataFrame, versions: list[str] | None = None) -> dict[str, LinearModel]:
    """Read the stored models of ``versions`` (all when None)."""
    coefs = coefficients
    regs = registry
    if versions is not None:
        coefs = coefs.where(F.col("model_version").isin(versions))
        regs = regs.where(F.col("model_version").isin(versions))
    coef_rows = coefs.collect()
    reg_rows = regs.select("model_version", "intercept").collect()
    intercepts = {r["model_version"]: r["intercept"] for r in reg_rows}
    by_version: dict[str, list] = {}
    for r in coef_rows:
        by_version.setdefault(r["model_version"], []).append(r)
    models = {}
    for v in set(by_version) | set(intercepts):
        rows = sorted(by_version.get(v, []), key=lambda r: r["feature"])
        models[v] = LinearModel(
            v,
            intercepts.get(v),
            tuple(stats_from_rows(rows)),
            tuple(r["coefficient"] for r in rows),
        )
    return models


PARAM_FIELDS = ["coefficient", "lower", "upper", "median", "mean", "scale"]


def model_parameters(registry: DataFrame, coefficients: DataFrame, inputs: list[str]) -> DataFrame:
    """One row per model version: intercept and, per candidate input, a struct of its parameters.

    The struct is NULL for inputs the version does not use.  The table has one
    row per version.
    """
    per_input = coefficients.groupBy("model_version").pivot("feature", inputs).agg(
        F.first(F.struct(*[F.col(c).alias(c) for c in PARAM_FIELDS]))
    )
    intercepts = registry.select("model_version", "intercept")
    return intercepts.join(per_input, "model_version", "full_outer").select(
        "model_version", "intercept", *[F.col(f"`{n}`").alias(f"__p_{n}") for n in inputs]
    )


def candidate_inputs(coefficients: DataFrame) -> list[str]:
    """Distinct input names of the stored models (a short list)."""
    rows = coefficients.select("feature").distinct().collect()
    return sorted(r["feature"] for r in rows)


def attach_parameters(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Join each row to its version's parameters ; Spark chooses how by the table's size."""
    return rows.join(params, "model_version", "left")


def z_from_parameters(name: str, available: set[str]) -> Column:
    """Preprocessed value of input ``name`` using the joined parameter struct."""
    p = F.col(f"__p_{name}")
    v = F.col(name).cast("double") if name in available else F.lit(None).cast("double")
    clipped = F.least(F.greatest(v, p["lower"]), p["upper"])
    filled = F.when(v.isNull(), p["median"]).otherwise(clipped)
    return F.try_divide(filled - p["mean"], p["scale"])


def margin_from_parameters(inputs: list[str], available: set[str]) -> Column:
    """intercept + sum over the version's inputs of coefficient times preprocessed value."""
    total = F.col("intercept")
    for n in inputs:
        p = F.col(f"__p_{n}")
        total = total + F.when(p.isNotNull(), p["coefficient"] * z_from_parameters(n, available)).otherwise(
            F.lit(0.0)
        )
    return total


def drop_parameters(df: DataFrame) -> DataFrame:
    return df.drop("intercept", *[c for c in df.columns if c.startswith("__p_")])


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_with_schedule(features: DataFrame, schedule: DataFrame, params: DataFrame, inputs: list[str]) -> DataFrame:
    """Score each feature row with the champion live in its origination month.

    ``schedule`` maps snapshot_date to model_version (one row per month); months
    without a champion are not scored.  ``params`` comes from ``model_parameters``.
    """
    live = F.broadcast(schedule.where(F.col("model_version").isNotNull()))  # a row for each month
    rows = attach_parameters(features.join(live, "snapshot_date", "inner"), params)
    margin = margin_from_parameters(inputs, set(features.columns))
    return rows.select(
        "loan_id",
        "Customer_ID",
        "snapshot_date",
        "model_version",
        probability(margin).alias("model_predictions"),
    )


def score_with_version(features: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """Score every row with one model; adds ``margin`` and ``model_predictions``."""
    margin = model.margin(set(features.columns))
    return features.select(*keep, margin.alias("margin")).withColumn(
        "model_predictions", probability(F.col("margin"))
    )


def score_checks(features: DataFrame, scores: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per scored month: rows in and out, missing scores, repeated loan ids and a pass flag."""
    live = F.broadcast(schedule.where(F.col("model_version").isNotNull()).select("snapshot_date"))  # a row for each month
    feature_rows = features.join(live, "snapshot_date").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("feature_rows")
    )
    per_loan = scores.groupBy("snapshot_date", "loan_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("model_predictions").isNull()).alias("nulls")
    )
    scored = per_loan.groupBy("snapshot_date").agg(
        F.sum("n").alias("scored_rows"),
        F.sum("nulls").alias("null_scores"),
        F.count_if(F.col("n") > 1).alias("duplicate_loan_ids"),
    )
    return (
        live.join(feature_rows, "snapshot_date", "inner")
        .join(scored, "snapshot_date", "left")
        .select(
            "snapshot_date",
            F.coalesce("feature_rows", F.lit(0)).cast("long").alias("feature_rows"),
            F.coalesce("scored_rows", F.lit(0)).cast("long").alias("scored_rows"),
            F.coalesce("null_scores", F.lit(0)).cast("long").alias("null_scores"),
            F.coalesce("duplicate_loan_ids", F.lit(0)).cast("long").alias("duplicate_loan_ids"),
        )
        .withColumn(
            "passed",
            (F.col("scored_rows") == F.col("feature_rows"))
            & (F.col("null_scores") == 0)
            & (F.col("duplicate_loan_ids") == 0),
        )
    )
