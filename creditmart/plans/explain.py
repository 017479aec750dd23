"""Explanation jobs: which loans are explained, per-loan contributions and global driver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import explain as ex
from creditmart.operators import scoring as sc
from creditmart.operators import trees
from creditmart.operators.champions import champion_as_of
from creditmart.plans.context import ModelWorkspace
from creditmart.sources.store import write_csv

DEFAULT_SINCE = "2023-09-01"
CHAMPION_MONTH = "2024-12-01"
KEEP = ["loan_id", "snapshot_date"]


class Explanation:
    """The explained rows of one model version, preprocessed, with the per-input means."""

    def __init__(self, spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None):
        self.ws = ModelWorkspace(spark, data_dir)
        if model_version is None:
            live = champion_as_of(self.ws.inputs.promotions, CHAMPION_MONTH, CHAMPION_MONTH).first()
            model_version = live["model_version"] if live else None
        if model_version is None or model_version not in self.ws.models:
            raise ValueError(f"no stored model to explain: {model_version}")
        self.version = model_version
        self.model = self.ws.models[model_version]
        rows = self.ws.stored_features.where(
            (F.col("snapshot_date") >= F.lit(since).cast("date")) & F.col("has_clickstream_history")
        )
        # The log-odds as batch scoring gives them.
        scored = sc.attach_parameters(rows.withColumn("model_version", F.lit(model_version)), self.ws.model_params)
        rows = scored.withColumn("margin", sc.margin_from_parameters(self.ws.model_inputs, set(rows.columns)))
        self.wide = ex.z_wide(rows, self.model, [*KEEP, "margin"])
        self.means = ex.explain_means(self.wide, self.model)

    def population(self) -> DataFrame:
        """One row per explained row and input with its preprocessed value z."""
        pairs = F.array(
            *[F.struct(F.lit(s.feature).alias("feature"), F.col(f"z__{s.feature}").alias("z")) for s in self.model.inputs]
        )
        return self.wide.select(*KEEP, F.inline(pairs))

    def contributions(self) -> DataFrame:
        return ex.linear_contributions(self.wide, self.model, KEEP, self.means)

    def importance(self) -> DataFrame:
        return ex.feature_importance(self.contributions())


def explain_population(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None) -> DataFrame:
    """Model-ready inputs of recent originations with clickstream history under the champion."""
    return Explanation(spark, data_dir, since, model_version).population()


def linear_contributions(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None) -> DataFrame:
    """Per-loan log-odds contribution of each input relative to the average explained loan."""
    e = Explanation(spark, data_dir, since, model_version)
    return e.contributions().select(*KEEP, "feature", "contribution", "base")


def tree_contributions(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None) -> DataFrame:
    """Per-loan log-odds contribution of each input to the boosted trees of the explained version's training run."""
    e = Explanation(spark, data_dir, since, model_version)
    nodes = e.ws.inputs.table("tree_nodes").where(F.col("model_version") == e.version).collect()  # one model's nodes
    return trees.tree_contributions(e.wide, [s.feature for s in e.model.inputs], trees.leaves(nodes), KEEP)


def additivity_check(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None) -> DataFrame:
    """Largest gap between base plus contributions and the model's log-odds; fails the run if too large."""
    e = Explanation(spark, data_dir, since, model_version)
    result = ex.additivity(e.wide, e.model, e.means)
    row = result.first()
    if not row["passed"]:
        raise ValueError(f"explanations do not add up: max gap {row['max_abs_gap']}")
    return result


def feature_importance(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None) -> DataFrame:
    """Global driver table, also exported as headered CSV."""
    e = Explanation(spark, data_dir, since, model_version)
    table = e.importance()
    write_csv(table.coalesce(1), e.ws.path(f"feature_drivers/{e.version}"))
    return table


def risk_direction(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None) -> DataFrame:
    """Whether a higher value of each input raises the explained risk."""
    return ex.risk_direction(Explanation(spark, data_dir, since, model_version).contributions())


def group_importance(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None) -> DataFrame:
    """Share of explained risk by input family."""
    return ex.group_importance(Explanation(spark, data_dir, since, model_version).importance())


def importance_concentration(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, model_version: str | None = None) -> DataFrame:
    """Top-10 share, top-15 inputs and inputs needed for 80% of the explanation."""
    return ex.importance_concentration(Explanation(spark, data_dir, since, model_version).importance())
