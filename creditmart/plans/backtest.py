"""Every stored model on every later cohort: how fast models age, and which family holds up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators.metrics import auc_ks
from creditmart.operators.scoring import attach_parameters, margin_from_parameters, z_from_parameters
from creditmart.operators.trees import TreeScorer
from creditmart.plans.context import ModelWorkspace

SLICE = 2048  # rows that all trees score at once


def tree_margins(nodes: DataFrame, names: list[str]):
    """Function of a version and its inputs, in the order of ``names``, giving the log-odds of its trees; null without trees."""
    by_version: dict[str, list] = {}
    for node in nodes.collect():  # stored models, whose size does not depend on the loans
        by_version.setdefault(node["model_version"], []).append(node)
    scorers = {version: TreeScorer(found, names) for version, found in by_version.items()}

    def margins(versions: pa.Array, inputs: pa.Array) -> pa.Array:
        version, z = np.array(versions.to_pylist(), object), inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(versions), len(names))
        found = np.full(len(version), np.nan)
        for name in set(version) & set(scorers):
            rows = np.flatnonzero(version == name)
            for start in range(0, len(rows), SLICE):
                part = rows[start : start + SLICE]
                found[part] = scorers[name].score(z[part])
        return pa.array(found, from_pandas=True)

    return F.arrow_udf(margins, "double")


def model_backtest(spark: SparkSession, data_dir: str, lag: int = 6) -> DataFrame:
    """AUC and KS of each model version and family on the cohorts that started after those it was fitted on.

    A cohort's loans are labelled ``lag`` months after they start.
    """
    ws = ModelWorkspace(spark, data_dir)
    labels = ws.stored_labels.select("loan_id", "label", F.add_months("snapshot_date", -lag).alias("snapshot_date"))
    cohorts = ws.stored_features.join(labels, ["loan_id", "snapshot_date"])
    fitted_to = F.add_months("run_date", -lag)
    versions = ws.inputs.registry.select("model_version", fitted_to.alias("fitted_to")).distinct()
    # Cohorts take their models by month, from a table of months and versions.
    pairs = labels.select("snapshot_date").distinct().join(F.broadcast(versions), F.col("snapshot_date") > F.col("fitted_to"))
    rows = attach_parameters(cohorts.join(F.broadcast(pairs), "snapshot_date"), ws.model_params)

    available, names, nodes = set(ws.stored_features.columns), ws.model_inputs, ws.inputs.table("tree_nodes")
    inputs = F.array(*(z_from_parameters(name, available) for name in names))
    margins = rows.select(
        "model_version", "fitted_to", F.col("snapshot_date").alias("cohort_month"), "label",
        margin_from_parameters(names, available).alias("logistic"), tree_margins(nodes, names)("model_version", inputs).alias("trees"),
    )
    keys = ["model_version", "fitted_to", "family", "cohort_month"]
    families = F.array(*(F.struct(F.lit(f).alias("family"), F.round(f, 9).alias("margin")) for f in ("logistic", "trees")))
    scored = margins.select("model_version", "fitted_to", "cohort_month", "label", F.inline(families)).where("margin is not null")
    return auc_ks(scored, "label", "margin", keys).select(
        "model_version", "family", "cohort_month", F.months_between("cohort_month", "fitted_to").cast("int").alias("age"),
        "n", (F.col("positives") / F.col("n")).alias("bad_rate"), "auc", "ks",
    )
