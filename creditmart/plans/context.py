"""Shared state of a job over one data folder: inputs, derived frames and output paths."""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.functions.dates import python_months
from creditmart.operators import features as feat
from creditmart.operators import loans as ln
from creditmart.operators import silver
from creditmart.session import cut_lineage, store_rows, warehouse_root
from creditmart.sources.store import read_snapshots, write_snapshot
from creditmart.sources.tables import Inputs

# Months the monthly schedule covers by default.
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2024, 12, 1)


class Workspace:
    """Inputs of one data folder, the derived tables built from them, and where outputs go.

    Derived frames are lazy DataFrames built once per workspace, so a job that
    needs labels and features plans both from the same merged loan table.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.inputs = Inputs(spark, data_dir)
        self.root = output_root or warehouse_root(spark, data_dir)

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def write(self, df: DataFrame, table: str, months=None) -> DataFrame:
        """Replace ``months`` of the stored table and return the stored rows of those months."""
        path = self.path(table)
        written = write_snapshot(df, path, months)
        wanted = months if months is not None else written
        if not wanted:
            return df.limit(0)
        return read_snapshots(self.spark, path, df.schema, wanted).select(*df.columns)

    @cached_property
    def run_months(self) -> list[dt.date]:
        return python_months(DEFAULT_START, DEFAULT_END)

    # ---- silver -------------------------------------------------------------
    @cached_property
    def silver_loans(self) -> DataFrame:
        return silver.silver_loans(self.inputs.loans)

    @cached_property
    def silver_attributes(self) -> DataFrame:
        return silver.silver_attributes(self.inputs.attributes)

    @cached_property
    def silver_financials(self) -> DataFrame:
        return silver.silver_financials(self.inputs.financials)

    @cached_property
    def silver_clickstream(self) -> DataFrame:
        return silver.silver_clickstream(self.inputs.clickstream)

    # ---- gold ---------------------------------------------------------------
    @cached_property
    def merged_loans(self) -> DataFrame:
        return ln.upsert_loans(self.inputs.loans)

    @cached_property
    def labels(self) -> DataFrame:
        return ln.label_store(self.merged_loans)

    @cached_property
    def features(self) -> DataFrame:
        return feat.feature_store(
            self.merged_loans,
            self.silver_attributes,
            self.silver_financials,
            self.silver_clickstream,
        )

    @cached_property
    def feature_columns(self) -> list[str]:
        """Columns of the feature store, found without reading any rows."""
        tables = (self.merged_loans, self.silver_attributes, self.silver_financials, self.silver_clickstream)
        return feat.feature_store(*(self.spark.createDataFrame([], t.schema) for t in tables)).columns

    def loan_month_bounds(self) -> tuple[dt.date, dt.date]:
        row = self.inputs.loans.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
        return row[0], row[1]


class ModelWorkspace(Workspace):
    """Workspace with the model store: champion schedule, stored models, scores and training sets."""

    LABEL_LAG = 6

    @cached_property
    def model_loans(self) -> DataFrame:
        """Loans in the month in which they start and the one in which they are labelled, merged once for features and labels."""
        reports = self.merged_loans.where(F.col("mob").isin(0, ln.LABEL_MOB))
        return cut_lineage(reports.select("loan_id", "Customer_ID", "snapshot_date", "mob", "dpd"))

    @cached_property
    def stored_features(self) -> DataFrame:
        """The feature store, stored once in the checkpoint folder by column."""
        profiles = (self.silver_attributes, self.silver_financials, self.silver_clickstream)
        return store_rows(feat.feature_store(self.model_loans, *profiles))

    @cached_property
    def stored_labels(self) -> DataFrame:
        """The label store materialised once in the checkpoint folder."""
        return cut_lineage(ln.label_store(self.model_loans))

    @cached_property
    def month_spine(self) -> DataFrame:
        from creditmart.operators.quality import month_spine_of

        return month_spine_of(self.inputs.loans.select("snapshot_date"))

    @cached_property
    def schedule(self) -> DataFrame:
        """Live champion of every month of the loan feed, stored as its few rows."""
        from creditmart.operators.champions import champion_schedule

        return cut_lineage(champion_schedule(self.inputs.promotions, self.month_spine))

    @cached_property
    def promoted_runs(self) -> DataFrame:
        """(run_date, model_version) of every promoted version, dated by its registry run."""
        promoted = self.inputs.promotions.where(F.col("promoted")).select(
            F.col("challenger").alias("model_version")
        ).distinct()
        return promoted.join(self.inputs.registry.select("model_version", "run_date"), "model_version", "inner")

    @cached_property
    def models(self):
        from creditmart.operators.scoring import load_models

        return load_models(self.inputs.registry, self.inputs.coefficients)

    @cached_property
    def model_inputs(self) -> list[str]:
        from creditmart.operators.scoring import candidate_inputs

        return candidate_inputs(self.inputs.coefficients)

    @cached_property
    def model_params(self) -> DataFrame:
        from creditmart.operators.scoring import model_parameters

        return model_parameters(self.inputs.registry, self.inputs.coefficients, self.model_inputs)

    @cached_property
    def scores(self) -> DataFrame:
        from creditmart.operators.scoring import score_with_schedule

        return score_with_schedule(self.stored_features, self.schedule, self.model_params, self.model_inputs)

    @cached_property
    def stored_scores(self) -> DataFrame:
        """Batch scores materialised once in the checkpoint folder."""
        return cut_lineage(self.scores)

    def calendar(self, run_date, lag: int = 6, val: int = 1, test: int = 1) -> dict:
        from creditmart.functions.dates import add_months_py

        run = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
        latest = add_months_py(run, -lag)
        test_start = add_months_py(latest, -(test - 1))
        val_start = add_months_py(test_start, -val)
        return {
            "run_date": run,
            "train_end": add_months_py(val_start, -1),
            "val_start": val_start,
            "test_start": test_start,
            "latest": latest,
        }

    def training(self, run_date) -> DataFrame:
        from creditmart.operators.datasets import training_set

        return training_set(self.stored_labels, self.stored_features, run_date, self.LABEL_LAG)

    def split_rows(self, run_date) -> DataFrame:
        from creditmart.operators.datasets import temporal_split

        return temporal_split(self.training(run_date), self.calendar(run_date))

    def drift_reference(self, runs: DataFrame) -> DataFrame:
        """Training rows of each version in ``runs`` (``run_date, model_version``), scored by that version."""
        from creditmart.operators.datasets import training_sets
        from creditmart.operators.scoring import attach_parameters, drop_parameters, margin_from_parameters, probability

        rows = training_sets(self.stored_labels, self.stored_features, runs, self.LABEL_LAG)
        with_params = attach_parameters(rows, self.model_params)
        margin = margin_from_parameters(self.model_inputs, set(self.stored_features.columns))
        return drop_parameters(with_params.withColumn("model_predictions", probability(margin)))
