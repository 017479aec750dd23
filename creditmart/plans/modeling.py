"""Training-data and model-registry jobs: calendars, training sets, splits, preprocessing, reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.functions.dates import month_sequence
from creditmart.operators import champions as ch
from creditmart.operators import datasets as ds
from creditmart.operators import preprocess as pp
from creditmart.plans.context import ModelWorkspace
from creditmart.session import cut_lineage

DEFAULT_RUN = "2024-06-01"
FIRST_RUN = "2023-09-01"
DESCRIBE_INPUTS = ds.NUMERIC_INPUTS
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def version_name(run_date) -> str:
    """Registry name of the model trained on ``run_date``."""
    d = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return f"credit_model_{d:%Y_%m_%d}"


def split_calendar(spark: SparkSession, data_dir: str, lag: int = 6, val: int = 1, test: int = 1) -> DataFrame:
    """Train, validation and test months of every monthly run from the first model run onwards."""
    ws = ModelWorkspace(spark, data_dir)
    runs = ws.inputs.loans.agg(F.max("snapshot_date").alias("hi")).select(
        F.explode(month_sequence(F.lit(FIRST_RUN).cast("date"), F.col("hi"))).alias("run_date")
    )
    return ch.split_calendar(runs, lag, val, test)


def training_set(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN) -> DataFrame:
    """Labelled feature rows available on the run date."""
    return ModelWorkspace(spark, data_dir).training(run_date)


def temporal_split(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN) -> DataFrame:
    """Each training row assigned to train, validation or test by origination month."""
    ws = ModelWorkspace(spark, data_dir)
    return ws.split_rows(run_date).select("loan_id", "snapshot_date", "label", "split")


def split_summary(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN) -> DataFrame:
    """Rows, months and bad rate per split; raises when the split is broken."""
    rows = ModelWorkspace(spark, data_dir).split_rows(run_date)
    summary = cut_lineage(ds.split_summary(rows))
    ds.check_split(summary.collect(), rows.count())
    return summary


def cohort_profile(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN) -> DataFrame:
    """Loans, bad rate and history share per origination month of a training set."""
    return ds.cohort_profile(ModelWorkspace(spark, data_dir).training(run_date))


def select_features(spark: SparkSession, data_dir: str, drop_occupation: bool = True) -> DataFrame:
    """Ordered model inputs taken from the feature store's columns."""
    ws = ModelWorkspace(spark, data_dir)
    inputs = ds.select_features(ws.feature_columns, drop_occupation)
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("kind", T.StringType()),
        ]
    )
    return spark.createDataFrame([(i + 1, n, k) for i, (n, k) in enumerate(inputs)], schema)


def _train_rows(ws: ModelWorkspace, run_date) -> DataFrame:
    return ws.split_rows(run_date).where(F.col("split") == "train")


def describe_features(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN, relative_error: float = 0.0) -> DataFrame:
    """Count, mean, deviation, range and tail percentiles of each numeric input over the train rows."""
    ws = ModelWorkspace(spark, data_dir)
    return pp.describe(_train_rows(ws, run_date), DESCRIBE_INPUTS, relative_error)


def fit_run_preprocessor(ws: ModelWorkspace, run_date, drop_occupation: bool = True, relative_error: float = 0.0):
    inputs = ds.select_features(ws.stored_features.columns, drop_occupation)
    return pp.fit_preprocessor(_train_rows(ws, run_date), inputs, relative_error)


def preprocessor_fit(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN, relative_error: float = 0.0) -> DataFrame:
    """Caps, medians and standardisation statistics fitted on the train rows, stored with the version."""
    ws = ModelWorkspace(spark, data_dir)
    fitted = fit_run_preprocessor(ws, run_date, relative_error=relative_error)
    stats = pp.stats_frame(spark, fitted)
    version = version_name(run_date)
    (
        stats.withColumn("model_version", F.lit(version))
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(ws.path(f"preprocessors/model_version={version}"))
    )
    return stats


def preprocessor_apply(spark: SparkSession, data_dir: str, model_version: str = "credit_model_2024_02_01") -> DataFrame:
    """Model-ready input values of every feature row under a stored version's preprocessor."""
    ws = ModelWorkspace(spark, data_dir)
    model = ws.models[model_version]
    feats = ws.stored_features
    fitted = [s for s in model.inputs if s.feature in feats.columns]
    return pp.apply_preprocessor_long(feats, fitted, ["loan_id", "snapshot_date"], "value")


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles and exact counts of every numeric input over the whole feature store."""
    ws = ModelWorkspace(spark, data_dir)
    return pp.approx_quantiles(ws.stored_features, DESCRIBE_INPUTS, QUANTILES, accuracy)


def family_choice(spark: SparkSession, data_dir: str, margin: float = 0.05) -> DataFrame:
    """Chosen model family of every registered run."""
    return ch.family_choice(ModelWorkspace(spark, data_dir).inputs.registry, margin)


def family_lead(spark: SparkSession, data_dir: str, margin: float = 0.05) -> DataFrame:
    """How often and by how much boosted trees led on validation."""
    return ch.family_lead(ModelWorkspace(spark, data_dir).inputs.registry, margin)


def promotion_replay(spark: SparkSession, data_dir: str, margin: float = 0.02) -> DataFrame:
    """Replayed champion decisions against the logged ones."""
    return ch.promotion_replay(ModelWorkspace(spark, data_dir).inputs.promotions, margin)


def promotion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenger against champion AUC per run with winner tags."""
    return ch.promotion_timeline(ModelWorkspace(spark, data_dir).inputs.promotions)


def champion_as_of(spark: SparkSession, data_dir: str, start="2023-01-01", end="2024-12-01") -> DataFrame:
    """Live champion version of each month."""
    return ch.champion_as_of(ModelWorkspace(spark, data_dir).inputs.promotions, start, end)


def version_switch(spark: SparkSession, data_dir: str, start="2023-01-01", end="2024-12-01") -> DataFrame:
    """Midpoint of the first change of live model."""
    schedule = ch.champion_as_of(ModelWorkspace(spark, data_dir).inputs.promotions, start, end)
    return ch.version_switch(schedule)


def top_coefficients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Strongest inputs of each stored logistic model."""
    return ch.top_coefficients(ModelWorkspace(spark, data_dir).inputs.coefficients, k)
