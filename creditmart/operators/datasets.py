"""Point-in-time training sets, temporal splits and the model-input list.

A training set for run date R uses only labels dated on or before R and
features of loans originated on or before R minus the label lag, so a model
never sees an outcome that had not matured when it was trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.operators.features import ENGINEERED_COLS, FLAG_COLS
from creditmart.sources.tables import FE_COLS

# The 20 base numeric inputs, in model order.
BASE_NUMERIC = [
    "Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Credit_History_Age", "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance",
    "num_fin_products", "emi_to_salary", "debt_to_salary",
]
NUMERIC_INPUTS = BASE_NUMERIC + FE_COLS
# Prefixes and names that mark a 0/1 flag input.
FLAG_PREFIXES = ("occupation_", "credit_mix_", "payment_of_min_amount_", "spend_")
FLAG_NAMES = ("payment_small", "payment_medium", "payment_large")


def select_features(feature_columns: list[str], drop_occupation: bool = True) -> list[tuple[str, str]]:
    """Ordered model inputs and their kind: base numerics, clickstream, then flags in store order."""
    out = [(c, "numeric") for c in BASE_NUMERIC if c in feature_columns]
    out += [(c, "clickstream") for c in FE_COLS if c in feature_columns]
    for c in feature_columns:
        if c.startswith(FLAG_PREFIXES) or c in FLAG_NAMES:
            if drop_occupation and c.startswith("occupation_"):
                continue
            out.append((c, "flag"))
    return out


def training_set(labels: DataFrame, features: DataFrame, run_date, lag: int = 6) -> DataFrame:
    """Labelled feature rows available at ``run_date``: labels dated <= run, features <= run - lag."""
    run = F.lit(run_date).cast("date")
    lab = labels.where(F.col("snapshot_date") <= run).select(
        "loan_id", "label", F.col("snapshot_date").alias("label_date")
    )
    feats = features.where(F.col("snapshot_date") <= F.add_months(run, -lag))
    return feats.join(lab, "loan_id", "inner")


def training_sets(labels: DataFrame, features: DataFrame, runs: DataFrame, lag: int = 6) -> DataFrame:
    """Training sets of many runs at once; ``runs`` holds (run_date, model_version).

    Feature months are paired with the runs that may use them in a month-level
    table (months x runs, both small), then joined to the labelled rows on the
    month - an equi-join - and filtered on the label date.
    """
    lab = labels.select("loan_id", "label", F.col("snapshot_date").alias("label_date"))
    rows = features.join(lab, "loan_id", "inner")
    months = features.select("snapshot_date").distinct()
    pairs = months.join(
        F.broadcast(runs.select("run_date", "model_version")),
        F.col("snapshot_date") <= F.add_months(F.col("run_date"), -lag),
    )
    return rows.join(F.broadcast(pairs), "snapshot_date", "inner").where(F.col("label_date") <= F.col("run_date"))


def split_column(calendar_row) -> F.Column:
    """'train', 'validation' or 'test' by origination month for one calendar row."""
    d = F.col("snapshot_date")
    return (
        F.when(d >= F.lit(calendar_row["test_start"]), F.lit("test"))
        .when(d >= F.lit(calendar_row["val_start"]), F.lit("validation"))
        .when(d <= F.lit(calendar_row["train_end"]), F.lit("train"))
    )


def temporal_split(training: DataFrame, calendar_row) -> DataFrame:
    """Add the ``split`` column; no row is dropped and nothing is shuffled."""
    return training.withColumn("split", split_column(calendar_row))


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Rows, ascending months and bad rate per split; empty when the split is broken.

    Broken means a missing train, validation or test part, months that do not
    follow one another across parts, or rows that fall in no part.
    """
    per = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sort_array(F.collect_set("snapshot_date")).alias("months"),
        F.avg("label").alias("bad_rate"),
        F.min("snapshot_date").alias("first"),
        F.max("snapshot_date").alias("last"),
    )
    whole = Window.partitionBy()
    order = {"train": 0, "validation": 1, "test": 2}
    pos = F.coalesce(*[F.when(F.col("split") == k, F.lit(v)) for k, v in order.items()], F.lit(-1))
    ranked = per.withColumn("pos", pos).withColumn(
        "prev_last", F.lag("last").over(Window.orderBy("pos"))
    )
    valid = (
        (F.count_if(F.col("pos") >= 0).over(whole) == 3)
        & (F.count_if(F.col("split").isNull()).over(whole) == 0)
        & (F.count_if(F.col("prev_last").isNotNull() & (F.col("first") <= F.col("prev_last"))).over(whole) == 0)
    )
    return (
        ranked.withColumn("valid", valid)
        .where(F.col("valid"))
        .orderBy("pos")
        .select("split", "rows", "months", "bad_rate")
    )


def check_split(summary_rows: list, total_rows: int) -> None:
    """Raise when a split summary is empty or loses rows."""
    if len(summary_rows) != 3:
        raise ValueError("temporal split is broken: a part is empty, overlapping or unassigned")
    if sum(r["rows"] for r in summary_rows) != total_rows:
        raise ValueError("temporal split lost rows")


def cohort_profile(training: DataFrame) -> DataFrame:
    """Per origination month: loans, bad rate and share with clickstream history."""
    return training.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("loans"),
        F.avg("label").alias("bad_rate"),
        F.avg(F.col("has_clickstream_history").cast("double")).alias("history_share"),
    )


__all__ = [
    "BASE_NUMERIC",
    "ENGINEERED_COLS",
    "FLAG_COLS",
    "NUMERIC_INPUTS",
    "select_features",
    "training_set",
    "training_sets",
    "temporal_split",
    "split_summary",
    "cohort_profile",
]
