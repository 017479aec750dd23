"""Model registry views: family choice, promotion replay, champion schedule and coefficient review.

The registry, coefficient and promotion tables hold one row per training run
or model input, so they stay small however large the loan data grows.  The
ordered replays below are windows over those run-level rows, never over loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.dates import midpoint_timestamp, month_sequence

LOGISTIC = "logistic_regression"
TREES = "boosted_trees"


def family_choice(registry: DataFrame, margin: float = 0.05) -> DataFrame:
    """Simplest family whose validation AUC is within ``margin`` of the best; logistic wins ties."""
    best = F.greatest("val_auc_logistic", "val_auc_trees")
    return registry.select(
        "model_version",
        "run_date",
        best.alias("best_val_auc"),
        F.when(F.col("val_auc_logistic") >= best - F.lit(margin), F.lit(LOGISTIC))
        .otherwise(F.lit(TREES))
        .alias("chosen"),
        (F.col("val_auc_trees") - F.col("val_auc_logistic")).alias("trees_lead"),
    )


def family_lead(registry: DataFrame, margin: float = 0.05) -> DataFrame:
    """How often and by how much boosted trees led logistic regression on validation."""
    lead = F.col("val_auc_trees") - F.col("val_auc_logistic")
    return registry.agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(lead > 0).cast("long").alias("runs_led"),
        F.max(lead).alias("max_lead"),
        F.min_by("run_date", F.struct((-lead).alias("l"), F.col("run_date").alias("d"))).alias(
            "max_lead_run_date"
        ),
        F.count_if(lead > F.lit(margin)).cast("long").alias("trees_chosen"),
    )


def _one_row_per_run(promotions: DataFrame) -> DataFrame:
    """Exact repeats count once; a run logged with different rows keeps its best challenger AUC."""
    best = F.max(
        F.struct(
            F.col("challenger_test_auc").alias("a"),
            F.col("challenger").alias("challenger"),
            F.col("champion_test_auc").alias("champion_test_auc"),
            F.col("promoted").alias("promoted"),
        )
    ).alias("b")
    return promotions.groupBy("run_date").agg(best).select(
        "run_date",
        F.col("b.challenger").alias("challenger"),
        F.col("b.a").alias("challenger_test_auc"),
        F.col("b.champion_test_auc").alias("champion_test_auc"),
        F.col("b.promoted").alias("promoted"),
    )


def promotion_replay(promotions: DataFrame, margin: float = 0.02) -> DataFrame:
    """Replay champion-challenger decisions in run order; flag logged decisions that break the rule."""
    runs = _one_row_per_run(promotions)
    order = Window.orderBy("run_date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(order) == 1
    gain = F.round(F.col("challenger_test_auc") - F.col("champion_test_auc"), 4)
    should = first | F.col("champion_test_auc").isNull() | (gain >= F.lit(margin))
    decided = runs.withColumn("should_promote", should)
    return decided.select(
        "run_date",
        "challenger",
        "should_promote",
        F.col("promoted").alias("logged_promoted"),
        F.last(F.when(F.col("should_promote"), F.col("challenger")), ignorenulls=True)
        .over(upto)
        .alias("champion_after"),
    )


def promotion_timeline(promotions: DataFrame) -> DataFrame:
    """Challenger against champion test AUC by run; winners tagged 'first model' or 'promoted'."""
    return (
        promotions.distinct()
        .select(
            "run_date",
            "challenger",
            "challenger_test_auc",
            "champion_test_auc",
            "promoted",
            F.when(F.col("promoted") & F.col("champion_test_auc").isNull(), F.lit("first model"))
            .when(F.col("promoted"), F.lit("promoted"))
            .alias("tag"),
        )
        .orderBy("run_date", "challenger")
    )


def champion_schedule(promotions: DataFrame, months: DataFrame) -> DataFrame:
    """Live champion for each month of ``months`` (column ``snapshot_date``).

    The champion is the challenger of the promoted run with the greatest
    run_date on or before the month (the greater name on a tie); NULL before
    any promotion.  Months and promotion events are merged in date order and
    the last promoted version is carried forward - one ordered pass over a
    month-level table.
    """
    events = (
        promotions.where(F.col("promoted"))
        .groupBy("run_date")
        .agg(F.max("challenger").alias("version"))
        .select(F.col("run_date").alias("d"), F.lit(0).alias("kind"), "version")
    )
    wanted = months.select(F.col("snapshot_date").alias("d")).distinct().select(
        "d", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("version")
    )
    upto = Window.orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = events.unionByName(wanted).withColumn(
        "live", F.last("version", ignorenulls=True).over(upto)
    )
    return merged.where(F.col("kind") == 1).select(
        F.col("d").alias("snapshot_date"), F.col("live").alias("model_version")
    )


def champion_as_of(promotions: DataFrame, start="2023-01-01", end="2024-12-01") -> DataFrame:
    """Live champion version of every month from ``start`` through ``end``."""
    spine = promotions.agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(month_sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("snapshot_date")
    )
    return champion_schedule(promotions, spine)


def version_switch(schedule: DataFrame) -> DataFrame:
    """First month whose live version differs from the month before, with the midpoint timestamp."""
    live = schedule.where(F.col("model_version").isNotNull())
    order = Window.orderBy("snapshot_date")
    with_prev = live.select(
        "snapshot_date",
        "model_version",
        F.lag("snapshot_date").over(order).alias("before_date"),
        F.lag("model_version").over(order).alias("old_version"),
    )
    changes = with_prev.where(
        F.col("old_version").isNotNull() & (F.col("old_version") != F.col("model_version"))
    )
    first = changes.agg(F.min_by(F.struct(*changes.columns), "snapshot_date").alias("c")).where(
        F.col("c").isNotNull()
    )
    return first.select(
        F.col("c.before_date").alias("before_date"),
        F.col("c.snapshot_date").alias("after_date"),
        midpoint_timestamp("c.before_date", "c.snapshot_date").alias("switch_at"),
        F.col("c.old_version").alias("old_version"),
        F.col("c.model_version").alias("new_version"),
    )


def top_coefficients(coefficients: DataFrame, k: int = 10) -> DataFrame:
    """Strongest inputs of each model version by absolute coefficient; ties by feature name."""
    rank = F.row_number().over(
        Window.partitionBy("model_version").orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    )
    return (
        coefficients.select("model_version", "feature", "coefficient", rank.alias("rank"))
        .where(F.col("rank") <= k)
        .select("model_version", F.col("rank").cast("int"), "feature", "coefficient")
    )


def split_calendar(run_dates: DataFrame, lag: int = 6, val: int = 1, test: int = 1) -> DataFrame:
    """Train, validation and test origination months per run date (column ``run_date``)."""
    latest = F.add_months("run_date", -lag)
    test_start = F.add_months(latest, -(test - 1))
    val_start = F.add_months(test_start, -val)
    return run_dates.select(
        "run_date",
        F.add_months(val_start, -1).alias("train_end"),
        val_start.alias("val_start"),
        test_start.alias("test_start"),
        latest.alias("latest"),
    )
