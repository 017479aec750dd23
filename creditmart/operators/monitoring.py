"""Monitoring tables: matured cohorts, cohort performance with escalation, stability report and alerts.

Performance and stability rows are one per month, so the ordered steps here
(previous month, escalation runs) are windows over month-level tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.formatting import short_decimal
from creditmart.operators.drift import PSI_ACT, psi_status, worst_status
from creditmart.operators.metrics import auc_ks

AUC_GAP_WATCH = 0.05
AUC_GAP_ACT = 0.08
MOM_DROP_ALERT = 0.05


def matured_cohorts(scores: DataFrame, labels: DataFrame, lag: int = 6) -> DataFrame:
    """Scores from month M - lag joined on loan_id to the labels dated M."""
    s = scores.select(
        "loan_id",
        F.col("snapshot_date").alias("cohort_month"),
        F.add_months("snapshot_date", lag).alias("snapshot_date"),
        "model_version",
        "model_predictions",
    )
    l = labels.select("loan_id", "snapshot_date", "label")
    return s.join(l, ["loan_id", "snapshot_date"], "inner").select(
        "loan_id", "cohort_month", "snapshot_date", "model_version", "model_predictions", "label"
    )


def cohort_performance(matured: DataFrame, registry: DataFrame) -> DataFrame:
    """Per label month: scoring version (most frequent, lowest name on ties), n, bad rate, AUC, Gini, KS, gap."""
    version = (
        matured.groupBy("snapshot_date", "model_version")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("snapshot_date")
        .agg(
            F.min_by(
                "model_version", F.struct((-F.col("k")).alias("k"), F.col("model_version").alias("v"))
            ).alias("scoring_model_version")
        )
    )
    base = matured.groupBy("snapshot_date").agg(
        F.min("cohort_month").alias("cohort_month"), F.avg(F.col("label").cast("double")).alias("bad_rate")
    )
    metrics = auc_ks(matured, "label", "model_predictions", "snapshot_date")
    expected = registry.select(F.col("model_version").alias("scoring_model_version"), F.col("test_auc").alias("expected_auc"))
    return (
        base.join(version, "snapshot_date")
        .join(metrics, "snapshot_date")
        .join(expected, "scoring_model_version", "left")
        .select(
            "snapshot_date",
            "cohort_month",
            "scoring_model_version",
            "n",
            "bad_rate",
            "auc",
            "gini",
            "ks",
            "expected_auc",
            (F.col("expected_auc") - F.col("auc")).alias("auc_gap"),
        )
    )


def performance_status(perf: DataFrame) -> DataFrame:
    """AUC-gap bands with escalation, month-on-month drop and the alert flag.

    A gap above 0.08 is 'act'.  A gap in (0.05, 0.08] is 'watch', raised to
    'act' when last month's row exists with final status 'watch'; in a run of
    consecutive watch-band months that makes every second month 'act'.
    """
    order = Window.orderBy("snapshot_date")
    gap = F.col("auc_gap")
    band = F.when(gap.isNull() | (gap <= AUC_GAP_WATCH), F.lit("ok")).when(gap > AUC_GAP_ACT, F.lit("act")).otherwise(
        F.lit("watch")
    )
    prev_date = F.lag("snapshot_date").over(order)
    consecutive = prev_date == F.add_months("snapshot_date", -1)
    staged = perf.select(
        "snapshot_date",
        "cohort_month",
        "auc",
        "auc_gap",
        "expected_auc",
        band.alias("band"),
        F.when(consecutive, F.lag("auc").over(order)).alias("previous_auc"),
        F.coalesce(consecutive, F.lit(False)).alias("consecutive"),
    )
    prev_band = F.lag("band").over(order)
    run_start = ~(F.col("consecutive") & (prev_band == "watch") & (F.col("band") == "watch"))
    runs = staged.withColumn("run_start", F.when(run_start, 1).otherwise(0)).withColumn(
        "run_id", F.sum("run_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    pos = F.row_number().over(Window.partitionBy("run_id").orderBy("snapshot_date"))
    status = F.when(
        (F.col("band") == "watch") & (pos % 2 == 0), F.lit("act")
    ).otherwise(F.col("band"))
    mom = F.when(
        F.col("previous_auc").isNotNull() & F.col("auc").isNotNull(),
        F.try_divide(F.col("previous_auc") - F.col("auc"), F.col("previous_auc")),
    )
    graded = runs.select("*", status.alias("status"), mom.alias("mom_drop_pct"))
    return graded.select(
        "snapshot_date",
        "cohort_month",
        "auc",
        "auc_gap",
        "expected_auc",
        "previous_auc",
        "mom_drop_pct",
        "status",
        (F.coalesce(F.col("mom_drop_pct") > MOM_DROP_ALERT, F.lit(False)) | (F.col("status") == "act")).alias("alert"),
    )


def performance_alerts(graded: DataFrame) -> DataFrame:
    """Alert rows with the causes: a month-on-month AUC fall above 5% and/or status 'act'."""
    fell = F.when(
        F.col("mom_drop_pct") > MOM_DROP_ALERT,
        F.concat(
            F.lit("cohort AUC fell "),
            short_decimal(F.col("mom_drop_pct") * 100, 1),
            F.lit("% vs previous month (limit 5.0%)"),
        ),
    )
    act = F.when(
        F.col("status") == "act",
        F.concat(
            F.lit("performance status act: cohort AUC "),
            short_decimal("auc", 3),
            F.lit(" vs expected "),
            short_decimal("expected_auc", 3),
        ),
    )
    return graded.where(F.col("alert")).select(
        "snapshot_date",
        "cohort_month",
        "auc",
        "previous_auc",
        "mom_drop_pct",
        "status",
        F.concat_ws("; ", fell, act).alias("reason"),
    )


def stability_report(feature_psi: DataFrame, score_psi: DataFrame, coverage: DataFrame) -> DataFrame:
    """Long-format monthly stability table: input and score PSI, coverage share and summary rows.

    ``feature_psi``: (snapshot_date, model_version, feature, psi, status);
    ``score_psi``: (snapshot_date, model_version, psi, status);
    ``coverage``: (snapshot_date, model_version, no_clickstream_share, status).
    """
    cols = ["snapshot_date", "model_version", "metric", "feature", "value", "status"]
    feat_rows = feature_psi.select(
        "snapshot_date", "model_version", F.lit("psi").alias("metric"), "feature", F.col("psi").alias("value"), "status"
    )
    score_rows = score_psi.select(
        "snapshot_date", "model_version", F.lit("psi").alias("metric"), F.lit("model_score").alias("feature"),
        F.col("psi").alias("value"), "status",
    )
    share_rows = coverage.select(
        "snapshot_date", "model_version", F.lit("share").alias("metric"), F.lit("no_clickstream").alias("feature"),
        F.col("no_clickstream_share").alias("value"), "status",
    )
    per_month_features = feature_psi.groupBy("snapshot_date", "model_version").agg(
        F.max("psi").alias("max_psi"),
        F.collect_set("status").alias("fstatus"),
        F.count_if(F.col("status") == "watch").cast("double").alias("n_watch"),
        F.count_if(F.col("status") == "act").cast("double").alias("n_act"),
    )
    others = score_psi.select("snapshot_date", "model_version", F.col("status").alias("sstatus")).join(
        coverage.select("snapshot_date", "model_version", F.col("status").alias("cstatus")),
        ["snapshot_date", "model_version"],
        "full_outer",
    )
    summary = others.join(per_month_features, ["snapshot_date", "model_version"], "full_outer")
    statuses = F.array_compact(
        F.concat(F.coalesce("fstatus", F.array().cast("array<string>")), F.array("sstatus", "cstatus"))
    )
    summary_rows = summary.select(
        "snapshot_date",
        "model_version",
        F.inline(
            F.array(
                F.struct(
                    F.lit("summary").alias("metric"),
                    F.lit("max_feature_psi").alias("feature"),
                    F.col("max_psi").alias("value"),
                    worst_status(statuses).alias("status"),
                ),
                F.struct(
                    F.lit("summary").alias("metric"),
                    F.lit("n_features_watch").alias("feature"),
                    F.coalesce("n_watch", F.lit(0.0)).alias("value"),
                    F.lit("n/a").alias("status"),
                ),
                F.struct(
                    F.lit("summary").alias("metric"),
                    F.lit("n_features_act").alias("feature"),
                    F.coalesce("n_act", F.lit(0.0)).alias("value"),
                    F.lit("n/a").alias("status"),
                ),
            )
        ),
    )
    return (
        feat_rows.unionByName(score_rows)
        .unionByName(share_rows)
        .unionByName(summary_rows.select(*cols))
        .select(*cols)
    )


def stability_alerts(report: DataFrame, feature_psi: DataFrame, coverage: DataFrame) -> DataFrame:
    """One alert per month whose overall stability status is 'act', with causes and the worst inputs."""
    overall = report.where((F.col("metric") == "summary") & (F.col("feature") == "max_feature_psi")).select(
        "snapshot_date", "model_version", F.col("status").alias("overall_status")
    ).where(F.col("overall_status") == "act")
    score = report.where((F.col("metric") == "psi") & (F.col("feature") == "model_score")).select(
        "snapshot_date", F.col("value").alias("score_psi"), F.col("status").alias("score_status")
    )
    acts = feature_psi.where(F.col("status") == "act")
    ranked = acts.withColumn(
        "r",
        F.row_number().over(
            Window.partitionBy("snapshot_date").orderBy(F.col("psi").desc_nulls_first(), F.col("feature").asc())
        ),
    )
    top = ranked.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_act"),
        F.transform(
            F.array_sort(
                F.collect_list(F.when(F.col("r") <= 5, F.struct(F.col("r").alias("r"), F.col("feature").alias("feature"), F.col("psi").alias("psi"))))
            ),
            lambda s: F.struct(s["feature"].alias("feature"), s["psi"].alias("psi")),
        ).alias("top_features"),
    )
    cov = coverage.select(
        "snapshot_date", "no_clickstream_share", "reference_no_clickstream_share", F.col("status").alias("cov_status")
    )
    joined = overall.join(score, "snapshot_date", "left").join(top, "snapshot_date", "left").join(cov, "snapshot_date", "left")
    causes = F.concat_ws(
        "; ",
        F.when(
            F.col("n_act") > 0,
            F.concat(F.col("n_act").cast("string"), F.lit(f" input(s) with PSI above {PSI_ACT}")),
        ),
        F.when(
            F.col("score_status") == "act",
            F.concat(F.lit("score PSI "), short_decimal("score_psi", 3), F.lit(f" above {PSI_ACT}")),
        ),
        F.when(
            F.col("cov_status") == "act",
            F.concat(
                F.lit("no-clickstream share rose from "),
                short_decimal("reference_no_clickstream_share", 2),
                F.lit(" to "),
                short_decimal("no_clickstream_share", 2),
            ),
        ),
    )
    return joined.select(
        "snapshot_date",
        "model_version",
        "overall_status",
        "score_psi",
        "no_clickstream_share",
        "reference_no_clickstream_share",
        F.coalesce(
            F.col("top_features"),
            F.array().cast("array<struct<feature:string,psi:double>>"),
        ).alias("top_features"),
        causes.alias("reason"),
    )


def alert_feed(stability: DataFrame, performance: DataFrame) -> DataFrame:
    """Stability and performance alerts of each month in one feed."""
    s = stability.select("snapshot_date", F.lit("stability").alias("kind"), F.col("overall_status").alias("status"), "reason")
    p = performance.select("snapshot_date", F.lit("performance").alias("kind"), "status", "reason")
    return s.unionByName(p)


__all__ = [
    "matured_cohorts",
    "cohort_performance",
    "performance_status",
    "performance_alerts",
    "stability_report",
    "stability_alerts",
    "alert_feed",
    "psi_status",
]
