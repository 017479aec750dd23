"""Scoring and monitoring jobs: batch scores, checks, cohort performance, drift and alerts."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.functions.dates import midpoint_timestamp
from creditmart.operators import drift as dr
from creditmart.operators import metrics as mt
from creditmart.operators import monitoring as mon
from creditmart.operators import scoring as sc
from creditmart.operators.champions import champion_schedule
from creditmart.operators.datasets import training_sets
from creditmart.operators.features import flagged_value
from creditmart.plans.context import ModelWorkspace
from creditmart.session import cut_lineage
from creditmart.sources.generations import read_current, replace

PROFILE_THREADS = 4


class MonitoringWorkspace(ModelWorkspace):
    """Model workspace plus the monitoring tables derived from stored scores and labels."""

    def _long(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Raw model inputs of each row in long form, for the inputs of the row's model_version.

        Rows are joined to a flag for each candidate input, which says whether the version
        uses it; the parameters themselves would make rows many times wider.
        Clickstream inputs keep only rows with clickstream history.
        """
        available = set(df.columns)
        uses = F.array(*(F.col(f"__p_{n}").isNotNull() for n in self.model_inputs)).alias("uses")
        with_uses = df.join(F.broadcast(self.model_params.select("model_version", uses)), "model_version", "left")  # a row for each version
        entries = F.array(
            *[
                F.struct(
                    F.lit(n).alias("feature"),
                    (F.col(n).cast("double") if n in available else F.lit(None).cast("double")).alias("value"),
                    (
                        F.col("uses")[i]
                        & (F.lit(not n.startswith("fe_")) | F.col("has_clickstream_history"))
                    ).alias("keep"),
                )
                for i, n in enumerate(self.model_inputs)
            ]
        )
        exploded = with_uses.select(*keys, F.inline(F.filter(entries, lambda e: e["keep"])))
        return exploded.select(*keys, "feature", "value")

    def reference_runs(self) -> DataFrame:
        """``run_date, model_version, identity`` of every promoted version.

        The identity is a checksum of the labelled feature rows and parameters that its reference is made
        from.  Rows are summed up by month first, and each version adds the months it was trained on.
        """
        h = F.xxhash64("h", "label")
        labels = self.stored_labels.select("loan_id", "label", F.col("snapshot_date").alias("label_date"))
        months = (
            self.stored_features.select("loan_id", "snapshot_date", F.xxhash64("*").alias("h")).join(labels, "loan_id")
            .groupBy("snapshot_date", "label_date")
            .agg(F.count("*").alias("n"), F.sum(F.shiftright(h, 32)).alias("high"), F.sum(h.bitwiseAND(0xFFFFFFFF)).alias("low"))
        )
        runs = self.promoted_runs.join(self.model_params.select("model_version", F.xxhash64("*").alias("parameters")), "model_version", "left")
        used = (F.col("snapshot_date") <= F.add_months("run_date", -self.LABEL_LAG)) & (F.col("label_date") <= F.col("run_date"))
        sums = F.concat_ws(":", *(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "high", "low")), F.first("parameters"))
        return F.broadcast(runs).join(months, used, "left").groupBy("run_date", "model_version").agg(sums.alias("identity"))

    @cached_property
    def stored_runs(self) -> DataFrame:
        return cut_lineage(self.reference_runs())

    def per_version(self, table: str, schema: T.StructType, make: Callable[[list[str]], DataFrame]) -> DataFrame:
        """Rows of every promoted version, stored with the identity of what they were made from.

        They are made again, by ``make`` for a list of versions, only when that changes, for example after a feed was corrected.
        """
        path, runs = self.path(table), self.stored_runs
        live = [r.model_version for r in runs.collect()]  # a row for each version
        stored = T.StructType([*schema.fields, T.StructField("identity", T.StringType())])
        known = read_current(self.spark, path, stored, "model_version").select("model_version", "identity").distinct()
        changed = [r.model_version for r in runs.join(known, ["model_version", "identity"], "left_anti").collect()]
        if changed:
            replace(make(changed).join(F.broadcast(runs.select("model_version", "identity")), "model_version"), path, "model_version", changed)
        return read_current(self.spark, path, stored, "model_version", live).drop("identity")

    @cached_property
    def baseline(self) -> DataFrame:
        """Drift reference rows of each promoted version (raw inputs, history flag and score)."""
        def rows(versions: list[str]) -> DataFrame:
            return self.drift_reference(self.stored_runs.where(F.col("model_version").isin(versions)))

        return self.per_version("drift_reference", rows([]).schema, rows)

    @cached_property
    def profiles(self) -> DataFrame:
        """Bins and reference counts of each promoted version's inputs and score, so that a month is checked without its reference rows."""
        schema = self.spark.createDataFrame([], f"model_version string, {dr.PROFILE}").schema

        def profile(versions: list[str]) -> DataFrame:
            inputs: dict[str, list[str]] = {}
            for r in self.inputs.coefficients.select("model_version", "feature").collect():
                inputs.setdefault(r.model_version, []).append(r.feature)
            baseline = self.baseline

            def of(version: str) -> list[tuple]:
                rows = baseline.where(F.col("model_version") == version)
                values = {n: F.col(n) if n in rows.columns else F.lit(None) for n in inputs.get(version, [])}
                used = {n: F.col("has_clickstream_history") for n in values if n.startswith("fe_")}
                return [(version, *r) for r in dr.column_profile(rows, values | {"model_score": F.col("model_predictions")}, used)]

            # Each takes many short passes, which leave tasks free for those of other versions.
            with ThreadPoolExecutor(PROFILE_THREADS) as pool:
                return self.spark.createDataFrame([r for found in pool.map(of, versions) for r in found], schema)

        return self.per_version("drift_profiles", schema, profile)

    @property
    def current_rows(self) -> DataFrame:
        """Feature rows of scored months with their live champion."""
        live = F.broadcast(self.schedule.where(F.col("model_version").isNotNull()))
        return self.stored_features.join(live, "snapshot_date", "inner")

    def feature_psi(self, approx_accuracy: int | None = None) -> DataFrame:
        profile = dr.reference_profile(self._long(self.baseline, ["model_version"]), ["model_version"], approx_accuracy) if approx_accuracy else self.profiles
        cur = self._long(self.current_rows, ["snapshot_date", "model_version"])
        return dr.psi_from_profile(profile, cur, ["model_version"], ["snapshot_date", "model_version"])

    @cached_property
    def feature_drift(self) -> DataFrame:
        return cut_lineage(
            self.feature_psi().select(
                "snapshot_date", "model_version", "feature", "psi", dr.psi_status(F.col("psi")).alias("status")
            )
        )

    @cached_property
    def score_drift(self) -> DataFrame:
        cur = self.stored_scores.select(
            "snapshot_date", "model_version", F.lit("model_score").alias("feature"), F.col("model_predictions").alias("value")
        )
        psi = dr.psi_from_profile(self.profiles, cur, ["model_version"], ["snapshot_date", "model_version"])
        return cut_lineage(
            psi.select("snapshot_date", "model_version", "psi", dr.psi_status(F.col("psi")).alias("status"))
        )

    @cached_property
    def coverage_drift(self) -> DataFrame:
        return cut_lineage(
            dr.coverage_drift(
                self.current_rows.select("snapshot_date", "model_version", "has_clickstream_history"),
                self.baseline.select("model_version", "has_clickstream_history"),
            )
        )

    @cached_property
    def report(self) -> DataFrame:
        return cut_lineage(mon.stability_report(self.feature_drift, self.score_drift, self.coverage_drift))

    def stability_parts(self):
        return self.feature_drift, self.score_drift, self.coverage_drift, self.report

    @property
    def score_checks(self) -> DataFrame:
        return sc.score_checks(self.stored_features, self.stored_scores, self.schedule)

    @property
    def matured(self) -> DataFrame:
        return mon.matured_cohorts(self.stored_scores, self.stored_labels)

    @cached_property
    def performance_table(self) -> DataFrame:
        return cut_lineage(mon.cohort_performance(self.matured, self.inputs.registry))

    def performance(self) -> DataFrame:
        return self.performance_table

    @cached_property
    def graded_table(self) -> DataFrame:
        return cut_lineage(mon.performance_status(self.performance_table))

    def graded(self) -> DataFrame:
        return self.graded_table


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default of every originated loan under the champion live in its month; stored by month."""
    ws = MonitoringWorkspace(spark, data_dir)
    return ws.write(ws.stored_scores, "model_predictions")


def score_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-scoring checks per scored month; stored by month, where a month that did not pass is marked failed."""
    ws = MonitoringWorkspace(spark, data_dir)
    return ws.write(ws.score_checks, "score_checks")


def matured_cohorts(spark: SparkSession, data_dir: str, lag: int = 6) -> DataFrame:
    """Labels of each month joined to the scores given at origination ``lag`` months earlier."""
    ws = MonitoringWorkspace(spark, data_dir)
    return mon.matured_cohorts(ws.stored_scores, ws.stored_labels, lag)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each matured cohort."""
    ws = MonitoringWorkspace(spark, data_dir)
    return mt.roc_curve(ws.matured, "label", "model_predictions", "cohort_month")


def auc_ks_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC, Gini and one-sided KS of each matured cohort."""
    ws = MonitoringWorkspace(spark, data_dir)
    return mt.auc_ks(ws.matured, "label", "model_predictions", "cohort_month")


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted against actual default rate by score decile over all matured loans."""
    ws = MonitoringWorkspace(spark, data_dir)
    matured = ws.matured
    edges = mt.decile_edges(matured)
    return mt.calibration(matured, edges)


def cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance of the scoring model on each newly matured cohort; stored by month."""
    ws = MonitoringWorkspace(spark, data_dir)
    return ws.write(ws.performance(), "performance")


def performance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded monthly performance with escalation and alert flag."""
    ws = MonitoringWorkspace(spark, data_dir)
    return ws.graded().select(
        "snapshot_date", "auc", "auc_gap", "previous_auc", "mom_drop_pct", "status", "alert"
    )


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance alerts with their causes."""
    ws = MonitoringWorkspace(spark, data_dir)
    return mon.performance_alerts(ws.graded())


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each promoted version's training rows scored by it; stored with the version."""
    ws = MonitoringWorkspace(spark, data_dir)
    return ws.baseline.select(
        "model_version", "loan_id", "snapshot_date", "has_clickstream_history", "model_predictions"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and status of every raw input of the live champion, per scored month."""
    return MonitoringWorkspace(spark, data_dir).feature_drift


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each month's scores against the champion's baseline scores."""
    return MonitoringWorkspace(spark, data_dir).score_drift


def coverage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise of the no-clickstream share against the champion's training rows."""
    return MonitoringWorkspace(spark, data_dir).coverage_drift


def stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly long-format stability table; stored by month."""
    ws = MonitoringWorkspace(spark, data_dir)
    return ws.write(ws.stability_parts()[3], "stability")


def stability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability alerts of months whose overall status is act."""
    ws = MonitoringWorkspace(spark, data_dir)
    fd, _, cov, report = ws.stability_parts()
    return mon.stability_alerts(report, fd, cov)


def _alerts(ws: MonitoringWorkspace) -> tuple[DataFrame, DataFrame]:
    fd, _, cov, report = ws.stability_parts()
    return mon.stability_alerts(report, fd, cov), mon.performance_alerts(ws.graded())


def alert_feed(spark: SparkSession, data_dir: str, months=None) -> DataFrame:
    """Stability and performance alerts together, optionally for some months only."""
    ws = MonitoringWorkspace(spark, data_dir)
    stab, perf = _alerts(ws)
    feed = mon.alert_feed(stab, perf)
    if months is not None:
        feed = feed.where(F.col("snapshot_date").isin(list(months)))
    return feed


def approx_psi(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Feature drift with approximate reference deciles, reporting the edges used."""
    ws = MonitoringWorkspace(spark, data_dir)
    psi = ws.feature_psi(approx_accuracy=accuracy)
    return psi.select(
        "snapshot_date", "model_version", "feature", "edges", "psi", dr.psi_status(F.col("psi")).alias("status")
    )


def stability_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score PSI within each occupation and credit mix, to see which applicants drive score drift."""
    ws = MonitoringWorkspace(spark, data_dir)
    margin = sc.margin_from_parameters(ws.model_inputs, set(ws.stored_features.columns))
    scored = sc.attach_parameters(ws.current_rows, ws.model_params).withColumn("model_predictions", sc.probability(margin))
    types = F.array(*(F.struct(F.lit(t).alias("segment_type"), flagged_value(t).alias("segment")) for t in ("occupation", "credit_mix")))
    return dr.psi_by_segment(*(
        rows.select(*keys, F.col("model_predictions").alias("value"), F.inline(types))
        for rows, keys in ((scored, ["snapshot_date", "model_version"]), (ws.baseline, ["model_version"]))
    ))


def metric_series(spark: SparkSession, data_dir: str, metric: str = "psi", feature: str = "model_score") -> DataFrame:
    """One stability metric by month with that month's model version."""
    ws = MonitoringWorkspace(spark, data_dir)
    report = ws.stability_parts()[3]
    return (
        report.where((F.col("metric") == metric) & (F.col("feature") == feature))
        .groupBy("snapshot_date")
        .agg(
            F.min("model_version").alias("model_version"),
            F.min_by("value", "model_version").alias("value"),
            F.min_by("status", "model_version").alias("status"),
        )
        .orderBy("snapshot_date")
    )


def champion_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and middle cohort of each scoring version, numbered by first appearance."""
    ws = MonitoringWorkspace(spark, data_dir)
    spans = ws.performance().groupBy(F.col("scoring_model_version").alias("model_version")).agg(
        F.min("cohort_month").alias("first_cohort"),
        F.max("cohort_month").alias("last_cohort"),
        F.count(F.lit(1)).cast("long").alias("cohorts"),
    )
    number = F.row_number().over(Window.orderBy("first_cohort", "model_version")).cast("int")
    return spans.select(
        number.alias("number"),
        "model_version",
        "first_cohort",
        "last_cohort",
        midpoint_timestamp("first_cohort", "last_cohort").alias("middle"),
        "cohorts",
    )


def champion_rescore_test(spark: SparkSession, data_dir: str, lag: int = 6, test: int = 1) -> DataFrame:
    """The live champion scored on each later run's test rows with its own preprocessor.

    For every logged run after the first promotion, the champion is the one
    live in the month before the run; its test rows are the run's training
    rows from the test months.  All runs are scored and graded in one plan.
    """
    ws = MonitoringWorkspace(spark, data_dir)
    promos = ws.inputs.promotions
    first_promo = promos.where(F.col("promoted")).agg(F.min("run_date").alias("first_promotion"))
    runs = (
        promos.select("run_date")
        .distinct()
        .join(F.broadcast(first_promo), F.col("run_date") > F.col("first_promotion"))
        .select("run_date", F.add_months("run_date", -1).alias("snapshot_date"))
    )
    champs = champion_schedule(promos, runs.select("snapshot_date"))
    runs = runs.join(champs, "snapshot_date", "left").select("run_date", "model_version")
    rows = training_sets(ws.stored_labels, ws.stored_features, runs, lag)
    test_rows = rows.where(F.col("snapshot_date") >= F.add_months("run_date", -(lag + test - 1)))
    margin = sc.margin_from_parameters(ws.model_inputs, set(ws.stored_features.columns))
    scored = sc.attach_parameters(test_rows, ws.model_params).select(
        "run_date", "model_version", "label", sc.probability(margin).alias("model_predictions")
    )
    metrics = mt.auc_ks(scored, "label", "model_predictions", ["run_date", "model_version"])
    return runs.join(metrics, ["run_date", "model_version"], "left").select(
        "run_date",
        F.col("model_version").alias("champion"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows"),
        "auc",
    )


def monthly_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status line per scored month; stability, performance and alert tables stored by month."""
    ws = MonitoringWorkspace(spark, data_dir)
    fd, _, cov, report = ws.stability_parts()
    report = ws.write(report, "stability")
    graded = ws.graded()
    perf = ws.write(graded, "performance_status")
    stab_alerts = mon.stability_alerts(report, fd, cov)
    feed = ws.write(mon.alert_feed(stab_alerts, mon.performance_alerts(graded)), "alerts")
    months = ws.schedule.where(F.col("model_version").isNotNull()).join(
        ws.stored_scores.select("snapshot_date").distinct(), "snapshot_date"
    )
    stab = report.where((F.col("metric") == "summary") & (F.col("feature") == "max_feature_psi")).select(
        "snapshot_date", F.col("status").alias("stability_status")
    )
    n_alerts = feed.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("alerts"))
    return (
        months.join(stab, "snapshot_date", "left")
        .join(perf.select("snapshot_date", F.col("status").alias("performance_status")), "snapshot_date", "left")
        .join(n_alerts, "snapshot_date", "left")
        .select(
            "snapshot_date",
            "model_version",
            "stability_status",
            "performance_status",
            F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        )
    )


STABILITY_ALERT_SCHEMA = (
    "snapshot_date date, model_version string, overall_status string, score_psi double, "
    "no_clickstream_share double, reference_no_clickstream_share double, "
    "top_features array<array<string>>, reason string"
)
PERFORMANCE_ALERT_SCHEMA = (
    "snapshot_date date, cohort_month date, auc double, previous_auc double, mom_drop_pct double, "
    "status string, reason string"
)


def _json_value(c) -> F.Column:
    """JSON text of one value (a string is quoted and escaped, NULL is null)."""
    text = F.to_json(F.array(c), {"ignoreNullFields": "false"})
    return F.regexp_replace(F.regexp_replace(text, r"^\[", ""), r"\]$", "")


def stability_payload(alerts: DataFrame) -> F.Column:
    """JSON object of a stability alert; top_features as a list of [feature, psi] pairs."""
    head = F.to_json(
        F.struct(
            "snapshot_date", "model_version", "overall_status", "score_psi",
            "no_clickstream_share", "reference_no_clickstream_share",
        ),
        {"ignoreNullFields": "false"},
    )
    pairs = F.concat(
        F.lit("["),
        F.array_join(
            F.transform(
                "top_features",
                lambda t: F.concat(F.lit("["), _json_value(t["feature"]), F.lit(","), _json_value(t["psi"]), F.lit("]")),
            ),
            ",",
        ),
        F.lit("]"),
    )
    return F.concat(
        F.regexp_replace(head, r"\}$", ""),
        F.lit(',"top_features":'),
        pairs,
        F.lit(',"reason":'),
        _json_value(F.col("reason")),
        F.lit("}"),
    )


def alert_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert as a JSON record, written as JSON lines per kind and month, checked by reading back."""
    ws = MonitoringWorkspace(spark, data_dir)
    stab, perf = (cut_lineage(alerts) for alerts in _alerts(ws))
    records = stab.select("snapshot_date", F.lit("stability").alias("kind"), stability_payload(stab).alias("payload")).unionByName(
        perf.select(
            "snapshot_date",
            F.lit("performance").alias("kind"),
            F.to_json(F.struct(*perf.columns), {"ignoreNullFields": "false"}).alias("payload"),
        )
    )
    records = cut_lineage(records)
    path = ws.path("alerts_json")
    records.select("kind", "snapshot_date", F.col("payload").alias("value")).write.mode("overwrite").partitionBy(
        "kind", "snapshot_date"
    ).text(path)
    for kind, alerts in (("stability", stab), ("performance", perf)):
        if alerts.isEmpty():  # nothing was written to read back
            continue
        back = read_alert_json(spark, path, kind).select(*alerts.columns)
        if not (back.exceptAll(alerts).isEmpty() and alerts.exceptAll(back).isEmpty()):
            raise ValueError(f"exported {kind} alerts read back differently")
    return records


def read_alert_json(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one kind of exported alert back with its declared schema."""
    schema = STABILITY_ALERT_SCHEMA if kind == "stability" else PERFORMANCE_ALERT_SCHEMA
    df = spark.read.schema(schema).json(os.path.join(path, f"kind={kind}"))
    if kind == "stability":
        df = df.withColumn(
            "top_features",
            F.transform("top_features", lambda p: F.struct(p[0].alias("feature"), p[1].cast("double").alias("psi"))),
        )
    return df
