"""Hand-computed edge cases for parsing, delinquency, lookback, preprocessing, metrics and grading.

All rows here are small frames built by the tests themselves.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from creditmart.functions import text
from creditmart.operators import datasets, drift, features, metrics, monitoring, preprocess, silver
from creditmart.operators.champions import family_choice, promotion_replay

D = dt.date


def test_age_digits_and_range(spark):
    df = spark.createDataFrame([(v,) for v in ["41_", "-500", "-25", "17", "18", "100", "101", "_", None]], "a string")
    got = [r[0] for r in df.select(text.null_outside(text.extract_digits("a"), 18, 100)).collect()]
    assert got == [41, None, 25, None, 18, 100, None, None, None]


def test_number_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ["12.5_", "-3", "__10000__", "_", "2.3834698E7", " 7 ", None]], "a string")
    got = [r[0] for r in df.select(text.parse_number("a")).collect()]
    assert got == [12.5, -3.0, None, None, 23834698.0, 7.0, None]
    ints = [r[0] for r in spark.createDataFrame([("3.7",), ("-3.7",)], "a string").select(text.truncate_to_int(text.parse_number("a"))).collect()]
    assert ints == [3, -3]


def test_loan_list_and_history_years(spark):
    df = spark.createDataFrame([(v,) for v in [None, "  ", "A", "A, and B", "A, B, and C", "A and B"]], "a string")
    assert [r[0] for r in df.select(text.count_list_items("a")).collect()] == [0, 0, 1, 2, 3, 2]
    h = spark.createDataFrame([("10 Years and 6 Months",), ("10 Years",), (None,)], "a string")
    assert [r[0] for r in h.select(text.duration_years("a")).collect()] == [10.5, None, None]


def _loan(spark, rows):
    return spark.createDataFrame(
        rows,
        "loan_id string, Customer_ID string, loan_start_date date, tenure int, installment_num int, loan_amt double, "
        "due_amt double, paid_amt double, overdue_amt double, balance double, snapshot_date date, received_at timestamp",
    )


def test_days_past_due_and_labels(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [
        ("a", "c", D(2023, 2, 1), 10, 6, 1e4, 1000.0, 0.0, 1000.0, 0.0, D(2023, 8, 1), ts),
        ("b", "c", D(2022, 11, 1), 10, 6, 1e4, 1000.0, 0.0, 1000.0, 0.0, D(2023, 5, 1), ts),
        ("c", "c", D(2022, 9, 1), 10, 6, 1e4, 1000.0, 0.0, 1000.0, 0.0, D(2023, 3, 1), ts),
        ("d", "c", D(2022, 9, 1), 10, 6, 1e4, 0.0, 0.0, 500.0, 0.0, D(2023, 3, 1), ts),
        ("e", "c", D(2022, 9, 1), 10, 6, 1e4, 100.10, 0.0, 300.30, 0.0, D(2023, 3, 1), ts),
    ]
    out = {r["loan_id"]: r for r in silver.silver_loans(_loan(spark, rows)).collect()}
    assert [out[k]["dpd"] for k in "abc"] == [31, 30, 28]
    assert out["d"]["installments_missed"] == 0 and out["d"]["dpd"] is None
    assert out["e"]["installments_missed"] == 3
    from creditmart.operators.loans import label_store, upsert_loans

    labels = {r["loan_id"]: r["label"] for r in label_store(upsert_loans(_loan(spark, rows))).collect()}
    assert labels == {"a": 1, "b": 1, "c": 0, "d": 0, "e": 1}


def test_restatement_keeps_latest_report(spark):
    from creditmart.operators.loans import merge_batch, upsert_loans

    early, late = dt.datetime(2023, 3, 2), dt.datetime(2023, 4, 20)
    rows = [
        ("a", "c", D(2023, 1, 1), 10, 2, 1e4, 1000.0, 0.0, 2000.0, 0.0, D(2023, 3, 1), early),
        ("a", "c", D(2023, 1, 1), 10, 2, 1e4, 1000.0, 1000.0, 0.0, 0.0, D(2023, 3, 1), late),
        ("a", "c", D(2023, 1, 1), 10, 2, 1e4, 1000.0, 1000.0, 0.0, 0.0, D(2023, 3, 1), late),
    ]
    merged = upsert_loans(_loan(spark, rows)).collect()
    assert len(merged) == 1 and merged[0]["overdue_amt"] == 0.0
    one = merge_batch(None, _loan(spark, rows[1:]))
    both = merge_batch(merge_batch(one, _loan(spark, rows[:1])), _loan(spark, rows[:1]))
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, merge_batch(None, _loan(spark, rows)).collect()))


def test_lookback_excludes_origination_month(spark):
    keys = spark.createDataFrame([("c", D(2024, 4, 1))], "Customer_ID string, snapshot_date date")
    fe = {m: v for m, v in [(D(2023, 12, 1), 9), (D(2024, 1, 1), 2), (D(2024, 3, 1), 4), (D(2024, 4, 1), 100)]}
    cols = ", ".join(f"fe_{i} bigint" for i in range(1, 21))
    clicks = spark.createDataFrame(
        [tuple([v] + [0] * 19 + ["c", m]) for m, v in fe.items()], f"{cols}, Customer_ID string, snapshot_date date"
    )
    r = features.clickstream_lookback(keys, clicks).first()
    assert r["fe_1"] == 3.0 and r["clickstream_months_used"] == 2


def test_preprocessor_caps_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    (s,) = preprocess.fit_preprocessor(df, [("x", "numeric")])
    assert s.lower == pytest.approx(1.03) and s.upper == pytest.approx(9.79) and s.median == 2.5
    filled = [1.03, 2.0, 3.0, 9.79, 2.5]
    mean = sum(filled) / 5
    assert s.mean == pytest.approx(mean)
    assert s.scale == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in filled) / 5))
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert preprocess.fit_preprocessor(const, [("x", "numeric")])[0].scale == 1.0
    with pytest.raises(ValueError):
        preprocess.fit_preprocessor(spark.createDataFrame([(None,)], "x double"), [("x", "numeric")])


def test_auc_and_ks_examples(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, model_predictions double")
    r = metrics.auc_ks(df).first()
    assert r["auc"] == pytest.approx(0.75) and r["ks"] == pytest.approx(0.5)
    r = metrics.auc_ks(spark.createDataFrame([(0, 0.9), (1, 0.1)], "label int, model_predictions double")).first()
    assert r["auc"] == 0.0 and r["ks"] == 0.0
    one = metrics.auc_ks(spark.createDataFrame([(1, 0.9), (1, 0.1)], "label int, model_predictions double")).first()
    assert one["auc"] is None and one["ks"] is None


def test_auc_matches_brute_force_with_ties(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, model_predictions double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = metrics.auc_ks(df, "label", "model_predictions").first()["auc"]
    assert got == pytest.approx(won / (len(pos) * len(neg)))
    monotone = df.withColumn("model_predictions", F.col("model_predictions") * 3 - 1)
    assert metrics.auc_ks(monotone).first()["auc"] == pytest.approx(got)


def test_psi_example_and_status(spark):
    ref = spark.createDataFrame([("v", "x", float(v)) for v in [0, 0, 1, 1]], "model_version string, feature string, value double")
    cur = spark.createDataFrame([("m", "v", "x", float(v)) for v in [0, 1, 1, 1]], "g string, model_version string, feature string, value double")
    r = drift.psi_by_group(ref, cur, ["model_version"], ["g", "model_version"]).first()
    assert r["psi"] == pytest.approx(0.274653, abs=1e-6)
    same = drift.psi_by_group(ref, ref.withColumn("g", F.lit("m")), ["model_version"], ["g", "model_version"]).first()
    assert same["psi"] == pytest.approx(0.0)
    s = spark.createDataFrame([(v,) for v in [0.0999, 0.10, 0.25, 0.2501, None]], "p double")
    assert [r[0] for r in s.select(drift.psi_status(F.col("p"))).collect()] == ["ok", "watch", "watch", "act", "act"]


def test_performance_escalation(spark):
    months = [D(2024, m, 1) for m in range(1, 7)]
    gaps = [0.06, 0.06, 0.06, 0.09, 0.06, 0.01]
    perf = spark.createDataFrame(
        [(m, m, 0.8, g, 0.8 + g) for m, g in zip(months, gaps)],
        "snapshot_date date, cohort_month date, auc double, auc_gap double, expected_auc double",
    )
    got = [r["status"] for r in monitoring.performance_status(perf).orderBy("snapshot_date").collect()]
    assert got == ["watch", "act", "watch", "act", "watch", "ok"]


def test_select_features_counts():
    cols = ["Customer_ID"] + datasets.BASE_NUMERIC + [f"fe_{i}" for i in range(1, 21)] + features.FLAG_COLS
    assert len(datasets.select_features(cols)) == 51
    assert len(datasets.select_features(cols, drop_occupation=False)) == 66


def test_feed_quality_takes_more_parts_for_a_larger_feed(spark):
    """A task holds the distinct rows of its part, so the size of a part must not grow with the feed."""
    from creditmart.operators.quality import loan_feed_quality
    from creditmart.sources.tables import LOAN_SCHEMA

    def parts(splits: int) -> int:
        feed = spark.createDataFrame(spark.sparkContext.parallelize([], splits), LOAN_SCHEMA)
        plan = loan_feed_quality(feed)._jdf.queryExecution().optimizedPlan().toString()
        return int(plan.split("RepartitionByExpression")[1].splitlines()[0].rsplit("], ", 1)[1].split(",")[0])

    assert parts(12) == 4 * parts(3)
