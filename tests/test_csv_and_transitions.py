"""CSV round trips, roll rates and additivity on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart.operators import explain, loans, quality
from creditmart.operators.preprocess import InputStats
from creditmart.operators.scoring import LinearModel
from creditmart.sources.store import read_csv, write_csv
from creditmart.sources.tables import FEEDS, read_table

TEXTS = [None, "", " ", "  both ends  ", "a,b", 'say ""hi""', '"', "back\\slash", "\\", '\\"', "two\nlines", "a\r\nb", "\r", "\t", "é 漢字", "NULL", "#", "'"]


def test_csv_keeps_every_value(spark, tmp_path):
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(t, i, 0.1 + i, at, dt.date(2024, 1, 1), u) for i, (t, u) in enumerate(zip(TEXTS, reversed(TEXTS)))]
    df = spark.createDataFrame([*rows, (None,) * 6], "a string, n long, x double, t timestamp, d date, z string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


@pytest.mark.parametrize("feed", FEEDS)
def test_feeds_survive_csv(spark, odd_dir, tmp_path, feed):
    table = read_table(spark, odd_dir, feed)
    write_csv(table, str(tmp_path / feed))
    back = read_csv(spark, str(tmp_path / feed), table.schema)
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_column_profile(spark):
    day = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(day, "ab", 1.5), (day, "ab", None), (day, "AB ", 1.5), (day, None, 2.5)], "snapshot_date date, a string, x double")
    got = {r.column_name: r[3:] for r in quality.column_profile(df, "feed").collect()}
    assert got == {"a": (4, 3, 2, 7), "x": (4, 3, 2, None), "snapshot_date": (4, 4, 1, None)}


def test_roll_rates_need_the_very_next_month(spark):
    march, april, june = (dt.date(2024, m, 1) for m in (3, 4, 6))
    rows = [(f"l{i}", march, 1, 10.0) for i in range(4)] + [(f"l{i}", april, 2 if i else 0, 5.0) for i in range(4)] + [("l0", june, 3, 1.0)]
    merged = spark.createDataFrame(rows, "loan_id string, snapshot_date date, installments_missed int, balance double")
    got = {tuple(r) for r in loans.delinquency_transitions(merged).select("snapshot_date", "from_missed", "to_missed", "loans", "balance", "rate").collect()}
    assert got == {(march, 1, 2, 3, 30.0, 0.75), (march, 1, 0, 1, 10.0, 0.25)}


def test_additivity_compares_with_the_scored_log_odds(spark):
    inputs = (InputStats("a", 0.0, 9.0, 1.0, 1.0, 2.0), InputStats("b", None, None, 0.0, 0.0, 1.0))
    model = LinearModel("v", -1.0, inputs, (0.5, 2.0))
    rows = spark.createDataFrame([(3.0, 1.0), (5.0, 0.0), (None, 1.0)], "a double, b double")
    rows = rows.withColumn("margin", model.margin({"a", "b"}))
    for shift, passed in ((0.0, True), (0.01, False)):
        wide = explain.z_wide(rows.withColumn("margin", F.col("margin") + shift), model, ["margin"])
        result = explain.additivity(wide, model, explain.explain_means(wide, model)).first()
        assert (result.rows, result.passed) == (3, passed)
