"""Late loan reports, and stores that survive a stopped write."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from creditmart.operators.features import feature_store
from creditmart.operators.loans import label_store, upsert_loans
from creditmart.plans.context import Workspace
from creditmart.sources import generations
from creditmart.sources.generations import read_current, replace

STORES = ["loan_snapshot_upsert", "label_store", "gold_feature_store"]


def lines(df) -> list[str]:
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def expected(ws: Workspace) -> list:
    return [lines(df) for df in (ws.merged_loans, ws.labels, ws.features)]


def files(folder) -> dict:
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_stopped_write_keeps_the_old_rows(spark, tmp_path, monkeypatch):
    month, later = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    schema = spark.createDataFrame([], "x int, snapshot_date date").schema
    path = f"{tmp_path}/table"

    def rows():
        return sorted(tuple(r) for r in read_current(spark, path, schema, "snapshot_date").collect())

    assert rows() == []
    replace(spark.createDataFrame([(1, month), (2, later)], schema), path, "snapshot_date", [month, later])
    new = spark.createDataFrame([(3, month), (4, later)], schema)
    with monkeypatch.context() as m:
        m.setattr(generations, "_publish", lambda *_: 1 / 0)  # stands for a lost Spark driver
        with pytest.raises(ZeroDivisionError):
            replace(new, path, "snapshot_date", [month])
    assert rows() == [(1, month), (2, later)]
    replace(new, path, "snapshot_date", [month])
    assert rows() == [(2, later), (3, month)]
    replace(new.limit(0), path, "snapshot_date", [month])
    assert rows() == [(2, later)]
    assert read_current(spark, path, schema, "snapshot_date", [month]).count() == 0
