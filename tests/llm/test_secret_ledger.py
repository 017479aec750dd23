"""Reports of new secrets against a plain replay of the saved versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from creditmart.llm import queries
from creditmart.llm.secret_ledger import report_new

SECRET = re.compile(r'(?:password|secret|token|api_key)\x20*[=:]\x20*"([A-Za-z0-9+/_-]{16,})"', re.IGNORECASE | re.ASCII)
SCHEMA = "version_id long, doc_id long, saved_at timestamp, text string"


def plain(rows, since: dt.date) -> set[tuple]:
    """``report_date, doc_id, version_id, secret_hash, line`` in the order in which versions were saved."""
    seen, found = set(), set()
    for r in sorted(rows, key=lambda r: (r.saved_at, r.version_id)):
        for m in SECRET.finditer(r.text or ""):
            if (r.doc_id, m[1]) not in seen:
                seen.add((r.doc_id, m[1]))
                found.add((r.saved_at.date(), r.doc_id, r.version_id, hashlib.sha256(m[1].encode()).hexdigest(), 1 + r.text[: m.start()].count("\n")))
    return {f for f in found if f[0] >= since}


def test_report_matches_a_plain_replay(spark, small_dir):
    rows = queries.table(spark, small_dir, "document_versions").collect()
    found = queries.new_secrets(spark, small_dir).collect()
    assert {tuple(r) for r in found} == plain(rows, dt.date(2024, 6, 15)) and 0 < len(found) == len(set(found))


def test_daily_scans_report_each_secret_once(spark, tmp_path):
    # Made-up credentials.
    a, b = 'token = "abcdefghij012345"', 'my_API_KEY:"ABCDEFGHIJ012345"'
    texts = [
        (1, 1, 1, f"x\r\n{a}\n{a}"), (2, 1, 1, None), (3, 2, 1, f"{a}\n{b} {b}"), (4, 2, 2, a), (5, 3, 2, ""), (6, 3, 3, f"\n\n{b}"),
        (7, 3, 3, 'token="short" token=\'abcdefghij012345\' token="abcdefghij 12345" secret"abcdefghij012345"'),
    ]
    rows = spark.createDataFrame([(v, doc, dt.datetime(2024, 6, day, 23, 59), t) for v, day, doc, t in texts], SCHEMA).withColumn("line", F.lit("x"))
    ledger = f"{tmp_path}/ledger"
    days = [{(r.version_id, r.doc_id, r.line) for r in report_new(rows.where(F.dayofmonth("saved_at") == d), ledger).collect()} for d in (1, 2, 3)]
    assert days == [{(1, 1, 2)}, {(3, 1, 2), (4, 2, 1)}, {(6, 3, 3)}]
    assert report_new(rows, ledger).count() == 0 and report_new(rows.limit(0), ledger).count() == 0
    stored = "".join(p.read_bytes().decode("latin1") for p in tmp_path.rglob("*.parquet"))
    assert "abcdefghij012345" not in stored
