"""Fill-in-the-middle texts against a plain version."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from creditmart.llm import fill_middle, queries
from creditmart.llm.fill_middle import rearranged, restored


def plain(key, text: str | None, percent: int, suffix_first: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    text, digest = text or "", hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    lines, draws = re.findall(r"[^\n]*\n|[^\n]+", text), [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_slices_of_a_batch_change_nothing(monkeypatch):
    texts = pa.array(["a\nb\n" * (i % 9) + "c" * (i % 4) for i in range(200)])
    draws, form = np.arange(200) ** 2, pa.array(["psm", "spm"] * 100)
    whole = rearranged(texts, pa.array(draws), pa.array(draws[::-1]), form)
    monkeypatch.setattr(fill_middle, "SLICE", 50)
    assert rearranged(texts, pa.array(draws), pa.array(draws[::-1]), form) == whole


def test_matches_plain_version(spark, odd_docs, no_docs):
    more = [(300 + i, t) for i, t in enumerate(["<", "a\n<M>\nb", "\n", "\n\n", "a\r\nb", "<P\n>\n<", "x\ny", "é\n日本\n" * 9])]
    docs = odd_docs.select("doc_id", "text", F.lit(1).alias("form"), F.lit(2).alias("output")).union(spark.createDataFrame(more, "doc_id long, text string").selectExpr("*", "1", "2"))
    made = fill_middle.fill_middle(docs, percent=90, suffix_first=40).withColumn("back", restored("output", "form")).collect()
    assert len(made) == docs.count()
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc.doc_id, r.doc.text, 90, 40)
        assert r.back == (r.doc.text or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_middle.fill_middle(no_docs).count() == 0


def test_query_returns_checksums(spark, small_dir):
    texts = {r.doc_id: r.text for r in queries.table(spark, small_dir, "documents").collect()}
    for r in queries.gapped_documents(spark, small_dir).collect():
        *sizes, output = plain(r.doc_id, texts[r.doc_id], 100, 50)
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == sizes
        assert (r.output_sha256, r.restored_sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[r.doc_id] or ""))
