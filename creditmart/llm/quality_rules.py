"""Quality filtering by rules that vote, weighed by how far each can be trusted.

Each rule votes good or bad or abstains.  Documents with the same votes are alike, so
expectation-maximisation runs over counts of vote patterns: it estimates how often each
rule is right about good documents and about each kind of bad ones, and from that the
probability that a document with those votes is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.llm.text import WHITE

SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Mixes the hashes of a window's words; fixed odd numbers.
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_shouted long, n_stuttered long"


def repeated_words(words: np.ndarray) -> int:
    """Words (as hashes) that lie in a window of five found more than once in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = sum(words[i : i + n] * MIX[i] for i in range(WINDOW))
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The text's measures; a null text has no words."""
    text = text or ""
    words = text.encode().split()  # of bytes: splits at ASCII white space only
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        sum(map(bytes.isupper, words)),
        int((hashes[1:] == hashes[:-1]).sum()),
    )


def measures(text: Column) -> Column:
    """The measures of a text column as a struct."""

    @F.pandas_udf(MEASURES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return of(text)


def votes(m: str = "m") -> list[Column]:
    """Each rule's vote: 0 bad, 1 none, 2 good."""
    words, chars = F.col(f"{m}.n_words"), F.col(f"{m}.word_chars")

    def share(name: str, bad: float, good: float) -> Column:
        return F.when(F.col(f"{m}.{name}") > bad * words, 0).when(F.col(f"{m}.{name}") <= good * words, 2).otherwise(1)

    return [
        share("n_symbols", 0.2, 0.02),
        share("n_repeat_words", 0.2, 0.02),
        share("n_shouted", 0.4, 0.1),
        share("n_stuttered", 0.1, 0.02),
        share("n_dup_lines", 0.05, 0.0),
        F.when((chars > 15 * words) | (chars < 2 * words), 0).when((chars <= 10 * words) & (chars >= 3 * words), 2).otherwise(1),
        F.when(words < 10, 0).when(words >= 20, 2).otherwise(1),
    ]


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that documents with each row of votes are good.

    Documents are good or have the defect of one of the rules, so that defects which never meet
    can still be learned.  Starts from documents without a bad vote as good and shares the
    others among the rules against them.  Abstentions say nothing.  A tenth of a made-up vote
    each way keeps estimates off 0.  That rules are right about good documents has the weight of
    the whole corpus; otherwise a defect that only one rule sees could pass as good.
    """
    trust = counts.sum()
    bad, good = (patterns == 0).astype(float), (patterns == 2).astype(float)
    p = np.column_stack([~bad.any(axis=1), bad / np.maximum(bad.sum(axis=1, keepdims=True), 1)])  # pattern, kind
    for _ in range(rounds):
        seen = (p * counts[:, None]).T
        share = (seen.sum(axis=1) + 0.1) / (counts.sum() + 0.1 * p.shape[1])
        for_good = (seen @ good + 0.1) / (seen @ (good + bad) + 0.2)  # kind, rule: how often the rule votes good on the kind
        for_good[0] = (seen[0] @ good + 0.999 * trust) / (seen[0] @ (good + bad) + trust)
        logs = np.log(share) + good @ np.log(for_good).T + bad @ np.log(1 - for_good).T
        p = np.exp(logs - logs.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
    return p[:, 0]


def judge(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Every row as ``doc`` (its columns) with its measures ``m``, ``quality`` (0 to 1), ``base_failed`` and ``kept``.

    Documents under 10 words, or with over a fifth of their words in repeated windows, fail
    outright.  Others are kept from a quality of ``least`` on.  Texts are read twice, once for
    the votes, and never shuffled.
    """
    rules = votes()
    pattern = sum(v * 3**i for i, v in enumerate(rules))
    measured = docs.select(F.struct("*").alias("doc"), measures(docs[text]).alias("m"))
    seen = docs.select(measures(docs[text]).alias("m")).groupBy(pattern.alias("pattern")).count().collect()  # 3 ** rules at most
    codes = np.array([r.pattern for r in seen], np.int64)
    found = posteriors(codes[:, None] // 3 ** np.arange(len(rules)) % 3, np.array([r["count"] for r in seen], float))
    table = docs.sparkSession.createDataFrame([(int(c), float(p)) for c, p in zip(codes, found)], "pattern int, quality double")
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    return (
        measured.withColumn("pattern", pattern).join(F.broadcast(table), "pattern", "left")
        .select("doc", "m", "quality", failed.alias("base_failed"), (~failed & (F.col("quality") >= least)).alias("kept"))
    )
