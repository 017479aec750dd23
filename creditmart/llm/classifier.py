"""Supervised text classifier on subword vectors.

Every word has a hashed vector, and so has each of its character n-grams; a word that repeats
the one before it adds one more.  A document is the mean of these vectors, and a softmax layer
turns it into class probabilities.  Vectors and layer are learned together by stochastic
gradient descent on a bounded sample of labelled documents.

The layer is linear, so a trained feature adds one fixed number to the log-odds, and
a whole text is scored by looking up its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
GRAMS = (2, 3)
STUTTER = 0  # the feature of a word equal to the one before it
# Words kept with their features; the table starts again when it is full.
REMEMBERED = 300_000


@lru_cache(REMEMBERED)
def word_features(word: bytes) -> tuple[int, ...]:
    """Buckets of the word and of its n-grams, with marks at both ends."""
    marked = b"<" + word + b">"
    grams = [marked, *(marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1))]
    return tuple(1 + crc32(g) % (BUCKETS - 1) for g in grams)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares; none for a text without words."""
    words = (text or "").encode().split()
    counts = np.zeros(BUCKETS)
    kinds, times = np.unique(np.array(words, object), return_counts=True) if words else ((), ())
    for word, n in zip(kinds, times):
        np.add.at(counts, list(word_features(word)), n)
    counts[STUTTER] = sum(a == b for a, b in zip(words, words[1:]))
    found = np.flatnonzero(counts)
    return found.astype("<i4"), (counts[found] / max(counts.sum(), 1)).astype("<f4")


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """Log-odds of label 1 that each feature adds, and the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            found, shares = examples[k]
            hidden = shares @ vectors[found]
            scores = layer @ hidden + bias
            chances = np.exp(scores - scores.max())
            error = (np.arange(2) == labels[k]) - chances / chances.sum()
            step = rate * (1 - done / steps)
            back = error @ layer
            layer += step * np.outer(error, hidden)
            bias += 0.1 * step * error
            # The mean spreads a document's gradient thinly over its features, so each moves further.
            vectors[found] += step * 10 * np.outer(shares, back)
            done += 1
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", most: int = 3000) -> tuple[np.ndarray, float]:
    """Train on at most ``most`` labelled documents, drawn by hash so that reruns agree.

    Rows without a label are left out.  Only the texts' hashed features reach the driver.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*(x.tobytes() for x in features(t)), y, order) for t, y, order in zip(batch.text, batch.y, batch.order)]
            yield pd.DataFrame(rows, columns=["found", "shares", "y", "order"])

    order = F.xxhash64(labels[key])
    drawn = labels.where(labels[label].isin(0, 1)).select(labels[key].alias("id"), labels[label].cast("int").alias("y"), order.alias("order")).orderBy("order", "id").limit(most)
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text")).join(F.broadcast(drawn), "id")
    rows = texts.select("text", "y", "order").mapInPandas(extract, "found binary, shares binary, y int, order long").toPandas().sort_values(["order", "found"])
    examples = [(np.frombuffer(f, "<i4"), np.frombuffer(s, "<f4")) for f, s in zip(rows.found, rows.shares)]
    return train(examples, rows.y.to_numpy())


def score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability of label 1 for each text; a text without words gets the bias alone."""
    weights, bias = model

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, tuple[float, int]] = {}

        def one(text: str | None) -> float:
            words = (text or "").encode().split()
            if len(known) > REMEMBERED:
                known.clear()
            for word in set(words).difference(known):
                found = word_features.__wrapped__(word)
                known[word] = complex(sum(map(weight, found)), len(found))
            total = sum(map(known.__getitem__, words), 0j)
            stutters = sum(map(bytes.__eq__, words, words[1:]))
            odds = bias + (total.real + stutters * weights[STUTTER]) / max(total.imag + stutters, 1)
            return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

        weight = weights.tolist().__getitem__
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    return of(text)
