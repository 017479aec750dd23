"""Exact token counts without tokenising every word.

A BPE merge joins neighbouring symbols only if the vocabulary has their union.  Where no
vocabulary string spans two characters, the text can be cut between them and the parts
counted alone.  For vocabularies that mark a word's start, that holds before each run of
blanks and around each line feed.  Vocabulary strings that encode alone as one token are
found once; such words count one, and only the rest are merged by the tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"  # how the vocabulary writes a space
PRETOKEN = re.compile(r"\n| *[^ \n]+| +")
# Counts kept for words that need merging; the table starts again when it is full.
REMEMBERED = 400_000


class PieceCounter:
    """Counts the tokens that a SentencePiece model gives a text."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i)]
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in pieces) or self.model.normalize("Ａ  \n ") != BLANK + "Ａ" + 2 * BLANK + "\n" + BLANK:
            raise ValueError("texts can't be cut at blanks and line feeds with this model")
        words = [p.replace(BLANK, " ") for p in pieces]
        self.whole = {w: 1 for w, n in zip(words, self.merged(words)) if n == 1 and PRETOKEN.fullmatch(w)}
        self.counts = dict(self.whole)

    def merged(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token where it stands inside a text; a line feed before it (2 tokens) keeps it as it is."""
        return [len(ids) - 2 for ids in self.model.encode(["\n" + w for w in words], num_threads=1)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = PRETOKEN.findall(" " + text.replace(BLANK, " "))
        if new := list(set(words).difference(self.counts)):
            if len(self.counts) > REMEMBERED:
                self.counts, new = dict(self.whole), list(set(words).difference(self.whole))
            self.counts.update(zip(new, self.merged(new)))
        return sum(map(self.counts.__getitem__, words))


@lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    """The worker's counter of this model."""
    return PieceCounter(model_file)


def token_counts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row; null and empty texts have no tokens."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter(model_file).count(t) for t in texts], dtype="int64")

    # A row's text is counted in full, however long; nothing is shuffled.
    return docs.select(
        docs[key].alias("doc_id"),
        F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long").alias("n_bytes"),
        count(F.coalesce(docs[text], F.lit(""))).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
