"""Token counts and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from creditmart.llm.packing import best_fit, pack, sequences, token_pieces
from creditmart.llm.token_counts import PieceCounter, token_counts
from creditmart.llm.word_ids import WordEncoder

ODD_TEXTS = ["", " ", "  ", "\n", " \n ", "a  b ", " a\n\n b", "a\tb", "a▁b ▁", "ﬁ é é", "<s> </s>", "日本語 text", "\x00", "İΣς ΟΔΟΣ", "it's we'll", "<|endoftext|>x <|startoftext|>", "　a b\x1cc\x85d", "x" * 500]


@pytest.fixture(scope="module")
def folder():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]


def test_counts_equal_the_library(folder, texts):
    count = PieceCounter(f"{folder}/piece_bpe_32k.model")
    assert [count.count(t) for t in texts] == [len(ids) for ids in count.model.encode(texts)]


def test_ids_equal_the_library(folder, texts):
    words = WordEncoder(f"{folder}/word_bpe_49k.json")
    expected = [e.ids for e in words.full.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(words.encode(t), "<u4").tolist() for t in texts] == expected


def test_counts_of_odd_rows(folder, odd_docs, no_docs):
    rows = {r.doc_id: r for r in token_counts(odd_docs, f"{folder}/piece_bpe_32k.model").collect()}
    assert (rows[200].n_bytes, rows[200].n_tokens, rows[200].over_limit) == (0, 0, False)
    assert rows[203].over_limit and rows[206].n_tokens == 6000
    assert token_counts(no_docs, f"{folder}/piece_bpe_32k.model").count() == 0


def test_plan_is_best_fit():
    """The same number of sequences as placing single pieces, and every slot apart from the others."""
    rng = random.Random(2)
    lengths = [rng.choice([64, rng.randint(1, 64), rng.randint(1, 12)]) for _ in range(3000)]
    free: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, left in enumerate(free) if left >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(64 - n)
    slots = best_fit({n: lengths.count(n) for n in set(lengths)}, 64)
    used = [(first + r // each, offset + r % each * n, n) for n, a, b, first, each, offset in slots for r in range(b - a)]
    assert sorted(n for _, _, n in used) == sorted(lengths)
    assert len({s for s, _, _ in used}) == len(free)
    filled: dict[int, int] = {}
    for s, offset, n in sorted(used):
        assert offset == filled.get(s, 0)
        filled[s] = offset + n
    assert max(filled.values()) <= 64


def test_packed_sequences_hold_every_token(folder, odd_docs, no_docs):
    file = f"{folder}/word_bpe_49k.json"
    packed = pack(token_pieces(odd_docs, file, size=512), 512)
    rows, whole = packed.collect(), {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert all(len(ids) <= 4 * 512 for ids in whole.values())
    assert sum(r.length for r in rows) == sum(len(ids) for ids in whole.values()) // 4
    for r in rows:
        assert whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    encode = WordEncoder(file).encode
    long = sorted((r.piece, r.start, r.ids) for r in rows if r.doc_id == 203)
    assert b"".join(x[2] for x in long) == encode(next(r.text for r in odd_docs.collect() if r.doc_id == 203)) + b"\1\0\0\0"
    assert [r.length for r in rows if r.doc_id == 200] == [1]
    assert pack(token_pieces(no_docs, file)).count() == 0
