"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, copies, shared lines, other scripts and stray white space."""
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma,", "delta.", "épsilon", "ΖΕΤΑ", "eta", "theta", "iota", "kappa"]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) + rng.choice(["", "s", "x", "ed"]) for _ in range(n))

    rows = [(i, prose(40) + "\n" + rng.choice(["Share this page", " share THIS page\t", "menu"]) + "\n" + prose(30), "en", f"s{i % 4}", None) for i in range(60)]
    rows += [(100 + i, "one two three four five six seven eight nine ten eleven", "en", "s0", 5) for i in range(12)]
    rows += [
        (200, None, None, None, None), (201, "", "en", None, 0), (202, " \t\n\n ", "en", "s1", 4), (203, prose(6000), "en", "s1", None),
        (204, "İstanbul ﬁn é 　 日本語 <|endoftext|> it's a▁b\x1cc\r\nd", "tr", "s2", 1), (205, "x", "en", "s2", 1), (None, "no id here", "en", "s3", 1),
        (206, "a\n" * 3000, "en", "s3", 6000),
    ]
    return rows + [rows[0], rows[-1]]  # repeated rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows, with extra columns whose names operators might use themselves."""
    docs = spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)
    return docs.withColumns({c: F.lit(c) for c in ("doc", "line", "pos", "id", "size", "draw", "m", "count")})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
