"""Line de-duplication, near duplicates and quality rules against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from creditmart.llm import simhash
from creditmart.llm.components import components
from creditmart.llm.line_dedup import drop_shared_lines
from creditmart.llm.quality_rules import judge, measure

WHITE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def roots(n: int, pairs) -> list[int]:
    """Smallest member of each item's component."""
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def test_shared_lines_match_brute_force(odd_docs):
    docs = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    seen = Counter(k for _, t in docs for k in {lowered(line.strip(WHITE)) for line in t.split("\n")})
    expected = []
    for doc_id, text in docs:
        kept = [line for line in text.split("\n") if not (k := lowered(line.strip(WHITE))) or seen[k] < 10]
        expected.append((doc_id, text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept)))
    got = [tuple(r) for r in drop_shared_lines(odd_docs).select("doc.doc_id", "n_lines", "n_dropped", "kept").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in got) > 50


def test_empty_tables_stay_empty(no_docs):
    assert drop_shared_lines(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert judge(no_docs).count() == 0


def test_simhash_matches_its_definition():
    import xxhash

    text = "The cat  sat on\tthe mat the cat sat É"
    words = lowered(text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text, 3) % 2**64 == bits
    assert simhash.simhash(None, 3) == simhash.simhash(" \n", 3) == 0
    assert simhash.simhash("Two Words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_exactly_what_is_near(spark, distance):
    """A crowd of fingerprints around one value, chains, and strays."""
    rng = random.Random(3)
    centre, found = rng.getrandbits(64), set()
    for _ in range(300):
        found.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(5):
            found.add(x)
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    found = sorted(simhash.signed(x) for x in found | {0})
    values = np.array(found).view(np.uint64)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= distance)
    expected = dict(zip(found, (found[r] for r in roots(len(found), near))))
    nodes = spark.createDataFrame([(x,) for x in found], "fp long")
    edges = simhash.links(nodes, distance).distinct().collect()
    assert all(bin((a ^ b) & (2**64 - 1)).count("1") <= distance for a, b in edges)
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {x: got.get(x, x) for x in found} == expected


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 501)], "a long, b long")
    got = {r.node: r.root for r in components(chain).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert {group[i] for i in range(100, 112)} == {100}
    assert {group[i] for i in (200, 201, 202)} == {200}
    assert group[None] is None


def test_thresholds_are_the_cheapest_that_cover():
    cost, chosen = simhash.allocate([[0, 5, 50, 500], [0, 1, 2, 300], [0, 9, 90, 900]], 2)
    assert (cost, chosen) == (2 + 5, [0, 1, -1])


def test_measures_match_brute_force(odd_docs):
    for text in {r.text for r in odd_docs.collect()} | {"a b c d e a b c d e\na b c d e\n\n x\n x\n X"}:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))
        assert measure(text)[:5] == expected


def test_votes_part_clean_documents_from_bad_ones(spark):
    rng = random.Random(5)

    def prose(n: int) -> list[str]:
        return ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(n)]

    clean = [" ".join(prose(80)) for _ in range(300)]
    bad = [" ".join(w + "###" for w in prose(60)) for _ in range(20)] + [" ".join(prose(60)).upper() for _ in range(20)] + ["spam " * 50] * 10
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(clean + bad + [None, "short"])], "doc_id long, text string")
    kept = {r.doc_id for r in judge(docs).where("kept").select("doc.doc_id").collect()}
    assert kept == set(range(300))
