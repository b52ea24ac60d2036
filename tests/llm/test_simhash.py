"""SimHash fingerprints and groups against brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shoplytics.llm import simhash
from shoplytics.operators import components


def slow_fingerprint(text: str | None, n: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    parent = {k: k for k in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: root(k) for k in keys}


@pytest.mark.parametrize("text", [
    None, "", "  \t\n", "One", "one TWO", "a b c", "a b c d a b c", "Ünï Çode stays ÀB\x0bcd e f g", "x " * 500,
])
def test_fingerprint_matches_definition(text):
    assert simhash.text_fingerprint(text, 3) == slow_fingerprint(text)


def test_fingerprint_of_text_longer_than_a_slice(monkeypatch):
    text = " ".join(random.Random(1).choices(["aa", "b", "cccc", "dé"], k=3000))
    monkeypatch.setattr(simhash, "_SLICE", 17)
    assert simhash.text_fingerprint(text, 3) == slow_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    prints: dict[int, int] = {}
    for centre in [rng.getrandbits(64) for _ in range(6)]:
        for _ in range(60):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                value ^= 1 << bit
            prints[len(prints)] = value
    prints |= {len(prints) + i: rng.getrandbits(64) for i in range(40)}
    rows = [(k, v - (1 << 64) if v >> 63 else v) for k, v in prints.items()]
    df = spark.createDataFrame(rows, "node long, fingerprint long")
    expected = slow_groups(prints, 3)
    found = {r.node: r.component for r in simhash.near_groups(df, 3).collect()}
    assert {k: found.get(k, k) for k in prints} == expected
    assert all(list(expected.values()).count(c) > 1 for c in found.values())


def test_documents_with_odd_rows(spark):
    rows = [
        (5, "the quick brown fox jumps over it", "x"), (3, "The quick brown FOX jumps over it", "y"),
        (9, None, None), (7, "", "z"), (4, "another text altogether here", "z"), (None, "another text altogether here", "z"),
        (4, "another text altogether here", "z"), (None, "only a null key has this", "z"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.key is None, r.key or 0, r.component) for r in simhash.near_duplicate_documents(df, "doc_id", "text").collect() if r.component is not None)
    assert got == [(False, 3, 3), (False, 4, 4), (False, 4, 4), (False, 5, 3), (False, 7, 7), (False, 9, 7), (True, 0, 4)]
    assert simhash.near_duplicate_documents(df.limit(0), "doc_id", "text").count() == 0


def test_components_of_a_chain_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(3, 3), (1, None), (70, 71), (71, 70), (70, 71)]
    edges = spark.createDataFrame(chain, "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {70: 70, 71: 70}
    assert components.connected_components(edges.where(F.lit(False))).count() == 0
