"""Importance resampling and parallel ranks against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplytics.llm import resampling
from shoplytics.llm.ranking import ranked
from shoplytics.llm.resampling import resample

SCHEMA = "id long, text string, rank string, score string"


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def one_by_one(docs, target):
    s, t = Counter(b for _, x in docs for b in features(x)[1]), Counter(b for x in target for b in features(x)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows, long = {}, []
    for key, text in docs:
        words, found = features(text)
        weight = math.floor(sum(map(gain, found)) / len(found)) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None]
        if len(words) >= 20:
            long.append((-score, key))
    for rank, (_, key) in enumerate(sorted(long)[:25 * len(long) // 100], 1):
        rows[key][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_a_text_in_slices_has_the_same_features(monkeypatch, longest):
    text = "Gold ring, für dich. " * 50
    whole = [np.sort(b) for _, b in resampling.feature_buckets(text, longest=longest)]
    monkeypatch.setattr(resampling, "_SLICE", 9)
    slices = list(resampling.feature_buckets(text, longest=longest))
    assert len(slices) > 20 and sum(n for n, _ in slices) == 200
    assert len(whole) == 1 and np.array_equal(np.sort(np.concatenate([b for _, b in slices])), whole[0])


def test_scores_and_ranks_equal_those_of_plain_python(spark):
    rng = random.Random(3)
    words = ["Gold", "ring", "é", "für", "x1", "東京", "a-b", "don't", "RING", "silver_9", "\x7f", "İ", "K"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60))) + rng.choice([".", "\n", "  "])) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " .,-"), (1003, "gold " * 5000), (1004, "x" * 3_000)]
    target = ["gold ring für", None, "silver 9 ring"] * 4
    got = resample(
        spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA), spark.createDataFrame([(t,) for t in target], "words string"),
        "id", "text", "words",
    )
    assert {r.key: (r.n_features, r.weight, r.score, r.rank) for r in got.collect()} == one_by_one(docs, target)


def test_empty_tables_and_null_keys(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none, "id", "text", "text").count() == 0
    docs = spark.createDataFrame([(None, "a " * 30, "", ""), (None, "a " * 30, "", ""), (5, "b " * 30, "", "")], SCHEMA)
    got = resample(docs, none, "id", "text", "text", percent=100)
    assert sorted(r.rank for r in got.collect()) == [1, 2, 3]


@pytest.mark.parametrize("segment_rows", [64, 500, 1 << 20])
def test_ranks_with_ties_and_repeated_rows(spark, segment_rows):
    rng = random.Random(4)
    rows = [(rng.randrange(5), rng.choice([None, *range(40)])) for _ in range(3000)] + [(9, 7)] * 1500
    got = ranked(spark.createDataFrame(rows, "score long, key long").repartition(7), "score", "key", segment_rows)
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    found = sorted((r["rank"], (r["score"], r["key"])) for r in got.collect())
    assert found == list(enumerate(expected, 1))
