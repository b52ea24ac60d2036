"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from shoplytics.llm import phrases
from shoplytics.llm.phrases import collocations, frequent_phrases

SCHEMA = "text string, lang string, rank long, n string"


def every_phrase(docs, longest=4):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return counts, totals


def ranking(docs, top, min_count=30):
    counts, totals = every_phrase(docs)
    rows = set()
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in chosen.items():
            longer = [q for q in chosen if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * chosen[q] >= 80 * a for q in longer):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            rows.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return rows


def made_up_texts(seed, texts=500):
    """Random sentences with some fixed phrases in them."""
    rng = random.Random(seed)
    words = ["gold", "Ring", "é", "silver", "or", "\x1c", "東京", "a-b", "𝒳", "￮", *map(str, range(40))]
    fixed = ["white gold ring", "of the day", "Free worldwide shipping today", "a b a b a", "very very very"]
    for i in range(texts):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) + rng.choice(["", "", "", ",", "\n", "\t", "! "]) for _ in range(40)]
        yield " ".join(parts), ["en", "en", "de", None][i % 4]


@pytest.mark.parametrize(("share", "top"), [(1, 7), (8, 2000), (100_000, 2000)])
def test_collocations_equal_those_of_all_phrases(spark, share, top):
    docs = [*made_up_texts(1), (None, "en"), ("", "en"), (" .\t", None), ("x " * 3000, "de"), *[("same old text. same", "de")] * 40]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA).repartition(5)
    got = {tuple(r) for r in collocations(table, "text", "lang", top, sample_share=share).collect()}
    assert got == ranking(docs, top)


def test_a_crowded_set_of_proposals_loses_nothing(spark):
    docs = list(made_up_texts(2, 300))
    found, totals = frequent_phrases(spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA), "text", "lang", sample_share=50, set_bits=64)
    counts, words = every_phrase(docs)
    expected = {(lang, " ".join(p), len(p), n) for lang, f in counts.items() for p, n in f.items() if n >= 30}
    assert {tuple(r) for r in found.collect()} == expected
    assert dict(totals.collect()) == dict(words)


def test_texts_are_counted_a_bounded_number_of_bytes_at_a_time(monkeypatch):
    monkeypatch.setattr(phrases, "_TEXT_BYTES", 10)
    batch = pd.DataFrame({"lang": ["en", "de", "en", "en", "en"], "text": ["a" * 6, "b", "c" * 4, "d", "e" * 50]})
    assert list(phrases._chunks([batch])) == [("de", ["b"]), ("en", ["a" * 6, "c" * 4]), ("en", ["d"]), ("en", ["e" * 50])]


def test_border_phrases_are_exchanged_as_short_hashes():
    nothing = phrases.PhraseSet(1 << 10, np.zeros(128, dtype=np.uint8))
    everything = phrases.PhraseSet(1 << 10)
    text = " ".join(map(str, range(500)))
    border = pd.concat([*phrases.count_phrases([text], "en", 4, nothing)][1:])
    assert len(border) == 500 and border["hash"].between(0, 2**40 - 1).all()
    assert set(border["hash"]) == set([*phrases.count_phrases([text], "en", 1, everything)][1]["hash"])
    assert len(border.drop(columns="hash").drop_duplicates()) == 1


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), "text", "lang").count() == 0
    assert collocations(spark.createDataFrame([(None, None, 1, "")], SCHEMA), "text", "lang").count() == 0
