"""Toxicity: the fuzzy lexicon against edit distance, and a model learned from texts made up here."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from shoplytics.llm import toxicity
from shoplytics.llm.jobs import toxicity_scores_job


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def test_lexicon_matches_by_edit_distance():
    lexicon = toxicity.FuzzyLexicon([toxicity.Term("babac", False, 2.0), toxicity.Term("abc", False, 1.0), toxicity.Term("cabb", True, 3.0)])
    rng = random.Random(6)
    for _ in range(4000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 7)))
        exact = 3.0 if word.startswith("cabb") else {"babac": 2.0, "abc": 1.0}.get(word)
        expected = (exact, True) if exact else (2.0, False) if one_edit(word, "babac") else None
        assert lexicon.match(word) == expected, word


def test_learned_scores(spark):
    rng = random.Random(9)
    plain = ["river", "stone", "cloud", "paper", "green", "window", "garden", "letter"]
    text = lambda toxic: " ".join(rng.choices(plain, k=rng.randint(2, 60)) + ["grumblewort"] * 2 * toxic + rng.choices(plain, k=10))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.learn(df.select("id", "text"), df.select("id", "toxic"), "id", "text", "toxic")
    new = spark.createDataFrame(
        [(1, "you grumblewort of a river grumblewort stone"), (2, "a grumblwort and grumblewert stone grumblewort"), (3, "green paper cloud"), (4, None), (5, "")],
        "id long, text string")
    scores = {r[0]: r[1] for r in new.select("id", toxicity.score_column(model, F.col("text"))).collect()}
    assert scores[1] > 0.5 and scores[2] > 0.5 and max(scores[3], scores[4], scores[5]) < 0.5
    none = toxicity.learn(df.select("id", "text"), df.where("toxic = 0").select("id", "toxic"), "id", "text", "toxic")
    assert new.select(toxicity.score_column(none, F.col("text")).alias("s")).where("s >= 0.5").count() == 0


def test_quotations_of_any_length():
    scorer = toxicity.ContextScorer(toxicity.ToxicityModel([toxicity.Term("grumblewort", False, 2.0)]))
    quoted_weight = lambda text: scorer.features(text)[5]
    long = "grumblewort " + "river " * 200
    for text in (f'"{long}" he said', f"“{long}” he said", f"«{long}»", f"„{long}“", f'he said "ok" and "{long}"'):
        assert quoted_weight(text) > 0, text[:20]
    for text in (f'"{long[12:]}" you grumblewort "ok"', f"“ {long}", f'"river\n{long}"', "“ you grumblewort “river”"):
        assert quoted_weight(text) == 0 < scorer.features(text)[0], text[:20]


def test_labels_that_are_held_out_change_no_score(spark, tmp_path):
    rng = random.Random(2)
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    plain = ["river", "stone", "cloud", "paper", "green", "window", "garden", "letter"]
    docs = [(i, " ".join(rng.choices(plain, k=20) + ["grumblewort"] * (i % 4 == 0))) for i in range(200)]

    def scores(name, held_out_label):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        labels = [(i, held_out_label(i) if held_out(i) else int(i % 4 == 0)) for i, _ in docs]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        return {r.doc_id: (r.held_out, r.score) for r in toxicity_scores_job(spark, folder).collect()}

    right, wrong = scores("right", lambda i: int(i % 4 == 0)), scores("wrong", lambda i: int(i % 4 != 0))
    assert right == wrong and all(right[i][0] == held_out(i) for i, _ in docs)
