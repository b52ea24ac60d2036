"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from shoplytics.llm import blockmax, hnsw, vectors


def table(spark, rows):
    return spark.createDataFrame([(int(k), None if v is None else [float(x) for x in v]) for k, v in rows], "id long, v array<double>")


def brute_force(rows, queries, k):
    keys, values = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    found = {}
    for q in queries:
        scores = values @ values[keys == q][0]
        order = [i for i in np.lexsort((keys, -scores)) if keys[i] != q][:k]
        found[q] = [(int(keys[i]), float(scores[i])) for i in order]
    return found


def collected(result):
    found = {}
    for r in result.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.key, float(r.score)))
    return found


ODD = [(900, None), (901, [1.0, float("nan"), 0, 0, 0, 0, 0, 0]), (902, [float("inf")] * 8), (903, [1.0, 2.0])]


def test_exact_search_with_ties_and_odd_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 8)) for i in range(700)] + [(700 + i, [2] * 8) for i in range(60)] + [(800, [0] * 8)]
    monkeypatch.setattr(blockmax, "SHARD_ROWS", 300)
    items = vectors.usable(table(spark, rows + ODD), "id", "v")
    got = collected(blockmax.top_k(items, items.where("key % 50 = 0"), 5))
    assert got == brute_force(rows, range(0, 801, 50), 5)
    with pytest.raises(ValueError):
        large = items.limit(9).toPandas()
        large["vector"] = [np.array(v) * 1e12 + 1e12 for v in large["vector"]]
        blockmax.search_index(blockmax.build_index(large), large, 5)


def test_exact_search_with_large_values(spark):
    rng = np.random.default_rng(9)
    values = [[int(x) for x in rng.integers(-400_000_000, 400_000_000, 8)] for _ in range(300)]
    values += [[x + 1 for x in values[0]], values[0]]  # scores that differ in their last digits, or not at all
    items = vectors.usable(table(spark, list(enumerate(values))), "id", "v")
    got = {}
    for r in blockmax.top_k(items, items.where("key % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.key, r.score))
    for q in range(0, 302, 50):
        scores = [(-sum(a * b for a, b in zip(values[q], v, strict=True)), i) for i, v in enumerate(values) if i != q]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_graph_search_recall_and_repeated_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8)) * 3
    rows = [(i, centres[i % 12] + rng.normal(size=8) * rng.uniform(0.2, 2)) for i in range(3000)]
    rows += [(3000 + i, [5.0] * 8) for i in range(400)]
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 1500)
    items = vectors.usable(table(spark, [*rows, *[(k + 9000, v) for k, v in ODD], (9999, [0.0] * 8)]), "id", "v")
    got = collected(hnsw.nearest(items, items.where("key % 20 = 0"), 20))
    expected = brute_force(rows, range(0, 3400, 20), 20)
    assert set(got) == set(expected) and all(len(g) == 20 for g in got.values())
    hits = sum(len({k for k, _ in got[q]} & {k for k, _ in expected[q]}) for q in expected)
    assert hits >= 0.95 * 20 * len(expected)
    assert got[3000] == expected[3000]


def test_few_or_no_vectors(spark):
    items = vectors.usable(table(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5])]), "id", "v")
    assert collected(hnsw.nearest(items, items, 20)) == {0: [(1, 0.5)], 1: [(0, 0.5)]}
    empty = vectors.usable(table(spark, [(0, None)]), "id", "v")
    assert hnsw.nearest(empty, empty, 20).count() == blockmax.top_k(empty, empty, 5).count() == 0
