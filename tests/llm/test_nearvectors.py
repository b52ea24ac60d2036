"""Near-duplicate vectors against all pairs compared one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from shoplytics.llm.nearvectors import near_duplicate_vectors


def table(spark, rows, number=T.DoubleType()):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("v", T.ArrayType(number)), T.StructField("links", T.StringType()),
    ])
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], "x") for k, v in rows], schema)


def all_pairs(rows, cosine):
    """Links and smallest reachable key of each row, from the whole table of cosines."""
    keys, x = [k for k, _ in rows], np.array([v for _, v in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    least = np.array(keys)
    while True:
        lower = np.minimum(least, np.where(near, least, max(keys) + 1).min(axis=1))
        if np.array_equal(lower, least):
            return {k: (int(n), int(c)) for k, n, c in zip(keys, near.sum(axis=1), least, strict=True)}
        least = lower


def found(result):
    rows = result.collect()
    assert len({r.key for r in rows}) == len(rows)
    return {r.key: (r.links, r.component) for r in rows}


@pytest.mark.parametrize("range_rows", [50, 10_000])
@pytest.mark.parametrize("number", [T.FloatType(), T.DoubleType()])
def test_links_and_groups_equal_those_of_all_pairs(spark, range_rows, number):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 12))
    vectors = [centres[i % 30] + rng.normal(size=12) * rng.uniform(0.05, 0.6) for i in range(400)]
    vectors += [np.r_[1.0, np.zeros(10), x] for x in np.linspace(0, 3, 60)]  # a chain with one crowded coordinate
    vectors += [np.full(12, 0.5)] * 80 + [np.arange(12) * 1e15, np.arange(12) * 1e-15]
    rows = [(900 - i, v.astype(np.float32)) for i, v in enumerate(vectors)]
    got = found(near_duplicate_vectors(table(spark, rows, number), "id", "v", range_rows=range_rows))
    assert got == all_pairs(rows, 0.9)


def test_vectors_without_a_direction_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, None), (3, []), (4, [0.0, 0.0]), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0])]
    good = [(10, [1.0, 0.0]), (11, [2.0, 0.1]), (12, [-1.0, 0.0]), (13, [1.0, 0.0, 0.0])]
    got = found(near_duplicate_vectors(table(spark, odd + good), "id", "v"))
    assert got == {k: (0, k) for k, _ in odd} | {10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}
    assert found(near_duplicate_vectors(table(spark, odd), "id", "v")) == {k: (0, k) for k, _ in odd}
    assert found(near_duplicate_vectors(table(spark, []), "id", "v")) == {}


def test_repeated_rows_and_null_keys(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1])]
    got = sorted((r.key or 0, r.links, r.component) for r in near_duplicate_vectors(table(spark, rows), "id", "v").collect())
    assert got == [(0, 2, 1), (1, 2, 1), (1, 2, 1)]
