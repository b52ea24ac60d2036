"""Exact top-k search by inner product over integer term weights, with block-at-a-time pruning."""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplytics.llm.vectors import best_rows, matrix, sharded_search

SHARD_ROWS = 16_384
BLOCK_ROWS = 64
#: Inner products up to this size are exact in double precision, whatever the order of additions.
EXACT = 2**53


def build_index(shard: pd.DataFrame) -> bytes:
    """Forward index of a shard: its documents in blocks of neighbours, with each block's greatest and
    least weight of every term. Blocks follow the signs of the weights that vary most, so that documents
    with like weights share one and its bounds are tight."""
    shard = shard.sort_values("key", ignore_index=True)
    weights = matrix(shard["vector"])
    widest = np.argsort(-weights.var(axis=0), kind="stable")[:16]
    above = weights[:, widest] > np.median(weights[:, widest], axis=0)
    order = np.lexsort([shard["key"], *above.T[::-1]])
    weights, keys = weights[order], shard["key"].to_numpy()[order]
    edges = np.arange(0, len(keys), BLOCK_ROWS)
    out = io.BytesIO()
    np.savez(out, keys=keys, weights=weights, most=np.maximum.reduceat(weights, edges), least=np.minimum.reduceat(weights, edges))
    return out.getvalue()


def search_index(index: bytes, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best documents of a shard for each query.

    A query's blocks are taken in order of their bounds, the greatest score that their documents could
    have. Once a bound is below the k-th score found, no later block can change the result.

    Scores that double precision might round are computed in 64-bit integers, which takes longer. Weights so large
    that a score could pass 64 bits are an error.
    """
    with np.load(io.BytesIO(index)) as file:
        keys, weights, most, least = (file[n] for n in ("keys", "weights", "most", "least"))
    terms, ids = matrix(queries["vector"]), queries["key"].to_numpy()
    greatest = np.abs(terms).sum(axis=1).max() * np.abs(weights).max()
    if greatest >= 2.0**63:
        raise ValueError("weights are so large that scores could pass 64 bits")
    nothing = -np.inf
    if greatest >= EXACT:
        terms, weights, most, least = (x.astype(np.int64) for x in (terms, weights, most, least))
        nothing = -np.iinfo(np.int64).max
    bounds = np.maximum(terms, 0) @ most.T + np.minimum(terms, 0) @ least.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(ids), nothing, dtype=weights.dtype)
    best = np.full((len(ids), k), nothing, dtype=weights.dtype)
    found = []
    open_ = np.arange(len(ids))
    for turn in range(order.shape[1]):
        block = order[open_, turn]
        open_ = open_[bounds[open_, block] >= kth[open_]]
        if not len(open_):
            break
        block = order[open_, turn]
        for b in np.unique(block):
            rows = open_[block == b]
            span = slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS)
            scores = terms[rows] @ weights[span].T
            scores[ids[rows][:, None] == keys[span][None, :]] = nothing
            q, d = np.nonzero((scores >= kth[rows][:, None]) & (scores > nothing))
            found.append((ids[rows][q], keys[span][d], scores[q, d]))
            merged = np.concatenate([best[rows], scores], axis=1)
            best[rows] = -np.partition(-merged, k - 1, axis=1)[:, :k]
            kth[rows] = best[rows].min(axis=1)
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, dtype=np.int64)] * 3
    return best_rows(columns[0], columns[1], columns[2].astype(np.int64), k)


def top_k(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents with the greatest integer inner product for each query: query_id, rank, key,
    score. Both tables are (key, vector) with whole numbers as components; a query is never its own
    result. Ties go to the smaller key; an empty side gives no rows."""
    shards = documents.count() // SHARD_ROWS + 1
    placed = documents.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
    return sharded_search(placed, queries, shards, build_index, lambda i, q: search_index(i, q, k), k, "long")
