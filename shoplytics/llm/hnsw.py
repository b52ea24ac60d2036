"""Approximate nearest neighbours by inner product: a hierarchical navigable small-world graph per shard."""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shoplytics.llm.vectors import best_rows, matrix, sharded_search

SHARD_ROWS = 8192
#: Links of a node; the lowest layer has twice as many.
LINKS = 16
#: Nodes that a search keeps in view while the graph is built and while it is searched.
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
_BATCH = 256


def _search_layer(points: np.ndarray, links: np.ndarray, targets: np.ndarray, entry: np.ndarray, width: int):
    """Beam search for all ``targets`` at once: ids and scores, best first, -1 where fewer were found.
    ``links`` is the layer's flat neighbour array, one row per node, padded with -1."""
    rows = np.arange(len(targets))
    ids = np.full((len(targets), width), -1)
    scores = np.full((len(targets), width), -np.inf, dtype=points.dtype)
    closed = np.ones_like(ids, dtype=bool)
    seen = np.zeros((len(targets), len(points)), dtype=bool)
    ids[:, 0], scores[:, 0], closed[:, 0] = entry, np.einsum("qd,qd->q", points[entry], targets), False
    seen[rows, entry] = True
    while True:
        open_ = np.where(closed[rows], -np.inf, scores[rows])
        at = open_.argmax(axis=1)
        going = open_[np.arange(len(rows)), at] > -np.inf
        rows, at = rows[going], at[going]
        if not len(rows):
            break
        closed[rows, at] = True
        near = links[ids[rows, at]]
        fresh = (near >= 0) & ~seen[rows[:, None], near]
        seen[rows[:, None], np.where(fresh, near, ids[rows, at][:, None])] = True
        reached = np.where(fresh, np.einsum("qmd,qd->qm", points[near], targets[rows]), -np.inf)
        all_scores = np.concatenate([scores[rows], reached], axis=1)
        keep = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        take = lambda old, new, keep=keep: np.take_along_axis(np.concatenate([old, new], axis=1), keep, axis=1)
        ids[rows] = take(ids[rows], np.where(fresh, near, -1))
        closed[rows] = take(closed[rows], ~fresh)
        scores[rows] = np.take_along_axis(all_scores, keep, axis=1)
    order = np.argsort(-scores, axis=1)
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)


def _spread_links(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` links for each of ``nodes``: its nearest candidates, without those that are nearer
    to a link already chosen, so that links lead in different directions; the nearest of the rest fill up."""
    close = np.einsum("nmd,nd->nm", points[candidates], points[nodes])
    close[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
    order = np.argsort(-close, axis=1, kind="stable")
    candidates, close = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(close, order, axis=1)
    repeated = np.zeros_like(candidates, dtype=bool)
    for i in range(1, candidates.shape[1]):
        repeated[:, i] = (candidates[:, :i] == candidates[:, i:i + 1]).any(axis=1)
    close[repeated] = -np.inf
    between = np.einsum("nmd,nkd->nmk", points[candidates], points[candidates])
    chosen = np.zeros_like(candidates, dtype=bool)
    for i in range(candidates.shape[1]):
        hidden = (chosen & (between[:, i] > close[:, i:i + 1])).any(axis=1)
        chosen[:, i] = ~hidden & (close[:, i] > -np.inf) & (chosen.sum(axis=1) < count)
    rank = np.where(chosen, 0, np.where(close > -np.inf, 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :count]
    found = np.take_along_axis(np.where(rank < 2, candidates, -1), first, axis=1)
    return np.pad(found, ((0, 0), (0, count - found.shape[1])), constant_values=-1)


def _build_layer(points: np.ndarray, members: np.ndarray, entries: np.ndarray, count: int) -> np.ndarray:
    """Neighbour array of one layer; ``members`` are inserted in batches, each node searching from its
    entry (from the layer above) among those inserted before, and among its batch."""
    links = np.full((len(points), count), -1)
    for begin in range(0, len(members), _BATCH):
        batch = members[begin:begin + _BATCH]
        found = np.repeat(batch[None, :], len(batch), axis=0)
        if len(batch) > BUILD_WIDTH:
            inner = points[batch] @ points[batch].T
            found = batch[np.argpartition(-inner, BUILD_WIDTH // 2, axis=1)[:, :BUILD_WIDTH // 2 + 1]]
        if begin:
            start = np.where(np.isin(entries[begin:begin + _BATCH], members[:begin]), entries[begin:begin + _BATCH], members[0])
            found = np.concatenate([found, _search_layer(points, links, points[batch], start, BUILD_WIDTH)[0]], axis=1)
        links[batch] = _spread_links(points, batch, found, count)
        source, slot = np.nonzero(links[batch] >= 0)
        back = pd.DataFrame({"node": links[batch][source, slot], "new": batch[source]})
        back["turn"] = back.groupby("node").cumcount()
        nodes, at = np.unique(back["node"], return_inverse=True)
        more = np.full((len(nodes), min(int(back["turn"].max()) + 1, 2 * count) if len(back) else 0), -1)
        near = back["turn"].to_numpy() < more.shape[1]
        more[at[near], back["turn"].to_numpy()[near]] = back["new"].to_numpy()[near]
        if len(nodes):
            links[nodes] = _spread_links(points, nodes, np.concatenate([links[nodes], more], axis=1), count)
    return links


def _with_equal_norms(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with one more component that gives all the same norm: the largest inner product with
    a query, whose extra component is zero, is then also the nearest point."""
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def build_index(shard: pd.DataFrame) -> bytes:
    """The graph of a shard's distinct vectors. A sixteenth of the nodes of a layer are also in the next."""
    vectors = matrix(shard["vector"])
    points = _with_equal_norms(vectors)
    height = np.minimum(np.random.default_rng(7).geometric(1 - 1 / LINKS, len(points)) - 1, 4)
    height[0] = height.max()
    layers, tops = [], []
    for level in range(height.max(), -1, -1):
        members = np.flatnonzero(height >= level)
        entry = np.zeros(len(members), dtype=np.int64)
        for links in layers:
            entry = _search_layer(points, links, points[members], entry, 4)[0][:, 0]
        layers.append(_build_layer(points, members, entry, LINKS * (2 if level == 0 else 1)))
        tops.append(level)
    owners = shard["keys"].to_numpy()
    out = io.BytesIO()
    np.savez(
        out, vectors=vectors, layers=np.array([np.pad(x, ((0, 0), (0, 2 * LINKS - x.shape[1])), constant_values=-1) for x in layers], dtype=np.int32),
        keys=np.concatenate(owners), ends=np.cumsum([len(o) for o in owners]),
    )
    return out.getvalue()


def search_index(index: bytes, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Up to ``k`` neighbours in a shard for each query, with scores in double precision."""
    with np.load(io.BytesIO(index)) as file:
        vectors, layers, keys, ends = (file[n] for n in ("vectors", "layers", "keys", "ends"))
    points = _with_equal_norms(vectors)
    parts = []
    for begin in range(0, len(queries), _BATCH):
        block = queries.iloc[begin:begin + _BATCH]
        targets = matrix(block["vector"])
        flat = np.column_stack([targets, np.zeros(len(targets))]).astype(np.float32)
        entry = np.zeros(len(targets), dtype=np.int64)
        for links in layers[:-1]:
            entry = _search_layer(points, links, flat, entry, 4)[0][:, 0]
        near, _ = _search_layer(points, layers[-1], flat, entry, max(SEARCH_WIDTH, 2 * k))
        q, slot = np.nonzero(near >= 0)
        node = near[q, slot]
        scores = np.einsum("nd,nd->n", vectors[node], targets[q])
        sizes = np.diff(ends, prepend=0)[node]
        member = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = keys[np.repeat(ends[node] - sizes, sizes) + member]
        parts.append(best_rows(np.repeat(block["key"].to_numpy()[q], sizes), found, np.repeat(scores, sizes), k))
    return pd.concat(parts)


def nearest(items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` items with the largest inner product for each query: query_id, rank, key, score.

    Both tables are (key, vector); zero vectors take no part and a query is never its own result. Equal
    vectors are one node of the graph. It carries their ``k + 1`` smallest keys, all that a result with
    ties to the smaller key can show, so a vector that very many rows share costs no more than another.
    """
    zero = lambda df: df.where(F.exists("vector", lambda c: c != 0))
    order = Window.partitionBy("vector").orderBy("key")
    distinct = (
        zero(items).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    )
    shards = items.count() // SHARD_ROWS + 1
    placed = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return sharded_search(placed, zero(queries), shards, build_index, lambda i, q: search_index(i, q, k), k, "double")
