"""Sharing a vector search between tasks: shards of vectors, blocks of queries, merged results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shoplytics.llm.storage import saved

#: Queries that one task answers at a time.
QUERY_BLOCK = 4096


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector) of the rows that can take part: neither is null, all components are finite numbers,
    and the vector is as long as most are."""
    x = F.col("vector")
    kept = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("key").isNotNull() & x.isNotNull() & (F.size(x) > 0)
        & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    )
    lengths = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("vector") == (lengths["n"] if lengths else 0))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def sharded_search(
    items: DataFrame, queries: DataFrame, shards: int, build: Callable[[pd.DataFrame], bytes],
    search: Callable[[bytes, pd.DataFrame], pd.DataFrame], k: int, score_type: str,
) -> DataFrame:
    """The ``k`` best of ``items`` for each of ``queries`` (key, vector): query_id, rank, key, score.

    ``items`` has a column ``shard`` below ``shards``. ``build`` makes a shard's index, which is stored;
    ``search`` gets one index and one block of queries and returns up to ``k`` rows (query_id, key, score)
    for each. Higher scores come first, ties go to the smaller key. No task holds more than a shard and a
    block of queries.
    """
    indexes = saved(items.groupBy("shard").applyInPandas(
        lambda shard: pd.DataFrame({"shard": [int(shard["shard"].iloc[0])], "index": [build(shard)]}), "shard int, index binary"
    ))
    blocks = queries.count() // QUERY_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = indexes.select("shard", "index", every(blocks).alias("block"))
    right = queries.select(
        "key", "vector", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard")
    )
    schema = f"query_id long, key long, score {score_type}"

    def answer(index: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if index.empty or block.empty:
            return pd.DataFrame({"query_id": [], "key": [], "score": []})
        return search(index["index"].iloc[0], block)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(answer, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "key", "score"
    )


def best_rows(query_ids: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query, from flat arrays that leave out the query itself."""
    own = query_ids != keys
    query_ids, keys, scores = query_ids[own], keys[own], scores[own]
    order = np.lexsort((keys, -scores, query_ids))
    query_ids, keys, scores = query_ids[order], keys[order], scores[order]
    first = np.searchsorted(query_ids, query_ids)
    top = np.arange(len(keys)) - first < k
    return pd.DataFrame({"query_id": query_ids[top], "key": keys[top], "score": scores[top]})
