"""SimHash fingerprints of texts, and near-duplicate groups of fingerprints by pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplytics.llm.storage import saved
from shoplytics.operators.components import connected_components

HASH_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SLICE = 1 << 20


def _word_runs(text: bytes, keep: int) -> Iterator[list[bytes]]:
    """The words of ``text`` in runs of bounded size; each run begins with the last ``keep`` words of
    the one before, so that shingles across the cut are made exactly once."""
    tail: list[bytes] = []
    start = 0
    while start < len(text):
        end = start + _SLICE
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = tail + text[start:end].split()
        if len(words) > keep:
            yield words
            tail = words[len(words) - keep:] if keep else []
        else:
            tail = words
        start = end


def text_fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text as an unsigned number.

    Features are the XXH64 values of its word shingles, repeats included, after lower-casing A-Z; words
    are runs without ASCII white space. A text with fewer words than a shingle has one feature, all its
    words; a text without words, or null, has fingerprint zero. A bit is set if more than half of the
    features have it.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)
    ones = np.zeros(64, dtype=np.int64)
    total = 0
    digest = xxhash.xxh64_intdigest
    for words in _word_runs(data, shingle - 1):
        hashes = [digest(b" ".join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(shingle)), strict=False)]
        for i in range(0, len(hashes), 65536):
            bits = np.unpackbits(np.array(hashes[i:i + 65536], dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        words = data.split()
        return digest(b" ".join(words), HASH_SEED) if words else 0
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """(key, fingerprint) of every row of ``docs``, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(key).alias("key"), simhash(F.col(text)).alias("fingerprint"))


def _block_masks(distance: int) -> list[int]:
    """Masks that keep two of ``distance + 2`` equal blocks of 64 bits. Values that differ in at most
    ``distance`` bits leave two blocks untouched, so they agree under at least one mask."""
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    signed = (x | y for x, y in combinations(blocks, 2))
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_groups(
    prints: DataFrame, distance: int, verify: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """(node, component) of all nodes with a link, for ``prints`` (node, fingerprint), one row per node.

    Nodes link when their fingerprints differ in at most ``distance`` bits and ``verify`` keeps the link.
    Nulls link to nothing. Every node is put into one bucket per mask of ``_block_masks``.
    """
    masks = _block_masks(distance)
    return bucket_groups(
        prints.where(F.col("node").isNotNull() & F.col("fingerprint").isNotNull())
        .select(
            "node", "fingerprint",
            F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("band", "block"),
        ),
        lambda a, b: bits_apart(a, b) <= distance, verify,
    )


def bucket_groups(
    buckets: DataFrame, alike: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """(node, component) of all nodes with a link, for ``buckets`` (node, fingerprint, band, block).

    Nodes link when they share a bucket (band, block), ``alike`` holds for their fingerprints and
    ``verify``, which gets a table of links (a, b) and returns those that hold, keeps the link.

    Links are found in two steps, so that
    a bucket full of near copies yields a number of rows in proportion to its nodes: first each node is
    compared with two nodes of its bucket that a hash picks, two of the links found for it are taken, and
    all are contracted to components; then only pairs of a bucket that are still in different components
    are made. Links inside a component change nothing, so no link between components is lost.
    """
    bucket = Window.partitionBy("band", "block")
    pick = F.struct(F.xxhash64("band", "node").alias("h"), "node", "fingerprint")
    near = lambda hub: (hub["node"] != F.col("node")) & alike(hub["fingerprint"], F.col("fingerprint"))
    crowded = saved(
        buckets.select(
            "*", F.min(pick).over(bucket).alias("low"), F.max(pick).over(bucket).alias("high"),
            F.count(F.lit(1)).over(bucket).alias("n"),
        )
        .where((F.col("low.node") != F.col("high.node")) & (
            (F.col("n") > 2) | alike(F.col("low.fingerprint"), F.col("high.fingerprint"))))
        .select(
            "node", "fingerprint", "band", "block",
            F.transform(F.filter(F.array("low", "high"), near), lambda hub: hub["node"]).alias("hubs"),
        )
    )
    hubs = crowded.where(F.size("hubs") > 0).groupBy("node").agg(
        F.min(F.array_min("hubs")).alias("least"), F.max(F.array_max("hubs")).alias("most"))
    keep = verify or (lambda links: links)
    ordered = lambda links: links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    tried = saved(ordered(hubs.select(F.col("node").alias("a"), F.explode(F.array("least", "most")).alias("b"))))
    first = saved(connected_components(keep(tried)))

    placed = crowded.join(first, "node", "left").select(
        "band", "block", "node", "fingerprint", F.coalesce("component", "node").alias("component")
    )
    mixed = placed.groupBy("band", "block").agg(
        F.min("component").alias("least"), F.max("component").alias("most")
    ).where(F.col("least") != F.col("most")).select("band", "block")
    open_ = saved(placed.join(mixed, ["band", "block"], "left_semi"))
    left, right = open_.alias("l"), open_.alias("r")
    rest = left.join(
        right,
        (F.col("l.band") == F.col("r.band")) & (F.col("l.block") == F.col("r.block"))
        & (F.col("l.component") < F.col("r.component"))
        & alike(F.col("l.fingerprint"), F.col("r.fingerprint")),
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    own = lambda side: F.coalesce(F.col(f"{side}.component"), F.col(f"k.{side[1:]}"))
    links = keep(ordered(rest).join(tried, ["a", "b"], "left_anti")).alias("k")
    bridges = (
        links.join(first.alias("_a"), F.col("k.a") == F.col("_a.node"), "left")
        .join(first.alias("_b"), F.col("k.b") == F.col("_b.node"), "left")
        .select(own("_a").alias("a"), own("_b").alias("b"))
    )
    second = connected_components(bridges).select(F.col("node").alias("component"), F.col("component").alias("final"))
    joined = first.join(second, "component", "left").select(
        "node", F.coalesce("final", "component").alias("component")
    )
    lone = second.join(first, "component", "left_anti").select(
        F.col("component").alias("node"), F.col("final").alias("component")
    )
    return joined.unionByName(lone)


def near_duplicate_documents(
    docs: DataFrame, key: str, text: str, shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Every row of ``docs`` as (key, fingerprint, component): the component is the smallest key that can
    be reached over links of at most ``distance`` differing fingerprint bits, the row's own included.

    Equal fingerprints are merged before anything is compared, so thousands of exact copies cost as much
    as one. Null and empty texts have fingerprint zero and link like any other. A null key is never the
    smallest; a group that holds only null keys has a null component. An empty table gives no rows.
    """
    prints = saved(fingerprints(docs, key, text, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    groups = saved(near_groups(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = placed.groupBy("group").agg(F.min("least").alias("component"))
    by_print = placed.join(smallest, "group").select("fingerprint", "component")
    return prints.join(by_print, "fingerprint").select("key", "fingerprint", "component")
