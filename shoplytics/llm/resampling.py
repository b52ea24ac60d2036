"""Drawing the documents that resemble a target text collection, by importance resampling.

Texts are seen as bags of hashed word runs. A bucket's gain is the log ratio of its frequency in the target to
that in the documents; a document's weight is its mean gain. Gumbel noise on the weights turns taking the highest
scores into drawing without replacement, with chances in proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shoplytics.llm.ranking import ranked
from shoplytics.llm.storage import saved

BUCKETS = 10_000
LONGEST_RUN = 2
_SLICE = 1 << 20
#: Lower-cases A-Z and turns every other ASCII character that is neither letter nor digit into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_buckets(text: str | None, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of a text as (number of words, buckets of the runs of 1 to ``longest`` words that end in the slice).

    A run's bucket is the CRC-32 of its words, joined by spaces. The checksum of a longer run goes on from that of
    the shorter one."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)
    before: list[bytes] = []
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _SLICE)
        end = len(data) if end < 0 else end
        new = data[start:end].split()
        words = before + new
        spaced = [b" " + w for w in words]
        sums = list(map(crc32, words))
        found = sums[len(before):]
        for more in range(1, longest):
            sums = list(map(crc32, spaced[more:], sums))
            found += sums[max(len(before) - more, 0):]
        yield len(new), np.array(found, dtype=np.int64) % buckets
        before = words[-(longest - 1):] if longest > 1 else []
        start = end


def bucket_counts(texts: DataFrame, text: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. A task sends one row for each bucket it met."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                for _, found in feature_buckets(value, buckets, longest):
                    counts += np.bincount(found, minlength=buckets)
        met = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": met, "n": counts[met]})

    counts = np.zeros(buckets, dtype=np.int64)
    found = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``source``, each bucket counted
    once more than it was met, rounded down."""
    buckets, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_source + buckets) / ((s + 1.0) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ], dtype=np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down: a number that a hash of seed and key fixes."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, key: str, text: str, target_text: str, percent: int = 25, min_words: int = 20,
    seed: int = 7, buckets: int = BUCKETS, longest: int = LONGEST_RUN,
) -> DataFrame:
    """Every row of ``docs`` as (key, n_features, weight, score, rank). The ``percent`` of the rows with at least
    ``min_words`` words that score highest have ranks 1, 2, 3 ..., ties going to the smaller key; others have none.

    Words are runs of letters, digits and non-ASCII characters. A null text has no words; a text without words has
    weight 0. Repeated rows are drawn each for itself. Null keys are scored as the empty key and come last among
    ties. With an empty ``target`` the rarer features weigh more; an empty ``docs`` gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, target_text, buckets, longest))

    @F.pandas_udf("words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = features = total = 0
            for new, found in feature_buckets(value, buckets, longest):
                words, features, total = words + new, features + len(found), total + int(gains[found].sum())
            rows.append((words, features, total // features if features else 0))
        return pd.DataFrame(rows, columns=["words", "n_features", "weight"], dtype="int64")

    weighed = docs.select(F.col(key).alias("key"), weigh(F.col(text)).alias("found"))
    scored = saved(weighed.select("key", "found.*").withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed)))
    enough = scored.where(F.col("words") >= min_words)
    drawn = enough.count() * percent // 100
    columns = ["key", "n_features", "weight", "score"]
    order = ranked(enough.select(*columns), "score", "key")
    return order.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(F.col("words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
