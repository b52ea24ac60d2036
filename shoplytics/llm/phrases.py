"""Frequent phrases and collocations, by Toivonen's sampling method.

A sample proposes phrases. One pass over all texts then counts the proposed phrases and their negative border:
those that are not proposed although everything inside them is. Border phrases are many and nearly all rare, so only
their hashes are exchanged. If part of the border turns out frequent, an expansion pass counts those phrases and all
that hold one of them. As a phrase is never more frequent than its parts, a frequent phrase that the first pass didn't
count holds a frequent border phrase; so the search is closed then. All that is returned has been counted by its words,
never by a hash alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplytics.llm.storage import saved

LONGEST = 4
MIN_COUNT = 30
#: One text in this many is in the sample, where a phrase needs ``SAMPLE_COUNT`` occurrences to be proposed.
SAMPLE_SHARE = 8
SAMPLE_COUNT = 2
#: Every task gets the set of proposals, in which a phrase is one bit that its hash names. The set has about 16 bits
#: for each proposal, but at most these (32 MB). In a crowded set some phrases are counted needlessly; none is missed.
SET_BITS = 1 << 28
_PART_BITS = 1 << 20
#: Only these bits of a phrase's hash are exchanged: more than the set tells apart, and few enough to keep many rows small.
_SENT_BITS = np.uint64((1 << 40) - 1)
#: Bytes of text that a task counts at a time; counting takes many times as much memory.
_TEXT_BYTES = 4 << 20
_BREAK = b"\xff"
#: Lower-cases A-Z and marks the characters that end a piece of text with a byte that UTF-8 never has.
_PIECES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()
_COUNTED = "lang string, phrase string, words int, hash long, n long"


class PhraseSet:
    """A set of phrase hashes in ``size`` bits, a power of two; without bits it holds every phrase."""

    def __init__(self, size: int, bits: np.ndarray | None = None):
        self.size, self.bits = size, bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.ones(len(hashes), dtype=bool)
        at = hashes & np.uint64(self.size - 1)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def with_phrases(self, hashes: DataFrame) -> PhraseSet:
        """This set and the phrases of ``hashes`` (hash), whose bits are put together in parts by many tasks."""
        size = min(_PART_BITS, self.size)

        def part(rows: pd.DataFrame) -> pd.DataFrame:
            bits = np.zeros(size, dtype=np.uint8)
            bits[rows["at"].to_numpy() % size] = 1
            return pd.DataFrame({"part": [int(rows["part"].iloc[0])], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        at = hashes.select(F.col("hash").bitwiseAND(self.size - 1).alias("at")).distinct()
        parts = at.withColumn("part", F.floor(F.col("at") / size).cast("int")).groupBy("part").applyInPandas(part, "part int, bits binary")
        bits = np.zeros(self.size // 8, dtype=np.uint8) if self.bits is None else self.bits.copy()
        for number, found in parts.collect():
            start = number * size // 8
            bits[start:start + size // 8] |= np.frombuffer(found, dtype=np.uint8)
        return PhraseSet(self.size, bits)


def _table(lang: str | None, phrases: list[str] | None, words: int, hashes: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    text = lambda values: pd.Series(values, index=range(len(n)), dtype=object)
    sent = (hashes & _SENT_BITS).view(np.int64) if phrases is None else 0
    return pd.DataFrame({"lang": text(lang), "phrase": text(phrases), "words": words, "hash": sent, "n": n})


def count_phrases(
    texts: list[str], lang: str, longest: int, known: PhraseSet, failures: PhraseSet | None = None
) -> Iterator[pd.DataFrame]:
    """Counts of the phrases in pieces of text, as (lang, phrase, words, hash, n), one table for each length.

    The first pass counts the phrases in ``known`` whose parts are all in it too, and their border by hash alone: with
    neither text nor language, and as one word whatever their length, since equal columns take hardly any room. The
    number of words comes first, as the count of phrases of no words. With ``failures``, it counts instead the phrases
    that hold one of these, if the first pass hasn't."""
    data = _BREAK.join(t.encode("utf-8", "surrogatepass").translate(_PIECES) for t in texts)
    tokens = data.replace(_BREAK, b" \xff ").split()
    numbers = defaultdict(count().__next__, {_BREAK: -1})
    word = np.fromiter(map(numbers.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    size = len(numbers) - 1
    if not size:
        return
    # One object for each different word takes far less memory than one for each place.
    tokens = np.array([*numbers], dtype=object)[word + 1].tolist()
    seed = xxhash.xxh64_intdigest(lang.encode())
    word_hash = np.array([xxhash.xxh64_intdigest(w, seed) for w in numbers if w != _BREAK], dtype=np.uint64)
    start = np.flatnonzero(word >= 0)
    if failures is None:
        yield _table(lang, None, 0, np.zeros(1, dtype=np.uint64), np.array([len(start)]))
    # For each place in the text: the number of the phrase that begins there, whether the first pass counts it, and
    # whether it holds a failure.
    code, hashes = word[start], np.zeros(1, dtype=np.uint64)
    inside, failed = np.ones(len(start), dtype=bool), np.zeros(len(start), dtype=bool)
    for words in range(1, longest + 1):
        kinds, first, kind, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        at = start[first]
        hashes = hashes[kinds // size if words > 1 else np.zeros(len(kinds), dtype=np.int64)] * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= word_hash[word[at + words - 1]]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        counted = inside[first] & known.has(hashes)
        holds = failed[first] | failures.has(hashes) if failures else np.zeros(len(kinds), dtype=bool)
        some = np.flatnonzero(holds & ~counted if failures else counted)
        if len(some):
            text = [b" ".join(tokens[i:i + words]).decode() for i in at[some].tolist()] if known.bits is not None else None
            yield _table(lang, text, words, hashes[some], n[some])
        if not failures and not counted.all():
            yield _table(None, None, 1, hashes[~counted], n[~counted])
        if words == longest:
            return
        # A phrase can be frequent only if it and the one that begins a word later can be.
        number, inside, failed = (np.full(len(word) + 1, x) for x in (-1, False, False))
        grows = (counted | holds)[kind]
        number[start[grows]] = kind[grows]
        inside[start], failed[start] = counted[kind], holds[kind]
        start = start[grows]
        start = start[number[start + 1] >= 0]
        if not len(start):
            return
        code = number[start] * size + word[start + words]
        inside, failed = inside[start] & inside[start + 1], failed[start] | failed[start + 1]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language, a bounded number of bytes at a time (a longer text comes alone)."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            some, size = [], 0
            for text in texts:
                if some and size + len(text) > _TEXT_BYTES:
                    yield lang, some
                    some, size = [], 0
                some.append(text)
                size += len(text)
            yield lang, some


def _counts(texts: DataFrame, longest: int, known: PhraseSet, failures: PhraseSet | None = None) -> DataFrame:
    """The counts of ``count_phrases`` over all ``texts`` (lang, text)."""

    def count_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, some in _chunks(batches):
            yield from count_phrases(some, lang, longest, known, failures)

    found = texts.mapInPandas(count_all, _COUNTED)
    return found.groupBy("lang", "phrase", "words", "hash").agg(F.sum("n").alias("n"))


def _proposals(sample: DataFrame, longest: int, sample_count: int) -> DataFrame:
    """Hashes of the phrases that occur ``sample_count`` times in the sample; only hashes are exchanged."""
    everything = PhraseSet(SET_BITS)

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, some in _chunks(batches):
            for found in count_phrases(some, lang, longest, everything):
                yield found[["hash", "n"]]

    return sample.mapInPandas(hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= sample_count)


def frequent_phrases(
    docs: DataFrame, text: str, lang: str, longest: int = LONGEST, min_count: int = MIN_COUNT,
    sample_share: int = SAMPLE_SHARE, sample_count: int = SAMPLE_COUNT, set_bits: int = SET_BITS,
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``min_count`` times in the texts of a language,
    as (lang, phrase, words, n), and the number of all words of each language as (lang, total).

    The sample decides how much the two passes over all texts have to count, but not the result.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where(F.length("text") > 0)
    sample = texts.sample(1 / sample_share, seed=1)
    proposals = saved(_proposals(sample, longest - 1, sample_count))
    size = min(set_bits, 1 << max((16 * proposals.count()).bit_length(), 10))
    known = PhraseSet(size).with_phrases(proposals)
    found = saved(_counts(texts, longest, known).where((F.col("n") >= min_count) | (F.col("words") == 0)))
    totals = found.where(F.col("words") == 0).select("lang", F.col("n").alias("total"))
    frequent = found.where(F.col("phrase").isNotNull())
    border = found.where(F.col("phrase").isNull() & (F.col("words") > 0))
    if not border.isEmpty():
        failures = PhraseSet(size).with_phrases(border)
        frequent = frequent.unionByName(saved(_counts(texts, longest, known, failures).where(F.col("n") >= min_count)))
    return frequent.select("lang", "phrase", "words", "n"), totals


def _joined(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, text: str, lang: str, top: int = 2000, longest: int = LONGEST, min_count: int = MIN_COUNT,
    contained: int = 80, sample_share: int = SAMPLE_SHARE,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line ends, and pieces into words at spaces
    and tabs. A phrase has 2 to ``longest`` words of one piece and occurs ``a`` >= ``min_count`` times. Cut in two
    parts that occur ``l`` and ``r`` times, it scores the whole part of 2,000,000 a / (l + r), at its weakest cut
    (the first of equal ones). Phrases that are part of a longer one in ``contained`` per cent of their places are
    left out. ``n`` is the number of words of the language. Ties go to the more frequent phrase, then to the first
    in byte order.

    Null texts are empty; a null language is ``und``. Repeated rows count each time. An empty table gives no rows.
    """
    frequent, totals = frequent_phrases(docs, text, lang, longest, min_count, sample_share)
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    split = F.split("phrase", " ")
    phrases = frequent.where(F.col("words") > 1)
    cuts = phrases.select(
        "lang", "phrase", F.col("n").alias("a"), split.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    ).select(
        "lang", "phrase", "a", "cut", _joined(F.col("w"), 1, F.col("cut")).alias("left"),
        _joined(F.col("w"), F.col("cut") + 1, F.size("w") - F.col("cut")).alias("right"),
    )
    part = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    )
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("s"))
    # A phrase one word longer is at least as frequent as any other that holds this one.
    inside = phrases.where(F.col("words") > 2).select(
        "lang", F.explode(F.array(_joined(split, 1, F.col("words") - 1), _joined(split, 2, F.col("words") - 1))).alias("phrase"), "n"
    ).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.select("lang", "phrase", "s.*").join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * contained)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
