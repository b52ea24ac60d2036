"""Toxicity scores from a learned lexicon that is matched with spelling errors, in context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shoplytics.llm.storage import saved

WORD = re.compile(r"[^\W_]+(?:[@$*][^\W_]+)*")
#: A quotation of any length within a line. An opening mark that isn't closed before the next one opens nothing.
QUOTED = re.compile(r'"[^"\n]++"|“[^“”\n]++”|«[^«»\n]++»|„[^„“\n]++“')
#: Rows of a table of labels that a model learns from at most; a hash of the key picks them.
TRAINING_ROWS = 20_000
#: Terms of a lexicon at most, those that mark toxic texts most.
LEXICON_SIZE = 500
#: Ordinary words at most, the most frequent ones, that are told from misspelled terms.
LOOK_ALIKES = 10_000
#: Words around a term that are scored together.
WINDOW = 25
#: Terms of at least this length are also found with one letter wrong, missing or too many.
FUZZY_LENGTH = 5
STEM_LENGTHS = range(4, 9)
_CACHED_WORDS = 300_000
FEATURES = 7


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or with ``stem`` the beginning of longer words."""

    text: str
    stem: bool
    weight: float


class FuzzyLexicon:
    """Levenshtein automata of all terms at once, run along the lexicon's trie.

    A state is the set of (trie node, edits so far) that a word's letters can have reached. States are
    made when a word first needs them and kept, so that a word costs one table lookup a letter.
    """

    def __init__(self, terms: Iterable[Term]):
        self.terms = list(terms)
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[Term]] = [[]]
        self.slack = [0]
        for term in self.terms:
            edits = int(not term.stem and len(term.text) >= FUZZY_LENGTH)
            node = 0
            self.slack[0] = max(self.slack[0], edits)
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.slack.append(0)
                node = self.children[node][letter]
                self.slack[node] = max(self.slack[node], edits)
            self.ends[node].append(term)
        self.letters = {letter for node in self.children for letter in node}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.stems: list[float] = []
        self.words: list[tuple[float, bool] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        todo = list(reached)
        for node, edits in todo:
            if edits < self.slack[node]:
                more = {(child, edits + 1) for child in self.children[node].values()} - reached
                reached |= more
                todo += more
        state = frozenset((node, edits) for node, edits in reached if edits <= self.slack[node])
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ended = [(t, edits) for node, edits in state for t in self.ends[node]]
            self.stems.append(max((t.weight for t, edits in ended if t.stem and not edits), default=0.0))
            self.words.append(max(
                ((t.weight, not edits) for t, edits in ended if not t.stem and edits <= (len(t.text) >= FUZZY_LENGTH)),
                key=lambda hit: (hit[1], hit[0]), default=None,
            ))
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            exact = self.children[node].get(letter)
            if exact is not None:
                reached.add((exact, edits))
            if edits < self.slack[node]:
                reached.add((node, edits + 1))
                reached |= {(child, edits + 1) for child in self.children[node].values()}
        return self._state(reached)

    def match(self, word: str) -> tuple[float, bool] | None:
        """Weight of the best term that ``word`` is or begins with, and whether it is spelled exactly."""
        state, stem = self.start, 0.0
        for letter in word:
            letter = letter if letter in self.letters else ""
            following = self.moves[state].get(letter)
            if following is None:
                following = self.moves[state][letter] = self._move(state, letter)
            state = following
            if not self.states[state]:
                break
            if self.stems[state] > stem:
                stem = self.stems[state]
        found = self.words[state]
        if stem and (found is None or not found[1] or found[0] < stem):
            return stem, True
        return found


@dataclass
class ToxicityModel:
    """What scoring needs: the lexicon, ordinary words that only look like misspellings, and the
    coefficients of a logistic regression on the context features."""

    terms: list[Term] = field(default_factory=list)
    ordinary: frozenset[str] = frozenset()
    mean: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    scale: np.ndarray = field(default_factory=lambda: np.ones(FEATURES))
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-2.0] + [0.0] * FEATURES))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = self.coefficients[0] + ((features - self.mean) / self.scale) @ self.coefficients[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class ContextScorer:
    """Features of whole texts under one model; keeps the words it has matched, up to a fixed number."""

    def __init__(self, model: ToxicityModel):
        self.lexicon = FuzzyLexicon(model.terms)
        self.ordinary = model.ordinary
        self.seen: dict[str, tuple[float, bool] | None] = {}

    def _hit(self, word: str) -> tuple[float, bool] | None:
        found = self.lexicon.match(word)
        if found and not found[1] and word in self.ordinary:
            found = None
        if len(self.seen) >= _CACHED_WORDS:
            self.seen.clear()
        self.seen[word] = found
        return found

    def features(self, text: str | None) -> list[float]:
        """Weight of the worst window, of the text, per word, distinct terms, misspelled terms and
        quoted terms, and the length. Quoted terms count by themselves, outside the windows, so that
        reporting an insult can be weighed differently from uttering it."""
        lowered = (text or "").lower()
        words = WORD.findall(lowered)
        seen, hit = self.seen, self._hit
        hits = [(i, found) for i, w in enumerate(words) if (found := seen[w] if w in seen else hit(w))]
        if not hits:
            return [0.0] * (FEATURES - 1) + [np.log1p(len(words))]
        quoted: set[int] = set()
        spans = [m.span() for m in QUOTED.finditer(lowered)]
        if spans:
            starts = [m.start() for m in WORD.finditer(lowered)]
            ends = np.array([b for _, b in spans])
            for i, _ in hits:
                at = int(np.searchsorted(ends, starts[i], side="right"))
                if at < len(spans) and spans[at][0] <= starts[i]:
                    quoted.add(i)
        open_ = [(i, weight, exact) for i, (weight, exact) in hits if i not in quoted]
        worst = inside = 0.0
        first = 0
        for i, weight, _ in open_:
            inside += weight
            while open_[first][0] <= i - WINDOW:
                inside -= open_[first][1]
                first += 1
            worst = max(worst, inside)
        total = sum(weight for _, weight, _ in open_)
        return [
            np.log1p(worst), np.log1p(total), total / np.sqrt(len(words)),
            np.log1p(len({words[i] for i, _, exact in open_ if exact})),
            np.log1p(sum(weight for _, weight, exact in open_ if not exact)),
            np.log1p(sum(found[0] for i, found in hits if i in quoted)), np.log1p(len(words)),
        ]


def _term_counts(texts: DataFrame) -> DataFrame:
    """(term, stem, toxic, clean): in how many texts of either label a word or word beginning occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = set(WORD.findall((text or "").lower()))
                found[int(label)].update((w, False) for w in words)
                found[int(label)].update({(w[:n], True) for w in words for n in STEM_LENGTHS if n < len(w)})
            keys = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({
                "term": [k[0] for k in keys], "stem": [k[1] for k in keys],
                "toxic": [found[1][k] for k in keys], "clean": [found[0][k] for k in keys],
            })

    counted = texts.select("text", "label").mapInPandas(count, "term string, stem boolean, toxic long, clean long")
    return counted.groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, scale and coefficients of a ridge-penalised logistic regression, by Newton steps."""
    mean, scale = features.mean(axis=0), features.std(axis=0)
    scale[scale < 1e-9] = 1.0
    x = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return mean, scale, w


def learn(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, training_rows: int = TRAINING_ROWS,
    lexicon_size: int = LEXICON_SIZE, look_alikes: int = LOOK_ALIKES,
) -> ToxicityModel:
    """Fit a model to ``labels`` (key, label 0 or 1) of ``docs``.

    At most ``training_rows`` labelled rows are used, picked by a hash of the key; rows with a null key
    or label are left out. The lexicon holds the ``lexicon_size`` terms that mark toxic texts most, with their
    log-odds; a word beginning is left out where a longer term explains it, as "idio" by "idiot". The ``look_alikes``
    most frequent words of clean texts that resemble a term don't count as its misspellings.
    With no row of one of the labels there is nothing to tell apart: the lexicon is empty and every text
    gets the same low score.
    """
    chosen = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .where(F.col("_key").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("_key"), "_key", "label").limit(training_rows)
    )
    texts = saved(
        docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key")
    )
    totals = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel()
    counts = saved(_term_counts(texts))
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    marked = (
        counts.where(F.col("toxic") >= max(3, totals[1] // 200)).withColumn("weight", odds).where("weight > 1.5")
        .orderBy(F.desc(F.col("toxic") * F.col("weight")), "term", "stem").limit(2 * lexicon_size).collect()
    )
    longest = [r for r in marked if not (r["stem"] and any(
        o["term"].startswith(r["term"]) and o is not r and o["toxic"] >= 0.95 * r["toxic"] and len(o["term"]) >= len(r["term"]) + o["stem"]
        for o in marked
    ))]
    terms = [Term(r["term"], r["stem"], float(r["weight"])) for r in longest[:lexicon_size]]
    model = ToxicityModel(terms, _look_alikes(counts, terms, look_alikes))
    rows = texts.select("label", "text").mapInPandas(_featuriser(model, "label long"), "label long, features array<double>").collect()
    features = np.array([r["features"] for r in rows])
    model.mean, model.scale, model.coefficients = _fit(features, np.array([r["label"] for r in rows], dtype=float))
    return model


def _look_alikes(counts: DataFrame, terms: list[Term], most: int) -> frozenset[str]:
    """The most frequent words of clean texts that are one letter away from a term, such as ordinary
    words that happen to resemble it."""

    @F.pandas_udf("boolean")
    def resembles(words: pd.Series) -> pd.Series:
        lexicon = FuzzyLexicon(terms)
        return words.map(lambda w: bool((hit := lexicon.match(w)) and not hit[1]))

    plain = counts.where(~F.col("stem") & (F.col("clean") >= 2) & (F.col("clean") > F.col("toxic")))
    return frozenset(r["term"] for r in plain.where(resembles("term")).orderBy(F.desc("clean"), "term").limit(most).collect())


def _featuriser(model: ToxicityModel, first: str):
    name = first.split()[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ContextScorer(model)
        for batch in batches:
            yield pd.DataFrame({name: batch[name], "features": [scorer.features(t) for t in batch["text"]]})

    return run


def score_column(model: ToxicityModel, text: Column) -> Column:
    """Score of a text column under ``model``: 0 to 1, higher for texts likelier to be toxic. Null and
    empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ContextScorer(model)
        for texts in batches:
            features = np.array([scorer.features(t) for t in texts]).reshape(-1, FEATURES)
            yield pd.Series(model.probabilities(features))

    return score(text)
