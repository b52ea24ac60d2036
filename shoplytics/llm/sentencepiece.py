"""SentencePiece encoding by a max-plus parallel scan, and decoding.

The best segmentation of a text is the path of pieces with the greatest sum of scores. A long text is
cut into chunks. What a chunk can do is a matrix of best sums, from the state at its left edge to that at
its right edge; a state is the number of characters that a piece reaches over the edge. Matrices combine
associatively (sums add, the greatest wins), so a text's chunks are scored side by side, their edge states
are settled over a tree of products, and every chunk is then traced back by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplytics.llm.storage import saved

SPACE = "▁"
#: Characters of a chunk; shorter texts are one chunk and need no matrices.
CHUNK_CHARS = 65_536
#: Matrices that one task multiplies at a time.
FAN_IN = 64
_RUN = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Runs of letters whose ids a worker keeps in each of two generations.
_CACHED_RUNS = 250_000
#: Texts that a worker encodes before it passes them on.
_SLICE_ROWS = 1000
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """Pieces and scores of a SentencePiece model with byte fallback, used as a unigram model.

    Texts are encoded as they are, with spaces marked and one put in front; a model that normalises them
    in another way is refused. A character that no piece covers costs the lowest score and a penalty, and
    becomes its UTF-8 bytes.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        probe = "Ａ ﬁ  é "
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model changes texts before it encodes them")
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.scores = {self.texts[i]: model.get_score(i) for i in plain}
        self.starts = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.longest = max(map(len, self.ids))
        self.unknown = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        hidden = {i for i in range(size) if model.is_control(i)}
        self.data = [
            bytes([self.byte_of[i]]) if i in self.byte_of else b"" if i in hidden else t.replace(SPACE, " ").encode()
            for i, t in enumerate(self.texts)
        ]
        #: A character given as bytes is one unknown, which its first byte stands for.
        self.by_id = np.array([
            self.scores.get(t, 0.0) if i not in self.byte_of else self.unknown * (self.byte_of[i] & 0xC0 != 0x80)
            for i, t in enumerate(self.texts)
        ])
        #: Whether no piece goes on after a word has ended, so that words can be encoded one by one.
        self.ends_with_words = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.runs: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def forward(self, text: str, size: int, entry: int) -> tuple[list[float], list[int]]:
        """Best sum at every place of ``text`` for pieces that start from ``entry`` on and before
        ``size``, and the start of the last piece there. Of equal sums the longest last piece wins."""
        low = float("-inf")
        best, back = [low] * (size + self.longest), [-1] * (size + self.longest)
        best[entry] = 0.0
        scores, starts = self.scores, self.starts
        for start in range(entry, size):
            so_far = best[start]
            if so_far == low:
                continue
            for end in range(start + 1, min(start + self.longest, len(text)) + 1):
                piece = text[start:end]
                if piece not in starts:
                    if end == start + 1 and so_far + self.unknown > best[end]:
                        best[end], back[end] = so_far + self.unknown, start
                    break
                score = scores.get(piece)
                if score is None and end == start + 1:
                    score = self.unknown
                if score is not None and so_far + score > best[end]:
                    best[end], back[end] = so_far + score, start
        return best, back

    def trace(self, text: str, back: list[int], entry: int, end: int) -> bytes:
        """Ids, as 32-bit numbers, of the pieces on the best path from ``entry`` to ``end``."""
        found: list[int] = []
        while end > entry:
            piece = text[back[end]:end]
            found += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
            end = back[end]
        return np.array(found[::-1], dtype="<i4").tobytes()

    def run(self, text: str) -> bytes:
        """Ids of a text that no piece reaches into or out of; kept for the next time."""
        found = self.older.get(text)
        if found is None:
            found = self.trace(text, self.forward(text, len(text), 0)[1], 0, len(text))
        if len(self.runs) >= _CACHED_RUNS:
            self.older, self.runs = self.runs, {}
        if len(text) <= 64:
            self.runs[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole marked text."""
        if not self.ends_with_words:
            return self.run(text)
        known, run = self.runs, self.run
        found = []
        for r in _RUN.findall(text):
            ids = known.get(r)
            if ids is None:
                ids = run(r)
                known = self.runs
            found.append(ids)
        return b"".join(found)

    def _inner_edges(self, text: str, size: int) -> tuple[int, int] | None:
        """The first and the last place inside a chunk that every path goes through."""
        if not self.ends_with_words:
            return None
        edge = re.compile(f"(?<=[^{SPACE}]){SPACE}")
        first = edge.search(text, 0, size)
        if first is None:
            return None
        last = text.rfind(SPACE, 0, size)
        while text[last - 1] == SPACE:
            last -= 1
        return first.start(), max(last, first.start())

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best sums of a chunk, ``text[:size]``, by characters that are taken at its left edge and
        characters that its last piece takes after its right edge."""
        states = range(self.longest)
        inner = self._inner_edges(text, size)
        found = np.full((self.longest, self.longest), -np.inf)
        if inner is None:
            for entry in states:
                if entry <= size:
                    found[entry] = self.forward(text, size, entry)[0][size:size + self.longest]
                elif entry - size < self.longest:
                    found[entry, entry - size] = 0.0
            return found
        first, last = inner
        middle = self.by_id[np.frombuffer(self.encode(text[first:last]), dtype="<i4")].sum()
        left = [self.forward(text[:first], first, e)[0][first] if e <= first else -np.inf for e in states]
        right = self.forward(text[last:], size - last, 0)[0][size - last:size - last + self.longest]
        return np.add.outer(np.array(left), np.array(right)) + middle

    def between(self, text: str, size: int, entry: int, exit_: int) -> bytes:
        """Ids of the pieces that start in a chunk, given the states at both of its edges."""
        inner = self._inner_edges(text, size)
        if entry >= size and inner is None:
            return b""
        if inner is None:
            return self.trace(text, self.forward(text, size, entry)[1], entry, size + exit_)
        first, last = inner
        left = self.trace(text[:first], self.forward(text[:first], first, entry)[1], entry, first)
        right = self.trace(text[last:], self.forward(text[last:], size - last, 0)[1], 0, size - last + exit_)
        return left + self.encode(text[first:last]) + right

    def decode(self, ids: list[int], first: bool) -> str:
        """Text of ``ids``; with ``first`` the space that encoding put in front is taken off."""
        text = b"".join(map(self.data.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if first and text[:1] == " " else text


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """The model, read once per Python worker."""
    return PieceModel(model_file)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def settle(matrices: list[np.ndarray], entry: int, exit_: int) -> list[int]:
    """States at the inner edges of a row of chunks on the best path from ``entry`` to ``exit_``."""
    sums = [matrices[0][entry]]
    for m in matrices[1:-1]:
        sums.append((sums[-1][:, None] + m).max(axis=0))
    states, after = [], exit_
    for so_far, m in zip(reversed(sums[:len(matrices) - 1]), reversed(matrices[1:]), strict=True):
        after = int((so_far + m[:, after]).argmax())
        states.append(after)
    return states[::-1]


def marked(text: str | None) -> str:
    """A text as the pieces spell it, with a space in front."""
    return (SPACE + text if text else "").replace(" ", SPACE)


def _chunks(docs: DataFrame, model_file: str, size: int) -> DataFrame:
    """(row, key, chunk, text, after) of ``docs`` (row, key, text): marked texts cut into chunks, each with the characters after it
    that a piece can reach."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = piece_model(model_file).longest - 1
        for batch in batches:
            rows = []
            for row, key_, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = marked(value)
                for start in range(0, len(text), size):
                    end = start + size
                    rows.append((row, key_, start // size, text[start:end], text[end:end + reach]))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=fields)

    names = ["row", "key", "chunk", "text", "after"]
    fields = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()], strict=True)))
    return docs.mapInArrow(cut, "row long, key long, chunk long, text string, after string")


def _edge_states(chunks: DataFrame, model_file: str) -> DataFrame:
    """(row, chunk, entry, exit) of the chunks of long texts on each text's best path."""
    states = "row long, chunk long, entry int, exit int"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = piece_model(model_file)
        for batch in batches:
            batch["matrix"] = [
                model.matrix(t + a, len(t)).tobytes() for t, a in zip(batch["text"], batch["after"], strict=True)
            ]
            yield batch[["row", "chunk", "matrix"]]

    def matrices(group: pd.DataFrame) -> list[np.ndarray]:
        flat = [np.frombuffer(m) for m in group.sort_values("chunk")["matrix"]]
        side = int(len(flat[0]) ** 0.5)
        return [m.reshape(side, side) for m in flat]

    def multiply(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        product, *others = matrices(group)
        for m in others:
            product = max_plus(product, m)
        return pd.DataFrame({"row": [key[0]], "chunk": [key[1]], "matrix": [product.tobytes()]})

    def descend(key: tuple, group: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        entry, exit_ = int(edges["entry"].iloc[0]), int(edges["exit"].iloc[0])
        inner = settle(matrices(group), entry, exit_)
        return pd.DataFrame({
            "row": key[0], "chunk": sorted(group["chunk"]), "entry": [entry, *inner], "exit": [*inner, exit_],
        })

    levels = [saved(chunks.select("row", "chunk", "text", "after").mapInPandas(score, "row long, chunk long, matrix binary"))]
    block = F.floor(F.col("chunk") / FAN_IN).alias("block")
    while (levels[-1].agg(F.max("chunk")).first()[0] or 0) > 0:
        levels.append(saved(levels[-1].groupBy("row", block).applyInPandas(multiply, "row long, chunk long, matrix binary")))
    found = levels[-1].select("row", "chunk", F.lit(0).alias("entry"), F.lit(0).alias("exit"))
    for level in reversed(levels[:-1]):
        found = level.groupBy("row", block).cogroup(found.groupBy("row", "chunk")).applyInPandas(descend, states)
    return found


def encode(docs: DataFrame, key: str, text: str, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(row, key, chunk, ids): piece ids of whole texts. The ids of a text's chunks, in order, are those
    of the text; texts of fewer than ``chunk_chars`` characters have one chunk. Null and empty texts have one
    chunk without ids. Rows with equal or null keys are told apart by ``row``."""
    result = "row long, key long, chunk long, ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for whole in batches:
            for begin in range(0, whole.num_rows, _SLICE_ROWS):
                batch = whole.slice(begin, _SLICE_ROWS)
                texts = batch.column("text").to_pylist()
                if "entry" in batch.schema.names:
                    rest = (batch.column(c).to_pylist() for c in ("after", "entry", "exit"))
                    found = [model.between(t + a, len(t), i, o) for t, a, i, o in zip(texts, *rest, strict=True)]
                else:
                    found = [model.encode(marked(t)) for t in texts]
                offsets = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("row", "key", "chunk")), ids], names=["row", "key", "chunk", "ids"]
                )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") >= chunk_chars, F.lit(False))
    short = rows.where(~is_long).select("row", "key", F.lit(0).cast("long").alias("chunk"), "text").mapInArrow(run, result)
    long_ = saved(_chunks(rows.where(is_long), model_file, chunk_chars).repartition("row", "chunk"))
    edges = _edge_states(long_, model_file)
    return short.unionByName(
        long_.join(edges, ["row", "chunk"]).select("row", "key", "chunk", "text", "after", "entry", "exit").mapInArrow(run, result)
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text``, the text of each chunk's ids; a text is its chunks' texts in order."""

    @F.pandas_udf("string")
    def run(chunk: pd.Series, ids: pd.Series) -> pd.Series:
        model = piece_model(model_file)
        return pd.Series([model.decode(i.tolist(), c == 0) for c, i in zip(chunk, ids, strict=True)], dtype=object)

    return encoded.withColumn("text", run("chunk", "ids"))


def default_model_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
