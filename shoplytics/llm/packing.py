"""Packing tokenised documents into training sequences of bounded size by vector best fit."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplytics.llm.storage import saved

#: Pieces that one task packs. Every group leaves at most a few sequences partly filled.
GROUP_PIECES = 50_000
#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
#: Marks that the vocabulary reads as one token wherever a text holds them.
ADDED_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def _encoder(ranks_file: str):
    """The byte-level tokenizer, read once per Python worker."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


def cut(total: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``total`` ids: full ones of ``size``, a shorter one first."""
    first = total % size or min(size, total)
    return [(0, first)] + [(start, size) for start in range(first, total, size)]


def token_pieces(docs: DataFrame, key: str, text: str, ranks_file: str, size: int, with_ids: bool = True) -> DataFrame:
    """Tokenise whole texts and cut those of more than ``size`` ids into pieces: (key, piece, start,
    length, ids_crc32, ids).

    Each document ends with id 0; a null text is an empty one, so it has that id alone. The checksum
    covers the ids as little-endian unsigned 32-bit numbers. ``with_ids=False`` leaves ``ids`` null, for
    callers that only plan the packing.
    """
    schema = "key long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    fields = [("key", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(_encoder(ranks_file).encode, allowed_special="all")
        for batch in batches:
            rows = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(value.as_py() or ""), END_OF_DOCUMENT], dtype="<u4")
                for piece, (start, length) in enumerate(cut(len(ids), size)):
                    part = ids[start:start + length]
                    rows.append((name, piece, start, length, zlib.crc32(part), part.astype("i4") if with_ids else None))
            columns = list(zip(*rows, strict=True)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=kind) for c, (_, kind) in zip(columns, fields, strict=True)], names=[n for n, _ in fields]
            )

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, schema)


def best_fit(needs: np.ndarray, capacity: np.ndarray, rule: str = "norm", weights: np.ndarray | None = None) -> np.ndarray:
    """Bin number of each row of ``needs`` (one column per resource) under ``capacity`` in every column.

    Items are placed largest first, by the greatest share of any capacity that they need. Of the open
    bins whose residuals cover the item in every resource, ``norm`` takes the one with the least
    weighted norm of what would be left, ``dot`` the one whose residual has the greatest weighted
    dot product with the item; ties go to the oldest bin. An item that fits no open bin opens one.
    Bins with equal residuals are interchangeable, so only distinct residuals are compared. An item
    larger than an empty bin is an error.
    """
    if len(needs) and (needs > capacity).any():
        raise ValueError("an item is larger than an empty bin")
    share = needs / capacity
    weights = np.ones(needs.shape[1]) if weights is None else np.asarray(weights, dtype=float)
    order = np.lexsort((np.arange(len(needs)), -share.sum(axis=1), -share.max(axis=1) if len(needs) else share.sum(axis=1)))
    found = np.empty(len(needs), dtype=np.int64)
    residuals = np.empty((1024, needs.shape[1]))
    stacks: list[list[int]] = []
    slot_of: dict[tuple, int] = {}
    free: list[int] = []
    opened = 0
    for item in order:
        need = needs[item]
        open_ = residuals[:len(stacks)]
        fits = np.flatnonzero((open_ >= need).all(axis=1))
        if len(fits):
            left = open_[fits]
            if rule == "dot":
                score = -((left / capacity) * share[item] * weights).sum(axis=1)
            else:
                score = ((((left - need) / capacity) ** 2) * weights).sum(axis=1)
            slot = int(fits[score.argmin()])
            bin_ = stacks[slot].pop()
            rest = residuals[slot] - need
            if not stacks[slot]:
                del slot_of[tuple(residuals[slot])]
                residuals[slot] = -1
                free.append(slot)
        else:
            bin_, rest = opened, capacity - need
            opened += 1
        found[item] = bin_
        if (rest > 0).all():
            state = tuple(rest)
            if state not in slot_of:
                if free:
                    slot = free.pop()
                else:
                    slot = len(stacks)
                    stacks.append([])
                    if slot == len(residuals):
                        residuals = np.concatenate([residuals, np.empty_like(residuals)])
                residuals[slot] = rest
                slot_of[state] = slot
            stacks[slot_of[state]].append(bin_)
    return found


def pack(
    pieces: DataFrame, max_tokens: int, max_documents: int | None = None, max_attention: int | None = None,
    rule: str = "norm", weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
) -> DataFrame:
    """``pieces`` (key, piece, length, ...) with the sequence that takes each and its offset there.

    A sequence holds at most ``max_tokens`` ids, ``max_documents`` pieces and an attention cost (the sum
    of squared lengths, as every document attends to itself alone) of ``max_attention``; a bound that is
    None never binds. Pieces are dealt to groups of about ``GROUP_PIECES`` by a hash of their key and
    number, and each group is packed by itself, so memory is bounded at any input size and a lost task
    gives the same sequences again. Repeated rows are packed each; an empty table gives no rows.
    """
    held = saved(pieces)
    groups = held.count() // GROUP_PIECES + 1
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], dtype=float)
    columns = held.columns

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "piece", "start"], na_position="first", ignore_index=True)
        length = group["length"].to_numpy(dtype=float)
        bins = best_fit(np.column_stack([length, np.ones_like(length), length**2]), capacity, rule, np.array(weights))
        group["sequence_id"] = bins * groups + group["_group"]
        lengths = group.groupby("sequence_id")["length"]
        group["offset"] = lengths.cumsum() - group["length"]
        return group[[*columns, "sequence_id", "offset"]]

    schema = held.schema.add("sequence_id", "long").add("offset", "long")
    return (
        held.withColumn("_group", F.pmod(F.xxhash64("key", "piece"), F.lit(groups)))
        .groupBy("_group").applyInPandas(place, schema)
    )


def default_ranks_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
