"""Best-fit packing: constraints, offsets and the ids of whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplytics.llm import packing


def test_cut():
    assert packing.cut(5, 4) == [(0, 1), (1, 4)]
    assert packing.cut(8, 4) == [(0, 4), (4, 4)]
    assert packing.cut(1, 4) == [(0, 1)]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    rng = np.random.default_rng(3)
    length = rng.integers(1, 100, 800).astype(float)
    needs, capacity = np.column_stack([length, np.ones(800), length**2]), np.array([100.0, 4.0, 6000.0])
    needs = needs[(needs <= capacity).all(axis=1)]
    bins = packing.best_fit(needs, capacity, rule)
    used = np.array([needs[bins == b].sum(axis=0) for b in np.unique(bins)])
    assert (used <= capacity).all()
    assert len(used) <= 1.15 * (needs.sum(axis=0) / capacity).max() + 1
    with pytest.raises(ValueError):
        packing.best_fit(np.array([[101.0, 1.0, 1.0]]), capacity)


def test_packed_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    oracle = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", None, "short text", "snow ☃ <|endoftext|> \n\n x" * 9, "many words in a row " * 40, "short text"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = packing.pack(packing.token_pieces(df, "id", "text", packing.default_ranks_file(folder), 64), 64).collect()
    found, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.key, r.piece)):
        assert r.start == len(found.setdefault(r.key, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4"))
        found[r.key] += r.ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*oracle.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
