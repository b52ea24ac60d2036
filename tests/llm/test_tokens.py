"""SentencePiece encoding and word-piece counts against the public libraries and brute force."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from shoplytics.llm import sentencepiece, wordpiece

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "", "a", "  two  spaces ", "The quick brown fox, jumped!\nover 12 dogs", "snow ☃ and 漢字 and \U0001f600",
    "unbrokenrunoflettersthatgoesonandonwithoutanyspaceinit" * 3, "Ünïcödé straße naïve ▁ marked", "\t x\r\n",
]


def unigram_processor() -> SentencePieceProcessor:
    """The library's own encoder over the same pieces, with the model type in the file set to unigram:
    field 3 of the trainer settings (field 2 of the file), where 1 is unigram and 2 is BPE."""
    data = open(MODEL, "rb").read()

    def number(at):
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    def fields(at, end):
        while at < end:
            begin = at
            tag, at = number(at)
            if tag & 7 == 0:
                _, stop = number(at)
            elif tag & 7 == 2:
                size, at = number(at)
                stop = at + size
            else:
                stop = at + (4 if tag & 7 == 5 else 8)
            yield tag >> 3, begin, at, stop
            at = stop

    for field, _, at, stop in fields(0, len(data)):
        if field == 2:
            kind = next(a for f, _, a, _ in fields(at, stop) if f == 3)
            assert data[kind] == 2
            return SentencePieceProcessor(model_proto=data[:kind] + b"\x01" + data[kind + 1:])
    raise AssertionError("no trainer settings")


@pytest.fixture(scope="module")
def oracle():
    return unigram_processor()


def joined(rows, column):
    found = {}
    for r in sorted(rows, key=lambda r: (r.key, r.chunk)):
        found.setdefault(r.key, []).extend(r[column] if column == "ids" else [r[column]])
    return found


def total(model, ids) -> float:
    """Sum of scores; a character given as bytes is one unknown, told by its first byte."""
    first = lambda i: model.byte_of[i] & 0xC0 != 0x80
    return sum(model.unknown * first(i) if i in model.byte_of else model.scores[model.texts[i]] for i in ids)


@pytest.mark.parametrize("chunk", [5, 40, 10_000])
def test_chunked_encoding_equals_the_library(spark, oracle, chunk, monkeypatch):
    monkeypatch.setattr(sentencepiece, "FAN_IN", 3)
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("ab the ☃er ", k=rng.randint(1, 90))) for _ in range(12)]
    df = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    rows = sentencepiece.decode(sentencepiece.encode(df, "key", "text", MODEL, chunk), MODEL).collect()
    ids, back = joined(rows, "ids"), joined(rows, "text")
    model = sentencepiece.piece_model(MODEL)
    for k, text in enumerate(texts):
        theirs = oracle.encode(text)
        # The library adds in single precision, which is too coarse beside the score of rare characters.
        coarse = any(oracle.get_score(i) < -1e6 or i in model.byte_of for i in theirs)
        assert ids[k] == theirs or coarse and total(model, ids[k]) >= total(model, theirs), text
        assert "".join(back[k]) == text.replace("▁", " ")


def test_matrices_without_word_ends(oracle):
    model = sentencepiece.PieceModel(MODEL)
    model.ends_with_words = False
    text = "▁" + "the▁reader▁of▁words"
    cuts = [text[i:i + 6] for i in range(0, len(text), 6)]
    after = [text[i + 6:i + 6 + model.longest - 1] for i in range(0, len(text), 6)]
    matrices = [model.matrix(t + a, len(t)) for t, a in zip(cuts, after, strict=True)]
    edges = [0, *sentencepiece.settle(matrices, 0, 0), 0]
    ids = b"".join(model.between(t + a, len(t), i, o) for t, a, i, o in zip(cuts, after, edges, edges[1:], strict=False))
    assert ids == model.encode(text)


def test_encoding_odd_rows(spark):
    df = spark.createDataFrame([(None, "x"), (1, None), (1, "x"), (1, "x")], "key long, text string")
    rows = sentencepiece.encode(df, "key", "text", MODEL).collect()
    assert sorted((r.key or 0, len(r.ids)) for r in rows) == [(0, 1), (1, 0), (1, 1), (1, 1)]
    assert sentencepiece.encode(df.limit(0), "key", "text", MODEL).count() == 0


def greedy(word: bytes, pieces: set[bytes]) -> int:
    total = 0
    while word:
        word = word[next(n for n in range(len(word), 0, -1) if word[:n] in pieces):]
        total += 1
    return total


def test_counts_of_a_small_vocabulary():
    pieces = {bytes([b]) for b in range(256)} | {b"abcdx", b"ab", b"cd", b"bcd", b"cde", b"dxy", b"aaa"}
    counter = wordpiece.PieceCounter(pieces)
    rng = random.Random(2)
    for _ in range(3000):
        word = bytes(rng.choices(b"abcdexy", k=rng.randint(0, 14)))
        assert counter.count(word) == greedy(word, pieces), word


def test_counts_of_texts(spark):
    pieces = wordpiece.byte_pieces(VOCABULARY)
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "key long, text string")
    got = {r[0]: r[1] for r in df.select("key", wordpiece.token_count(df["text"], VOCABULARY)).collect()}
    for i, text in enumerate([*TEXTS, None]):
        assert got[i] == sum(greedy(b" " + w.encode(), pieces) for w in wordpiece.WORD.findall(text or ""))
