"""Greedy longest-match word-piece counts in linear time, without building the pieces."""

from __future__ import annotations

import json
import os
import re
from collections import deque
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, functions as F

#: Words are runs of letters, digits and underscores; any other character but white space is one too.
WORD = re.compile(r"\w+|[^\w\s]")
_CACHED_WORDS = 300_000


class PieceCounter:
    """A trie of the vocabulary with failure links.

    Greedy matching takes the longest piece, then starts again after it. When the letters read so far
    cannot go on in the trie, the failure link leads to the node of what is left once the longest pieces
    are taken off, and ``popped`` says how many those are. Every letter is read once.
    """

    def __init__(self, pieces: set[bytes]):
        self.children: list[dict[int, int]] = [{}]
        parent, letter, ends = [0], [0], [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    parent.append(node)
                    letter.append(byte)
                    ends.append(False)
                node = self.children[node][byte]
            ends[node] = True
        if len(self.children[0]) < 256 or not all(ends[n] for n in self.children[0].values()):
            raise ValueError("every single byte must be a piece")
        self.fail, self.popped = [0] * len(parent), [0] * len(parent)
        todo = deque(self.children[0].values())
        while todo:
            node = todo.popleft()
            todo.extend(self.children[node].values())
            if ends[node]:
                self.popped[node] = 1
                continue
            left, taken = self.fail[parent[node]], self.popped[parent[node]]
            while letter[node] not in self.children[left]:
                taken += self.popped[left]
                left = self.fail[left]
            self.fail[node], self.popped[node] = self.children[left][letter[node]], taken
        self.seen: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """Number of pieces that greedy matching cuts ``word`` into."""
        children, fail, popped = self.children, self.fail, self.popped
        node = total = 0
        for byte in word:
            while byte not in children[node]:
                total += popped[node]
                node = fail[node]
            node = children[node][byte]
        while node:
            total += popped[node]
            node = fail[node]
        return total

    def _new(self, word: str) -> int:
        if len(self.seen) >= _CACHED_WORDS:
            self.seen.clear()
        found = self.count(b" " + word.encode())
        if len(word) <= 64:
            self.seen[word] = found
        return found

    def text(self, text: str | None) -> int:
        """Pieces of all words of a text, each matched with the space that marks its beginning."""
        seen, new = self.seen, self._new
        return sum([seen[w] if w in seen else new(w) for w in WORD.findall(text or "")])


def byte_pieces(vocabulary_file: str) -> set[bytes]:
    """Pieces of a byte-level vocabulary, which writes each byte as a printable character: those that
    are printable in Latin-1 as themselves, the others, in order, as the characters from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    with open(vocabulary_file, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model.get("added_tokens", [])}
    return {bytes(of[c] for c in piece) for piece in model["model"]["vocab"] if piece not in special}


@lru_cache(maxsize=2)
def piece_counter(vocabulary_file: str) -> PieceCounter:
    """The automaton, built once per Python worker."""
    return PieceCounter(byte_pieces(vocabulary_file))


def token_count(text: Column, vocabulary_file: str) -> Column:
    """Number of word pieces of each whole text; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = piece_counter(vocabulary_file)
        return pd.Series([counter.text(t) for t in texts], dtype="int64")

    return count(text)


def default_vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
