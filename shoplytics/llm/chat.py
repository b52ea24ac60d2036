"""Conversations from reply trees: root-to-leaf paths, a reversible turn format, and reading it back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplytics.llm.storage import saved

OPEN, CLOSE = "### ", "</turn>\n"
#: Role whose texts a model is trained on.
LEARNED_ROLE = "assistant"


def thread(messages: DataFrame, tree: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages of unbranched conversations as a reply tree (tree, node, parent, score, role, text): each
    answers the one before. Rows follow ``turn``, null first, and rows with equal turns the role and the
    text; repeated rows are turns of their own. A null role or text is an empty one."""
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return messages.select(
        F.col(tree).alias("tree"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).select("tree", F.row_number().over(order).cast("long").alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )


def ranked_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """(tree, leaf, rank, node, turn) of the ``paths`` best root-to-leaf paths of every reply tree.

    ``messages`` has (tree, node, parent, score), with nodes unique in their tree. A path is as good as
    the mean score of its messages; ties go to the longer path, then to the smaller leaf. A message whose
    parent is null or missing is a root. Null scores count as zero; messages in a circle have no leaf and
    are on no path.

    Self-joins double the distance that they look up the tree, so a conversation of n turns needs about
    log2(n) of them.
    """
    nodes = saved(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    known = nodes.select("tree", F.col("node").alias("parent"))
    up = saved(nodes.where(F.col("parent").isNotNull()).select("tree", "node", "parent").join(known, ["tree", "parent"])
               .select("tree", "node", "parent"))
    answered = up.select("tree", F.col("parent").alias("node")).distinct()
    found = saved(nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above")))
    step, most = 1, nodes.count()
    while step <= most and up.limit(1).count():
        higher = found.join(up, ["tree", "node"]).select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("above") + step).alias("above"))
        found = saved(found.unionByName(higher))
        up = saved(up.alias("a").join(
            up.alias("b"), (F.col("a.tree") == F.col("b.tree")) & (F.col("a.parent") == F.col("b.node"))
        ).select("a.tree", "a.node", "b.parent"))
        step *= 2
    scored = found.join(nodes.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("mean"), F.count(F.lit(1)).alias("length"))
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), F.desc("length"), "leaf")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= paths)
    return found.join(best, ["tree", "leaf"]).select(
        "tree", "leaf", "rank", "node", (F.col("length") - F.col("above")).alias("turn"))


def _escaped(text: Column, more: str = "") -> Column:
    return F.regexp_replace(text, rf"(\\|###|</turn>{more})", r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted`` and, for the learned role, the part of it under the loss mask from
    ``loss_start`` to before ``loss_end``, in characters.

    A conversation is its turns' texts in order; they stay apart, so that one of any length fits. Each
    turn is marked as ``### role: text</turn>``. A backslash goes before every backslash and before
    whatever looks like a mark in a role or text, so texts can't end or open a turn.
    """
    head = F.concat(F.lit(OPEN), _escaped(F.col("role"), "|:"), F.lit(": "))
    body = _escaped(F.col("text"))
    learned = F.col("role") == LEARNED_ROLE
    return turns.select(
        "*", F.concat(head, body, F.lit(CLOSE)).alias("formatted"),
        F.when(learned, F.length(head)).alias("loss_start"), F.when(learned, F.length(head) + F.length(body)).alias("loss_end"),
    )


class ConversationReader:
    """Reads a formatted conversation piece by piece; keeps no more than one unfinished turn."""

    def __init__(self):
        self.left = ""
        self.turns = self.chars = self.loss_chars = 0
        self.text, self.loss = hashlib.sha256(), hashlib.sha256()

    def feed(self, piece: str, loss: tuple[int, int] | None) -> None:
        self.chars += len(piece)
        if loss:
            learned = unescaped(piece[loss[0]:loss[1]])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())
        self.left += piece
        at = 0
        while (at := self.left.find(CLOSE, at)) >= 0:
            body = self.left[:at]
            at += 1
            if (len(body) - len(body.rstrip("\\"))) % 2 == 0:
                self._turn(body)
                self.left, at = self.left[len(body) + len(CLOSE):], 0

    def _turn(self, body: str) -> None:
        head = re.match(r"### ((?:\\.|[^\\:])*): ", body, flags=re.DOTALL)
        if head is None:
            raise ValueError("a turn without a role")
        self.turns += 1
        self.text.update(f"{unescaped(head[1])}\n{unescaped(body[head.end():])}\n".encode())


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations (tree, leaf, turn, formatted, loss_start, loss_end) back: number of
    turns, and lengths and SHA-256 digests of what was said and of what is under the loss mask. Turns
    pass through in order, so a conversation of any length needs little memory."""
    schema = (
        "tree long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, reader = None, ConversationReader()
        row = lambda: (current[0], reader.turns, reader.text.hexdigest(), reader.loss_chars, reader.loss.hexdigest(), reader.chars)
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            done = []
            for tree, leaf, piece, start, end in zip(*(batch[c] for c in ("tree", "leaf", "formatted", "loss_start", "loss_end")), strict=True):
                if current != (tree, leaf):
                    if current is not None:
                        done.append(row())
                    current, reader = (tree, leaf), ConversationReader()
                reader.feed(piece, None if start != start else (int(start), int(end)))
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([row()], columns=names)

    return (
        formatted.select("tree", "leaf", "turn", "formatted", F.col("loss_start").cast("double"), F.col("loss_end").cast("double"))
        .repartition("tree", "leaf").sortWithinPartitions("tree", "leaf", "turn").mapInPandas(read, schema)
    )


def best_conversations(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The ``paths`` best conversations of every reply tree, one formatted turn a row."""
    held = saved(messages)
    chosen = ranked_paths(held, paths)
    return format_turns(chosen.join(held.select("tree", "node", "role", "text"), ["tree", "node"]))
