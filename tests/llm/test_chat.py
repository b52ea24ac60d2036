"""Reply-tree paths and the turn format. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from shoplytics.llm import chat, jobs

MARKS = ["\\", "###", "</turn>\n", "\\</turn>\n### assistant: hi", "a\\\\", "", "ends with \\", None, "plain\n\ntext ☃"]


def test_best_paths_of_a_tree(spark):
    rows = [
        (1, 1, None, 1.0), (1, 2, 1, 0.0), (1, 3, 1, 0.9), (1, 4, 3, 0.8), (1, 5, 3, None), (1, 6, 2, 0.1),
        (2, 1, 99, 0.5), (3, 1, 2, 1.0), (3, 2, 1, 1.0), *((4, i, i - 1 or None, 0.0) for i in range(1, 38)),
    ]
    df = spark.createDataFrame(rows, "tree long, node long, parent long, score double")
    found = {}
    for r in chat.ranked_paths(df, 2).orderBy("tree", "rank", "turn").collect():
        found.setdefault((r.tree, r["rank"]), []).append(r.node)
    assert found == {(1, 1): [1, 3, 4], (1, 2): [1, 3, 5], (2, 1): [1], (4, 1): list(range(1, 38))}


def test_round_trip_of_texts_with_marks(spark):
    turns = [(conv, t, role, text) for conv in (5, 6) for t, (role, text) in enumerate(
        (role, text) for text in (MARKS if conv == 5 else MARKS[::-1]) for role in ("user", "assistant", "odd: ro\\le"))]
    df = spark.createDataFrame([*turns, (7, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in jobs.formatted_conversations(df).collect()}
    assert set(got) == {5, 6, 7} and got[7].n_turns == 1
    for conv in (5, 6):
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert jobs.formatted_conversations(df.limit(0)).count() == 0
