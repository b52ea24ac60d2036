"""Line deduplication against brute force, with lines made up for the tests."""

from __future__ import annotations

import random

import pytest

from shoplytics.llm import lines

WORDS = ["amber", "basalt", "copper", "dune", "ember", "flint", "grove", "harbour", "islet", "juniper", "kelp", "lagoon"]


def test_first_of_equal_and_similar_lines_stays(spark):
    rng = random.Random(8)
    line = " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 9999)}" for _ in range(150))
    near = line.replace(line.split()[70], line.split()[70] + "x")
    other = " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 9999)}" for _ in range(150))
    rows = [
        (1, f"Short one\n{other}\nunique words of the first document here", "a"), (2, f"Short one\n{line}\n\n\n", "b"),
        (3, f"{near}\nShort one\n  {other.upper()}\t", "c"), (4, None, "d"), (5, "", "e"), (6, line, "f"), (None, line, "g"),
        (7, "five words are quite enough\nfive words are quite enough", "h"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r.key: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(df, "doc_id", "text").collect()}
    assert got == {
        "a": (rows[0][1], 0), "b": (rows[1][1], 0), "c": ("Short one", 2), "d": (None, 0), "e": ("", 0), "f": ("", 1),
        "g": (line, 0), "h": ("five words are quite enough", 1),
    }
    assert lines.remove_repeated_lines(df.limit(0), "doc_id", "text").count() == 0


def test_similarity_bounds(spark):
    pairs = [("a b c d e", "a b c d f"), ("abcdefghij", "abcdefghxy"), ("abcdefghij", "abcdefgxyz"), ("x a b c d e f g h i", "a b c d e f g h i"), ("a", "a b")]
    df = spark.createDataFrame(pairs, "l string, r string")
    assert [r[0] for r in df.select(lines.similar("l", "r", 0.8)).collect()] == [True, True, False, True, False]


def test_lines_that_differ_in_punctuation_are_equal(spark):
    rows = [(1, "Opening hours: nine to five, Monday-Friday!"), (2, "opening hours\x0bnine to five (Monday Friday)")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in lines.repeated_lines(df, "doc_id", "text").collect()] == [(2, 0)]


def test_equal_lines_go_whatever_their_number_of_words(spark):
    rows = [(1, "All rights reserved.\n\n---"), (2, "All rights reserved.\n\n---"), (3, "我们每天早上在河边散步然后回家吃饭"), (4, "我们每天早上在河边散步然后回家吃饭")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in lines.repeated_lines(df, "doc_id", "text").collect()) == [(2, 0), (4, 0)]


def test_lines_with_changed_words_are_found(spark):
    """Of lines of 8 to 60 words, made up here, a copy has one word in twelve replaced, at least one."""
    rng = random.Random(5)
    word = lambda: f"{rng.choice(WORDS)}{rng.randint(0, 99)}"
    rows = []
    for i in range(300):
        words = [word() for _ in range(rng.randint(8, 60))]
        rows.append((i, " ".join(words)))
        for at in rng.sample(range(len(words)), max(1, len(words) // 12)):
            words[at] = word()
        rows.append((1000 + i, " ".join(words)))
    letters = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(40))
    rows += [(900, letters), (1900, f"{letters[:20]}一{letters[21:]}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.key for r in lines.repeated_lines(df, "doc_id", "text").collect()}
    assert 1900 in found and min(found) >= 1000 and len(found) >= 0.97 * 301


@pytest.mark.parametrize("crowded", [lines.CROWDED, 10])
def test_every_line_of_a_block_is_compared(spark, monkeypatch, crowded):
    """Lines made up here have only a phrase in common, and each has one near copy."""
    monkeypatch.setattr(lines, "CROWDED", crowded)
    rng = random.Random(3)
    rows = []
    for i in range(60):
        word = "".join(rng.choice("bcdfghjklmnp") for _ in range(26))
        rows += [(i, f"please read these general terms {word}"), (100 + i, f"please read these general terms {word[:8]}z{word[9:]}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.key for r in lines.repeated_lines(df, "doc_id", "text").collect()) == list(range(100, 160))


def test_lines_with_only_a_phrase_in_common_make_no_pairs(spark):
    """Edit distances are only left for lines that may be similar; those made up here have five of six words in common."""
    rng = random.Random(4)
    rows = [(i, "please read these general terms " + "".join(rng.choice("bcdfghjklmnp") for _ in range(26))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    blocks = lines.shared_blocks(lines.line_blocks(docs.select(docs.doc_id.alias("key"), docs.text.alias("line")))).cache()
    texts = blocks.select("node").distinct().join(docs.selectExpr("xxhash64(text) AS node", "text AS words"), "node")
    groups = spark.createDataFrame([], "node long, component long")
    assert blocks.count() >= 60 and texts.count() == 60
    assert lines.open_pairs(blocks, texts, groups, 0.8).isEmpty()
