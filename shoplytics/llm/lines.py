"""Removal of repeated and nearly repeated lines across documents, in DataFrame functions only.

An edit changes a few words of a line and leaves the stretches between them as they were. Lines are cut into stretches
at places that depend on the text alone, so similar lines share some of them, wherever the edits are. Each stretch is a
block. Lines that share a block and are similar enough by edit distance form groups. Most of a group is found by comparing
each line with two others of its blocks; after that only lines of different groups are compared, all that share a block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from shoplytics.llm.storage import saved
from shoplytics.operators.components import connected_components

#: Rows of at most this many lines (about 50 MB) are sent to every executor; more are joined by key.
SMALL_LINES = 2_000_000
#: What separates words besides spaces: other white space and ASCII punctuation.
BETWEEN_WORDS = string.punctuation + "\t\r\x0b\x0c"
_SEPARATOR = r"[\x00-\x2f\x3a-\x60\x7b-\x7f]"
#: Where a stretch ends: behind a word with one of these last letters. Short lines are also cut behind the other words.
CUT, OTHER_CUT = rf"[aeiou02468]{_SEPARATOR}++", rf"[^aeiou02468]{_SEPARATOR}++"
#: In scripts without spaces, whose letters take three bytes: behind every eighth letter of Thai, Lao, Tibetan, Burmese,
#: Khmer and kana, and behind 32 in 256 of the Chinese characters.
UNSPACED_CUT = "[" + "".join(map(chr, [*range(0x0E00, 0x10A0, 8), *range(0x1780, 0x1800, 8), *range(0x3040, 0x3100, 8)])) + "".join(
    f"{chr(first)}-{chr(first + 31)}" for first in range(0x4E00, 0xA000, 256)
) + "]"
SHORT_LINE = 150
#: Stretches by which a line looks for similar lines. Longer ones, of at least so many bytes, come first, as few
#: unrelated lines share them; shorter ones only fill up to half the number.
BLOCKS = 8
LONG_STRETCH = 14
#: Lines that share a single block are likely to be similar only if at most this many lines have it.
FEW_LINES = 8
#: Of blocks with more lines than this, only lines that have one of their less common words in common are compared.
CROWDED = 4000
#: Lines with more characters are compared by words instead of characters.
LONG_LINE = 300


def _small(df: DataFrame, lines: int) -> DataFrame:
    return F.broadcast(df) if lines <= SMALL_LINES else df


def _numbered_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line")
    )


def _words(line: Column) -> Column:
    spaced = F.translate(F.lower(line), BETWEEN_WORDS, " " * len(BETWEEN_WORDS))
    return F.array_remove(F.split(spaced, " "), "")


def _near(a: Column, b: Column, similarity: float) -> Column:
    return F.abs(a - b) <= F.greatest(a, b) * F.lit(1 - similarity + 1e-9)


def near_length(a: str, b: str, similarity: float) -> Column:
    """Whether the lengths of two texts alone allow their ``similarity``."""
    return _near(F.length(a), F.length(b), similarity)


def half_alike(a: str, b: str) -> Column:
    """Whether two columns of space-separated words have half of their different words in common, or only a few words.
    Lines that share a stretch but fail this are seldom similar, and it takes far less time than an edit distance."""
    a, b = F.array_distinct(F.split(a, " ")), F.array_distinct(F.split(b, " "))
    most = F.greatest(F.size(a), F.size(b))
    return (most < 6) | (F.size(F.array_intersect(a, b)) * 2 >= most)


def few_words_missing(a: str, b: str, allowed: float) -> Column:
    """Whether of each of two columns of space-separated words at most the ``allowed`` share is missing in the other: else
    more words than that must be edited."""
    a, b = F.split(a, " "), F.split(b, " ")
    most = F.greatest(F.size(a), F.size(b)) * F.lit(allowed)
    return (F.size(F.array_except(a, b)) <= most) & (F.size(F.array_except(b, a)) <= most)


def line_blocks(lines: DataFrame) -> DataFrame:
    """``lines`` with its column ``line`` replaced by ``node``, a hash by which equal lines are told, ``check``, another
    hash, and the columns of ``BLOCK_COLUMNS``: hashes of at most ``BLOCKS`` stretches. Those with the least hashes are
    taken, so that similar lines pick the same ones wherever they stand. Lines without a stretch share block 0."""
    names = [c for c in lines.columns if c != "line"]
    low = F.lower("line")
    short = F.length("line") < SHORT_LINE
    plain = lines.select(*names, short.alias("short"), F.when(short, F.regexp_replace(low, f"{_SEPARATOR}++", " ")).otherwise(low).alias("line"))
    cut = plain.select(
        *names, F.xxhash64("line").alias("node"), F.xxhash64(F.lit(1), "line").alias("check"),
        F.when(F.octet_length("line") > 2 * F.length("line"), F.split("line", UNSPACED_CUT))
        .when(F.col("short"), F.concat(F.split("line", CUT), F.split("line", OTHER_CUT)))
        .otherwise(F.split("line", CUT)).alias("parts"),
    )
    hashes = (
        f"transform(parts, p -> if(octet_length(p) >= {LONG_STRETCH}, xxhash64(p) | (-9223372036854775807L - 1L), "
        "xxhash64(p) & 9223372036854775807L))"
    )
    some = f"array_remove(array_distinct({hashes}), xxhash64('') & 9223372036854775807L)"
    picked = cut.select(*names, "node", "check", F.expr(
        f"filter(slice(sort_array({some}), 1, {BLOCKS}), (h, i) -> h < 0 or i < {BLOCKS // 2})").alias("blocks"))
    first, *others = [F.get("blocks", i).alias(name) for i, name in enumerate(BLOCK_COLUMNS)]
    return picked.select(*names, "node", "check", F.coalesce(first, F.lit(0)).alias(BLOCK_COLUMNS[0]), *others)


BLOCK_COLUMNS = [f"block_{i}" for i in range(BLOCKS)]


def shared_blocks(lines: DataFrame) -> DataFrame:
    """(node, block, least, most, n): every node of ``lines`` (see ``line_blocks``) in each block that it shares with
    other nodes, with the least and the greatest node there and the number of all."""
    members = lambda rows: rows.select("node", F.explode(F.array(*BLOCK_COLUMNS)).alias("block")).where(F.col("block").isNotNull())
    distinct = lines.groupBy("node").agg(*[F.first(c).alias(c) for c in BLOCK_COLUMNS])
    shared = saved(
        members(distinct).groupBy("block").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count(F.lit(1)).alias("n"))
        .where(F.col("least") != F.col("most"))
    )
    return members(lines).join(shared, "block").distinct()


def likely_pairs(blocks: DataFrame) -> DataFrame:
    """(a, b): pairs of nodes of ``blocks`` (see ``shared_blocks``) that are likely to be similar.

    In each block every line meets only the two with the least and the greatest hash, so the pairs grow with the
    number of lines, however many share a block. Lines of one group have several blocks in common, and with them
    these two. A pair that meets in one block only counts if that is rare; else it is mostly a common phrase.
    ``open_pairs`` gives the pairs that this leaves out."""
    met = blocks.select("node", "block", "n", F.explode(F.array("least", "most")).alias("other")).where(F.col("node") != F.col("other"))
    return (
        met.groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .agg(F.min("block").alias("first"), F.max("block").alias("last"), F.min("n").alias("n"))
        .where((F.col("first") != F.col("last")) | (F.col("n") <= FEW_LINES))
        .select("a", "b")
    )


def word_marks(texts: DataFrame, similarity: float) -> DataFrame:
    """What ``may_be_similar`` needs of ``texts`` (node, words, crowded): the length, the numbers of words and of different
    words, 256 bits of which each word sets one, how many words belong to each quarter of the bits, and the words
    themselves of short lines. Where ``crowded``, also ``keys``: similar lines have one in common.

    At most half of the different words of a line, or of a long line a share of all its words, are missing in a similar
    line. So of the longest words, which are the least common, one more than that can't all be missing. Lines of under six
    words may be similar without a common word, and share a key of their own."""
    listed = texts.select("node", "crowded", "words", F.length("words").alias("length"), F.split("words", " ").alias("list")).select(
        "*", F.size("list").alias("size"), F.array_distinct("list").alias("once"), F.expr("transform(list, w -> cast(xxhash64(w) & 255 as int))").alias("codes"))
    coded = listed.select("*", F.size("once").alias("different"))
    bits = [F.expr(f"aggregate(codes, 0L, (bits, c) -> if(c div 64 = {i}, bits | shiftleft(1L, c & 63), bits))").alias(f"bits_{i}") for i in range(4)]
    counts = [F.expr(f"size(filter(codes, c -> c div 64 = {i}))").alias(f"count_{i}") for i in range(4)]
    missing = F.greatest(
        F.when(F.col("length") * similarity <= LONG_LINE, F.floor(F.col("different") / 2)),
        F.when(F.col("length") > LONG_LINE * similarity, F.floor(F.col("size") * F.lit((1 - similarity) / similarity + 1e-9))),
    ).cast("int")
    by_length = F.expr("array_sort(transform(once, w -> struct(-length(w) as n, xxhash64(w) as h)))")
    longest = F.transform(F.slice(by_length, F.lit(1), missing + 1), lambda w: w["h"])
    keys = F.when(F.col("different") < 6, F.array_append(longest, F.lit(0))).otherwise(longest)
    return coded.select(
        "node", "length", "size", "different", *bits, *counts, F.when(F.col("length") <= SHORT_LINE / 2, F.col("words")).alias("short"),
        F.when(F.col("crowded"), keys).alias("keys"))


def may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether two rows of ``word_marks`` can pass ``similar``: true for every pair that does, and for few others."""
    both = lambda name: F.greatest(f"{a}.{name}", f"{b}.{name}")
    allowed = F.lit(1 - similarity + 1e-9)
    long = both("length") > LONG_LINE

    def few_missing(x: str, y: str) -> Column:
        missing = sum(F.bit_count(F.col(f"{x}.bits_{i}").bitwiseAND(F.bitwise_not(f"{y}.bits_{i}"))) for i in range(4))
        return missing <= F.when(long, both("size") * allowed).otherwise(F.col(f"{x}.different") - both("different") / 2)

    # An edited word leaves one quarter and enters another.
    moved = sum(F.abs(F.col(f"{a}.count_{i}") - F.col(f"{b}.count_{i}")) for i in range(4))
    edits = F.call_function("levenshtein", F.col(f"{a}.short"), F.col(f"{b}.short"), F.floor(both("length") * allowed).cast("int"))
    return (
        _near(F.col(f"{a}.length"), F.col(f"{b}.length"), similarity)
        & ((~long & (both("different") < 6)) | (few_missing(a, b) & few_missing(b, a)))
        & (~long | (moved <= both("size") * allowed * 2)) & F.coalesce(edits >= 0, F.lit(True))
    )


def open_pairs(blocks: DataFrame, texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """(a, b): all pairs of nodes that share one of the ``blocks``, are in different ``groups`` (node, component) and may be
    similar by their ``texts`` (node, words).

    Lines of the largest group of a block don't meet each other, so a block full of copies makes few pairs. In blocks of
    up to three lines ``likely_pairs`` has all pairs."""
    placed = blocks.where("n > 3").join(groups, "node", "left").select("block", "n", "node", F.coalesce("component", "node").alias("component"))
    largest = (
        placed.groupBy("block", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("block")
        .agg(F.max(F.struct("size", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    )
    mixed = saved(placed.join(largest, "block").select(
        "block", "node", "component", (F.col("component") == F.col("largest")).alias("main"), (F.col("n") > CROWDED).alias("crowded")))
    nodes = saved(mixed.groupBy("node").agg(F.max("crowded").alias("crowded")))
    marks = saved(word_marks(texts.join(_small(nodes, nodes.count()), "node"), similarity))
    # Lines meet where they have the same stretch and, in a crowded block, also a word in common.
    keys = F.when(F.col("crowded"), F.transform("keys", lambda key: F.xxhash64("block", key))).otherwise(F.array("block"))
    placed = mixed.join(marks, "node").withColumn("place", F.explode(keys)).drop("keys", "crowded", "block")
    a, b = placed.where(~F.col("main")).alias("a"), placed.alias("b")
    return a.join(
        b,
        (F.col("a.place") == F.col("b.place")) & (F.col("b.main") | (F.col("a.component") < F.col("b.component")))
        & may_be_similar("a", "b", similarity),
    ).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def _coded(words: str) -> Column:
    """A column of space-separated words with one character for each word, one of 4096 that its hash picks."""
    codes = f"transform(split({words}, ' '), w -> concat('4', substring(hex(xxhash64(w)), -3)))"
    return F.expr(f"decode(unhex(array_join({codes}, '')), 'UTF-16BE')")


def similar(a: str, b: str, similarity: float) -> Column:
    """Whether the edit distance of two columns of space-separated words is at most ``1 - similarity`` of
    the longer text. If that has more than ``LONG_LINE`` characters, words are edited, not characters. Shorter texts
    must also pass ``half_alike``.

    Replacing word by word is one way to edit a text, so its cost is never less than the edit distance:
    where that is low enough, as in most near copies, the quadratic distance table isn't needed. For the
    rest, a narrow band of the table is tried before the whole one."""
    longer = F.greatest(F.length(a), F.length(b))
    allowed = 1 - similarity + 1e-9

    def within(x: str | Column, y: str | Column, share: float) -> Column:
        distance = F.floor(F.greatest(F.length(x), F.length(y)) * F.lit(share)).cast("int")
        return F.call_function("levenshtein", F.col(x) if isinstance(x, str) else x, F.col(y) if isinstance(y, str) else y, distance) >= 0

    by_word = F.expr(
        f"aggregate(zip_with(split({a}, ' '), split({b}, ' '), (x, y) -> if(x <=> y, 0, "
        "greatest(coalesce(length(x), -1), coalesce(length(y), -1)) + if(x is null or y is null, 1, 0))), "
        f"0, (total, cost) -> total + cost) <= greatest(length({a}), length({b})) * {allowed:.6f}"
    )
    return (
        F.when(~near_length(a, b, similarity), False)
        .when(longer > LONG_LINE, few_words_missing(a, b, allowed) & within(_coded(a), _coded(b), allowed))
        .when(~half_alike(a, b), False).when(by_word, True).when(within(a, b, allowed / 10), True).otherwise(within(a, b, allowed))
    )


def _block_texts(docs: DataFrame, key: str, text: str, lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """(node, words) of the nodes in ``blocks``. Only these lines are read again, each from one place."""
    places = saved(
        lines.join(blocks.select("node").distinct(), "node", "left_semi").groupBy("node")
        .agg(F.min(F.struct("key", "line_no")).alias("at")).select("node", "at.*")
    )
    n = places.count()
    near = docs.select(key, text).join(_small(places.select(F.col("key").alias(key)).distinct(), n), key, "left_semi")
    return (
        _numbered_lines(near, key, text).join(_small(places, n), ["key", "line_no"])
        .select("node", F.array_join(_words(F.col("line")), " ").alias("words")).dropDuplicates(["node"])
    )


def _similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    return (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("words").alias("left_words")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("words").alias("right_words")), "b")
        .where(similar("left_words", "right_words", similarity)).select("a", "b")
    )


def similar_groups(docs: DataFrame, key: str, text: str, lines: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the nodes of ``lines`` that are linked to others: they share a block and are similar.

    Edit distances take most of the time, and within a group they change nothing. So a few pairs of every line are
    compared first, and then all those that are still in different groups."""
    blocks = saved(shared_blocks(lines))
    texts = saved(_block_texts(docs, key, text, lines, blocks))
    likely = saved(likely_pairs(blocks))
    groups = saved(connected_components(_similar_pairs(likely, texts, similarity)))
    rest = saved(open_pairs(blocks, texts, groups, similarity).join(likely, ["a", "b"], "left_anti"))
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    ends = saved(rest.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    compared = texts.join(_small(ends, ends.count()), "node", "left_semi")
    return saved(connected_components(links.unionByName(_similar_pairs(rest, compared, similarity))))


def repeated_lines(
    docs: DataFrame, key: str, text: str, min_chars: int = 10, similarity: float = 0.8
) -> DataFrame:
    """(key, line_no) of the lines to remove: of every group of equal or similar lines all but the first,
    by key and place in the text.

    Lines are compared as lower-case words without punctuation; those with fewer than ``min_chars``
    characters, such as blank lines, and those of rows with a null key, are never removed. Equal lines belong
    together, and so do lines that share a block (see ``line_blocks``) and whose edit similarity is at least
    ``similarity``; groups are connected over all such links. Rows with equal keys count as one text.
    """
    lines = saved(line_blocks(_numbered_lines(docs, key, text).where(F.length(F.trim("line")) >= min_chars)))
    groups = similar_groups(docs, key, text, lines, similarity)
    placed = lines.join(groups, "node", "left").select(
        "key", "line_no", F.coalesce("component", "node").alias("group"),
        F.when(F.col("component").isNull(), F.col("check")).otherwise(0).alias("check"),
    )
    kept = placed.groupBy("group", "check").agg(
        F.min(F.struct("key", "line_no")).alias("first"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").drop("n")
    return (
        placed.join(kept, ["group", "check"]).where(F.struct("key", "line_no") != F.col("first"))
        .select("key", "line_no").distinct()
    )


def remove_repeated_lines(
    docs: DataFrame, key: str, text: str, min_chars: int = 10, similarity: float = 0.8
) -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` cut out of ``text``, and their number in a new last
    column, ``removed_lines``, with underscores behind it if ``docs`` has that name already. Every row stays,
    also one that loses all its lines: its text is then empty. Null texts stay null."""
    counted = "removed_lines"
    while counted.lower() in map(str.lower, docs.columns):
        counted += "_"
    removed = saved(repeated_lines(docs, key, text, min_chars, similarity))
    by_text = removed.groupBy(F.col("key").alias("_removed_key")).agg(F.collect_list("line_no").alias("_removed"))
    joined = docs.join(_small(by_text, removed.count()), F.col(key) == F.col("_removed_key"), "left")
    left = F.array_join(
        F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n"
    )
    return joined.select(
        *[F.when(F.col("_removed").isNull(), F.col(c)).otherwise(left).alias(c) if c == text else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_removed"), F.lit(0)).alias(counted),
    )
