"""Writing WARC archives with revisit records, and reading archives of any size in parallel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplytics.llm.storage import saved

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Rows of at most this many are sent to every executor; more are joined by key.
SMALL_ROWS = 1_000_000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a text or binary column in upper-case base 32, eight digits for every ten in base 16."""
    sha1 = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(sha1, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(pages: DataFrame, key: str, uri: str, payload: str, folder: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to uncompressed WARC files in ``folder``, a new folder.

    Of rows whose payloads have equal bytes, at least ``least_bytes`` of them, the one with the smallest
    key is a response; the others are revisits that refer to it and hold no payload. A null payload is an
    empty one, a null address leaves its field out, line breaks in an address are percent-encoded. Rows
    with a null key become records without a number; rows with equal keys become a record each.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("string")
    digests = saved(pages.select(F.col(key).alias("_key"), base32_sha1(body).alias("digest"), F.octet_length(body).alias("bytes")))
    firsts = (
        digests.where(F.col("bytes") >= least_bytes).groupBy("digest")
        .agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    repeats = saved(
        digests.join(firsts, "digest").where(F.col("_key") != F.col("_first"))
        .select("_key", "_first", F.col("digest").alias("_digest")).distinct()
    )
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    name = lambda number: F.concat(F.lit("<urn:record:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    first = F.col("_first")
    address = F.replace(F.replace(F.col(uri), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(MAGIC), F.when(first.isNull(), "WARC-Type: response\r\n").otherwise("WARC-Type: revisit\r\n"),
        field("WARC-Record-ID", name(F.col(key))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", address), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(body))),
        field("WARC-Payload-Length", F.octet_length(body).cast("string")),
        F.when(first.isNotNull(), F.concat(
            field("WARC-Refers-To", name(first)),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        )).otherwise(""),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.when(first.isNull(), F.octet_length(body)).otherwise(0).cast("string"), F.lit(END),
        F.when(first.isNull(), body).otherwise(""),
    )
    joined = pages.join(_small(repeats), (F.col(key) == F.col("_key")) & (base32_sha1(body) == F.col("_digest")), "left")
    joined.select(record.alias("value")).write.option("lineSep", END).text(folder)


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """A session like this one that always splits the same files in the same way. Spark otherwise goes by the number
    of cores that it has at the moment, which changes when an executor is lost or added."""
    fixed = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            fixed.conf.set(name, value)
    fixed.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return fixed


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every occurrence of the record mark, in payloads too. ``seg`` orders a file's
    segments and is the same whenever the files are read with the same settings."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.monotonically_increasing_id().alias("seg"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"),
    )


def _header(text: str = "text") -> Column:
    return F.substring_index(F.col(text), END, 1)


def header_field(header: Column, name: str) -> Column:
    """Value of a record's named field, null where it has none."""
    found = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _chain_ends(block: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a block of a file, where the chain of records from it leaves the block."""
    block = block.sort_values("start", ignore_index=True)
    start, after = block["start"].to_numpy(), block["after"].to_numpy(dtype=float)
    at = np.searchsorted(start, after)
    leaves = after.copy()
    for i in range(len(start) - 1, -1, -1):
        j = at[i]
        if after[i] <= start[-1]:
            leaves[i] = leaves[j] if start[j] == after[i] else np.nan
    return pd.DataFrame({"file": block["file"], "start": start, "leaves": leaves}).dropna()


def _walk(block: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """``block`` with the record that each of its candidates belongs to, null where an earlier block has it."""
    block = block.sort_values("start", ignore_index=True)
    if block.empty:
        return pd.DataFrame({"file": [], "block": [], "seg": [], "head": []})
    seg, start, after = (block[c].to_numpy() for c in ("seg", "start", "after"))
    head = np.full(len(seg), np.nan, dtype=object)
    place = entries["entry"].min() if len(entries) else np.nan
    while place <= start[-1]:
        i = np.searchsorted(start, place)
        if start[i] != place:
            break
        place = after[i]
        head[i:] = seg[i]
    return pd.DataFrame({"file": block["file"], "block": block["block"], "seg": seg, "head": pd.array(
        [None if h != h else int(h) for h in head], dtype="Int64")})


def _true_heads(segments: DataFrame) -> DataFrame:
    """(seg, head) of every segment: the segment that begins its record, itself for most; null for what
    belongs to no record.

    Every segment names the place where its successor would begin. Chains of successors are shortened
    to one step per block of a file, and pointer jumping over these steps, twice as far each time, finds
    the places in every block that can be reached from the file's start. Marks inside payloads are never
    reached.
    """
    length = F.regexp_extract(_header(), r"(?im)^content-length:[ \t]*(\d{1,18})", 1)
    sized = saved(segments.select(
        "seg", "file", "block", (F.octet_length("text") + len(MAGIC)).cast("long").alias("size"),
        (F.octet_length(_header()) + 2 * len(END) + len(MAGIC) + F.when(length != "", length).cast("long")).alias("need"),
    ))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sized.groupBy("file", "block").agg(F.sum("size").alias("size")).select(
        "file", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")
    )
    inside = Window.partitionBy("file", "block").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0)) - len(MAGIC)
    placed = saved(sized.join(bases, ["file", "block"]).select(
        "seg", "file", "block", start.alias("start"), (start + F.col("need")).alias("after")
    ))
    jumps = placed.groupBy("file", "block").applyInPandas(_chain_ends, "file string, start long, leaves long")
    targets = jumps.select("file", F.col("leaves").alias("start")).unionByName(
        placed.select("file", F.lit(0).cast("long").alias("start"))).distinct()
    jumps = saved(jumps.join(targets, ["file", "start"], "left_semi"))
    reached = saved(placed.select("file", F.lit(0).cast("long").alias("start")).distinct())
    blocks = placed.groupBy("file").agg(F.countDistinct("block").alias("n")).agg(F.max("n")).first()[0] or 0
    for _ in range(int(blocks).bit_length()):
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("leaves").alias("start"))
        reached = saved(reached.unionByName(further).distinct())
        jumps = saved(jumps.alias("a").join(
            jumps.alias("b"), (F.col("a.file") == F.col("b.file")) & (F.col("a.leaves") == F.col("b.start"))
        ).select("a.file", "a.start", "b.leaves"))
    entries = placed.join(reached, ["file", "start"]).select(
        F.col("file").alias("in_file"), F.col("block").alias("in_block"), F.col("start").alias("entry"))
    walked = saved(placed.groupBy("file", "block").cogroup(entries.groupBy("in_file", "in_block")).applyInPandas(
        _walk, "file string, block long, seg long, head long"))
    open_ = walked.groupBy("file", "block").agg(F.max("head").alias("last")).select(
        "file", "block", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    return walked.join(open_, ["file", "block"]).select("seg", F.coalesce("head", "earlier").alias("head"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(header, payload) of every record in the uncompressed WARC files of ``folder``: the header's fields
    as text, the payload as bytes.

    Files are split anywhere and read in parallel. A record whose payload holds the record mark is put
    together again. What can't be reached from a file's start, such as anything after a damaged record,
    is no record; a folder of empty files gives no rows.
    """
    segments = _segments(_with_fixed_splits(spark), folder)
    heads = saved(_true_heads(segments))
    parts = heads.where(F.col("head").isNotNull() & (F.col("seg") != F.col("head")))
    odd = saved(
        parts.unionByName(parts.select(F.col("head").alias("seg"), "head").distinct())
        .unionByName(heads.where(F.col("head").isNull())).withColumn("odd", F.lit(True))
    )
    marked = segments.select("seg", "text").join(_small(odd), "seg", "left")
    whole = marked.where(F.col("odd").isNull()).select("text")
    mended = marked.where(F.col("head").isNotNull()).groupBy("head").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seg", "text"))), lambda s: s["text"]), MAGIC).alias("text")
    ).select("text")
    header = _header()
    size = header_field(header, "Content-Length").cast("int")
    return whole.unionByName(mended).select(
        header.alias("header"),
        F.col("text").cast("binary").substr(F.octet_length(header) + len(END) + 1, size).alias("payload"),
    )
