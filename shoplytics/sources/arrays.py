"""JSON array files of any size, each read by many tasks.

Spark cuts a file into records behind every closing brace, wherever its splits begin. Whether a brace ends an element
of the outer array depends on all text before it, but only through two sums: the quotation marks (an odd number means
inside a string) and the open brackets. Both are added up per split first, and then over the splits of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplytics.functions.jsondoc import json_object_list
from shoplytics.session import checkpoint_root


def _sum_before(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all earlier rows of the file, by ``block`` and ``place``. No task
    orders more than one block; of the others only the sums are exchanged."""
    earlier = Window.unboundedPreceding, -1
    blocks = df.groupBy("path", "block").agg(F.sum(value).alias("_sum")).select(
        "path", "block", F.sum("_sum").over(Window.partitionBy("path").orderBy("block").rowsBetween(*earlier)).alias("_blocks_before"))
    here = F.sum(value).over(Window.partitionBy("path", "block").orderBy("place").rowsBetween(*earlier))
    total = F.coalesce(F.col("_here"), F.lit(0)) + F.coalesce(F.col("_blocks_before"), F.lit(0))
    return df.withColumn("_here", here).join(blocks, ["path", "block"]).withColumn(name, total).drop("_here", "_blocks_before")


def _opened(text: Column) -> Column:
    """Brackets and braces opened and not closed in a text that starts outside a string."""
    outside = F.regexp_replace(text, r'"[^"]*+"?', "")
    return F.length(F.translate(outside, "]}", "")) - F.length(F.translate(outside, "[{", ""))


def read_array_files(spark: SparkSession, folder: str, glob: str = "*.json") -> tuple[DataFrame, DataFrame]:
    """The object elements of the JSON array files under ``folder``, and the files that hold anything else.

    Returns ``(elements, rejected)``: ``path, element_index, document`` with 1-based positions that count elements of
    other types too, and ``path``. A file is rejected as a whole, also for a single fault. The files' text is stored
    once in the checkpoint folder, because its cuts must stay the same. An element is read by one task.
    """
    checkpoint_root(spark)
    pieces = (
        spark.read.text(folder, lineSep="}", pathGlobFilter=glob, recursiveFileLookup=True)
        .select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value",
        )
        .checkpoint()
    )
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    marked = _sum_before(pieces.withColumn("quotes", F.length(plain) - F.length(F.translate(plain, '"', ""))), "quotes", "quotes_before")
    starts_inside, ends_inside = F.col("quotes_before") % 2 == 1, (F.col("quotes_before") + F.col("quotes")) % 2 == 1
    # A piece that starts inside a string is read as if the string's opening mark stood before it.
    opened = F.when(starts_inside, _opened(F.concat(F.lit('"'), plain))).otherwise(_opened(plain)) - F.when(ends_inside, 0).otherwise(1)
    deep = _sum_before(marked.withColumn("opened", opened), "opened", "depth")
    ends = ~ends_inside & (F.col("depth") + F.col("opened") == 1)
    numbered = _sum_before(deep.withColumn("ends", ends.cast("int")), "ends", "element")

    # Each run of pieces up to the end of an element becomes an array of its own. Later runs start with the comma behind
    # the element before, for which a 0 stands.
    runs = numbered.groupBy("path", F.col("element").alias("place")).agg(
        F.min("block").alias("block"), F.max("ends").alias("closed"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "place", "value"))), lambda p: p["value"]), "}").alias("text"),
    )
    body = F.concat(F.when(F.col("place") > 0, "[0").otherwise(""), "text", F.when(F.col("closed") == 1, "}]").otherwise(""))
    parsed = runs.select("path", "block", "place", json_object_list(body).alias("found")).select(
        "path", "block", "place", F.coalesce(F.col("found.kind") == "array", F.lit(False)).alias("good"), "found.objects",
        (F.coalesce(F.size("found.objects"), F.lit(0)) - F.when(F.col("place") > 0, 1).otherwise(0)).alias("elements"),
    ).checkpoint()
    # Only a last piece without a brace behind it leaves the file one byte short of a brace for every piece.
    whole = pieces.groupBy("path").agg((F.sum(F.octet_length("value") + 1) == F.max("size") + 1).alias("whole"))
    files = parsed.groupBy("path").agg(F.bool_and("good").alias("good")).join(whole, "path")
    rejected = files.where(~(F.col("good") & F.col("whole"))).select("path")
    elements = (
        _sum_before(parsed.join(rejected, "path", "left_anti"), "elements", "before")
        .select("path", "before", "place", F.posexplode("objects").alias("pos", "document")).where(F.col("document").isNotNull())
        .select("path", (F.col("before") + F.col("pos") + F.when(F.col("place") > 0, 0).otherwise(1)).cast("long").alias("element_index"), "document")
    )
    return elements, rejected
