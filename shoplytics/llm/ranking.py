"""Exact ranks of a large table, by parallel sorting with regular sampling."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shoplytics.llm.storage import saved

#: Rows of a segment, which one task merges.
SEGMENT_ROWS = 1 << 20
#: Samples that a segment's worth of rows gives. The more, the more alike the segments are in size.
SAMPLES = 64


def ranked(df: DataFrame, score: str, key: str, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``df`` with ``rank``: 1, 2, 3 ... by ``score`` descending, ties by ``key`` ascending, null keys last. Rows
    equal in both take neighbouring ranks in any order.

    Every partition is sorted where it lies. From these sorted runs, rows at regular distances are taken; in
    their common order, every ``SAMPLES``-th is a splitter. The splitters cut all runs into segments, which are
    exchanged and merged, one task each, and the numbers of rows in earlier segments turn places in a segment
    into ranks. As the last splitter field is a row's place in the runs, equal rows are split as well.
    """
    order = [F.desc(score), F.asc_nulls_last(key), F.asc("_at")]
    runs = saved(df.sortWithinPartitions(*order[:2]).withColumn("_at", F.monotonically_increasing_id()))
    step = max(segment_rows // SAMPLES, 1)
    every = runs.where(F.col("_at").bitwiseAND((1 << 33) - 1) % step == step - 1).select(score, key, "_at")
    splitters = every.withColumn("_n", F.row_number().over(Window.orderBy(*order))).where(F.col("_n") % SAMPLES == 0)
    place = lambda row: (-row[0], row[1] is None, row[1], row[2])
    cuts = sorted(place(row) for row in splitters.collect())

    @F.pandas_udf("int")
    def segment(rows: pd.DataFrame) -> pd.Series:
        values = zip(*(rows[c].astype(object).where(rows[c].notna(), None) for c in rows), strict=True)
        return pd.Series([bisect_right(cuts, place(row)) for row in values], dtype="int32")

    dealt = runs.withColumn("_segment", segment(F.struct(score, key, "_at")))
    sizes = dealt.groupBy("_segment").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_segment", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    placed = dealt.withColumn("_in", F.row_number().over(Window.partitionBy("_segment").orderBy(*order)))
    return placed.join(F.broadcast(before), "_segment").select(
        *df.columns, (F.col("_before") + F.col("_in")).alias("rank")
    )
