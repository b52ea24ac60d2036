"""Generic relational building blocks: the latest row per key, global positions, shards, guarded
broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplytics.session import checkpoint_root


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows; otherwise leave
    the join strategy to the planner (sort-merge join with adaptive skew handling)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def duplicate_keys(df: DataFrame, key: str | Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Keys with more than one row, with their row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """The row with the largest ``sequence`` per key (last write wins), all columns kept.

    A grouped ``max`` of a struct led by the sequence keeps partial aggregation, so a key written
    very often is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    ordered = [sequence] + [c for c in others if c != sequence]
    best = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def attach_overall_average(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the average of ``column`` over all rows to every row (a broadcast one-row aggregate)."""
    avg = df.agg(F.avg(column).alias(name))
    return df.crossJoin(F.broadcast(avg))


def grand_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row with the sum of ``column``; null on empty input or when every value is null."""
    return df.agg(F.sum(column).alias(name))


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name``: each row's 1-based position under ``order``, which must be a total order.

    The rows are range-partitioned on ``order`` and sorted within partitions, and each row gets its
    position in its partition; that step is checkpointed to the cluster's checkpoint folder so the
    partition boundaries are fixed before rows are counted. The per-partition counts (one row per
    partition) give each partition's starting offset, which is broadcast back. No step orders all
    rows in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local_bits = (1 << 33) - 1
    placed = placed.select(
        *columns,
        F.shiftright("_mid", 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(local_bits)).alias("_local"),
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = placed.join(F.broadcast(offsets), "_part")
    return ranked.select(*columns, (F.col("_offset") + F.col("_local") + 1).cast("long").alias(name))


def shard_keys(
    keys: DataFrame,
    key: str,
    size: int,
    shard_column: str = "shard",
    partitions: int | None = None,
) -> DataFrame:
    """Number the distinct keys by ascending text and split them into shards of exactly ``size``
    (the last one shorter), numbered from 1; positions come from ``global_positions``."""
    positioned = global_positions(keys.select(key).distinct(), [F.col(key).asc()], "_pos", partitions)
    return positioned.select(
        key,
        (F.floor((F.col("_pos") - 1) / F.lit(size)) + 1).cast("long").alias(shard_column),
    )


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")
