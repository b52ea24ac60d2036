"""Places of IP addresses, found in a table of address ranges."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from shoplytics.session import checkpoint_root

PLACE = ("country_short", "country_long", "region", "city")


def _sort_key(text: str | None) -> str | None:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return None if "%" in text else f"{address.version}{address.packed.hex()}"


@F.pandas_udf(T.StringType())
def address_key(texts: pd.Series) -> pd.Series:
    """A text that sorts as the address does: its family, then its number in hex digits. Null for other texts."""
    return texts.map(_sort_key)


def locate_addresses(addresses: DataFrame, ranges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each distinct non-null ``ip`` of ``addresses`` with the place of the range that holds it, ``'-'`` without one.

    ``ranges`` has the columns ``start`` (an ``address_key``, each once) and the place's. A range ends before the next
    start of its family. Addresses and starts are put in order together, in range partitions, and each address takes
    the last start before it: from its own partition or, where that has none, from those before, of which only
    one row each is exchanged.
    """
    spark = addresses.sparkSession
    checkpoint_root(spark)
    starts = ranges.select(F.lit(None).cast("string").alias("ip"), F.col("start").alias("key"), F.struct("start", *PLACE).alias("_range"))
    asked = addresses.select("ip").where(F.col("ip").isNotNull()).distinct().withColumn("key", address_key("ip"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        asked.withColumn("_range", F.lit(None).cast(starts.schema["_range"].dataType)).unionByName(starts)
        .repartitionByRange(n, "key").withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("_part").agg(F.max("_range").alias("_last")).select("_part", F.max("_last").over(before).alias("_carried"))
    so_far = Window.partitionBy("_part").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        placed.withColumn("_own", F.max("_range").over(so_far)).where(F.col("ip").isNotNull())
        .join(F.broadcast(carried), "_part").select("ip", "key", F.coalesce("_own", "_carried").alias("_found"))
    )
    same_family = F.substring("key", 1, 1) == F.substring("_found.start", 1, 1)
    return found.select("ip", *[F.when(same_family, F.col(f"_found.{c}")).otherwise("-").alias(c) for c in PLACE])
