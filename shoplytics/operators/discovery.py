"""Host and product-id discovery over the clickstream."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, functions as F

from shoplytics.functions.dates import utc_day
from shoplytics.functions.urls import url_authority
from shoplytics.operators.cleaning import (
    HOST_EVENT_TYPES,
    PRODUCT_EVENT_TYPES,
    filter_event_types,
    filter_storefront_hosts,
    resolve_product_id,
)
from shoplytics.operators.relational import shard_keys

SHARD_SIZE = 3500


def url_authorities(events: DataFrame) -> DataFrame:
    """``event_id, collection, current_url, authority`` for every event whose URL has an authority."""
    return (
        events.select(
            F.col("_id").alias("event_id"),
            "collection",
            "current_url",
            url_authority("current_url").alias("authority"),
        )
        .where(F.col("authority").isNotNull())
    )


def event_hosts(events: DataFrame, types: Iterable[str] = HOST_EVENT_TYPES) -> DataFrame:
    """``domain`` of every event of the given types whose URL has an authority (not distinct)."""
    return (
        filter_event_types(events, types)
        .select(url_authority("current_url").alias("domain"))
        .where(F.col("domain").isNotNull())
    )


def discover_hosts(events: DataFrame, types: Iterable[str] = HOST_EVENT_TYPES) -> DataFrame:
    """Distinct URL hosts of product-related events; case variants are different hosts."""
    return event_hosts(events, types).distinct()


def storefront_hosts(hosts: DataFrame, brand: str) -> DataFrame:
    """Allow-listed storefront hosts, distinct, non-null, ordered by code point."""
    return filter_storefront_hosts(hosts.where(F.col("domain").isNotNull()), brand).distinct().orderBy("domain")


def harvest_product_ids(events: DataFrame, size: int = SHARD_SIZE, types: Iterable[str] = PRODUCT_EVENT_TYPES) -> DataFrame:
    """Distinct product ids (as text) of product events, sorted and split into shards of ``size``."""
    return shard_keys(harvested_ids(events, types), "product_id", size)


def harvested_ids(events: DataFrame, types: Iterable[str] = PRODUCT_EVENT_TYPES) -> DataFrame:
    """Distinct product ids (as text) of product events, unsharded."""
    return resolve_product_id(events, types).select("product_id").distinct()


def new_hosts(events: DataFrame, types: Iterable[str] = HOST_EVENT_TYPES) -> DataFrame:
    """Per host the UTC day it was first seen: the union over days of "hosts of the day minus hosts of
    earlier days". Computed as one grouped minimum, so no day waits for the previous one."""
    return (
        filter_event_types(events, types)
        .where(F.col("time_stamp").isNotNull())
        .select(url_authority("current_url").alias("domain"), utc_day("time_stamp").alias("day"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.min("day").alias("first_day"))
    )


def hosts_of_day(events: DataFrame, day: date, types: Iterable[str] = HOST_EVENT_TYPES) -> DataFrame:
    """Distinct hosts of the product-related events of one UTC day. The bounds on ``time_stamp`` reach the scan."""
    start = datetime.combine(day, time(), timezone.utc)
    return discover_hosts(events.where((F.col("time_stamp") >= start) & (F.col("time_stamp") < start + timedelta(days=1))), types)


def unseen(batch: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of ``batch`` that ``seen`` lacks."""
    return batch.select(key).where(F.col(key).isNotNull()).distinct().join(seen.select(key), key, "left_anti")
