"""Filters and cleaning steps shared by discovery and the warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from shoplytics.functions.text import utrim
from shoplytics.functions.urls import storefront_pattern

# Event types whose current URL names a storefront host.
HOST_EVENT_TYPES = (
    "view_product_detail",
    "select_product_option",
    "select_product_option_quality",
    "add_to_cart_action",
    "product_detail_recommendation_visible",
)

# Event types that refer to a product: the host types plus two recommendation events.
PRODUCT_EVENT_TYPES = HOST_EVENT_TYPES + (
    "product_detail_recommendation_noticed",
    "product_view_all_recommend_clicked",
)

CHECKOUT_EVENT = "checkout_success"

PLACE_COLUMNS = ("city", "region", "country_short", "country_long")


def filter_event_types(events: DataFrame, types: Iterable[str], column: str = "collection") -> DataFrame:
    """Events whose type is one of ``types`` (exact, case-sensitive; null never matches)."""
    return events.where(F.col(column).isin(list(types)))


def resolved_product_id():
    """``product_id`` unless null or ``''``, else ``viewing_product_id`` unless null or ``''``."""
    return F.coalesce(F.nullif(F.col("product_id"), F.lit("")), F.nullif(F.col("viewing_product_id"), F.lit("")))


def resolve_product_id(events: DataFrame, types: Iterable[str] = PRODUCT_EVENT_TYPES) -> DataFrame:
    """``(event_id, product_id)`` of product events; text as stored, ``'0'`` a valid id; rows without
    either id are dropped."""
    return (
        filter_event_types(events, types)
        .select(F.col("_id").alias("event_id"), resolved_product_id().alias("product_id"))
        .where(F.col("product_id").isNotNull())
    )


def filter_storefront_hosts(hosts: DataFrame, brand: str, column: str = "domain") -> DataFrame:
    """Hosts matching the brand's allow-list pattern, ignoring case; values are kept as they are."""
    return hosts.where(F.col(column).rlike(storefront_pattern(brand)))


def valid_place_condition(columns: Iterable[str] = PLACE_COLUMNS):
    """Every place field is non-null and, trimmed, neither ``''`` nor ``'-'``."""
    cond = F.lit(True)
    for c in columns:
        t = utrim(c)
        cond = cond & t.isNotNull() & ~t.isin("", "-")
    return cond


def filter_valid_timestamps(events: DataFrame, column: str = "time_stamp") -> DataFrame:
    """Rows with a timestamp."""
    return events.where(F.col(column).isNotNull())
