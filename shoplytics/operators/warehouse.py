"""The sales star schema: staging models, dimensions and the fact table.

Every function takes raw or staged DataFrames and returns a lazy DataFrame, so a caller decides what
to publish. The rules reproduce the shop's historic warehouse on purpose, including its surprising
parts: plain-cast prices turn ``'1,094.00'`` into 0.0, the line total is sum(quantity) x avg(price),
lines in a symbol with several different rates count once per rate, unlocated orders are lost, and
the date dimension's ``date`` is the day of the month. Corrections are opt-in parameters
(``localized_prices``, ``one_rate_per_symbol``, and ``grain`` on the daily marts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplytics.functions.dates import date_key, date_parts, utc_day
from shoplytics.functions.keys import surrogate_key
from shoplytics.functions.text import (
    blank_to_unknown,
    localized_number,
    plain_number,
    safe_int_text,
    safe_long,
    utrim,
)
from shoplytics.operators.cleaning import CHECKOUT_EVENT, filter_valid_timestamps, valid_place_condition
from shoplytics.operators.relational import bounded_broadcast
from shoplytics.session import checkpoint_root

FACT_COLUMNS = (
    "sales_hash_key",
    "product_key",
    "user_key",
    "location_key",
    "date_key",
    "order_key",
    "local_time",
    "ip_address",
    "product_quantity",
    "product_price_usd",
    "product_currency",
    "line_total_usd",
)

LINE_KEYS = (
    "sales_hash_key",
    "user_key",
    "order_key",
    "date_key",
    "local_time",
    "ip_address",
    "product_key",
    "product_currency",
)

# A currency table lists each country once, so it is bounded by the number of countries.
RATE_TABLE_MAX_ROWS = 100_000


# ----------------------------------------------------------------------------- checkouts

def filter_checkouts(events: DataFrame) -> DataFrame:
    """Successful checkout events that carry a cart (exact event type)."""
    return events.where((F.col("collection") == CHECKOUT_EVENT) & F.col("cart_products").isNotNull())


def _narrow_cart():
    # Only the four item fields the warehouse uses. Taking each field as an array of its own
    # (``cart_products.product_id``, ...) lets the Parquet scan prune the nested option arrays,
    # which a lambda over whole items would force it to read. A null item gives null fields and
    # is dropped with the items that have no product id.
    return F.arrays_zip(*[F.col(f"cart_products.{f}").alias(f) for f in ("product_id", "amount", "price", "currency")])


def checkout_lines(events: DataFrame) -> DataFrame:
    """One row per cart item with a product id, with the checkout's identifying fields; values as
    stored. ``item_index`` is the 1-based position in the cart, counted before skipping."""
    return (
        filter_checkouts(events)
        .select(
            F.col("_id").alias("event_id"),
            "ip",
            "order_id",
            "user_id_db",
            "time_stamp",
            "local_time",
            F.posexplode(_narrow_cart()).alias("pos", "item"),
        )
        .where(F.col("item.product_id").isNotNull())
        .select(
            "event_id",
            "ip",
            "order_id",
            "user_id_db",
            "time_stamp",
            "local_time",
            (F.col("pos") + 1).cast("long").alias("item_index"),
            F.col("item.product_id").alias("product_id"),
            F.col("item.amount").alias("amount"),
            F.col("item.price").alias("price"),
            F.col("item.currency").alias("currency"),
        )
    )


def valid_places(geo: DataFrame) -> DataFrame:
    """IP rows with a usable place, trimmed, with ``country_long`` renamed ``country_name`` and the
    place's ``location_key``. Copies of a row are kept: they multiply joined orders."""
    places = geo.where(valid_place_condition()).select(
        "ip",
        utrim("city").alias("city"),
        utrim("region").alias("region"),
        utrim("country_short").alias("country_short"),
        utrim("country_long").alias("country_name"),
    )
    return places.withColumn("location_key", surrogate_key("country_name", "city", "region"))


def located_checkouts(events: DataFrame, geo: DataFrame) -> DataFrame:
    """Checkouts paired with every valid place row of their exact IP; unlocated orders drop out."""
    places = valid_places(geo).select("ip", "city", "region", "country_name")
    return (
        filter_checkouts(events)
        .join(places, "ip", "inner")
        .select(
            F.col("_id").alias("event_id"),
            "ip",
            "order_id",
            "user_id_db",
            "time_stamp",
            "local_time",
            "city",
            "region",
            "country_name",
            F.size(F.col("cart_products.product_id")).cast("long").alias("n_items"),
        )
    )


def order_lines_local(events: DataFrame, geo: DataFrame, localized_prices: bool = False) -> DataFrame:
    """Located cart items aggregated to order lines in the shop's currency.

    Items are first summed per line on the event side (map-side partial aggregation absorbs hot
    keys), then joined to the place keys of their IP. A place row stored ``w`` times multiplies the
    line's quantity by ``w`` exactly as pairing every copy would, while the joined side stays one
    row per (ip, location_key).
    """
    price = localized_number if localized_prices else plain_number
    items = (
        filter_checkouts(events)
        .select(
            "ip",
            "order_id",
            "user_id_db",
            "time_stamp",
            "local_time",
            F.explode(_narrow_cart()).alias("item"),
        )
        .where(F.col("item.product_id").isNotNull())
        .select(
            surrogate_key("ip", "order_id", F.col("item.product_id").cast("string")).alias("sales_hash_key"),
            safe_long("user_id_db").alias("user_key"),
            safe_long("order_id").alias("order_key"),
            date_key("time_stamp").alias("date_key"),
            "local_time",
            F.col("ip").alias("ip_address"),
            F.col("item.product_id").alias("product_key"),
            blank_to_unknown("item.currency").alias("product_currency"),
            safe_int_text("item.amount").alias("amount"),
            price("item.price").alias("price"),
        )
    )
    lines = items.groupBy(*LINE_KEYS).agg(
        F.sum("amount").alias("quantity"),
        F.avg("price").alias("product_price"),
    )
    place_keys = (
        valid_places(geo)
        .groupBy(F.col("ip").alias("ip_address"), "location_key")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    joined = lines.join(place_keys, "ip_address", "inner")
    quantity = (F.col("quantity") * F.col("weight")).cast("long")
    return joined.select(
        "sales_hash_key",
        "user_key",
        "location_key",
        "order_key",
        "date_key",
        "local_time",
        "ip_address",
        "product_key",
        quantity.alias("product_quantity"),
        "product_price",
        "product_currency",
        (quantity * F.col("product_price")).alias("line_total"),
    )


def one_rate_per_symbol(rates: DataFrame) -> DataFrame:
    """One rate per currency symbol: the rate found on most rows, ties to the smaller rate."""
    counted = rates.groupBy("currency_symbol", "exchange_rate_to_usd").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("currency_symbol").agg(
        F.min_by("exchange_rate_to_usd", F.struct(-F.col("n"), F.col("exchange_rate_to_usd"))).alias(
            "exchange_rate_to_usd"
        )
    )


def convert_currency(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each line joined to every rate row of its exact symbol; without a match, rate 1.0 and currency
    ``'Unknown'``. The rate side is broadcast only after its row count is checked."""
    r = bounded_broadcast(
        rates.select(
            F.col("currency_symbol").alias("_symbol"),
            F.col("exchange_rate_to_usd").alias("_rate"),
        ),
        RATE_TABLE_MAX_ROWS,
    )
    joined = lines.join(r, lines["product_currency"] == r["_symbol"], "left")
    rate = F.coalesce(F.col("_rate"), F.lit(1.0))
    return joined.select(
        "sales_hash_key",
        "product_key",
        "user_key",
        "location_key",
        "date_key",
        "order_key",
        "local_time",
        "ip_address",
        "product_quantity",
        (F.col("product_price") * rate).alias("product_price_usd"),
        F.when(F.col("_symbol").isNotNull(), F.col("_symbol")).otherwise(F.lit("Unknown")).alias("product_currency"),
        (F.col("line_total") * rate).alias("line_total_usd"),
    )


def stg_sales_order(events: DataFrame, geo: DataFrame, rates: DataFrame, localized_prices: bool = False) -> DataFrame:
    """Order lines in US dollars, with one row per matching rate row (the historic fan-out)."""
    return convert_currency(order_lines_local(events, geo, localized_prices), rates)


def fact_from_lines(lines: DataFrame, rates: DataFrame, one_rate: bool = False) -> DataFrame:
    """Distinct rows of the order lines in US dollars.

    Rates are reduced to distinct (symbol, rate) pairs first: copies of a symbol with an equal rate
    would only produce rows the distinct removes, so the result is the same without the fan-out.
    """
    reduced = one_rate_per_symbol(rates) if one_rate else rates.select("currency_symbol", "exchange_rate_to_usd").distinct()
    return convert_currency(lines, reduced).distinct()


def fact_sales_order(
    events: DataFrame,
    geo: DataFrame,
    rates: DataFrame,
    localized_prices: bool = False,
    one_rate: bool = False,
) -> DataFrame:
    """The sales fact table from the raw tables (see ``fact_from_lines``)."""
    return fact_from_lines(order_lines_local(events, geo, localized_prices), rates, one_rate)


def changed_fact_rows(stored: DataFrame, events: DataFrame, arrived: DataFrame, geo: DataFrame, rates: DataFrame) -> DataFrame:
    """What newly ``arrived`` events change in the ``stored`` sales fact: its columns and ``change``.

    ``events`` are all events, the arrived ones included. Only orders with an arrived checkout can change, so only
    their lines are computed again and compared with their stored rows. A row that the fact loses is a ``'delete'``,
    one that it gains an ``'insert'``; amounts that differ by rounding alone are equal.
    """
    checkpoint_root(stored.sparkSession)
    order = surrogate_key("ip", "order_id").alias("_order")
    touched = filter_checkouts(arrived).select(order).distinct()
    affected = filter_checkouts(events).select("*", order).join(touched, "_order", "left_semi")
    new = fact_sales_order(affected, geo, rates).select(*FACT_COLUMNS).checkpoint()
    order_lines = ["sales_hash_key", "order_key", "ip_address"]
    old = stored.select(*FACT_COLUMNS).join(new.select(*order_lines).distinct(), order_lines, "left_semi").select(*FACT_COLUMNS)

    amounts = ("product_price_usd", "line_total_usd")
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    same = F.lit(True)
    for c in FACT_COLUMNS:
        equal = a(c).eqNullSafe(b(c))
        if c in amounts:
            equal = equal | F.coalesce(F.abs(a(c) - b(c)) <= 1e-9 * F.greatest(F.abs(a(c)), F.abs(b(c))), F.lit(False))
        same = same & equal
    only = lambda rows, others, change: rows.alias("a").join(others.alias("b"), same, "left_anti").select(F.lit(change).alias("change"), *FACT_COLUMNS)
    return only(old, new, "delete").unionByName(only(new, old, "insert"))


def with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored fact without the deleted and with the inserted rows of ``changed_fact_rows``."""
    deleted = changes.where(F.col("change") == "delete").alias("b")
    same = F.lit(True)
    for c in FACT_COLUMNS:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    kept = stored.select(*FACT_COLUMNS).alias("a").join(deleted, same, "left_anti")
    return kept.unionByName(changes.where(F.col("change") == "insert").select(*FACT_COLUMNS))


# ----------------------------------------------------------------------------- other staging models

def stg_date(events: DataFrame) -> DataFrame:
    """One row per UTC day with an event timestamp; ``date`` is the day of the month."""
    days = filter_valid_timestamps(events).select(utc_day("time_stamp").alias("day")).distinct()
    d = F.col("day")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long").alias("date_key"),
        F.dayofmonth(d).cast("long").alias("date"),
        *date_parts(d),
    )


def stg_ip_location(geo: DataFrame) -> DataFrame:
    """Distinct valid, trimmed places with their location key; the ip is not kept."""
    places = geo.where(valid_place_condition()).select(
        utrim("city").alias("city"),
        utrim("region").alias("region"),
        utrim("country_short").alias("country_short"),
        utrim("country_long").alias("country_name"),
    ).distinct()
    return places.select(
        surrogate_key("country_name", "city", "region").alias("location_key"),
        "city",
        "region",
        "country_short",
        "country_name",
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Distinct cleaned product rows. Only a null name becomes ``'Unknown'``; the other labels turn
    null or blank into ``'Unknown'``."""
    name = utrim("name")
    return products.select(
        F.coalesce(F.col("product_id").cast("long"), F.lit(-1).cast("long")).alias("product_key"),
        F.coalesce(name, F.lit("Unknown")).alias("product_name"),
        blank_to_unknown("category_name").alias("category_name"),
        blank_to_unknown("collection").alias("collection_name"),
        blank_to_unknown("product_type").alias("product_type"),
        blank_to_unknown("gender").alias("product_gender"),
    ).distinct()


def user_email_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_key, email_address) pairs of events with a user id or an email."""
    return (
        events.where(F.col("user_id_db").isNotNull() | F.col("email_address").isNotNull())
        .select(
            safe_long("user_id_db").alias("user_key"),
            blank_to_unknown("email_address").alias("email_address"),
        )
        .distinct()
    )


def stg_user(events: DataFrame) -> DataFrame:
    """Users seen with exactly one email value; the others are left out entirely. Events are reduced to
    distinct pairs first, so the hot guest key ``-1`` is small when keys are counted."""
    return (
        user_email_pairs(events)
        .groupBy("user_key")
        .agg(F.min("email_address").alias("email_address"), F.count(F.lit(1)).alias("_values"))
        .where(F.col("_values") == 1)
        .drop("_values")
    )


def duplicate_user_keys(events: DataFrame) -> DataFrame:
    """User keys with more than one email value, with the number of values."""
    return (
        user_email_pairs(events)
        .groupBy("user_key")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


# ----------------------------------------------------------------------------- dimensions

def dim_date(stg: DataFrame) -> DataFrame:
    return stg.select("date_key", "date", "day_of_month", "day_of_week", "day_of_year", "month", "year")


def dim_ip_location(stg: DataFrame) -> DataFrame:
    # stg_ip_location is already distinct; Catalyst removes the redundant aggregate.
    return stg.select("location_key", "city", "region", "country_short", "country_name").distinct()


def dim_products(stg: DataFrame) -> DataFrame:
    return stg.select(
        "product_key", "product_name", "category_name", "collection_name", "product_type", "product_gender"
    ).distinct()


def dim_user(stg: DataFrame) -> DataFrame:
    return stg.select("user_key", "email_address")
