"""What devices and orders went through: visits, searches, carts, purchases, order referrers and lost orders.

One device may hold a large share of all events. Events are therefore first reduced per device and short
slice of time, and only those slices are ordered per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplytics.functions.text import WHITESPACE, safe_int_text, utrim
from shoplytics.functions.urls import storefront_pattern, url_authority
from shoplytics.operators.cleaning import CHECKOUT_EVENT, resolved_product_id, valid_place_condition

CART_EVENT = "add_to_cart_action"
VIEW_EVENT = "view_product_detail"
SEARCH_EVENT = "search_box_action"
SESSION_GAP_MINUTES = 30


def _has_device_and_time() -> Column:
    return F.col("device_id").isNotNull() & (F.col("device_id") != "") & F.col("time_stamp").isNotNull()


def _slice(minutes: int) -> Column:
    """Number of the time slice of so many minutes that an event lies in."""
    return F.floor(F.unix_micros("time_stamp") / F.lit(minutes * 60_000_000)).alias("_slice")


def shopping_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits per device, each with its length, its events and the steps towards a purchase that it holds.

    A pause longer than ``gap_minutes`` starts a new visit. Events of one slice as long as the gap always
    belong together, so each slice is reduced to one row before pauses are looked for. Copies of an event
    count once; events without a device or time take no part.
    """
    steps = {
        "viewed_product": "view_product_detail", "added_to_cart": CART_EVENT,
        "began_checkout": "checkout", "purchased": CHECKOUT_EVENT,
    }
    slices = (
        events.where(_has_device_and_time()).select("_id", "device_id", "time_stamp", "collection").distinct()
        .groupBy("device_id", _slice(gap_minutes))
        .agg(
            F.min("time_stamp").alias("started_at"), F.max("time_stamp").alias("ended_at"),
            F.count(F.lit(1)).alias("event_count"),
            *[F.coalesce(F.bool_or(F.col("collection") == kind), F.lit(False)).alias(name) for name, kind in steps.items()],
        )
    )
    in_time = Window.partitionBy("device_id").orderBy("_slice")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    starts = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("long")
    return (
        slices.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(in_time))
        .groupBy("device_id", "_visit")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"), *[F.bool_or(name).alias(name) for name in steps],
        )
        .drop("_visit")
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that a device put into its cart and did not buy at that time or later.

    Additions and purchases are read in one pass and reduced to the latest of each per device and product.
    An addition whose product id is not a whole number is left out.
    """
    added = F.col("collection") == CART_EVENT
    products = F.when(added, F.array(safe_int_text("product_id"))).otherwise(F.col("cart_products.product_id"))
    return (
        events.where(_has_device_and_time() & F.col("collection").isin(CART_EVENT, CHECKOUT_EVENT))
        .select("device_id", "time_stamp", added.alias("_added"), F.explode(products).alias("product_key"))
        .where(F.col("product_key").isNotNull())
        .groupBy("device_id", "product_key")
        .agg(
            F.max(F.when(F.col("_added"), F.col("time_stamp"))).alias("last_added_at"),
            F.max(F.when(~F.col("_added"), F.col("time_stamp"))).alias("_bought"),
        )
        .where(F.col("last_added_at").isNotNull() & (F.col("_bought").isNull() | (F.col("_bought") < F.col("last_added_at"))))
        .drop("_bought")
    )


def product_conversion(events: DataFrame) -> DataFrame:
    """Per product the number of devices that viewed it, put it into a cart and bought it, and the share of its
    viewers that bought it at or after their first view.

    Events are reduced to one row per product and device before devices are counted, so neither a popular
    product nor a busy device gathers in one task. Product ids that are not whole numbers are left out.
    """
    kind, purchase = F.col("collection"), F.col("collection") == CHECKOUT_EVENT
    products = (
        F.when(purchase, F.col("cart_products.product_id"))
        .when(kind == CART_EVENT, F.array(safe_int_text("product_id")))
        .otherwise(F.array(safe_int_text(resolved_product_id())))
    )
    per_device = (
        events.where(_has_device_and_time() & kind.isin(VIEW_EVENT, CART_EVENT, CHECKOUT_EVENT))
        .select("device_id", "time_stamp", "collection", F.explode(products).alias("product_key"))
        .where(F.col("product_key").isNotNull())
        .groupBy("product_key", "device_id")
        .agg(
            F.min(F.when(kind == VIEW_EVENT, F.col("time_stamp"))).alias("_viewed"),
            F.coalesce(F.bool_or(kind == CART_EVENT), F.lit(False)).alias("_carted"),
            F.max(F.when(purchase, F.col("time_stamp"))).alias("_bought"),
        )
    )
    return (
        per_device.groupBy("product_key")
        .agg(
            F.count("_viewed").alias("viewing_devices"), F.count_if("_carted").alias("carting_devices"),
            F.count("_bought").alias("buying_devices"), F.count_if(F.col("_bought") >= F.col("_viewed")).alias("converted_devices"),
        )
        .withColumn("conversion", F.try_divide("converted_devices", "viewing_devices"))
    )


def search_term(text: str) -> Column:
    """What a visitor typed, in lower case and with single spaces; null where it is blank."""
    return F.nullif(utrim(F.regexp_replace(F.lower(text), f"[{WHITESPACE}]+", " ")), F.lit(""))


def search_outcomes(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per search term the number of searches, and of those that led to a viewed product, a cart addition or an order.

    A search leads to what follows in its visit (see ``shopping_sessions``) until the next later search. Each event
    finds its search within its slice of time; the events before a slice's first search take the last search of the
    visit's earlier slices, for which one row per slice is enough. Copies of a search count once. Searches without
    a device or time are counted but lead to nothing.
    """
    steps = {"viewed": VIEW_EVENT, "carted": CART_EVENT, "ordered": CHECKOUT_EVENT}
    term = F.when(F.col("collection") == SEARCH_EVENT, search_term("key_search"))
    searches = (
        events.select("_id", "device_id", "time_stamp", term.alias("term")).where(F.col("term").isNotNull()).distinct()
        .groupBy("term", "device_id", F.col("time_stamp").alias("_search")).agg(F.count(F.lit(1)).alias("_searches"))
    )
    so_far = Window.partitionBy("device_id", "_slice").orderBy("time_stamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    parts = (
        events.where(_has_device_and_time())
        .select("device_id", "time_stamp", "collection", _slice(gap_minutes), F.when(term.isNotNull(), F.col("time_stamp")).alias("_search"))
        .withColumn("_search", F.max("_search").over(so_far))
        .groupBy("device_id", "_slice", "_search")
        .agg(
            F.min("time_stamp").alias("_from"), F.max("time_stamp").alias("_to"),
            *[F.coalesce(F.bool_or(F.col("collection") == kind), F.lit(False)).alias(name) for name, kind in steps.items()],
        )
    )
    in_time = Window.partitionBy("device_id").orderBy("_slice")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_time))
    in_visit = Window.partitionBy("device_id", "_visit").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        parts.groupBy("device_id", "_slice")
        .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.max("_search").alias("_last"))
        .withColumn("_starts", F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("long"))
        .withColumn("_visit", F.sum("_starts").over(in_time))
        .select("device_id", "_slice", F.max("_last").over(in_visit).alias("_before"))
    )
    outcomes = (
        parts.join(carried, ["device_id", "_slice"])
        .groupBy("device_id", F.coalesce("_search", "_before").alias("_search")).agg(*[F.bool_or(name).alias(name) for name in steps])
    )
    return (
        searches.join(outcomes, ["device_id", "_search"], "left").groupBy("term")
        .agg(
            F.sum("_searches").alias("search_count"),
            *[F.coalesce(F.sum(F.when(F.col(name), F.col("_searches"))), F.lit(0)).alias(f"{name}_count") for name in steps],
        )
    )


def order_referrers(events: DataFrame, brand: str) -> DataFrame:
    """Per successful checkout the outside site that last led its device to the shop, and when.

    The last visit from outside is looked for among the events of the checkout's hour, then, with one row
    per device and hour, among the hours before. Both columns are null without such a visit, and for a
    checkout without a device or time. Of visits at the same instant that with the larger event id counts.
    """
    host = url_authority("referrer_url")
    outside = host.isNotNull() & ~host.rlike(storefront_pattern(brand))
    is_order = F.coalesce(F.col("collection") == CHECKOUT_EVENT, F.lit(False))
    used = events.where(is_order | outside).select(
        "_id", "order_id", "device_id", "time_stamp", is_order.alias("_order"), _slice(60),
        F.when(outside, F.struct("time_stamp", "_id", host.alias("host"))).alias("_visit"),
    ).distinct()
    known = used.where(_has_device_and_time())
    so_far = Window.partitionBy("device_id", "_slice").orderBy("time_stamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("device_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        known.groupBy("device_id", "_slice").agg(F.max("_visit").alias("_last"))
        .select("device_id", "_slice", F.max("_last").over(earlier).alias("_before"))
    )
    found = (
        known.withColumn("_here", F.max("_visit").over(so_far)).where("_order")
        .join(carried, ["device_id", "_slice"], "left")
        .select("_id", "order_id", F.coalesce("_here", "_before").alias("_from"))
    )
    unknown = used.where(F.col("_order") & ~F.coalesce(_has_device_and_time(), F.lit(False))).select(
        "_id", "order_id", F.lit(None).cast(found.schema["_from"].dataType).alias("_from"))
    return found.unionByName(unknown).select(
        F.col("_id").alias("event_id"), "order_id",
        F.col("_from.host").alias("referrer_host"), F.col("_from.time_stamp").alias("referred_at"),
    )


def lost_orders(events: DataFrame, geo: DataFrame) -> DataFrame:
    """Successful checkouts that give no sales line, with the first reason that holds: ``no_cart``,
    ``no_items`` (no cart item has a product id) or ``no_place`` (no valid place for the IP address)."""
    products = F.col("cart_products.product_id")
    checkouts = events.where(F.col("collection") == CHECKOUT_EVENT).select(
        F.col("_id").alias("event_id"), "order_id", "ip",
        F.when(products.isNull(), "no_cart").when(~F.exists(products, lambda p: p.isNotNull()), "no_items").alias("_cart"),
    ).distinct()
    places = geo.where(valid_place_condition()).select("ip", F.lit(True).alias("_located")).distinct()
    reason = F.coalesce("_cart", F.when(F.col("_located").isNull(), "no_place"))
    return (
        checkouts.join(places, "ip", "left")
        .select("event_id", "order_id", "ip", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
