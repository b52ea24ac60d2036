"""Visits, searches, conversion, abandoned carts, order referrers and lost orders on small event tables made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoplytics.operators import journeys

SCHEMA = (
    "_id string, device_id string, time_stamp timestamp, collection string, product_id string, order_id string, "
    "ip string, referrer_url string, cart_products array<struct<product_id: bigint, amount: string>>"
)


def at(minute: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1, 23, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def events(spark, *rows):
    names = [f.split()[0] for f in SCHEMA.split(", ") if " " in f][:9]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMA)


def event(key, device, minute, collection="view_product_detail", **more):
    return {"_id": key, "device_id": device, "time_stamp": None if minute is None else at(minute), "collection": collection} | more


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_a_pause_of_more_than_half_an_hour_starts_a_visit(spark):
    df = events(
        spark, event("a", "d", 0), event("b", "d", 30, "checkout"), event("b", "d", 30, "checkout"), event("c", "d", 59),
        event("e", "d", 89.5, "checkout_success"), event("f", "D", 59), event("g", "", 1), event("h", None, 1), event("i", "d", None),
    )
    got = rows(
        journeys.shopping_sessions(df).selectExpr("*", "unix_timestamp(ended_at) - unix_timestamp(started_at) AS seconds"),
        "device_id", "seconds", "event_count", "viewed_product", "added_to_cart", "began_checkout", "purchased",
    )
    assert got == [
        ("D", 0, 1, True, False, False, False),
        ("d", 0, 1, False, False, False, True),
        ("d", 3540, 3, True, False, True, False),
    ]


def test_a_product_is_abandoned_until_it_is_bought(spark):
    add = "add_to_cart_action"
    cart = lambda *ids: {"cart_products": [(i, "1") for i in ids]}
    df = events(
        spark, event("a", "d", 1, add, product_id=" 7 "), event("b", "d", 2, add, product_id="8"), event("c", "d", 3, add, product_id="x"),
        event("e", "d", 2, "checkout_success", **cart(8, None)), event("f", "e", 9, "checkout_success", **cart(7)),
        event("g", "d", 4, add, product_id="9"), event("h", "d", 3, "checkout_success", **cart(9)), event("i", "", 4, add, product_id="9"),
    )
    got = rows(journeys.abandoned_carts(df).selectExpr("*", "minute(last_added_at) AS m"), "device_id", "product_key", "m")
    assert got == [("d", 7, 1), ("d", 9, 4)]


def test_the_last_outside_site_before_an_order(spark):
    order = "checkout_success"
    df = events(
        spark, event("a", "d", 0, referrer_url="https://News.example/x"), event("b", "d", 5, referrer_url="https://www.brand.com/"),
        event("c", "d", 200, order, order_id="1"), event("e", "d", 201, referrer_url="https://late.example/"),
        event("f", "d", 210, order, order_id="2", referrer_url="//pay.example"), event("g", "d", 210, referrer_url="//aa.example"),
        event("h", "", 9, order, order_id="3", referrer_url="//pay.example"), event("i", "e", 9, order), event("j", "d", None, order),
    )
    got = rows(journeys.order_referrers(df, "brand").selectExpr("*", "minute(referred_at) AS m"), "event_id", "order_id", "referrer_host", "m")
    assert got == [
        ("c", "1", "News.example", 0), ("f", "2", "aa.example", 30), ("h", "3", None, None), ("i", None, None, None), ("j", None, None, None),
    ]


def test_why_an_order_is_lost(spark):
    order = "checkout_success"
    df = events(
        spark, event("a", "d", 0, order, ip="1"), event("b", "d", 0, order, ip="1", cart_products=[]),
        event("c", "d", 0, order, ip="1", cart_products=[(None, "1"), (5, "1")]), event("e", "d", 0, order, ip="2", cart_products=[(5, None)]),
        event("f", "d", 0, order, cart_products=[(5, None)]), event("g", "d", 0, ip="1"), event("h", "d", 0, order, ip="2", cart_products=[(None, "1")]),
    )
    places = spark.createDataFrame(
        [("1", "c", "r", "s", "l"), ("1", "c", "r", "s", "l"), ("2", "-", "r", "s", "l")],
        "ip string, city string, region string, country_short string, country_long string",
    )
    assert rows(journeys.lost_orders(df, places), "event_id", "reason") == [
        ("a", "no_cart"), ("b", "no_items"), ("e", "no_place"), ("f", "no_place"), ("h", "no_items"),
    ]


def test_devices_that_view_cart_and_buy_a_product(spark):
    cart = lambda *ids: {"cart_products": [(i, "1") for i in ids]}
    df = events(
        spark, event("a", "d", 5, product_id="7"), event("b", "d", 5, "checkout_success", **cart(7, 7, None)), event("c", "e", 9, product_id="7"),
        event("e", "e", 8, "checkout_success", **cart(7)), event("f", "f", 1, "add_to_cart_action", product_id="8"),
        event("g", "f", 1, product_id="x"), event("h", "", 1, product_id="7"), event("i", "g", None, product_id="7"), event("j", "g", 1, product_id=" 7 "),
    ).withColumn("viewing_product_id", F.lit("9"))
    assert rows(journeys.product_conversion(df), "*") == [(7, 3, 0, 2, 1, 1 / 3), (8, 0, 1, 0, 0, None)]


def follow_searches(found):
    """What each search leads to, event by event."""
    result = defaultdict(lambda: [0, 0, 0, 0])
    steps = ["view_product_detail", "add_to_cart_action", "checkout_success"]
    searches = {e["_id"]: e for e in found if e["collection"] == "search_box_action" and (e["key_search"] or "").strip()}
    for search in searches.values():
        total = result[" ".join(search["key_search"].lower().split())]
        total[0] += 1
        if not search["device_id"] or search["time_stamp"] is None:
            continue
        own = [e for e in found if e["device_id"] == search["device_id"] and e["time_stamp"] is not None]
        end, led = search["time_stamp"], set()
        later = min((s["time_stamp"] for s in searches.values() if s in own and s["time_stamp"] > end), default=None)
        for e in sorted((e for e in own if e["time_stamp"] >= end), key=lambda e: e["time_stamp"]):
            if e["time_stamp"] - end > dt.timedelta(minutes=30) or (later and e["time_stamp"] >= later):
                break
            end = e["time_stamp"]
            led.add(e["collection"])
        for place, step in enumerate(steps, 1):
            total[place] += step in led
    return sorted((term, *counts) for term, counts in result.items())


def test_searches_lead_to_what_follows_until_the_next_search(spark):
    rng = random.Random(4)
    kinds = ["view_product_detail", "add_to_cart_action", "checkout_success", "search_box_action", "listing", "listing"]
    found = [
        event(f"e{i}", rng.choice(["d", "d", "d", "e", "", None]), rng.choice([None] + list(range(0, 2400, 7)) * 3), rng.choice(kinds))
        | {"key_search": rng.choice(["Ring", " ring ", "gold   RING", "", " ", None, "é"])}
        for i in range(400)
    ]
    found += found[:50]
    schema = "_id string, device_id string, time_stamp timestamp, collection string, key_search string"
    df = spark.createDataFrame([tuple(e.values()) for e in found], schema)
    got = rows(journeys.search_outcomes(df), "*")
    assert got == follow_searches(found) and sum(r[3] for r in got) > 3
