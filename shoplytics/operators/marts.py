"""Report marts over the sales fact table.

Daily marts pre-aggregate the fact per ``date_key`` before joining the (small) date dimension, so
the join and the second aggregation see one row per day instead of one per sales line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplytics.operators.relational import attach_overall_average, bounded_broadcast, global_positions, grand_total

PLACEHOLDER_GENDERS = ("Unknown", "false")
# Places of the location dimension are bounded by the world's cities and regions (IP place tables
# hold some hundred thousand); a lookup of this many (key, country) rows is a few tens of MB. Beyond
# it the lookup stays a shuffle join.
MAX_BROADCAST_PLACES = 500_000


def total_revenue(fact: DataFrame) -> DataFrame:
    """One row: the sum of ``line_total_usd`` over every fact row."""
    return grand_total(fact, "line_total_usd", "total_revenue")


def _check_grain(grain: str) -> None:
    if grain not in ("day_of_month", "calendar_day"):
        raise ValueError(f"unknown grain {grain!r}")


def daily_quantity(fact: DataFrame, dim_date: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Items sold per day with the unweighted average over the output days.

    ``grain='day_of_month'`` groups by ``dim_date.date`` (the historic rule: 5 April and 5 May
    merge); ``grain='calendar_day'`` groups by ``date_key``.
    """
    _check_grain(grain)
    per_key = (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.sum("product_quantity").alias("_q"))
    )
    joined = per_key.join(dim_date.select("date_key", "date"), "date_key")
    if grain == "day_of_month":
        daily = joined.groupBy("date").agg(F.sum("_q").alias("total_quantity_per_day"))
        day_col = "date"
    else:
        daily = joined.select("date_key", F.col("_q").alias("total_quantity_per_day"))
        day_col = "date_key"
    out = attach_overall_average(daily, "total_quantity_per_day", "average_total_quantity_per_day")
    return out.select(
        day_col,
        F.col("total_quantity_per_day").cast("long").alias("total_quantity_per_day"),
        "average_total_quantity_per_day",
    ).orderBy(day_col)


def average_daily_orders(fact: DataFrame, dim_date: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """One row: the unweighted mean over days of the distinct orders per day (all ``-1`` orders of a
    day count as one)."""
    _check_grain(grain)
    pairs = fact.where(F.col("date_key").isNotNull()).select("date_key", "order_key").distinct()
    joined = pairs.join(dim_date.select("date_key", "date"), "date_key")
    if grain == "day_of_month":
        counts = joined.select("date", "order_key").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    else:
        counts = joined.groupBy("date_key").agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.avg("_n").alias("avg_total_orders_per_day"))


def sales_by_gender(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """``product_key, product_gender`` of every fact row and matching product row, placeholder genders
    left out. Not aggregated."""
    genders = dim_products.where(
        F.col("product_gender").isNotNull() & ~F.col("product_gender").isin(*PLACEHOLDER_GENDERS)
    ).select("product_key", "product_gender")
    return fact.select("product_key").join(genders, "product_key", "inner").select("product_key", "product_gender")


def sales_by_location(fact: DataFrame, dim_ip_location: DataFrame) -> DataFrame:
    """Every fact row with the region and city of its location; the key comes from the dimension, so
    it is null when unmatched. Not aggregated."""
    f = fact.select(F.col("location_key").alias("_fact_key"), "ip_address")
    d = dim_ip_location.select("location_key", "region", "city")
    return f.join(d, f["_fact_key"] == d["location_key"], "left").select(
        d["location_key"], "region", "city", "ip_address"
    )


def top_products(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products whose single largest line is largest, with that line's price and total.

    Pairs with product name ``'Unknown'`` or gender ``'false'`` are left out. Per product the best
    pair has the largest line total (nulls last), then the larger price, then the smaller name, then
    the smaller gender; fact and product orderings are independent, so each side is reduced per
    product first and only the reduced sides are joined.
    """
    best_line = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.max(F.struct("line_total_usd", "product_price_usd")).alias("_line"))
    )
    best_label = (
        dim_products.where(
            (F.col("product_name") != "Unknown") & (F.col("product_gender") != "false")
        )
        .groupBy("product_key")
        .agg(F.min(F.struct("product_name", "product_gender")).alias("_label"))
    )
    joined = best_line.join(best_label, "product_key").select(
        "product_key",
        F.col("_label.product_name").alias("product_name"),
        F.col("_line.product_price_usd").alias("product_price_usd"),
        F.col("_label.product_gender").alias("product_gender"),
        F.col("_line.line_total_usd").alias("line_total_usd"),
    )
    return joined.orderBy(F.col("line_total_usd").desc_nulls_last(), F.col("product_key").asc()).limit(k)


def revenue_by_country(fact: DataFrame, dim_ip_location: DataFrame) -> DataFrame:
    """Per country of the location dimension: total USD revenue and distinct orders.

    A location key is derived from the country name, so each key belongs to one country; the key to
    country lookup is broadcast after its size is checked. Lines are reduced to one row per
    (country, order) before the final per-country aggregate, so a country holding most orders is
    summed by many tasks. Fact rows whose location has no dimension row are not counted (see
    ``quality.orphan_fact_rows``); all ``-1`` orders of a country count as one.
    """
    countries = bounded_broadcast(
        dim_ip_location.select("location_key", "country_name").distinct(), MAX_BROADCAST_PLACES
    )
    per_order = (
        fact.select("location_key", "order_key", "line_total_usd")
        .join(countries, "location_key")
        .groupBy("country_name", "order_key")
        .agg(F.sum("line_total_usd").alias("_revenue"))
    )
    return per_order.groupBy("country_name").agg(
        F.sum("_revenue").alias("total_revenue_usd"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


def product_revenue_rank(fact: DataFrame) -> DataFrame:
    """Each product's total USD revenue over all its lines, with its rank: 1 for the largest revenue,
    products without any revenue value last, equal revenue ordered by product key.

    Revenue is summed per product with partial aggregation, and ranks are global positions computed
    over range partitions (``global_positions``), not a window over one partition.
    """
    per_product = fact.groupBy("product_key").agg(
        F.sum("line_total_usd").alias("total_revenue_usd"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
    order = [F.col("total_revenue_usd").desc_nulls_last(), F.col("product_key").asc_nulls_last()]
    return global_positions(per_product, order, "revenue_rank").select(
        "product_key", "total_revenue_usd", "lines", "revenue_rank"
    )


def revenue_by_currency(fact: DataFrame) -> DataFrame:
    """Per currency of the fact lines (``'Unknown'`` when no rate matched): lines, items and total
    USD revenue, showing how much of the revenue rests on each rate."""
    return fact.groupBy("product_currency").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("product_quantity").cast("long").alias("items"),
        F.sum("line_total_usd").alias("total_revenue_usd"),
    )


def category_revenue(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows and USD revenue per product category. A product key with several product rows takes the
    smallest category name other than 'Unknown', so no line counts twice; a key without one, or without a
    product row, counts as 'Unknown'. The fact is reduced per product before the join."""
    category = (
        dim_products.where(F.col("category_name") != "Unknown")
        .groupBy("product_key").agg(F.min("category_name").alias("category_name"))
    )
    per_product = fact.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total_usd").alias("revenue_usd")
    )
    return (
        per_product.join(category, "product_key", "left")
        .groupBy(F.coalesce("category_name", F.lit("Unknown")).alias("category_name"))
        .agg(F.sum("line_count").alias("line_count"), F.sum("revenue_usd").alias("revenue_usd"))
    )


def repeat_customers(fact: DataFrame) -> DataFrame:
    """Known users (key not -1) with orders on two or more days: distinct orders, told apart by day and
    order key, and distinct days."""
    orders = fact.where((F.col("user_key") != -1) & F.col("date_key").isNotNull()).select(
        "user_key", "date_key", "order_key").distinct()
    days = orders.groupBy("user_key", "date_key").agg(F.count(F.lit(1)).alias("orders"))
    return (
        days.groupBy("user_key")
        .agg(F.sum("orders").alias("order_count"), F.count(F.lit(1)).alias("day_count"))
        .where(F.col("day_count") > 1)
    )
