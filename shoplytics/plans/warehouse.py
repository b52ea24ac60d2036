"""Warehouse jobs: each reads the raw tables of a root folder, builds one model and, where the
model is a published table, writes it (fully replaced) under the session's warehouse folder.

``build_warehouse`` builds every model in dependency order: staging views, four dimensions, the
fact table written once, and the six marts read from the written fact and dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.operators import marts, quality, warehouse as wh
from shoplytics.operators.addresses import locate_addresses
from shoplytics.session import run_folder, warehouse_root
from shoplytics.sources.tables import RawTables, publish_table, publish_view

NAMESPACE = "shop"


def _out(spark: SparkSession, out: str | None) -> str:
    return out or warehouse_root(spark)


class Models:
    """Lazy warehouse models over one set of raw tables."""

    def __init__(self, spark: SparkSession, root: str, localized_prices: bool = False, one_rate: bool = False):
        self.raw = RawTables(spark, root)
        self.localized_prices = localized_prices
        self.one_rate = one_rate

    def checkout_lines(self) -> DataFrame:
        return wh.checkout_lines(self.raw.shop_events)

    def located_checkouts(self) -> DataFrame:
        return wh.located_checkouts(self.raw.shop_events, self.raw.ip_places)

    def order_lines_local(self) -> DataFrame:
        return wh.order_lines_local(self.raw.shop_events, self.raw.ip_places, self.localized_prices)

    def stg_sales_order(self) -> DataFrame:
        return wh.stg_sales_order(self.raw.shop_events, self.raw.ip_places, self.raw.currency_rates, self.localized_prices)

    def fact_sales_order(self) -> DataFrame:
        return wh.fact_sales_order(
            self.raw.shop_events, self.raw.ip_places, self.raw.currency_rates, self.localized_prices, self.one_rate
        )

    def stg_date(self) -> DataFrame:
        return wh.stg_date(self.raw.shop_events)

    def stg_ip_location(self) -> DataFrame:
        return wh.stg_ip_location(self.raw.ip_places)

    def stg_products(self) -> DataFrame:
        return wh.stg_products(self.raw.product_catalog)

    def stg_user(self) -> DataFrame:
        return wh.stg_user(self.raw.shop_events)

    def dim_date(self) -> DataFrame:
        return wh.dim_date(self.stg_date())

    def dim_ip_location(self) -> DataFrame:
        return wh.dim_ip_location(self.stg_ip_location())

    def dim_products(self) -> DataFrame:
        return wh.dim_products(self.stg_products())

    def dim_user(self) -> DataFrame:
        return wh.dim_user(self.stg_user())


# ----------------------------------------------------------------------------- staging and core

def checkout_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Cart items of successful checkouts, one row per item with a product id."""
    return Models(spark, root).checkout_lines()


def located_checkouts_job(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts paired with the valid places of their IP address."""
    return Models(spark, root).located_checkouts()


def order_lines_local_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines in the shop's currency, before conversion."""
    return Models(spark, root).order_lines_local()


def stg_sales_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines in US dollars with the rate fan-out."""
    return Models(spark, root).stg_sales_order()


def stg_date_job(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_date()


def stg_ip_location_job(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_ip_location()


def stg_products_job(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_products()


def stg_user_job(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_user()


def fact_sales_order_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The sales fact table, written as ``shop.fact_sales_order``."""
    return publish_table(Models(spark, root).fact_sales_order(), _out(spark, out), "fact_sales_order", NAMESPACE)


def fact_sales_localized_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with thousands separators and decimal commas read instead of zeroed."""
    return Models(spark, root, localized_prices=True).fact_sales_order()


def fact_sales_one_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with one rate per currency symbol."""
    return Models(spark, root, one_rate=True).fact_sales_order()


def dim_date_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return publish_table(Models(spark, root).dim_date(), _out(spark, out), "dim_date", NAMESPACE)


def dim_ip_location_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return publish_table(Models(spark, root).dim_ip_location(), _out(spark, out), "dim_ip_location", NAMESPACE)


def dim_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return publish_table(Models(spark, root).dim_products(), _out(spark, out), "dim_products", NAMESPACE)


def dim_user_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return publish_table(Models(spark, root).dim_user(), _out(spark, out), "dim_user", NAMESPACE)


# ----------------------------------------------------------------------------- marts

def total_revenue_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Total revenue in US dollars, written as ``shop.total_revenue``."""
    m = Models(spark, root)
    return publish_table(marts.total_revenue(m.fact_sales_order()), _out(spark, out), "total_revenue", NAMESPACE, files=1)


def daily_quantity_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Items per day-of-month value with the overall average, written ordered by date."""
    m = Models(spark, root)
    df = marts.daily_quantity(m.fact_sales_order(), m.dim_date())
    return publish_table(df, _out(spark, out), "daily_quantity", NAMESPACE, order_by=["date"], files=1)


def daily_quantity_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """Items per calendar day with the overall average, ordered by date_key."""
    m = Models(spark, root)
    return marts.daily_quantity(m.fact_sales_order(), m.dim_date(), grain="calendar_day")


def average_daily_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = Models(spark, root)
    df = marts.average_daily_orders(m.fact_sales_order(), m.dim_date())
    return publish_table(df, _out(spark, out), "average_daily_orders", NAMESPACE, files=1)


def average_daily_orders_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return marts.average_daily_orders(m.fact_sales_order(), m.dim_date(), grain="calendar_day")


def sales_by_gender_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = Models(spark, root)
    df = marts.sales_by_gender(m.fact_sales_order(), m.dim_products())
    return publish_table(df, _out(spark, out), "sales_by_gender", NAMESPACE)


def sales_by_location_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = Models(spark, root)
    df = marts.sales_by_location(m.fact_sales_order(), m.dim_ip_location())
    return publish_table(df, _out(spark, out), "sales_by_location", NAMESPACE)


def top_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = Models(spark, root)
    df = marts.top_products(m.fact_sales_order(), m.dim_products())
    order = [F.col("line_total_usd").desc_nulls_last(), F.col("product_key").asc()]
    return publish_table(df, _out(spark, out), "top_products", NAMESPACE, order_by=order, files=1)


def category_revenue_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Revenue per product category, published as a table."""
    m = Models(spark, root)
    return publish_table(marts.category_revenue(m.fact_sales_order(), m.dim_products()), _out(spark, out), "category_revenue", NAMESPACE)


def repeat_customers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users who ordered on more than one day, published as a table."""
    return publish_table(marts.repeat_customers(Models(spark, root).fact_sales_order()), _out(spark, out), "repeat_customers", NAMESPACE)


def revenue_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Total USD revenue and distinct orders per country of the location dimension."""
    m = Models(spark, root)
    return marts.revenue_by_country(m.fact_sales_order(), m.dim_ip_location())


def product_revenue_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Every product's total USD revenue and its revenue rank."""
    return marts.product_revenue_rank(Models(spark, root).fact_sales_order())


def revenue_by_currency_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines, items and USD revenue per currency of the fact table."""
    return marts.revenue_by_currency(Models(spark, root).fact_sales_order())


# ----------------------------------------------------------------------------- checks

def repeated_sales_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """How many sales hash keys repeat in the fact table, and the surplus rows they hold."""
    return quality.repeated_keys(Models(spark, root).fact_sales_order(), "sales_hash_key")


def duplicate_user_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """User keys seen with more than one email value."""
    return wh.duplicate_user_keys(RawTables(spark, root).shop_events)


def check_joinability_job(spark: SparkSession, root: str) -> DataFrame:
    """Event (product, ip) pairs that match both a valid place and a catalogue product."""
    m = Models(spark, root)
    return quality.check_joinability(m.raw.shop_events, m.raw.ip_places, m.dim_products())


def orphan_fact_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose user, product, date or location key has no dimension row, per key column."""
    m = Models(spark, root)
    dims = {
        "dim_user": m.dim_user(),
        "dim_products": m.dim_products(),
        "dim_date": m.dim_date(),
        "dim_ip_location": m.dim_ip_location(),
    }
    return quality.orphan_fact_rows(m.fact_sales_order(), dims)


# ----------------------------------------------------------------------------- whole build

BUILD_ORDER = (
    "stg_date", "stg_ip_location", "stg_products", "stg_user", "stg_sales_order",
    "dim_date", "dim_ip_location", "dim_products", "dim_user", "fact_sales_order",
    "total_revenue", "daily_quantity", "average_daily_orders", "sales_by_gender", "sales_by_location", "top_products",
)


def build_models(spark: SparkSession, root: str, out: str | None = None, namespace: str = NAMESPACE) -> dict[str, DataFrame]:
    """Build and publish every model; returns the published frames by model name.

    Staging models become temporary views; dimensions, the fact and the marts are written as
    external tables under ``<out>/<namespace>``, each fully replaced. The order lines are written once, for
    the staging view and the fact; the marts read the written fact and dimensions.
    """
    target = _out(spark, out)
    m = Models(spark, root)
    built: dict[str, DataFrame] = {}
    for name in ("stg_date", "stg_ip_location", "stg_products", "stg_user"):
        built[name] = publish_view(getattr(m, name)(), name)
    lines = publish_table(m.order_lines_local(), target, "order_lines_local", namespace)
    built["stg_sales_order"] = publish_view(wh.convert_currency(lines, m.raw.currency_rates), "stg_sales_order")
    built["dim_date"] = publish_table(wh.dim_date(built["stg_date"]), target, "dim_date", namespace)
    built["dim_ip_location"] = publish_table(wh.dim_ip_location(built["stg_ip_location"]), target, "dim_ip_location", namespace)
    built["dim_products"] = publish_table(wh.dim_products(built["stg_products"]), target, "dim_products", namespace)
    built["dim_user"] = publish_table(wh.dim_user(built["stg_user"]), target, "dim_user", namespace)
    fact = publish_table(
        wh.fact_from_lines(lines, m.raw.currency_rates), target, "fact_sales_order", namespace
    )
    built["fact_sales_order"] = fact
    built["total_revenue"] = publish_table(marts.total_revenue(fact), target, "total_revenue", namespace, files=1)
    built["daily_quantity"] = publish_table(
        marts.daily_quantity(fact, built["dim_date"]), target, "daily_quantity", namespace, order_by=["date"], files=1
    )
    built["average_daily_orders"] = publish_table(
        marts.average_daily_orders(fact, built["dim_date"]), target, "average_daily_orders", namespace, files=1
    )
    built["sales_by_gender"] = publish_table(
        marts.sales_by_gender(fact, built["dim_products"]), target, "sales_by_gender", namespace
    )
    built["sales_by_location"] = publish_table(
        marts.sales_by_location(fact, built["dim_ip_location"]), target, "sales_by_location", namespace
    )
    order = [F.col("line_total_usd").desc_nulls_last(), F.col("product_key").asc()]
    built["top_products"] = publish_table(
        marts.top_products(fact, built["dim_products"]), target, "top_products", namespace, order_by=order, files=1
    )
    return built


def model_row_counts(built: dict[str, DataFrame]) -> DataFrame:
    """``model, row_count`` for every built model, as one union of counts."""
    parts = [
        built[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        for name in BUILD_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole warehouse build from the raw tables; one row per model with its row count."""
    return model_row_counts(build_models(spark, root, out))


def run_quality_checks_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Builds the models, runs the 68 column assertions and writes the report table."""
    built = build_models(spark, root, out)
    report = quality.quality_report(built)
    return publish_table(report, _out(spark, out), "quality_report", NAMESPACE, files=1)


# ----------------------------------------------------------------------------- updates

def update_sales_fact(
    stored: DataFrame, events: DataFrame, arrived: DataFrame, geo: DataFrame, rates: DataFrame, out: str | None = None
) -> DataFrame:
    """Bring a stored sales fact up to date with newly arrived events (see ``changed_fact_rows``).

    The changes and the updated fact are written to a new folder, never over the table read. Returns the changes.
    """
    spark = stored.sparkSession
    folder = out or run_folder(spark, "fact_sales_order")
    wh.changed_fact_rows(stored, events, arrived, geo, rates).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    wh.with_changes(stored, changes).write.parquet(f"{folder}/fact_sales_order")
    return changes


def locate_event_addresses(events: DataFrame, ranges: DataFrame, out: str | None = None) -> DataFrame:
    """The address lookup that the warehouse reads (``ip_places``), made from a table of address ranges and written
    as a new table."""
    path = out or run_folder(events.sparkSession, "ip_places")
    locate_addresses(events, ranges).write.parquet(path)
    return events.sparkSession.read.parquet(path)
