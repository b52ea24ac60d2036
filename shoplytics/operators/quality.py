"""Data-quality checks over the warehouse models.

A rule is ``(table, column, check, severity)`` with check ``not_null`` or ``unique``. All rules of
one table are evaluated in a single pass over it: when the table has one uniqueness rule, the rows are
grouped by that column with per-group null counts of the other checked columns (partially aggregated
before the shuffle), and one small aggregate over the groups gives every failure count. A table that is
an unmaterialised view is therefore computed once for all of its rules, not once per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from shoplytics.functions.text import safe_int_text
from shoplytics.operators.relational import count_if
from shoplytics.operators.warehouse import valid_places


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    check: str
    severity: str = "error"


REPORT_SCHEMA = "table string, column string, check string, severity string, failures long, passed boolean"

# Columns of each model, in order; the first is the model's key.
MODEL_COLUMNS = {
    "stg_ip_location": ["location_key", "city", "region", "country_short", "country_name"],
    "stg_user": ["user_key", "email_address"],
    "stg_products": ["product_key", "product_name", "category_name", "collection_name", "product_type", "product_gender"],
    "stg_date": ["date_key", "date", "day_of_month", "day_of_week", "day_of_year", "month", "year"],
    "stg_sales_order": [
        "sales_hash_key", "product_key", "user_key", "location_key", "date_key", "order_key", "local_time",
        "ip_address", "product_quantity", "product_price_usd", "product_currency", "line_total_usd",
    ],
    "dim_ip_location": ["location_key", "city", "region", "country_short", "country_name"],
    "dim_user": ["user_key", "email_address"],
    "dim_date": ["date_key", "date", "day_of_month", "day_of_week", "day_of_year", "month", "year"],
    "fact_sales_order": [
        "sales_hash_key", "product_key", "user_key", "location_key", "date_key", "order_key", "local_time",
        "ip_address", "product_quantity", "product_price_usd", "product_currency", "line_total_usd",
    ],
    "total_revenue": ["total_revenue"],
    "daily_quantity": ["date", "total_quantity_per_day", "average_total_quantity_per_day"],
    "average_daily_orders": ["avg_total_orders_per_day"],
    "sales_by_gender": ["product_key", "product_gender"],
    "sales_by_location": ["location_key", "region", "city", "ip_address"],
    "top_products": ["product_key", "product_name", "product_price_usd", "product_gender", "line_total_usd"],
}

# Assertions that the warehouse's own configuration does not enforce; they are reported as warnings.
WARN_COLUMNS = {
    ("stg_products", "product_key"),
    ("stg_date", "date_key"),
    ("stg_sales_order", "sales_hash_key"),
    ("dim_user", "user_key"),
    ("fact_sales_order", "sales_hash_key"),
    ("fact_sales_order", "product_key"),
    ("fact_sales_order", "user_key"),
    ("fact_sales_order", "location_key"),
    ("fact_sales_order", "date_key"),
    ("fact_sales_order", "order_key"),
    ("fact_sales_order", "local_time"),
    ("fact_sales_order", "ip_address"),
}

KEYED_MODELS = (
    "stg_ip_location", "stg_user", "stg_products", "stg_date", "stg_sales_order",
    "dim_ip_location", "dim_user", "dim_date", "fact_sales_order",
)
FULLY_CHECKED_MODELS = ("stg_ip_location", "stg_user", "stg_products", "dim_ip_location", "dim_user")
MART_MODELS = ("total_revenue", "daily_quantity", "average_daily_orders", "sales_by_gender", "sales_by_location", "top_products")
NOT_CHECKED = {("stg_sales_order", "line_total_usd"), ("fact_sales_order", "product_quantity"), ("daily_quantity", "date")}


def default_rules() -> list[Rule]:
    """The warehouse's 68 column assertions."""
    rules: list[Rule] = []

    def add(table: str, column: str, check: str) -> None:
        sev = "warn" if (table, column) in WARN_COLUMNS else "error"
        rules.append(Rule(table, column, check, sev))

    for t in KEYED_MODELS:
        first = MODEL_COLUMNS[t][0]
        add(t, first, "unique")
        add(t, first, "not_null")
    for t in KEYED_MODELS:
        if t in FULLY_CHECKED_MODELS or t in ("stg_sales_order", "fact_sales_order"):
            for c in MODEL_COLUMNS[t][1:]:
                if (t, c) not in NOT_CHECKED:
                    add(t, c, "not_null")
    for t in MART_MODELS:
        for c in MODEL_COLUMNS[t]:
            if (t, c) not in NOT_CHECKED:
                add(t, c, "not_null")
    return rules


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column, failures`` = its null rows, from one pass over ``df``."""
    agg = df.agg(*[count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return agg.selectExpr(f"stack({len(columns)}, {stacked}) as (column, failures)")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row: ``column, failures`` = distinct non-null values that occur more than once."""
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(column).alias("column"), "failures"
    )


def check_table(df: DataFrame, not_null: Sequence[str], unique: str | None) -> DataFrame:
    """``column, check, failures`` for the given not-null columns and at most one uniqueness column,
    from one pass over ``df``.

    Grouping by the unique column keeps one row per distinct value with its row count and the
    null counts of the not-null columns; the groups then give each not-null failure (sum of the
    group null counts, or for the unique column itself the size of its null group) and the unique
    failure (non-null groups with more than one row).
    """
    not_null = list(dict.fromkeys(not_null))
    if unique is None:
        return check_not_null(df, not_null).select("column", F.lit("not_null").alias("check"), "failures")
    others = [c for c in not_null if c != unique]
    groups = df.groupBy(unique).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(others)],
    )
    key_null = F.col(unique).isNull()
    totals = groups.agg(
        count_if(~key_null & (F.col("_rows") > 1)).alias("_dup"),
        F.coalesce(F.sum(F.when(key_null, F.col("_rows"))), F.lit(0)).cast("long").alias("_key_nulls"),
        *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).cast("long").alias(f"_n{i}") for i in range(len(others))],
    )
    entries = [f"'{unique}', 'unique', _dup"]
    if unique in not_null:
        entries.append(f"'{unique}', 'not_null', _key_nulls")
    entries += [f"'{c}', 'not_null', _n{i}" for i, c in enumerate(others)]
    return totals.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) as (column, check, failures)")


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule] | None = None) -> DataFrame:
    """``table, column, check, severity, failures, passed`` for every rule."""
    rules = list(rules) if rules is not None else default_rules()
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.check not in ("not_null", "unique"):
            raise ValueError(f"unknown check {r.check!r}")
        by_table.setdefault(r.table, []).append(r)
    for table, trs in by_table.items():
        df = tables[table]
        nn = [r.column for r in trs if r.check == "not_null"]
        uniques = list(dict.fromkeys(r.column for r in trs if r.check == "unique"))
        first = uniques[0] if uniques else None
        if nn or first:
            parts.append(check_table(df, nn, first).select(F.lit(table).alias("table"), "column", "check", "failures"))
        for column in uniques[1:]:
            parts.append(check_unique(df, column).select(F.lit(table).alias("table"), "column", F.lit("unique").alias("check"), "failures"))
    spark = next(iter(tables.values())).sparkSession
    severities = spark.createDataFrame(
        [(r.table, r.column, r.check, r.severity) for r in rules],
        "table string, column string, check string, severity string",
    )
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    report = F.broadcast(severities).join(results, ["table", "column", "check"], "left")
    return report.select(
        "table",
        "column",
        "check",
        "severity",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
    )


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """Among non-null values of ``column``: how many values repeat and the surplus rows they hold."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def check_joinability(events: DataFrame, geo: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Distinct ``(product_key, ip, location_key)`` of event (product, ip) pairs that match both a valid
    place (through the raw IP table) and a product of the dimension (on a safely cast key)."""
    pairs = events.select("product_id", "ip").distinct()
    keyed = pairs.select(safe_int_text("product_id").alias("product_key"), "ip").where(
        F.col("product_key").isNotNull() & F.col("ip").isNotNull()
    )
    products = dim_products.select("product_key").distinct()
    places = valid_places(geo).select("ip", "location_key").distinct()
    return (
        keyed.join(products, "product_key", "left_semi")
        .join(places, "ip", "inner")
        .select("product_key", "ip", "location_key")
        .distinct()
    )


# Fact key columns and the dimension each one refers to.
FACT_DIMENSION_KEYS = (
    ("user_key", "dim_user"),
    ("product_key", "dim_products"),
    ("date_key", "dim_date"),
    ("location_key", "dim_ip_location"),
)


def orphan_fact_rows(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact key column: fact rows whose key has no row in its dimension, and how many distinct
    non-null such keys there are (a null key never matches).

    The fact is read once: each row yields one ``(key_column, key)`` pair per key column, the pairs
    are counted per key (partial aggregation folds a hot key such as the guest user ``-1`` before
    the shuffle), and one anti-join against the tagged union of the dimensions' keys leaves the
    orphans. Key columns without orphans report zeros.
    """
    pairs = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("key")) for c, _ in FACT_DIMENSION_KEYS])
        ).alias("_p")
    ).select("_p.key_column", "_p.key")
    per_key = pairs.groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("_rows"))
    known = None
    for column, dim_name in FACT_DIMENSION_KEYS:
        keys = dimensions[dim_name].select(F.lit(column).alias("key_column"), F.col(column).cast("long").alias("key"))
        known = keys if known is None else known.unionByName(keys)
    missing = per_key.join(known.distinct(), ["key_column", "key"], "left_anti")
    counts = missing.groupBy("key_column").agg(
        F.sum("_rows").cast("long").alias("_orphan_rows"),
        F.count("key").cast("long").alias("_orphan_keys"),
    )
    spark = fact.sparkSession
    names = spark.createDataFrame(list(FACT_DIMENSION_KEYS), "key_column string, dimension string")
    return names.join(F.broadcast(counts), "key_column", "left").select(
        "key_column",
        "dimension",
        F.coalesce(F.col("_orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.col("_orphan_keys"), F.lit(0)).cast("long").alias("orphan_keys"),
    )
