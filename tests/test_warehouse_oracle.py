"""Warehouse jobs compared with independent SQL over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import pytest

from shoplytics.plans import warehouse as W
from shoplytics.plans import warehouse_sql as S
from tests.compare import assert_same_rows

CASES = [
    ("checkout_lines", W.checkout_lines_job, S.CHECKOUT_LINES_SQL, False),
    ("located_checkouts", W.located_checkouts_job, S.LOCATED_CHECKOUTS_SQL, False),
    ("order_lines_local", W.order_lines_local_job, S.ORDER_LINES_LOCAL_SQL, False),
    ("stg_sales_order", W.stg_sales_order_job, S.STG_SALES_ORDER_SQL, False),
    ("fact_sales_order", W.fact_sales_order_job, S.FACT_SALES_ORDER_SQL, False),
    ("fact_sales_one_rate", W.fact_sales_one_rate_job, S.FACT_SALES_ONE_RATE_SQL, False),
    ("fact_sales_localized_prices", W.fact_sales_localized_prices_job, S.FACT_SALES_LOCALIZED_PRICES_SQL, False),
    ("stg_date", W.stg_date_job, S.STG_DATE_SQL, False),
    ("stg_ip_location", W.stg_ip_location_job, S.STG_IP_LOCATION_SQL, False),
    ("stg_products", W.stg_products_job, S.STG_PRODUCTS_SQL, False),
    ("stg_user", W.stg_user_job, S.STG_USER_SQL, False),
    ("duplicate_user_keys", W.duplicate_user_keys_job, S.DUPLICATE_USER_KEYS_SQL, False),
    ("total_revenue", W.total_revenue_job, S.TOTAL_REVENUE_SQL, False),
    ("daily_quantity", W.daily_quantity_job, S.DAILY_QUANTITY_SQL, True),
    ("daily_quantity_calendar", W.daily_quantity_calendar_job, S.DAILY_QUANTITY_CALENDAR_SQL, True),
    ("average_daily_orders", W.average_daily_orders_job, S.AVERAGE_DAILY_ORDERS_SQL, False),
    ("average_daily_orders_calendar", W.average_daily_orders_calendar_job, S.AVERAGE_DAILY_ORDERS_CALENDAR_SQL, False),
    ("sales_by_gender", W.sales_by_gender_job, S.SALES_BY_GENDER_SQL, False),
    ("sales_by_location", W.sales_by_location_job, S.SALES_BY_LOCATION_SQL, False),
    ("top_products", W.top_products_job, S.TOP_PRODUCTS_SQL, True),
    ("repeated_sales_keys", W.repeated_sales_keys_job, S.REPEATED_SALES_KEYS_SQL, False),
    ("check_joinability", W.check_joinability_job, S.CHECK_JOINABILITY_SQL, False),
    ("revenue_by_country", W.revenue_by_country_job, S.REVENUE_BY_COUNTRY_SQL, False),
    ("product_revenue_rank", W.product_revenue_rank_job, S.PRODUCT_REVENUE_RANK_SQL, False),
    ("orphan_fact_rows", W.orphan_fact_rows_job, S.ORPHAN_FACT_ROWS_SQL, False),
    ("build_warehouse", W.build_warehouse_job, S.BUILD_WAREHOUSE_SQL, False),
    ("revenue_by_currency", W.revenue_by_currency_job, S.REVENUE_BY_CURRENCY_SQL, False),
    ("run_quality_checks", W.run_quality_checks_job, S.RUN_QUALITY_CHECKS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, job, sql, ordered):
    assert_same_rows(job(spark, root), duck.execute(sql).fetchall(), ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_root, duck_odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_root), duck_odd.execute(sql).fetchall(), ordered=ordered)


def test_global_positions_follow_the_order_whatever_the_partitioning(spark):
    from pyspark.sql import functions as F

    from shoplytics.operators.relational import global_positions

    # Many equal values, a null and negative numbers, so ties are cut by the second order term.
    df = spark.range(0, 5003).selectExpr(
        "id", "CASE WHEN id = 17 THEN NULL ELSE (id * 7919) % 101 - 50 END AS v"
    )
    rows = df.collect()
    want = sorted(rows, key=lambda r: (r.v is None, -(r.v or 0), r.id))
    for parts in (1, 4, 13):
        got = global_positions(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "pos", partitions=parts)
        by_id = {r.id: r.pos for r in got.collect()}
        assert [by_id[r.id] for r in want] == list(range(1, len(want) + 1))


def test_quality_rule_count():
    assert len(S._RULES) == 68
