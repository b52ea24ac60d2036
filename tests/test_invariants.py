"""Invariants that hold whatever the data: idempotent keyed reductions, rate reduction that does not
change the fact, a frontier split exactly into pending and completed tasks, and warehouse plans that
stay in the JVM and never window over one partition."""

from __future__ import annotations

import os
import re

import pytest
from shoplytics.operators import warehouse as wh
from shoplytics.plans import crawl as C
from shoplytics.plans import warehouse as W
from shoplytics.sources.tables import RawTables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_fact_is_equal_with_and_without_rate_reduction(spark, folder):
    raw = RawTables(spark, folder)
    reduced = wh.fact_sales_order(raw.shop_events, raw.ip_places, raw.currency_rates)
    full = wh.stg_sales_order(raw.shop_events, raw.ip_places, raw.currency_rates).distinct()
    assert_same_rows(reduced, full.select(*reduced.columns).collect())


WAREHOUSE_JOBS = [
    "checkout_lines_job", "located_checkouts_job", "order_lines_local_job", "stg_sales_order_job", "stg_date_job",
    "stg_ip_location_job", "stg_products_job", "stg_user_job", "fact_sales_order_job", "dim_date_job",
    "dim_ip_location_job", "dim_products_job", "dim_user_job", "total_revenue_job", "daily_quantity_job",
    "average_daily_orders_job", "sales_by_gender_job", "sales_by_location_job", "top_products_job",
    "revenue_by_country_job", "revenue_by_currency_job", "orphan_fact_rows_job", "check_joinability_job",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_window_inputs(plan: str) -> list[str]:
    """For each window fed by a single-partition exchange (after an optional sort), the line of the
    operator below that exchange."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        below = lines[i + 1:i + 4]
        for j, b in enumerate(below):
            if "Exchange SinglePartition" in b:
                found.append(below[j + 1] if j + 1 < len(below) else "")
                break
            if "Exchange" in b:
                break
    return found


@pytest.mark.parametrize("job", WAREHOUSE_JOBS)
def test_warehouse_plans_stay_in_the_jvm(spark, small_root, job):
    plan = _plan(getattr(W, job)(spark, small_root))
    assert "EvalPython" not in plan
    assert _single_partition_window_inputs(plan) == []


def test_fact_scan_reads_only_the_cart_fields_it_uses(spark, small_root):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(W.Models(spark, small_root).fact_sales_order())
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    events = [s for s in schemas if "cart_products" in s]
    assert events and all("option" not in s for s in events)
    assert all("cart_products:array<struct<product_id:bigint,amount:string,price:string,currency:string>>" in s for s in events)


@pytest.mark.parametrize("frame", [W.product_revenue_rank_job, C.product_id_frame])
def test_ranks_window_only_over_per_partition_counts(spark, small_root, frame):
    inputs = _single_partition_window_inputs(_plan(frame(spark, small_root)))
    assert inputs and all("keys=[_part" in line for line in inputs)


def test_republishing_replaces_the_table_and_removes_no_file(spark, small_root, tmp_path):
    out = str(tmp_path)
    first = sorted(tuple(r) for r in W.dim_date_job(spark, small_root, out).collect())
    second = sorted(tuple(r) for r in W.dim_date_job(spark, small_root, out).collect())
    assert first == second
    assert sorted(tuple(r) for r in spark.table("shop.dim_date").collect()) == first
    assert len([p for p in os.listdir(f"{out}/shop/dim_date") if not p.startswith(".")]) == 2
