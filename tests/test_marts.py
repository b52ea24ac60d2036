"""Revenue per category and repeat customers on small fact tables made up here."""

from __future__ import annotations

from shoplytics.operators import marts


def test_category_revenue(spark):
    fact = spark.createDataFrame(
        [(1, 10.0), (1, 5.0), (2, None), (3, 1.0), (None, 2.0), (4, None)], "product_key long, line_total_usd double")
    products = spark.createDataFrame(
        [(1, "rings"), (1, "Rings"), (1, "Unknown"), (2, "-"), (4, "Unknown")], "product_key long, category_name string")
    got = {tuple(r) for r in marts.category_revenue(fact, products).collect()}
    assert got == {("Rings", 2, 15.0), ("-", 1, None), ("Unknown", 3, 3.0)}


def test_repeat_customers(spark):
    rows = [(7, 1, 100), (7, 1, 100), (7, 1, 101), (7, 2, -1), (8, 1, 5), (8, 1, 6), (-1, 1, 1), (-1, 2, 2), (9, None, 1), (9, 3, 1)]
    fact = spark.createDataFrame(rows, "user_key long, date_key int, order_key long")
    assert [tuple(r) for r in marts.repeat_customers(fact).collect()] == [(7, 3, 2)]
