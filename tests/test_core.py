"""Core relations checked against independent SQL at two scales."""

from __future__ import annotations

import pytest

from tallyspark import queries
from tallyspark.operators import oracle_sql as sql
from tests.oracle import assert_matches_sql

CORE = [
    ("order_revenue", queries.order_revenue, sql.ORDER_REVENUE_SQL),
    ("daily_city_sales", queries.daily_city_sales, sql.DAILY_CITY_SALES_SQL),
    ("daily_city_sales_keep_first", queries.daily_city_sales_keep_first, sql.DAILY_CITY_SALES_KEEP_FIRST_SQL),
    ("rejected_items", queries.rejected_items, sql.REJECTED_ITEMS_SQL),
    ("paid_orders_keep_first", queries.paid_orders_keep_first, sql.PAID_ORDERS_KEEP_FIRST_SQL),
    ("flatten_order_items", queries.flatten_order_items, sql.FLATTEN_ORDER_ITEMS_SQL),
    ("order_first_attributes", queries.order_first_attributes, sql.ORDER_FIRST_ATTRIBUTES_SQL),
    ("items_sold_per_order", queries.items_sold_per_order, sql.ITEMS_SOLD_PER_ORDER_SQL),
    ("refunds_per_order", queries.refunds_per_order, sql.REFUNDS_PER_ORDER_SQL),
    ("read_customers", queries.read_customers, sql.READ_CUSTOMERS_SQL),
    ("enriched_order_lines", queries.enriched_order_lines, sql.ENRICHED_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("name,query,statement", CORE, ids=[c[0] for c in CORE])
def test_core_matches_sql_small(spark, small_dir, name, query, statement):
    assert assert_matches_sql(query(spark, small_dir), statement, small_dir) > 0


@pytest.mark.parametrize("name,query,statement", CORE, ids=[c[0] for c in CORE])
def test_core_matches_sql_odd(spark, data_root, name, query, statement):
    odd = f"{data_root}/odd"
    assert_matches_sql(query(spark, odd), statement, odd)
