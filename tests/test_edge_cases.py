"""Hand-derived results on the small edge-case inputs, in both duplicate modes."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyspark.operators import lines, revenue, summary
from tallyspark.operators.customers import active_customers, read_customers
from tests import fixtures as fx
from tests.fixtures import D


@pytest.fixture(scope="module")
def inputs(spark):
    return fx.order_records(spark), fx.customers(spark), fx.refunds(spark)


def test_active_customers(spark):
    got = sorted(tuple(r) for r in active_customers(fx.customers(spark)).collect())
    assert got == [("C1", "Paris"), ("C2", "Lyon"), ("C4", None), ("C5", "Paris")]
    assert read_customers(fx.customers(spark)).count() == 6


def test_rejects_ignore_customers_and_unpaid(inputs):
    records, _, _ = inputs
    got = sorted((r.sku, r.qty, r.unit_price, r.order_id, r.item_pos) for r in lines.rejected_items(records).collect())
    assert got == [("C", 1, D("-2.00"), "O5", 1), ("C", 2, D("-3.00"), "O8", 0), ("C", 5, D("-9.90"), "O2", 1)]


def test_order_revenue_merge(inputs):
    records, customers, refunds = inputs
    rows = {r.order_id: r for r in revenue.order_revenue(records, customers, refunds).collect()}
    assert set(rows) == {"O1", "O2", "O3", "O4", "O7", "O10", "O11", "O13"}
    o1, o2, o4, o10, o11, o13 = (rows[k] for k in ("O1", "O2", "O4", "O10", "O11", "O13"))
    assert (o1.gross_revenue, o1.refunds_amount, o1.net_revenue, o1.items_sold) == (D("25.50"), D("-5.50"), D("20.00"), 3)
    assert (o2.gross_revenue, o2.net_revenue, o2.items_sold) == (D("10.00"), D("-5.00"), 2)
    # Both copies of O4 count; the channel is the first non-null one.
    assert (o4.gross_revenue, o4.items_sold, o4.channel) == (D("14.00"), 2, "app")
    assert o4.created_at == dt.datetime(2025, 3, 1, 12, 0)
    assert (o10.gross_revenue, o10.items_sold) == (D("0.00"), 0)
    # The repeated refund line counts twice, and its sign is kept.
    assert (o11.refunds_amount, o11.net_revenue, o11.date) == (D("2.00"), D("5.00"), dt.date(2025, 2, 28))
    assert rows["O3"].created_at == dt.datetime(2025, 3, 1, 11, 5)
    assert rows["O7"].city is None
    assert (o13.created_at, o13.date) == (None, None)


def test_order_revenue_keep_first(inputs):
    records, customers, refunds = inputs
    rows = {r.order_id: r for r in revenue.order_revenue(records, customers, refunds, "keep_first").collect()}
    o4 = rows["O4"]
    assert (o4.gross_revenue, o4.items_sold, o4.channel, o4.net_revenue) == (D("7.00"), 1, None, D("6.00"))


def _summary(inputs, mode):
    records, customers, refunds = inputs
    out = summary.daily_city_sales(revenue.order_revenue(records, customers, refunds, mode))
    return sorted(
        (r.date, r.city, r.channel, r.orders_count, r.unique_customers, r.items_sold,
         r.gross_revenue_eur, r.refunds_eur, r.net_revenue_eur)
        for r in out.collect()
    )


def test_summary_merge(inputs):
    assert _summary(inputs, "merge") == [
        (dt.date(2025, 2, 28), "Paris", "app", 1, 1, 1, D("3.00"), D("2.00"), D("5.00")),
        (dt.date(2025, 3, 1), "Lyon", "app", 2, 1, 5, D("26.00"), D("-1.00"), D("25.00")),
        (dt.date(2025, 3, 1), "Paris", "web", 3, 2, 5, D("35.50"), D("-20.50"), D("15.00")),
    ]


def test_summary_keep_first(inputs):
    assert _summary(inputs, "keep_first") == [
        (dt.date(2025, 2, 28), "Paris", "app", 1, 1, 1, D("3.00"), D("2.00"), D("5.00")),
        (dt.date(2025, 3, 1), "Lyon", "app", 1, 1, 3, D("12.00"), D("0.00"), D("12.00")),
        (dt.date(2025, 3, 1), "Paris", "web", 3, 2, 5, D("35.50"), D("-20.50"), D("15.00")),
    ]


def test_summary_laws(spark, small_dir):
    from tallyspark import queries

    for r in queries.daily_city_sales(spark, small_dir).collect():
        assert r.net_revenue_eur == r.gross_revenue_eur + r.refunds_eur
        assert 1 <= r.unique_customers <= r.orders_count


def test_result_independent_of_partitioning(spark, small_dir):
    from tallyspark import queries

    base = queries.daily_city_sales(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = queries.daily_city_sales(spark, small_dir)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_backfill_equals_union_of_days(spark, small_dir):
    from functools import reduce

    from tallyspark.sources import load_tables

    t = load_tables(spark, small_dir)
    whole = summary.daily_city_sales(revenue.order_revenue(t.order_records, t.customers, t.refunds))
    days = [r[0] for r in t.order_records.select("batch_date").distinct().collect()][:5]
    parts = [
        summary.daily_city_sales(
            revenue.order_revenue(t.order_records.where(t.order_records.batch_date == d), t.customers, t.refunds)
        )
        for d in days
    ]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    chosen = whole.where(whole.batch_date.isin(days))
    assert chosen.exceptAll(union).count() == 0 and union.exceptAll(chosen).count() == 0
