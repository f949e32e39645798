"""Summaries of the order relation by day, city and channel, and roll-ups.

Every summary groups rows of ``orders_clean`` (see ``revenue.order_revenue``).
Orders with a null key are left out of a grouping that uses that key, as the
daily job always did, so totals need not reconcile with the order relation;
``reconcile_history_summary`` measures the gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import money, money_sum0, month_start, sum0
from tallyspark.schemas import SUMMARY_COLUMNS, SUMMARY_KEYS


def _measures(distinct_customers: bool = True) -> list:
    cols = [F.count(F.lit(1)).alias("orders_count")]
    if distinct_customers:
        cols.append(F.count_distinct("customer_id").alias("unique_customers"))
    cols += [
        sum0("items_sold").alias("items_sold"),
        money_sum0("gross_revenue").alias("gross_revenue_eur"),
        money_sum0("refunds_amount").alias("refunds_eur"),
        money_sum0("net_revenue").alias("net_revenue_eur"),
    ]
    return cols


def _non_null(df: DataFrame, *keys: str) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def daily_city_sales(order_rev: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Orders, distinct customers, units and money per batch, date, city, channel.

    ``within`` names further columns to keep apart, such as a site.

    The exact distinct count is planned by Catalyst as a two-level aggregate
    (first per key and customer, with map-side combine), so a customer or a city
    holding a large share of the orders never concentrates in one task.
    """
    return (
        _non_null(order_rev, "date", "city", "channel")
        .groupBy(*within, *SUMMARY_KEYS)
        .agg(*_measures())
        .select(*within, *SUMMARY_COLUMNS)
    )


def monthly_city_channel_sales(order_rev: DataFrame) -> DataFrame:
    """Monthly roll-up per city and channel, customers counted over the month."""
    return (
        _non_null(order_rev, "date", "city", "channel")
        .withColumn("month", month_start("date"))
        .groupBy("month", "city", "channel")
        .agg(*_measures())
    )


def sales_rollup_levels(order_rev: DataFrame) -> DataFrame:
    """Date-city-channel, date-city, date and grand-total rows in one result.

    ``rollup`` plans one Expand and one aggregate; the distinct customer count
    is exact at every level.  ``level`` is the number of grouped keys.
    """
    rows = _non_null(order_rev, "date", "city", "channel")
    return (
        rows.rollup("date", "city", "channel")
        .agg(
            *_measures(),
            F.grouping_id("date", "city", "channel").alias("_gid"),
        )
        .select(
            (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
            "date",
            "city",
            "channel",
            "orders_count",
            "unique_customers",
            "items_sold",
            "gross_revenue_eur",
            "refunds_eur",
            "net_revenue_eur",
        )
    )


def channel_share_by_city(monthly: DataFrame) -> DataFrame:
    """Each channel's share of a city's monthly net revenue and orders."""
    w = Window.partitionBy("month", "city")
    net_total = F.sum("net_revenue_eur").over(w)
    orders_total = F.sum("orders_count").over(w)
    return monthly.select(
        "month",
        "city",
        "channel",
        F.when(net_total != 0, F.col("net_revenue_eur").cast("double") / net_total.cast("double"))
        .alias("net_share"),
        (F.col("orders_count").cast("double") / orders_total.cast("double")).alias("order_share"),
    )


def reconcile_history_summary(order_rev: DataFrame, summary: DataFrame) -> DataFrame:
    """Per batch, orders and money in the order relation against the summary."""
    orders = order_rev.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("orders_clean_orders"),
        money_sum0("gross_revenue").alias("orders_clean_gross"),
        money_sum0("net_revenue").alias("orders_clean_net"),
    )
    summ = summary.groupBy("batch_date").agg(
        sum0("orders_count").alias("summary_orders"),
        money_sum0("gross_revenue_eur").alias("summary_gross"),
        money_sum0("net_revenue_eur").alias("summary_net"),
    )
    zero = F.lit(0)
    return orders.join(summ, "batch_date", "left").select(
        "batch_date",
        "orders_clean_orders",
        "orders_clean_gross",
        "orders_clean_net",
        F.coalesce("summary_orders", zero.cast("bigint")).alias("summary_orders"),
        money(F.coalesce("summary_gross", zero)).alias("summary_gross"),
        money(F.coalesce("summary_net", zero)).alias("summary_net"),
        (F.col("orders_clean_orders") - F.coalesce("summary_orders", zero)).cast("bigint")
        .alias("dropped_orders"),
    )


def refund_rate_by_city_channel(order_rev: DataFrame) -> DataFrame:
    """Monthly share of gross revenue given back as refunds, per city and channel."""
    rows = _non_null(order_rev, "date", "city", "channel").withColumn("month", month_start("date"))
    agg = rows.groupBy("month", "city", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("refunds_amount") != 0).alias("refunded_orders"),
        money_sum0("gross_revenue").alias("gross"),
        money_sum0("refunds_amount").alias("refunds"),
    )
    return agg.withColumn(
        "refund_rate",
        F.when(F.col("gross") != 0, -F.col("refunds").cast("double") / F.col("gross").cast("double")),
    )


def hourly_order_profile(order_rev: DataFrame) -> DataFrame:
    """Orders and gross revenue by weekday (1 = Monday) and hour, per channel."""
    rows = _non_null(order_rev, "created_at", "channel")
    return (
        rows.select(
            "channel",
            # dayofweek is 1 for Sunday; shift to ISO numbering, 1 for Monday.
            (((F.dayofweek("created_at") + 5) % 7) + 1).cast("int").alias("weekday"),
            F.hour("created_at").cast("int").alias("hour"),
            "gross_revenue",
        )
        .groupBy("channel", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum0("gross_revenue").alias("gross_revenue"))
    )


def basket_size_distribution(order_rev_with_lines: DataFrame) -> DataFrame:
    """How many orders have each number of surviving lines, per channel."""
    return order_rev_with_lines.groupBy("channel", "lines").agg(
        F.count(F.lit(1)).alias("orders"), sum0("items_sold").alias("units")
    )
