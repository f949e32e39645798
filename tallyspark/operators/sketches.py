"""Stored summaries that answer questions about any days without the orders.

``daily_value_sketches`` keeps one KLL sketch of order values per city and day;
merged, they give percentiles of any range of days.  ``weekly_customer_sketches``
keeps one Theta sketch of customers per city and week, of which any two can be
compared.  Both are small whatever the number of orders, and adding a day never
touches another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import money, week_start

VALUE_SKETCH_K = 400  # ranks within 0.7% of the number of orders, at 99% confidence
CUSTOMER_SKETCH_BITS = 14  # exact up to some 16,000 customers, then within 2.4% at 99.7% confidence
PERCENTILES = (50, 90, 99)


def daily_value_sketches(order_rev: DataFrame) -> DataFrame:
    """city, date, orders and a sketch of their gross revenue in cents."""
    rows = order_rev.where(F.col("city").isNotNull() & F.col("date").isNotNull())
    cents = (F.col("gross_revenue") * 100).cast("bigint")
    return rows.groupBy("city", "date").agg(F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_bigint(cents, VALUE_SKETCH_K).alias("values"))


def order_value_trend(sketches: DataFrame, days: int = 28) -> DataFrame:
    """For each city and day with orders: percentiles over that day and the ``days`` - 1 before it."""
    reached = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    ranges = sketches.select("city", reached.alias("day"), "orders", "values")
    wanted = sketches.select("city", F.col("date").alias("day"))
    merged = ranges.join(wanted, ["city", "day"], "left_semi").groupBy("city", "day")
    merged = merged.agg(F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("values").alias("values"))
    value = lambda p: money(F.kll_sketch_get_quantile_bigint("values", F.lit(p / 100)).cast("decimal(20,0)") / 100).alias(f"p{p}")
    return merged.select("city", F.col("day").alias("date"), "orders", *map(value, PERCENTILES))


def weekly_customer_sketches(order_rev: DataFrame) -> DataFrame:
    """city, week (its Monday) and a sketch of the customers who ordered."""
    rows = order_rev.where(F.col("customer_id").isNotNull() & F.col("city").isNotNull() & F.col("date").isNotNull())
    # Each customer once per week first, so a busy one costs no more than others.
    rows = rows.select("city", week_start("date").alias("week"), "customer_id").distinct()
    return rows.groupBy("city", "week").agg(F.theta_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("seen"))


def weekly_customer_turnover(sketches: DataFrame) -> DataFrame:
    """Customers of each city and week, and how many were kept, won and lost since the week before (estimates)."""
    city = Window.partitionBy("city").orderBy("week")
    before = F.when(F.lag("week").over(city) == F.date_sub("week", 7), F.lag("seen").over(city))
    paired = sketches.withColumn("before", before)
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    both = F.theta_intersection("seen", "before")
    return paired.select(
        "city",
        "week",
        count("seen").alias("customers"),
        count(both).alias("kept"),
        F.when(F.col("before").isNull(), count("seen")).otherwise(count(F.theta_difference("seen", "before"))).alias("won"),
        count(F.theta_difference("before", "seen")).alias("lost"),
    )
