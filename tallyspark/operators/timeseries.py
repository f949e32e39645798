"""Daily net-revenue series per city (and channel) and reports on them.

Orders are first reduced to one row per series and day.  A series then holds
at most one row per calendar day, so the windows below (partitioned by city
or city and channel, ordered by day) are bounded by the length of the
calendar, not by the number of orders, however large one city is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import money, money_sum0
from tallyspark.session import stored


def daily_net(order_rev: DataFrame, *keys: str) -> DataFrame:
    """Net revenue per ``keys`` and date over orders where all of them are set."""
    cond = F.col("date").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return order_rev.where(cond).groupBy("date", *keys).agg(money_sum0("net_revenue").alias("net"))


def day_over_day_change(order_rev: DataFrame) -> DataFrame:
    """Each city-channel day next to the previous calendar day, with the change.

    The previous day is found by an equi-join on ``date - 1`` rather than a
    window ``lag``, so a missing day yields null instead of an older day.
    """
    daily = daily_net(order_rev, "city", "channel")
    previous = daily.select(
        F.date_add("date", 1).alias("date"), "city", "channel", F.col("net").alias("previous_net")
    )
    return daily.join(previous, ["date", "city", "channel"], "left").select(
        "date",
        "city",
        "channel",
        "net",
        "previous_net",
        money(F.col("net") - F.col("previous_net")).alias("change"),
    )


def running_net_by_city(order_rev: DataFrame) -> DataFrame:
    """Cumulative net revenue per city from its first day to each day."""
    daily = daily_net(order_rev, "city").withColumnRenamed("net", "day_net")
    w = Window.partitionBy("city").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "city", "date", "day_net", money(F.sum("day_net").over(w)).alias("cumulative_net")
    )


def seven_day_moving_net(order_rev: DataFrame) -> DataFrame:
    """Seven-day moving average of daily net per city, missing days as zero.

    Each city's calendar from its first to its last order day is generated
    with ``sequence`` and left-joined to the daily totals, so the seven-row
    window always spans seven calendar days.
    """
    daily = daily_net(order_rev, "city").withColumnRenamed("net", "day_net")
    calendar = (
        daily.groupBy("city")
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        .select("city", F.explode(F.sequence("_first", "_last")).alias("date"))
    )
    filled = calendar.join(daily, ["city", "date"], "left").withColumn(
        "day_net", money(F.coalesce("day_net", F.lit(0)))
    )
    w = Window.partitionBy("city").orderBy("date").rowsBetween(-6, 0)
    return filled.select(
        "city",
        "date",
        "day_net",
        (F.sum("day_net").over(w).cast("double") / 7.0).alias("moving_avg"),
    )


def net_revenue_anomalies(
    order_rev: DataFrame, window_days: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """City-channel days far from their trailing four weeks.

    The trailing window holds the same series' days with orders among the
    ``window_days`` calendar days before (a range frame over the day number).
    A day is flagged when the window has at least ``min_days`` days and the
    day's net is more than ``threshold`` population standard deviations from
    the window mean; a zero deviation never flags.
    """
    daily = daily_net(order_rev, "city", "channel").withColumn(
        "_day", F.datediff("date", F.lit("1970-01-01").cast("date"))
    )
    w = Window.partitionBy("city", "channel").orderBy("_day").rangeBetween(-window_days, -1)
    net = F.col("net").cast("double")
    stats = daily.select(
        "date",
        "city",
        "channel",
        net.alias("net"),
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(net).over(w).alias("mean"),
        F.stddev_pop(net).over(w).alias("stddev"),
    )
    return stats.where(
        (F.col("_n") >= min_days)
        & (F.col("stddev") > 0)
        & (F.abs(F.col("net") - F.col("mean")) > threshold * F.col("stddev"))
    ).select(
        "date",
        "city",
        "channel",
        "net",
        "mean",
        "stddev",
        ((F.col("net") - F.col("mean")) / F.col("stddev")).alias("z"),
    )


def daily_net_forecast(order_rev: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast the next ``horizon`` days of net revenue per city and channel.

    All series start from the last day of the whole history, so no forecast is
    for a past day.  A forecast is the mean net of the same weekday over the
    last ``weeks`` weeks: days without orders count as zero, days before the
    series' first order do not count, and a series too young to have seen the
    weekday gets null.  ``based_on_days`` tells how many of those days had
    orders.
    """
    daily = stored(daily_net(order_rev, "city", "channel"), "daily_net")  # read three times below
    last_day = daily.select(F.max("date")).scalar()
    series = daily.groupBy("city", "channel").agg(F.min("date").alias("first_date"))
    future = series.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")).select(
        "*", F.date_add(last_day, F.col("ahead")).alias("forecast_date")
    )
    newest = F.ceil(F.col("ahead") / 7).cast("int")  # weeks back to the newest such weekday in the history
    same_weekday = future.select(
        "*", F.explode(F.sequence(newest, newest + F.lit(weeks - 1))).alias("back")
    ).withColumn("date", F.date_sub("forecast_date", F.col("back") * 7))
    net = F.when(F.col("date") >= F.col("first_date"), F.coalesce("net", F.lit(0)))
    return (
        same_weekday.join(daily, ["city", "channel", "date"], "left")
        .groupBy("city", "channel", "forecast_date")
        .agg(money(F.avg(net)).alias("forecast_net"), F.count("net").alias("based_on_days"))
    )
