"""Reports without a fixed expected output: checked against their own rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyspark import queries
from tallyspark.operators.customers import customer_current_records
from tallyspark.operators.refund_reports import duplicate_refund_lines
from tallyspark.operators.timeseries import daily_net_forecast
from tests import fixtures as fx


def test_current_records_one_per_id_active_first(spark):
    rows = customer_current_records(fx.customers(spark)).collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) == 6
    conflicted = spark.createDataFrame(
        [("C7", "A", "B", None, "Lyon", "false"), ("C7", "A", "B", None, "Nice", "true")], fx.CUSTOMERS
    )
    (row,) = customer_current_records(conflicted).collect()
    assert (row.city, row.is_active, row.export_lines, row.conflicting) == ("Nice", True, 2, True)


def test_forecast_from_the_last_day_of_the_history(spark):
    """Lyon sells on Mondays only and stops early; Nice starts in the last week."""
    monday = dt.date(2025, 3, 3)
    days = [("Lyon", monday, "10.00"), ("Lyon", monday + dt.timedelta(7), "30.00"), ("Nice", monday + dt.timedelta(22), "8.00")]
    orders = spark.createDataFrame(
        [(city, "web", day, Decimal(net)) for city, day, net in days], "city string, channel string, date date, net_revenue decimal(38,2)"
    )
    got = {(r.city, r.forecast_date): (r.forecast_net, r.based_on_days) for r in daily_net_forecast(orders).collect()}
    last = monday + dt.timedelta(22)
    assert {day for _, day in got} == {last + dt.timedelta(i) for i in range(1, 8)} and len(got) == 14
    # Mondays 3, 10, 17 and 24 March: 10, 30, 0 and 0.
    assert got["Lyon", monday + dt.timedelta(28)] == (Decimal("10.00"), 2)
    assert got["Lyon", last + dt.timedelta(1)] == (Decimal("0.00"), 0)
    assert got["Nice", last + dt.timedelta(7)] == (Decimal("8.00"), 1)
    assert got["Nice", last + dt.timedelta(1)] == (None, 0)


def test_repeated_refunds(spark):
    (row,) = duplicate_refund_lines(fx.refunds(spark)).collect()
    assert tuple(row) == ("RF7", 2, 1, 1, Decimal("2.00"), Decimal("1.00"))


def test_hourly_profile_hours_and_days(spark, small_dir):
    rows = queries.hourly_order_profile(spark, small_dir).collect()
    assert all(1 <= r.weekday <= 7 and 0 <= r.hour <= 23 for r in rows)
    assert dt.date(2025, 9, 1).isoweekday() == 1
