"""Percentiles from stored sketches and groups of products against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from math import ceil

from tallyspark import queries


def test_trend_ranks_stay_within_two_percent(spark, medium_dir):
    values = defaultdict(list)
    for r in queries.order_revenue(spark, medium_dir).where("city is not null and date is not null").collect():
        values[r.city, r.date].append(r.gross_revenue)
    got = {(r.city, r.date): r for r in queries.order_value_trend(spark, medium_dir).collect()}
    assert set(got) == set(values)
    for (city, date), r in got.items():
        whole = sorted(v for d in range(28) for v in values.get((city, date - dt.timedelta(days=d)), ()))
        assert r.orders == len(whole)
        for p, value in ((50, r.p50), (90, r.p90), (99, r.p99)):
            exact, allowed = ceil(p * len(whole) / 100), 0.02 * len(whole)
            lowest = sum(v < value for v in whole) + 1
            highest = sum(v <= value for v in whole)
            assert lowest <= highest and lowest - allowed <= exact <= highest + allowed
