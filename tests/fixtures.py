"""Small hand-built inputs with the awkward cases, shared by several tests.

Every row is made up for the tests.  The batch is 2025-03-01.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schemas import CUSTOMERS, ORDER_RECORDS, REFUNDS

__all__ = ["CUSTOMERS", "ORDER_RECORDS", "REFUNDS"]

DAY = dt.date(2025, 3, 1)
FILE = "orders_2025-03-01_00.json"


def D(x: str) -> Decimal:
    return Decimal(x)


def customers(spark: SparkSession) -> DataFrame:
    rows = [
        ("C1", "Ana", "Lee", None, "Paris", "true"),
        ("C2", "Bo", "Kim", None, "Lyon", "TRUE"),
        ("C3", "Cy", "Roe", None, "Paris", "false"),
        ("C4", "Di", "Fox", None, None, " true"),
        ("C5", "Ed", "Ng", None, "Paris", "1"),
        ("C5", "Ed", "Ng", None, "Paris", "1"),  # an identical repeated export line
        ("C6", "Fa", "Oz", None, "Nice", "yes"),  # not an accepted flag
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def _rec(seq, oid, cid, ch, created, status, items):
    items = None if items is None else [(s, q, None if p is None else D(p)) for s, q, p in items]
    return (oid, cid, ch, created, status, items, DAY, FILE, seq)


def order_records(spark: SparkSession) -> DataFrame:
    rows = [
        _rec(0, "O1", "C1", "web", "2025-03-01 09:00:00", "paid", [("A", 2, "10.00"), ("B", 1, "5.50")]),
        _rec(1, "O2", "C1", "web", "2025-03-01 10:00:00", "paid", [("A", 1, "10.00"), ("C", 5, "-9.90"), ("D", 1, "0.00")]),
        _rec(2, "O3", "C2", "app", "2025-03-01 11:00:00", "pending", [("A", 1, "-1.00")]),
        _rec(3, "O3", "C2", "app", "2025-03-01 11:05:00", "paid", [("A", 3, "4.00")]),
        _rec(4, "O4", "C2", None, "2025-03-01 12:00:00", "paid", [("B", 1, "7.00")]),
        _rec(5, "O4", "C2", "app", "2025-03-01 12:30:00", "paid", [("B", 1, "7.00")]),
        _rec(6, "O5", "C3", "web", "2025-03-01 13:00:00", "paid", [("A", 1, "10.00"), ("C", 1, "-2.00")]),
        _rec(7, "O6", "C9", "web", "2025-03-01 14:00:00", "paid", [("A", 1, "10.00")]),
        _rec(8, "O7", "C4", "web", "2025-03-01 15:00:00", "paid", [("A", 1, "8.00")]),
        _rec(9, "O8", "C5", "web", "2025-03-01 16:00:00", "paid", [("C", 2, "-3.00")]),
        _rec(10, "O9", "C5", "web", "2025-03-01 17:00:00", "paid", []),
        _rec(11, "O10", "C5", "web", "2025-03-01 18:00:00", "paid", [("A", None, "6.00"), ("B", 1, None)]),
        _rec(12, "O11", "C5", "app", "2025-02-28 23:59:59", "paid", [("A", 1, "3.00")]),
        _rec(13, None, "C1", "web", "2025-03-01 19:00:00", "paid", [("A", 1, "9.00")]),
        _rec(14, "O12", "C5", "web", "2025-03-01T20:00:00.5", "PAID", [("A", 1, "1.00")]),
        _rec(15, "O13", "C5", "web", "31/02/2025 25:61:00", "paid", [("A", 1, "2.00")]),
        _rec(16, "O14", "C6", "web", "2025-03-01 21:00:00", "paid", [("A", 1, "2.00")]),
        _rec(17, "O15", "C1", "web", "2025-03-01 22:00", "paid", None),
    ]
    return spark.createDataFrame(rows, ORDER_RECORDS)


def refunds(spark: SparkSession) -> DataFrame:
    ts = dt.datetime
    rows = [
        ("RF1", "O1", D("-3.00"), "coupon", ts(2025, 3, 1, 20)),
        ("RF2", "O1", D("-2.50"), "delay", ts(2025, 3, 9, 8)),
        ("RF3", "O2", D("-15.00"), "gesture", ts(2025, 3, 1, 20)),
        ("RF4", "O4", D("-1.00"), None, ts(2025, 3, 1, 20)),
        ("RF5", "O8", D("-4.00"), "delay", ts(2025, 3, 1, 20)),
        ("RF6", "O99", D("-7.00"), "delay", ts(2025, 3, 1, 20)),
        ("RF7", "O11", D("1.00"), "", ts(2025, 3, 1, 20)),
        ("RF7", "O11", D("1.00"), "", ts(2025, 3, 1, 20)),  # an identical repeated line
    ]
    return spark.createDataFrame(rows, REFUNDS)
