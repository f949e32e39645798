"""Daily runs and customer history from text input folders; all files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.customers import customer_export_history
from tallyspark.plans.folder_runs import rerun_past_days, run_folders, run_log
from tallyspark.plans.history import OutputLayout
from tallyspark.schemas import INPUT_FOLDERS
from tallyspark.sources.input_folders import customer_exports

CUSTOMERS = 'customer_id,first_name,last_name,email,city,is_active\n'
REFUNDS = 'refund_id,order_id,amount,reason,created_at\n'
D1, D2, D3 = (dt.date(2025, 3, d) for d in (2, 3, 4))


def _orders(price=2.5):
    items = [{"sku": "A", "qty": 2, "unit_price": price}, {"sku": "B", "qty": 1, "unit_price": -1}]
    order = {"order_id": "O1", "customer_id": "C1", "channel": "web", "payment_status": "paid", "items": items}
    return json.dumps([{**order, "created_at": "2025-03-01 09:00:00"}])


@pytest.fixture(scope="module")
def folders(spark):
    rows = [
        # Columns out of order, an extra one, CRLF, and a name with a comma, quotes and a line break.
        ("S1", D1, "customers.csv", 'is_active,export_no,city,customer_id,email,last_name,first_name\r\ntrue,7,Paris,C1,,"Lee, ""Al""\nJr",Ana\r\n'),
        ("S1", D1, "refunds.csv", REFUNDS + "R1,O1,-1.25,,2025-03-01 20:00:00\n"),
        ("S1", D1, "orders_2025-03-01.json", _orders()),
        ("S1", D1, "orders_2025-02-28.json", "not read"),
        ("S1", D2, "customers.csv", CUSTOMERS + "C1,Ana,Lee,,Lyon,true\nC2,Bo,Kim,,,1\nC2,Bo,Kim,,Nice,false\n"),
        ("S1", D2, "refunds.csv", REFUNDS + "R1,O1,none,,2025-03-01 20:00:00\n"),
        ("S1", D2, "orders_2025-03-02.json", "[]x"),
        ("S1", D3, "customers.csv", CUSTOMERS + "C2,Bo,Kim,b@x.example,,true\n"),
        ("S1", D3, "refunds.csv", REFUNDS),
        ("S1", D3, "orders_2025-03-03.json", "[]"),
        ("S2", D1, "customers.csv", CUSTOMERS + "C1,Eve,Fox,,Rome,true\n"),
        ("S2", D1, "refunds.csv", REFUNDS),
        ("S2", D1, "orders_2025-03-01.json", _orders(4)),
        ("S2", D2, "customers.csv", "customer_id,city\nC1,Rome\n"),
    ]
    return spark.createDataFrame(rows, INPUT_FOLDERS)


def test_runs_publish_their_own_data(folders, scratch_dir):
    out = OutputLayout(scratch_dir)
    rows = {r.site: r for r in run_folders(folders, out).collect()}
    assert (rows["S1"].city, rows["S1"].gross_revenue_eur, rows["S1"].refunds_eur) == ("Paris", Decimal("5.00"), Decimal("-1.25"))
    assert (rows["S2"].city, rows["S2"].gross_revenue_eur, rows["S2"].refunds_eur) == ("Rome", Decimal("8.00"), Decimal("0.00"))
    assert sorted(os.listdir(f"{out.summary_csv}/site=S1")) == ["batch_date=2025-03-01", "batch_date=2025-03-03"]
    assert os.listdir(f"{out.rejects_csv}/site=S1") == ["batch_date=2025-03-01"]
    history = folders.sparkSession.read.parquet(out.orders_clean)
    assert {(r.site, r.order_id, r.customer_id) for r in history.collect()} == {("S1", "O1", "C1"), ("S2", "O1", "C1")}


def test_run_log_names_problem_files(folders):
    log = {(r.site, r.run_date): r for r in run_log(folders).collect()}
    assert log["S1", D1][3:] == (True, None, 1, 1, 1, Decimal("3.75"))
    assert log["S1", D2][3:] == (False, "orders_2025-03-02.json,refunds.csv", None, None, None, None)
    assert log["S1", D3][3:] == (True, None, 0, 0, 0, Decimal("0.00"))
    assert log["S2", D2].problem_files == "customers.csv,orders_2025-03-02.json,refunds.csv"


def test_customer_history(folders):
    rows = sorted(map(tuple, customer_export_history(customer_exports(folders)).collect()))
    assert rows == [
        ("S1", "C1", D1, D2, "Paris", True),
        ("S1", "C1", D2, D3, "Lyon", True),
        ("S1", "C2", D2, None, None, True),
        ("S2", "C1", D1, None, "Rome", True),
    ]


def _data_files(folder):
    return sorted(f"{os.path.relpath(at, folder)}" for at, _, names in os.walk(folder) for n in names if n.startswith("part-"))


def test_a_rerun_replaces_the_reports(folders, scratch_dir):
    out = OutputLayout(scratch_dir)
    run_folders(folders, out)
    before = _data_files(out.summary_csv), _data_files(out.rejects_csv)
    run_folders(folders, out)
    assert (_data_files(out.summary_csv), _data_files(out.rejects_csv)) == before
    # Without the negative price nothing is rejected, and no rejects of the earlier run stay.
    body = F.when(F.col("file_name").startswith("orders_"), F.replace("body", F.lit('"unit_price": -1'), F.lit('"unit_price": 1')))
    run_folders(folders.withColumn("body", F.coalesce(body, "body")), out)
    assert _data_files(out.rejects_csv) == [] and _data_files(out.summary_csv) == before[0]


def test_past_days_keep_their_customers(spark, folders, scratch_dir):
    order = json.loads(_orders())[0]
    more = [
        # C1 has moved to Lyon on the second morning, whose refunds file is unreadable, and is gone on the third.
        ("S1", D2, "orders_2025-03-02.json", json.dumps([{**order, "created_at": "2025-03-02 10:00:00"}, {**order, "order_id": "O2", "customer_id": "C2", "created_at": "2025-03-02 10:00:00"}])),
        ("S1", D3, "refunds.csv", REFUNDS + "R1,O1,-1.25,,2025-03-01 20:00:00\nR2,O1,-0.50,,2025-03-03 20:00:00\n"),
        ("S1", D3, "orders_2025-03-03.json", json.dumps([order])),
        ("S2", D2, "orders_2025-03-02.json", _orders(3)),
    ]
    replaced = spark.createDataFrame(more, INPUT_FOLDERS)
    inputs = folders.join(replaced, ["site", "run_date", "file_name"], "left_anti").unionByName(replaced)
    out = OutputLayout(scratch_dir)
    run_folders(inputs, out)
    got = {(r.site, str(r.batch_date), r.city): (r.gross_revenue_eur, r.refunds_eur) for r in rerun_past_days(inputs, out).collect()}
    assert got == {
        ("S1", "2025-03-01", "Paris"): (Decimal("5.00"), Decimal("-1.75")),
        ("S1", "2025-03-02", "Lyon"): (Decimal("5.00"), Decimal("-1.75")),
        # The second site's export of the second morning is unreadable, so the first one still holds.
        ("S2", "2025-03-01", "Rome"): (Decimal("8.00"), Decimal("0.00")),
        ("S2", "2025-03-02", "Rome"): (Decimal("6.00"), Decimal("0.00")),
    }
    history = spark.read.parquet(out.daily_city_sales)
    assert {(r.site, str(r.batch_date), r.city): (r.gross_revenue_eur, r.refunds_eur) for r in history.collect()} == got
    assert len(_data_files(out.summary_csv)) == 5
