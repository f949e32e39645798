"""The publishing jobs: failure before writing, history modes, reports, resume."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import daily, history
from tallyspark.plans.history import OutputLayout
from tests import fixtures as fx


def _inputs(spark):
    records = fx.order_records(spark)
    # A second batch day: the same records delivered again the next day.
    next_day = records.withColumn("batch_date", F.lit(dt.date(2025, 3, 2))).withColumn(
        "file_name", F.lit("orders_2025-03-02_00.json")
    )
    return records.unionByName(next_day), fx.customers(spark), fx.refunds(spark)


def _history_rows(spark, path):
    return history.read_history(spark, path).count()


def test_missing_day_fails_before_writing(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    with pytest.raises(daily.BatchInputMissing):
        daily.daily_batch_run(spark, records, customers, refunds, out, "2025-03-05")
    assert not os.path.exists(scratch_dir + "/out")


def test_append_repeats_history_but_not_report(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    for _ in range(2):
        daily.daily_batch_run(spark, records, customers, refunds, out, fx.DAY, history="append")
    assert _history_rows(spark, out.daily_city_sales) == 6
    assert _history_rows(spark, out.orders_clean) == 16
    lines = history.read_summary_csv(spark, out).orderBy("line_no").collect()
    assert [r.line for r in lines] == [
        "date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur",
        "2025-02-28;Paris;app;1;1;1;3.00;2.00;5.00",
        "2025-03-01;Lyon;app;2;1;5;26.00;-1.00;25.00",
        "2025-03-01;Paris;web;3;2;5;35.50;-20.50;15.00",
    ]


def test_replace_batch_keeps_one_copy_and_clears_empty_rerun(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    daily.backfill_batches(spark, records, customers, refunds, out, "replace_batch")
    before = history.read_history(spark, out.daily_city_sales)
    assert before.count() == 6
    for _ in range(2):
        daily.daily_batch_run(spark, records, customers, refunds, out, fx.DAY, history="replace_batch")
    assert history.read_history(spark, out.daily_city_sales).count() == 6
    # The day's records are all unpaid now: a rerun leaves none of its rows.
    unpaid = records.withColumn(
        "payment_status", F.when(F.col("batch_date") == F.lit(fx.DAY), F.lit("failed")).otherwise(F.col("payment_status"))
    )
    daily.daily_batch_run(spark, unpaid, customers, refunds, out, fx.DAY, history="replace_batch")
    after = history.read_history(spark, out.daily_city_sales)
    assert after.where(F.col("batch_date") == F.lit(fx.DAY)).count() == 0
    assert after.count() == 3
    assert history.read_history(spark, out.orders_clean).where(F.col("batch_date") == F.lit(fx.DAY)).count() == 0


def test_only_partitions_with_earlier_rows_are_cleared(spark, scratch_dir):
    """A value that never had rows costs no write and leaves no folder."""
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")
    path = scratch_dir + "/table"
    history.write_partitioned(rows, path, ["a", "b", "c"], "replace_batch", key="name")
    assert not os.path.exists(path + "/name=c")
    history.write_partitioned(rows.where("n = 1"), path, ["a", "b", "c"], "replace_batch", key="name")
    assert [tuple(r) for r in history.read_history(spark, path).select("name", "n").collect()] == [("a", 1)]


def test_rejects_written_and_cleared(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    daily.daily_batch_run(spark, records, customers, refunds, out, fx.DAY)
    day_dir = history.batch_partition(out.rejects_csv, fx.DAY)
    got = spark.read.option("sep", ";").option("header", True).csv(day_dir)
    assert got.count() == 3
    positive = records.withColumn("items", F.transform("items", lambda x: x.withField("unit_price", F.abs(x["unit_price"]))))
    daily.daily_batch_run(spark, positive, customers, refunds, out, fx.DAY)
    assert not [f for f in os.listdir(day_dir) if f.startswith("part-")]


def test_backfill_resumes_after_recorded_batches(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    daily.run_batches(spark, records, customers, refunds, out, [fx.DAY], "replace_batch", run_id="first")
    assert history.completed_batches(spark, out) == {fx.DAY}
    result = daily.backfill_batches(spark, records, customers, refunds, out, "replace_batch", days_per_commit=1, run_id="first")
    assert history.completed_batches(spark, out) == {fx.DAY, dt.date(2025, 3, 2)}
    assert result.count() == 6
    runs = spark.read.parquet(out.manifest).groupBy("batch_date").count().collect()
    assert {r.batch_date: r["count"] for r in runs} == {fx.DAY: 1, dt.date(2025, 3, 2): 1}


def test_scheduled_run_takes_previous_day(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    got = daily.scheduled_previous_day_run(spark, records, customers, refunds, out, "2025-03-03")
    assert {r.batch_date for r in got.collect()} == {dt.date(2025, 3, 2)}
    with pytest.raises(daily.BatchInputMissing):
        daily.scheduled_previous_day_run(spark, records, customers, refunds, out, "2025-03-10")


def test_history_views_answer_sql(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    daily.backfill_batches(spark, records, customers, refunds, out, "append")
    history.register_history_views(spark, out)
    assert spark.sql("SELECT COUNT(*) FROM orders_clean").first()[0] == 16
    latest = spark.sql("SELECT * FROM daily_city_sales ORDER BY date DESC, city, channel, batch_date LIMIT 5").collect()
    assert len(latest) == 5 and latest[0].date == fx.DAY


def test_repeated_backfill_computes_anew(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    net = lambda rows: sum(r.net_revenue_eur for r in rows.collect())
    merged = net(daily.backfill_batches(spark, records, customers, refunds, out))
    first = net(daily.backfill_batches(spark, records, customers, refunds, out, duplicates="keep_first"))
    # O4's first record has no channel, so its 14.00 less 1.00 leaves the summary, on both days.
    assert first == merged - 2 * 13
    late = refunds.where("refund_id = 'RF1'").unionByName(refunds)
    assert net(daily.backfill_batches(spark, records, customers, late, out, duplicates="keep_first")) == first - 2 * 3
    with pytest.raises(ValueError):
        daily.backfill_batches(spark, records, customers, refunds, out, "append", run_id="again")


def test_day_without_rejects_has_no_file(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    positive = records.withColumn("items", F.lit(None).cast(records.schema["items"].dataType))
    out = OutputLayout(scratch_dir + "/out")
    daily.daily_batch_run(spark, positive, customers, refunds, out, fx.DAY)
    assert not os.path.exists(out.rejects_csv)


def test_daily_run_sums_only_its_own_refunds(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    seen = []
    original = daily.order_revenue
    try:
        daily.order_revenue = lambda r, c, f, d: (seen.append(f), original(r, c, f, d))[1]
        daily.daily_batch_run(spark, records, customers, refunds, OutputLayout(scratch_dir + "/out"), fx.DAY)
    finally:
        daily.order_revenue = original
    assert "LeftSemi" in seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "O99" not in {r.order_id for r in seen[0].collect()}


CUSTOMERS_CSV = 'customer_id,first_name,last_name,email,city,is_active\nC1,"An\na","O""Hara, Jr",,Paris,true\n'
REFUNDS_CSV = "order_id,refund_id,amount,reason,created_at\nO1,R1,-1.50,delay,2025-03-02 10:00:00\n"
ORDER = '{"order_id":"O1","customer_id":"C1","channel":"web","created_at":"2025-03-01 09:00:00","payment_status":"paid","items":[{"sku":"A","qty":2,"unit_price":5.25}]}'


def _folder(path, customers=CUSTOMERS_CSV, refunds=REFUNDS_CSV, orders=f"[{ORDER}]"):
    os.makedirs(path)
    for name, body in (("customers.csv", customers), ("refunds.csv", refunds), ("orders_2025-03-01.json", orders)):
        with open(os.path.join(path, name), "w", newline="") as f:
            f.write(body)
    return path


def test_run_from_a_text_folder(spark, scratch_dir):
    out = OutputLayout(scratch_dir + "/out")
    row = daily.daily_run_from_folder(spark, _folder(scratch_dir + "/in"), out, "2025-03-01").first()
    assert (row.city, row.orders_count, float(row.gross_revenue_eur), float(row.net_revenue_eur)) == ("Paris", 1, 10.5, 9.0)


@pytest.mark.parametrize(
    "wrong",
    [
        {"refunds": REFUNDS_CSV.replace("-1.50", "about two")},
        {"orders": f"[{ORDER}"},
        {"orders": f"[{ORDER}] and more"},
        {"orders": '["{}"]'},
    ],
    ids=["amount", "cut_off", "text_after", "strings"],
)
def test_malformed_folder_publishes_nothing(spark, scratch_dir, wrong):
    """Deliberately corrupted files, made up for the test."""
    with pytest.raises(Exception, match="unreadable"):
        daily.daily_run_from_folder(spark, _folder(scratch_dir + "/in", **wrong), OutputLayout(scratch_dir + "/out"), "2025-03-01")
    assert not os.path.exists(scratch_dir + "/out")


def test_superseded_runs_leave_both_histories(spark, scratch_dir):
    records, customers, refunds = _inputs(spark)
    out = OutputLayout(scratch_dir + "/out")
    daily.backfill_batches(spark, records, customers, refunds, out, "append")
    untouched = os.listdir(history.batch_partition(out.orders_clean, "2025-03-02"))
    for refund in (refunds, refunds.limit(0)):
        daily.daily_batch_run(spark, records, customers, refund, out, fx.DAY, history="append")
    got = {r.batch_date: r for r in daily.remove_superseded_runs(spark, out).collect()}
    day, other = got[fx.DAY], got[dt.date(2025, 3, 2)]
    assert (day.runs, day.rows_before, day.rows_after) == (3, 24, 8) and (other.runs, other.rows_before, other.rows_after) == (1, 8, 8)
    kept = history.read_history(spark, out.orders_clean).where(F.col("batch_date") == F.lit(fx.DAY))
    assert kept.where("refunds_amount <> 0").count() == 0 and kept.select("run_id").distinct().count() == 1
    assert history.read_history(spark, out.daily_city_sales).count() == 6
    assert os.listdir(history.batch_partition(out.orders_clean, "2025-03-02")) == untouched
    again = daily.remove_superseded_runs(spark, out).collect()
    assert all((r.runs, r.rows_before, r.net_before) == (1, r.rows_after, r.net_after) for r in again)
    assert {r.batch_date: r.net_after for r in again} == {d: r.net_after for d, r in got.items()}
