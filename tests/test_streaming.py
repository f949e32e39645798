"""Streaming jobs over small landing folders: after all files, the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyspark.operators import lines, revenue, summary
from tallyspark.plans import history
from tallyspark.streaming import jobs
from tests import fixtures as fx


def _land_days(spark, folder):
    """Two landing files: the fixture day, then the same records a day later."""
    records = fx.order_records(spark)
    second = records.withColumn("batch_date", F.lit(dt.date(2025, 3, 2))).withColumn(
        "file_name", F.lit("orders_2025-03-02_00.json")
    )
    for i, day in enumerate([records, second]):
        day.coalesce(1).write.parquet(os.path.join(folder, f"stage{i}"))
    return records.unionByName(second)


def _feed(folder, landing, index, when):
    src = os.path.join(folder, f"stage{index}")
    part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    dst = os.path.join(landing, f"day{index}.parquet")
    with open(os.path.join(src, part), "rb") as fin, open(dst, "wb") as fout:
        fout.write(fin.read())
    os.utime(dst, (when, when))


def _two_runs(folder, landing, run):
    _feed(folder, landing, 0, 1_000_000)
    run()
    _feed(folder, landing, 1, 1_000_100)
    run()


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rejects_stream_exactly_once(spark, scratch_dir):
    allrecs = _land_days(spark, scratch_dir)
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "rejects", "ckpt"))
    _two_runs(scratch_dir, landing, lambda: jobs.rejected_items_stream(jobs.read_record_stream(spark, landing, 1), out, ckpt))
    _same(spark.read.parquet(out), lines.rejected_items(allrecs))


def test_dedup_stream_keeps_first_paid(spark, scratch_dir):
    allrecs = _land_days(spark, scratch_dir)
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "orders", "ckpt"))
    _two_runs(scratch_dir, landing, lambda: jobs.order_dedup_stream(jobs.read_record_stream(spark, landing, 1), out, ckpt))
    _same(jobs.read_first_paid_orders(spark, out), revenue.first_paid_records(allrecs))


def test_summary_stream_matches_batch(spark, scratch_dir):
    allrecs = _land_days(spark, scratch_dir)
    customers, refunds = fx.customers(spark), fx.refunds(spark)
    landing, out, ckpt, staging = (os.path.join(scratch_dir, n) for n in ("landing", "summary", "ckpt", "staging"))
    _two_runs(
        scratch_dir,
        landing,
        lambda: jobs.daily_city_sales_stream(jobs.read_record_stream(spark, landing, 1), customers, refunds, staging, out, ckpt),
    )
    got = jobs.read_summary_table(spark, out)
    _same(got, summary.daily_city_sales(revenue.order_revenue(allrecs, customers, refunds)))
    assert history.read_history(spark, out).count() == 6


def test_refund_totals_stream_upserts(spark, scratch_dir):
    refunds = fx.refunds(spark)
    first, second = refunds.where(F.col("refund_id") <= "RF3"), refunds.where(F.col("refund_id") > "RF3")
    for i, part in enumerate([first, second]):
        part.coalesce(1).write.parquet(os.path.join(scratch_dir, f"stage{i}"))
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "totals", "ckpt"))
    _two_runs(
        scratch_dir,
        landing,
        lambda: jobs.refund_totals_stream(jobs.read_refund_stream(spark, landing, 1), out, ckpt),
    )
    _same(jobs.read_refund_totals(spark, out), revenue.refunds_per_order(refunds))


def test_refund_totals_survive_a_stop_while_writing(spark, scratch_dir, monkeypatch):
    """The second trigger stops after its rows are written but before it counts as done."""
    refunds = fx.refunds(spark)
    first, second = refunds.where(F.col("refund_id") != "RF2"), refunds.where(F.col("refund_id") == "RF2")
    for i, part in enumerate([first, second]):
        part.coalesce(1).write.parquet(os.path.join(scratch_dir, f"stage{i}"))
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "totals", "ckpt"))

    def run():
        jobs.refund_totals_stream(jobs.read_refund_stream(spark, landing, 1), out, ckpt)

    _feed(scratch_dir, landing, 0, 1_000_000)
    run()
    _feed(scratch_dir, landing, 1, 1_000_100)
    write = DataFrameWriter.parquet

    def write_then_stop(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_then_stop)
        with pytest.raises(StreamingQueryException):
            run()
    assert jobs.read_refund_totals(spark, out).count() == revenue.refunds_per_order(refunds).count()
    run()
    _same(jobs.read_refund_totals(spark, out), revenue.refunds_per_order(refunds))
    assert spark.read.parquet(os.path.join(out, "epoch=1")).count() == 1  # only the order that changed


def test_dedup_stream_takes_a_day_in_many_triggers(spark, scratch_dir):
    """One batch day over six triggers, with a restart between every two, beside the start of the next day."""
    records = fx.order_records(spark)
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "orders", "ckpt"))
    later = records.where("order_seq = 0").withColumn("batch_date", F.lit(dt.date(2025, 3, 2)))
    parts = [records.where(F.col("order_seq").between(3 * i, 3 * i + 2)) for i in range(5)]
    parts = [*parts, later, records.where("order_seq >= 15")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(scratch_dir, f"stage{i}"))
        _feed(scratch_dir, landing, i, 1_000_000 + 100 * i)
        jobs.order_dedup_stream(jobs.read_record_stream(spark, landing, 1), out, ckpt)
    _same(jobs.read_first_paid_orders(spark, out), revenue.first_paid_records(records.unionByName(later)))


def test_dedup_stream_keeps_its_keys_by_day(spark, scratch_dir):
    """A trigger can then read the keys of its own days alone."""
    _land_days(spark, scratch_dir)
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "orders", "ckpt"))
    _two_runs(scratch_dir, landing, lambda: jobs.order_dedup_stream(jobs.read_record_stream(spark, landing, 1), out, ckpt))
    for epoch, day in enumerate(["2025-03-01", "2025-03-02"]):
        kept = os.listdir(os.path.join(out, "_emitted_keys", f"epoch={epoch}"))
        assert [name for name in kept if name.startswith("batch_date=")] == [f"batch_date={day}"]
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_state_is_kept_in_few_partitions(spark, scratch_dir):
    """A session made for large shuffles does not spread a stream's state over as many files."""
    fx.order_records(spark).write.parquet(f"{scratch_dir}/landing")
    before = spark.conf.get(jobs.SHUFFLE_PARTITIONS)
    spark.conf.set(jobs.SHUFFLE_PARTITIONS, "64")
    try:
        query = jobs.hourly_orders_stream(jobs.read_record_stream(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
        assert spark.conf.get(jobs.SHUFFLE_PARTITIONS) == "64"
    finally:
        spark.conf.set(jobs.SHUFFLE_PARTITIONS, before)
    states = query.lastProgress["stateOperators"]
    assert states and all(s["numShufflePartitions"] <= 16 for s in states)
