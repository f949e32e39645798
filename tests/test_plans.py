"""Physical plans: no Python on the batch paths, no cartesian products, pushed filters."""

from __future__ import annotations

import inspect
import re

import pytest

from tallyspark import queries
from tallyspark.operators import revenue, sketches
from tests import fixtures as fx

BATCH_QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and not name.startswith("_")
    and name
    not in {
        # These write history or train models while being built.
        "daily_batch_run", "scheduled_previous_day_run", "backfill_batches", "rerun_batch_replace",
        "rerun_batch_append", "history_order_count", "history_latest_rows", "export_summary_csv",
        "order_files_backfill", "refund_restatement",
        
    }
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_paid_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(queries.daily_city_sales(spark, small_dir))
    assert "EqualTo(payment_status,paid)" in plan


def test_first_records_are_chosen_without_their_baskets(spark):
    """What stands above the shuffle no longer knows the basket."""
    plan = _plan(revenue.record_contributions(fx.order_records(spark), "keep_first"))
    assert "Exchange" in plan and "items#" not in plan.split("Exchange")[0]


def test_hot_customer_partition_is_split(spark, medium_dir):
    """Without a broadcast, adaptive execution splits the wholesale customer's partition."""
    from tallyspark.operators import revenue
    from tallyspark.sources import load_tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = load_tables(spark, medium_dir)
        # A skewed partition is split between the map tasks that wrote it; the small table is read by only one.
        records = t.order_records.repartition(8)
        df = revenue.surviving_record_contributions(records, t.customers)
        df.collect()
        assert "ShuffledHashJoin(skew=true)" in _plan(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_orders_in_several_batches_take_one_shuffle(spark, small_dir):
    assert _plan(queries.order_ids_in_several_batches(spark, small_dir)).count("Exchange") == 1


def test_records_are_sorted_after_their_shuffle(spark, small_dir):
    """A task sorts its share of the orders, not all the records it has read."""
    below = _plan(queries.paid_orders_keep_first(spark, small_dir)).split("Exchange")[1]
    assert "Sort" not in below


def test_forecast_computes_its_daily_totals_once(spark, small_dir):
    assert "payment_status" not in _plan(queries.daily_net_forecast(spark, small_dir))


ORDER_REPORTS = {
    "invalid_created_at": queries.invalid_created_at,
    "daily_value_sketches": lambda spark, tables: sketches.daily_value_sketches(queries.order_revenue(spark, tables)),
}


@pytest.mark.parametrize("name", ORDER_REPORTS)
def test_records_are_not_sorted_to_find_their_customer(spark, medium_dir, name):
    """Customers too many to broadcast are hashed, and the records pass by."""
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        df = ORDER_REPORTS[name](spark, medium_dir)
        df.collect()
        assert "ShuffledHashJoin [customer_id" in _plan(df).split("Initial Plan")[0]
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
