"""Refund reports: reasons, delays, refunds missed by the daily run, restatements.

A refund counts on its order whatever its own date.  The daily run of batch
day ``D`` is scheduled at ``D + 1 day, 06:00`` (zone-less wall time); refunds
created after it were not in the published figures until the day is rerun or
restated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import money, money_sum0, week_start

MICROS_PER_DAY = 86_400_000_000
RUN_HOUR = 6


def scheduled_run_time(batch_date: str | Column = "batch_date") -> Column:
    """Zone-less time of a batch day's scheduled run: the next day at 06:00."""
    d = F.col(batch_date) if isinstance(batch_date, str) else batch_date
    return F.make_timestamp_ntz(
        F.year(F.date_add(d, 1)),
        F.month(F.date_add(d, 1)),
        F.dayofmonth(F.date_add(d, 1)),
        F.lit(RUN_HOUR),
        F.lit(0),
        F.lit(0),
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded toward negative infinity."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def refund_reason_breakdown(refunds: DataFrame) -> DataFrame:
    """Weekly count and amount of refunds per stated reason (as stored)."""
    return (
        refunds.withColumn("week", week_start(F.to_date("created_at")))
        .groupBy("week", "reason")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            money(F.sum("amount")).alias("amount"),
            F.count_if(F.col("amount") > 0).alias("positive_rows"),
        )
    )


def duplicate_refund_lines(refunds: DataFrame) -> DataFrame:
    """Refund ids exported on several rows, and the money that exact repeats take off.

    Equal rows are first counted together, so a refund repeated many times
    reaches the second aggregate as one row per distinct content.
    """
    distinct = refunds.groupBy("refund_id", "order_id", "amount", "reason", "created_at").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("amount").alias("counted")
    )
    return (
        distinct.groupBy("refund_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("order_id").alias("orders"),
            money(F.sum("counted")).alias("amount_counted"),
            money(F.sum(F.col("counted") - F.col("amount"))).alias("amount_repeated"),
        )
        .where(F.col("rows") > 1)
    )


def refund_delay_distribution(order_rev: DataFrame, refunds: DataFrame) -> DataFrame:
    """Days from an order's creation to each of its refunds, as a histogram."""
    orders = order_rev.where(F.col("created_at").isNotNull()).select(
        "order_id", F.col("created_at").alias("ordered_at")
    )
    pairs = orders.join(
        refunds.select("order_id", F.col("created_at").alias("refunded_at"), "amount"), "order_id"
    )
    return (
        pairs.withColumn("delay_days", whole_days_between(F.col("ordered_at"), F.col("refunded_at")))
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("refunds"), money(F.sum("amount")).alias("amount"))
    )


def refunds_on_unpaid_orders(refunds: DataFrame, records: DataFrame) -> DataFrame:
    """Refunds of order ids that exist but never arrived as paid in any batch.

    Statuses are collected per order id; the set is bounded by the handful of
    distinct status values, whatever the number of records.
    """
    per_order = (
        records.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.array_sort(F.collect_set("payment_status")).alias("statuses"),
            F.bool_or(F.coalesce(F.col("payment_status") == "paid", F.lit(False))).alias("_paid"),
        )
        .where(~F.col("_paid"))
    )
    return refunds.join(per_order, "order_id").select(
        "refund_id", "order_id", "amount", "created_at", "statuses"
    )


def refunds_after_batch_run(order_rev: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds created after their order's scheduled daily run."""
    orders = order_rev.select("batch_date", "order_id").withColumn("_run", scheduled_run_time())
    return (
        orders.join(refunds, "order_id")
        .where(F.col("created_at") > F.col("_run"))
        .select(
            "batch_date",
            "order_id",
            "refund_id",
            "amount",
            "created_at",
            whole_days_between(F.col("_run"), F.col("created_at")).alias("days_after_run"),
        )
    )


def refunds_as_of_run(order_keys: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per ``(batch_date, order_id)``: refund totals at the run and now.

    ``refunds_at_run`` sums the order id's refunds created at or before the
    batch's scheduled run, ``refunds_now`` all of them; ``last_late_refund_at``
    is the latest refund created after the run.  Orders without refunds are
    not returned.
    """
    keyed = order_keys.select("batch_date", "order_id").withColumn("_run", scheduled_run_time())
    late = F.col("created_at") > F.col("_run")
    return (
        keyed.join(refunds.select("order_id", "amount", "created_at"), "order_id")
        .groupBy("batch_date", "order_id")
        .agg(
            money(F.coalesce(F.sum(F.when(~late, F.col("amount"))), F.lit(0))).alias("refunds_at_run"),
            money(F.sum("amount")).alias("refunds_now"),
            F.max(F.when(late, F.col("created_at"))).alias("last_late_refund_at"),
        )
    )


def refund_restatement(order_rev: DataFrame, refunds: DataFrame) -> DataFrame:
    """Orders whose refund total changed after their daily run."""
    totals = refunds_as_of_run(order_rev, refunds)
    return (
        order_rev.select("batch_date", "order_id", "gross_revenue")
        .join(totals, ["batch_date", "order_id"])
        .where(F.col("refunds_at_run") != F.col("refunds_now"))
        .select(
            "batch_date",
            "order_id",
            "gross_revenue",
            "refunds_at_run",
            "refunds_now",
            money(F.col("gross_revenue") + F.col("refunds_at_run")).alias("net_at_run"),
            money(F.col("gross_revenue") + F.col("refunds_now")).alias("net_now"),
        )
    )


def batches_needing_rerun(order_rev: DataFrame, refunds: DataFrame) -> DataFrame:
    """Batch days whose published summary is stale because of late refunds."""
    totals = refunds_as_of_run(order_rev.select("batch_date", "order_id"), refunds)
    restated = totals.where(F.col("refunds_at_run") != F.col("refunds_now"))
    late = totals.groupBy("batch_date").agg(F.max("last_late_refund_at").alias("last_refund_at"))
    return (
        restated.groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("orders_restated"),
            money_sum0(F.col("refunds_now") - F.col("refunds_at_run")).alias("refunds_change"),
        )
        .join(late, "batch_date", "left")
        .select("batch_date", "orders_restated", "refunds_change", "last_refund_at")
    )
