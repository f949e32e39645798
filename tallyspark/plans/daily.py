"""The consolidation jobs: one day, a backfill, reruns and the scheduled run.

Every job computes the order relation of the batches it processes once,
checkpoints it to the shared checkpoint folder (so the writes that follow, and
any task retried after an executor loss, read the materialised orders instead
of replaying the whole lineage), and then publishes:

1. the rejected lines of each batch as ``;`` CSV (or clears older ones),
2. the summary of each batch as ``;`` text with a header,
3. the order rows into the ``orders_clean`` history,
4. the summary rows into the ``daily_city_sales`` history,
5. the batch days into the manifest, once all of the above is written.

A batch is one ``batch_date`` of ``order_records``.  Refunds are the whole
refund history and customers the whole export, at every run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import money_sum0
from tallyspark.operators.lines import rejected_items
from tallyspark.operators.revenue import order_revenue
from tallyspark.operators.summary import daily_city_sales
from tallyspark.plans import history as h
from tallyspark.plans.history import OutputLayout
from tallyspark.schemas import SUMMARY_COLUMNS
from tallyspark.session import checkpoint_dir, stored
from tallyspark.sources.files import day_file_path, read_customers_csv, read_day_file_bodies, read_refunds_csv
from tallyspark.sources.order_files import (
    latest_deliveries,
    order_files_quarantine,
    parse_order_files,
    with_validation,
)


class BatchInputMissing(RuntimeError):
    """Raised before anything is written when a batch day has no input."""


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def batch_days(records: DataFrame) -> list[dt.date]:
    """Batch days present in ``records``, in order (one row per day is collected)."""
    return sorted(h.present_batches(records.select("batch_date")))


def run_batches(
    spark: SparkSession,
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    out: OutputLayout,
    batches: list[dt.date],
    history: str = "append",
    duplicates: str = "merge",
    run_id: str | None = None,
    days_per_commit: int | None = None,
) -> DataFrame:
    """Compute ``batches`` once and publish them, all together or some days at a time.

    Each group of days is recorded in the manifest under ``run_id`` once all
    its outputs are written.  Returns the summary rows of these batches.
    """
    checkpoint_dir(spark)
    selected = records.where(F.col("batch_date").isin(batches))
    # Only refunds of these orders are summed, not the whole refund history.
    own_refunds = refunds.join(selected.select("order_id"), "order_id", "left_semi")
    orders = stored(order_revenue(selected, customers, own_refunds, duplicates), "orders")
    summary = daily_city_sales(orders).checkpoint(eager=True)
    rejects = rejected_items(selected).checkpoint(eager=True)

    run_id = run_id or uuid.uuid4().hex
    for days in _chunks(batches, days_per_commit or max(len(batches), 1)):
        mine = F.col("batch_date").isin(days)
        h.write_rejects_csv(rejects.where(mine), out, days)
        h.write_summary_csv(summary.where(mine), out, days)
        publish_history(spark, orders.where(mine), summary.where(mine), out, days, history, run_id)
    return summary


def publish_history(
    spark: SparkSession, orders: DataFrame, summary: DataFrame, out: OutputLayout, days: list[dt.date], history: str, run_id: str
) -> None:
    """Write one run's rows to both histories, each row with its ``run_id``, then record the run as complete."""
    h.write_partitioned(orders.withColumn("run_id", F.lit(run_id)), out.orders_clean, days, history)
    h.write_partitioned(summary.withColumn("run_id", F.lit(run_id)), out.daily_city_sales, days, history)
    h.record_completed(spark, out, days, run_id)


def daily_batch_run(
    spark: SparkSession,
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    out: OutputLayout,
    day: dt.date | str,
    duplicates: str = "merge",
    history: str = "append",
) -> DataFrame:
    """The daily job for batch day ``day``; fails before writing if it has no input."""
    day = as_date(day)
    if records.where(F.col("batch_date") == F.lit(day)).limit(1).count() == 0:
        raise BatchInputMissing(f"no order records for batch day {day.isoformat()}")
    return run_batches(spark, records, customers, refunds, out, [day], history, duplicates)


def scheduled_previous_day_run(
    spark: SparkSession,
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    out: OutputLayout,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """The scheduled entry point: process the day before ``run_date``.

    ``run_date`` defaults to today in the session time zone.
    """
    if run_date is None:
        run_date = spark.range(1).select(F.current_date()).first()[0]
    day = as_date(run_date) - dt.timedelta(days=1)
    return daily_batch_run(spark, records, customers, refunds, out, day, "merge", "append")


def _chunks(days: list[dt.date], size: int) -> Iterable[list[dt.date]]:
    for i in range(0, len(days), size):
        yield days[i : i + size]


def backfill_batches(
    spark: SparkSession,
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    out: OutputLayout,
    history: str = "replace_batch",
    duplicates: str = "merge",
    days_per_commit: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Process every batch day present, reading each input once.

    A backfill always computes every day anew.  To be able to go on after an
    interruption, give the backfill a ``run_id`` of your own: started again with
    the same one, it skips the days that this run has published.  That needs
    ``replace_batch``, in which a half-written day is replaced.  Returns the
    summary rows of every batch day.
    """
    if run_id and history != "replace_batch":
        raise ValueError("only a backfill that replaces batches can be resumed")
    days = batch_days(records)
    done = h.completed_batches(spark, out, run_id) if run_id else set()
    todo = [d for d in days if d not in done]
    summary = run_batches(spark, records, customers, refunds, out, todo, history, duplicates, run_id, days_per_commit)
    if not done:
        return summary
    published = h.read_history(spark, out.daily_city_sales).where(F.col("batch_date").isin(days))
    return published.select(*SUMMARY_COLUMNS)


def daily_run_from_folder(spark: SparkSession, folder: str, out: OutputLayout, day: dt.date | str) -> DataFrame:
    """The daily job from a folder of text files: customers.csv, refunds.csv and orders_<day>.json.

    A missing or unreadable file, or a value that its column cannot hold, fails
    the run before anything is published.
    """
    day = as_date(day)
    customers = read_customers_csv(spark, f"{folder}/customers.csv").checkpoint(eager=True)
    refunds = read_refunds_csv(spark, f"{folder}/refunds.csv").checkpoint(eager=True)
    files = read_day_file_bodies(spark, day_file_path(folder, day))
    return daily_batch_run_from_files(spark, files, customers, refunds, out, day)


def daily_batch_run_from_files(
    spark: SparkSession,
    files: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    out: OutputLayout,
    day: dt.date | str,
) -> DataFrame:
    """The daily job from the raw JSON files of one day.

    Takes the latest delivery of every file named ``orders_<day>_...``; fails
    before writing when there is none or when any of them is not a JSON array
    of orders.  The parsed records are then processed as ``daily_batch_run``
    does in ``merge`` mode, with history appended.
    """
    day = as_date(day)
    stem = f"orders_{day.isoformat()}"
    day_files = files.where(F.col("file_name").startswith(stem + "_") | (F.col("file_name") == stem + ".json"))
    checked = with_validation(latest_deliveries(day_files)).select("file_name", "reason").collect()
    if not checked:
        raise BatchInputMissing(f"no order files for day {day.isoformat()}")
    bad = sorted(r.file_name for r in checked if r.reason is not None)
    if bad:
        raise BatchInputMissing(f"unreadable order files for day {day.isoformat()}: {bad}")
    records = parse_order_files(day_files).checkpoint(eager=True)
    return run_batches(spark, records, customers, refunds, out, [day], "append", "merge")


def order_files_backfill(
    spark: SparkSession,
    files: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    out: OutputLayout,
    days_per_commit: int | None = None,
) -> DataFrame:
    """Summarise every raw day file at once, quarantining unreadable files.

    Unreadable files are written to the quarantine table with their reason
    and contribute nothing; the records of the others are parsed once,
    checkpointed, and processed like a backfill with history appended.
    """
    order_files_quarantine(files).write.mode("overwrite").parquet(out.quarantine)
    records = parse_order_files(files).checkpoint(eager=True)
    return backfill_batches(spark, records, customers, refunds, out, "append", "merge", days_per_commit)


def orders_as_of_run(records: DataFrame, customers: DataFrame, refunds: DataFrame) -> DataFrame:
    """The order relation as each batch's scheduled run saw it.

    Refund totals count only the refunds created at or before the run of the
    order's batch (the next day at 06:00).
    """
    return _as_of_run(stored(order_revenue(records, customers, refunds), "orders"), refunds)


def _as_of_run(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    from tallyspark.operators.refund_reports import refunds_as_of_run

    at_run = refunds_as_of_run(orders.select("batch_date", "order_id"), refunds).select(
        "batch_date", "order_id", "refunds_at_run"
    )
    return (
        orders.join(at_run, ["batch_date", "order_id"], "left")
        .withColumn("refunds_amount", F.coalesce("refunds_at_run", F.lit(0)).cast("decimal(38,2)"))
        .withColumn("net_revenue", (F.col("gross_revenue") + F.col("refunds_amount")).cast("decimal(38,2)"))
        .select(*orders.columns)
    )


def remove_superseded_runs(spark: SparkSession, out: OutputLayout) -> DataFrame:
    """Keep only each batch's latest complete run in both histories, so that nothing counts twice.

    A run is complete once the manifest names it.  Batches with one run, or
    without a complete one, are left untouched, so a second clean-up changes
    nothing.  Returns one row per batch of the orders history: runs, and rows
    and net revenue before and after.
    """
    checkpoint_dir(spark)
    completed = spark.read.schema(h.MANIFEST_SCHEMA).parquet(out.manifest)
    latest = completed.groupBy("batch_date").agg(F.max_by("run_id", F.struct("completed_at", "run_id")).alias("latest_run"))
    orders, summary = (h.read_history(spark, path) for path in (out.orders_clean, out.daily_city_sales))

    def state(rows: DataFrame, name: str) -> DataFrame:
        sums = [F.count(F.lit(1)).alias(f"rows_{name}"), money_sum0("net_revenue").alias(f"net_{name}")]
        return rows.groupBy("batch_date").agg(F.count_distinct("run_id").cast("int").alias("runs"), *sums)

    before = state(orders, "before").checkpoint(eager=True)
    runs = orders.select("batch_date", "run_id").union(summary.select("batch_date", "run_id")).distinct()
    repeated = runs.join(latest, "batch_date").groupBy("batch_date").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    doubled = sorted(h.present_batches(repeated))
    if doubled:
        for rows, path in ((orders, out.orders_clean), (summary, out.daily_city_sales)):
            mine = rows.where(F.col("batch_date").isin(doubled)).join(latest, "batch_date").where(F.col("run_id") == F.col("latest_run"))
            # Checkpointed, because the files that they are read from are replaced.
            h.write_partitioned(mine.select(*rows.columns).checkpoint(eager=True), path, doubled, "replace_batch")
    after = state(h.read_history(spark, out.orders_clean), "after").drop("runs")
    none = {"rows_after": 0, "net_after": 0}
    return before.join(after, "batch_date", "left").fillna(none).select(
        "batch_date", "runs", "rows_before", "net_before", "rows_after", F.col("net_after").cast("decimal(38,2)").alias("net_after")
    )


def restate_refunds(
    spark: SparkSession, refunds: DataFrame, out: OutputLayout, restated: DataFrame
) -> None:
    """Apply restated refund totals to the history of the affected batches.

    ``restated`` holds ``(batch_date, order_id, refunds_now)``.  The orders of
    each affected batch are read from history, the changed orders get their
    new refund total and net revenue, and the batch's partition of both
    history tables is replaced; other batches' files are left untouched.
    The updated rows are stored before the partitions they were read
    from are overwritten.
    """
    affected = sorted(h.present_batches(restated))
    if not affected:
        return
    current = h.read_history(spark, out.orders_clean).where(F.col("batch_date").isin(affected))
    changes = restated.select("batch_date", "order_id", F.col("refunds_now").alias("_now"))
    updated = (
        current.join(changes, ["batch_date", "order_id"], "left")
        .withColumn("refunds_amount", F.coalesce("_now", "refunds_amount").cast("decimal(38,2)"))
        .withColumn("net_revenue", (F.col("gross_revenue") + F.col("refunds_amount")).cast("decimal(38,2)"))
        .select(*current.columns)
    )
    updated = stored(updated, "restated_orders")
    summary = daily_city_sales(updated).checkpoint(eager=True)
    h.write_partitioned(updated, out.orders_clean, affected, "replace_batch")
    h.write_partitioned(summary, out.daily_city_sales, affected, "replace_batch")
    h.write_summary_csv(summary, out, affected)


def backfill_and_restate(
    spark: SparkSession,
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    out: OutputLayout,
) -> DataFrame:
    """Publish history as of each batch's run, then restate it with late refunds.

    Returns the restated orders: gross revenue, refunds at the run and now,
    and net revenue at the run and now.
    """
    from tallyspark.operators.refund_reports import refund_restatement

    checkpoint_dir(spark)
    days = batch_days(records)
    orders = stored(order_revenue(records, customers, refunds), "orders")
    as_run = stored(_as_of_run(orders, refunds), "orders_as_of_run")
    summary = daily_city_sales(as_run).checkpoint(eager=True)
    h.write_partitioned(as_run, out.orders_clean, days, "replace_batch")
    h.write_partitioned(summary, out.daily_city_sales, days, "replace_batch")
    restated = refund_restatement(orders, refunds).checkpoint(eager=True)
    restate_refunds(spark, refunds, out, restated)
    return restated
