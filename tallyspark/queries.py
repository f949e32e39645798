"""Named queries over a directory of input tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir`` and returns a lazy DataFrame.  They are thin: the work is
in ``tallyspark.operators`` and ``tallyspark.plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import  lines, quality
from tallyspark.operators import customers as cust
from tallyspark.operators import refund_reports, revenue, sketches, summary, timeseries
from tallyspark.plans import daily as jobs
from tallyspark.plans import folder_runs, history, incremental
from tallyspark.plans.history import OutputLayout
from tallyspark.session import work_dir
from tallyspark.sources import load_tables, read_table
from tallyspark.sources.input_folders import customer_exports

# Parameters of the named job queries when none is given: the batch day the
# daily run processes, the day rerun after a backfill, and the run date of the
# scheduled entry point.  Deployments pass their own.
EXAMPLE_BATCH_DAY = dt.date(2025, 9, 15)
EXAMPLE_RERUN_DAY = dt.date(2025, 9, 20)


def _order_revenue(spark: SparkSession, tables_dir: str, duplicates: str = "merge", **kw) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return revenue.order_revenue(t.order_records, t.customers, t.refunds, duplicates, **kw)


# -- orders and lines -------------------------------------------------------


def order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order and batch: gross, refunds, net and first attributes (orders_clean)."""
    return _order_revenue(spark, tables_dir)


def daily_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers, units and money per batch, date, city and channel."""
    return summary.daily_city_sales(_order_revenue(spark, tables_dir))


def daily_city_sales_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary when only the first paid record of an order counts."""
    return summary.daily_city_sales(_order_revenue(spark, tables_dir, "keep_first"))


def rejected_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatively priced lines of paid records, whatever the customer; also written as one CSV per batch."""
    layout = _layout(spark, "rejected_items")
    rejects = lines.rejected_items(read_table(spark, tables_dir, "order_records")).checkpoint()
    history.write_rejects_csv(rejects, layout, [])
    return rejects


def paid_orders_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first paid record of each order id within each batch."""
    return revenue.first_paid_records(read_table(spark, tables_dir, "order_records"))


def flatten_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket line with the record's fields."""
    return lines.flatten_order_items(read_table(spark, tables_dir, "order_records"))


def order_first_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-null customer, channel, city and creation text per order."""
    t = load_tables(spark, tables_dir)
    return revenue.order_first_attributes(t.order_records, t.customers)


def items_sold_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and surviving lines per order."""
    t = load_tables(spark, tables_dir)
    return revenue.items_sold_per_order(t.order_records, t.customers)


def refunds_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund total, count and first/last time per order id."""
    return revenue.refunds_per_order(read_table(spark, tables_dir, "refunds"))


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer records, identical export lines once."""
    return cust.read_customers(read_table(spark, tables_dir, "customers"))


def enriched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving lines with the customer's city and the line total."""
    t = load_tables(spark, tables_dir)
    return lines.enriched_order_lines(t.order_records, t.customers)


# -- customer reports -------------------------------------------------------


def customer_current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One resolved current record per customer id."""
    return cust.customer_current_records(read_table(spark, tables_dir, "customers"))


def customer_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids exported more than once and how their copies disagree."""
    return cust.customer_id_conflicts(read_table(spark, tables_dir, "customers"))


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City values differing only by case or surrounding blanks."""
    return cust.city_spelling_variants(read_table(spark, tables_dir, "customers"))


# -- products ---------------------------------------------------------------


# -- sales roll-ups and series ----------------------------------------------


def monthly_city_channel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly roll-up per city and channel."""
    return summary.monthly_city_channel_sales(_order_revenue(spark, tables_dir))


def sales_rollup_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales at four levels of detail in one result."""
    return summary.sales_rollup_levels(_order_revenue(spark, tables_dir))


def channel_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's monthly share of a city's net revenue and orders."""
    return summary.channel_share_by_city(monthly_city_channel_sales(spark, tables_dir))


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and gross revenue by weekday and hour, per channel."""
    return summary.hourly_order_profile(_order_revenue(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per number of surviving lines, per channel."""
    return summary.basket_size_distribution(_order_revenue(spark, tables_dir, with_lines=True))


def reconcile_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the order relation against the summary."""
    order_rev = _order_revenue(spark, tables_dir)
    return summary.reconcile_history_summary(order_rev, summary.daily_city_sales(order_rev))


def refund_rate_by_city_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of gross revenue refunded, per city and channel."""
    return summary.refund_rate_by_city_channel(_order_revenue(spark, tables_dir))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city-channel day's net next to the previous calendar day's."""
    return timeseries.day_over_day_change(_order_revenue(spark, tables_dir))


def running_net_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative net revenue per city."""
    return timeseries.running_net_by_city(_order_revenue(spark, tables_dir))


def seven_day_moving_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of daily net per city."""
    return timeseries.seven_day_moving_net(_order_revenue(spark, tables_dir))


def net_revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-channel days far from their trailing four weeks."""
    return timeseries.net_revenue_anomalies(_order_revenue(spark, tables_dir))


def daily_net_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day net revenue forecast per city and channel."""
    return timeseries.daily_net_forecast(_order_revenue(spark, tables_dir))


# -- refunds ----------------------------------------------------------------


def negative_net_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose refunds exceed their gross revenue."""
    t = load_tables(spark, tables_dir)
    order_rev = revenue.order_revenue(t.order_records, t.customers, t.refunds)
    return revenue.negative_net_orders(order_rev, t.refunds)


def refund_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly refunds per stated reason."""
    return refund_reports.refund_reason_breakdown(read_table(spark, tables_dir, "refunds"))


def duplicate_refund_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds exported more than once, and the money that exact repeats take off."""
    return refund_reports.duplicate_refund_lines(read_table(spark, tables_dir, "refunds"))


def refund_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order creation to each refund."""
    t = load_tables(spark, tables_dir)
    order_rev = revenue.order_revenue(t.order_records, t.customers, t.refunds)
    return refund_reports.refund_delay_distribution(order_rev, t.refunds)


def refunds_on_unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds of orders that never arrived as paid."""
    t = load_tables(spark, tables_dir)
    return refund_reports.refunds_on_unpaid_orders(t.refunds, t.order_records)


def refunds_after_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds created after their order's scheduled daily run."""
    t = load_tables(spark, tables_dir)
    order_rev = revenue.order_revenue(t.order_records, t.customers, t.refunds)
    return refund_reports.refunds_after_batch_run(order_rev, t.refunds)


def batches_needing_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch days whose published summary is stale because of late refunds."""
    t = load_tables(spark, tables_dir)
    order_rev = revenue.order_revenue(t.order_records, t.customers, t.refunds)
    return refund_reports.batches_needing_rerun(order_rev, t.refunds)


# -- data quality -------------------------------------------------------------


def batch_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, records and paid records per calendar day."""
    return quality.batch_completeness_check(read_table(spark, tables_dir, "order_records"))


def payment_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and basket value per batch day and status."""
    return quality.payment_status_breakdown(read_table(spark, tables_dir, "order_records"))


def audit_key_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null violations in the inputs."""
    t = load_tables(spark, tables_dir)
    return quality.audit_key_constraints(t.customers, t.refunds, t.order_records)


def duplicate_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids delivered more than once in a batch."""
    return quality.duplicate_order_records(read_table(spark, tables_dir, "order_records"))


def order_ids_in_several_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids delivered on more than one batch day."""
    return quality.order_ids_in_several_batches(read_table(spark, tables_dir, "order_records"))


def invalid_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose creation time cannot be read."""
    t = load_tables(spark, tables_dir)
    return revenue.invalid_created_at(t.order_records, t.customers)


def late_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records created on another day than their file's, by lag."""
    return quality.late_order_records(read_table(spark, tables_dir, "order_records"))


def line_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, paid lines kept, rejected or lost to missing values."""
    return lines.line_validity_report(read_table(spark, tables_dir, "order_records"))


def unmatched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid paid lines dropped for an unknown, inactive or missing customer."""
    t = load_tables(spark, tables_dir)
    return quality.unmatched_order_lines(t.order_records, t.customers)


# -- raw day files -------------------------------------------------------------


# -- jobs writing history ------------------------------------------------------


def _layout(spark: SparkSession, name: str) -> OutputLayout:
    return OutputLayout(work_dir(spark, name))


def daily_batch_run(spark: SparkSession, tables_dir: str, day: dt.date | str = EXAMPLE_BATCH_DAY,
                    duplicates: str = "merge") -> DataFrame:
    """Run the daily job for one batch day into a fresh output folder."""
    t = load_tables(spark, tables_dir)
    out = _layout(spark, "daily_batch_run")
    return jobs.daily_batch_run(spark, t.order_records, t.customers, t.refunds, out, day, duplicates)


def scheduled_previous_day_run(spark: SparkSession, tables_dir: str,
                               run_date: dt.date | str | None = None) -> DataFrame:
    """The scheduled entry point: process the day before the run date, which is today unless given."""
    t = load_tables(spark, tables_dir)
    out = _layout(spark, "scheduled_run")
    return jobs.scheduled_previous_day_run(spark, t.order_records, t.customers, t.refunds, out, run_date)


def backfill_batches(spark: SparkSession, tables_dir: str, duplicates: str = "merge") -> DataFrame:
    """Process every batch day into a fresh output folder."""
    t = load_tables(spark, tables_dir)
    out = _layout(spark, "backfill")
    return jobs.backfill_batches(spark, t.order_records, t.customers, t.refunds, out, "replace_batch", duplicates)


def _backfill_then_rerun(spark: SparkSession, tables_dir: str, mode: str, name: str) -> OutputLayout:
    t = load_tables(spark, tables_dir)
    out = _layout(spark, name)
    jobs.backfill_batches(spark, t.order_records, t.customers, t.refunds, out, mode, "merge")
    for _ in range(2):
        jobs.daily_batch_run(spark, t.order_records, t.customers, t.refunds, out, EXAMPLE_RERUN_DAY, "merge", mode)
    return out


def rerun_batch_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, then rerun one batch twice replacing it: history holds it once."""
    out = _backfill_then_rerun(spark, tables_dir, "replace_batch", "rerun_replace")
    return history.read_history(spark, out.daily_city_sales).select(*jobs.SUMMARY_COLUMNS)


def rerun_batch_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, then rerun one batch twice appending: its history rows repeat."""
    out = _backfill_then_rerun(spark, tables_dir, "append", "rerun_append")
    rows = history.read_history(spark, out.daily_city_sales).select(*jobs.SUMMARY_COLUMNS)
    return rows.groupBy(*jobs.SUMMARY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _backfilled(spark: SparkSession, tables_dir: str, name: str) -> OutputLayout:
    t = load_tables(spark, tables_dir)
    out = _layout(spark, name)
    jobs.backfill_batches(spark, t.order_records, t.customers, t.refunds, out, "append", "merge")
    return out


def history_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the orders history after a full backfill."""
    out = _backfilled(spark, tables_dir, "history_count")
    return history.read_history(spark, out.orders_clean).agg(F.count(F.lit(1)).alias("orders"))


def history_latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recent rows of the summary history."""
    out = _backfilled(spark, tables_dir, "history_latest")
    rows = history.read_history(spark, out.daily_city_sales)
    w = Window.orderBy(F.desc("date"), "city", "channel", "batch_date")
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 5)
        .select(F.col("rank").cast("int").alias("rank"), *jobs.SUMMARY_COLUMNS)
    )


def export_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch's published summary file, one row per line."""
    out = _backfilled(spark, tables_dir, "export_summary")
    return history.read_summary_csv(spark, out)


def order_files_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of all raw files at once, unreadable files quarantined."""
    t = load_tables(spark, tables_dir, with_files=True)
    out = _layout(spark, "order_files_backfill")
    return jobs.order_files_backfill(spark, t.order_files, t.customers, t.refunds, out)


def text_folder_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run of every site and morning from its text folder, published into a fresh output folder."""
    return folder_runs.run_folders(read_table(spark, tables_dir, "input_folders"), _layout(spark, "text_folders"))


def text_folder_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each morning's run from a text folder: published or not, the files that stopped it, and its totals."""
    return folder_runs.run_log(read_table(spark, tables_dir, "input_folders"))


def customer_export_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's city and status with the days they were valid, from the daily exports."""
    return cust.customer_export_history(customer_exports(read_table(spark, tables_dir, "input_folders")))


def past_days_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past day again with all refunds known by now and the customers of that day, into a fresh output folder."""
    return folder_runs.rerun_past_days(read_table(spark, tables_dir, "input_folders"), _layout(spark, "past_days"))


def incremental_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each batch day changes in the current summary, orders delivered again with corrections included."""
    t = load_tables(spark, tables_dir)
    return incremental.apply_days(spark, t.order_records, t.customers, t.refunds, work_dir(spark, "incremental_sales"))


# -- visits, trends and look-alikes ------------------------------------------------------


def order_value_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-value percentiles of the last 28 days per city and day, from stored daily sketches."""
    stored = f"{work_dir(spark, 'order_values')}/sketches"
    sketches.daily_value_sketches(_order_revenue(spark, tables_dir)).write.parquet(stored)
    return sketches.order_value_trend(spark.read.parquet(stored))


def weekly_customer_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers kept, won and lost from week to week in each city, from stored weekly sketches."""
    stored = f"{work_dir(spark, 'weekly_customers')}/sketches"
    sketches.weekly_customer_sketches(_order_revenue(spark, tables_dir)).write.parquet(stored)
    return sketches.weekly_customer_turnover(spark.read.parquet(stored))


def possible_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customer ids with the same e-mail or nearly the same name."""
    return cust.possible_duplicate_customers(read_table(spark, tables_dir, "customers"))


# -- models --------------------------------------------------------------------------


def refund_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose refund total changed after their daily run, restated in history.

    Runs a backfill whose history holds the refunds known at each batch's
    scheduled run, then restates the changed orders and their batches'
    summaries with all refunds, and returns the restated orders.
    """
    t = load_tables(spark, tables_dir)
    out = _layout(spark, "refund_restatement")
    return jobs.backfill_and_restate(spark, t.order_records, t.customers, t.refunds, out)
