"""Structured Streaming versions of the incremental jobs.

Order records and refunds land as Parquet files in a folder; each job reads
that folder as a file stream, keeps its progress in a checkpoint folder and
writes its result table so that a stop and restart at any point neither loses
nor repeats a row:

* ``rejected_items_stream`` is stateless and appends to a Parquet file sink,
  whose commit log makes the output exactly-once.
* ``order_dedup_stream`` keeps the first paid record of each order; the keys
  it has emitted are stored by batch day, and a trigger reads its own days only.
* ``refund_totals_stream`` maintains per-order refund totals with a streaming
  aggregate (state per order id) and writes the changed orders of each trigger
  to a folder of their own; readers take each order's latest row.
* ``daily_city_sales_stream`` stages each micro-batch's records idempotently
  (one folder per epoch) and recomputes the summary of the batch days the
  micro-batch touched, replacing those partitions of the summary table.
* ``hourly_orders_stream`` counts orders per creation hour with a watermark
  and closes each hour after a lateness allowance.
* ``refund_match_stream`` joins orders with their refunds as both arrive and
  settles an order once its time for a refund is over.
* ``order_files_ingest_stream`` parses raw day files as they land into a
  records table and a quarantine table, both partitioned by file name, so a
  redelivered file replaces its earlier records (or quarantine entry).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from tallyspark.functions import parse_created_at
from tallyspark.operators.lines import paid_records, rejected_items
from tallyspark.operators.revenue import first_paid_records, order_revenue
from tallyspark.operators.summary import daily_city_sales
from tallyspark.plans import history as h
from tallyspark.schemas import ORDER_FILES, ORDER_RECORDS, REFUNDS, SUMMARY_COLUMNS
from tallyspark.session import checkpoint_dir
from tallyspark.sources.order_files import latest_deliveries, typed_records, with_validation

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_record_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Order records landing as Parquet files, as a stream."""
    reader = spark.readStream.schema(ORDER_RECORDS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def read_refund_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Refunds landing as Parquet files, as a stream."""
    reader = spark.readStream.schema(REFUNDS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _run(query, available_now: bool) -> None:
    if available_now:
        query.awaitTermination()


# Fewest partitions that a stream's state is kept in, unless the session sets fewer for its shuffles.
STATE_PARTITIONS = 16


def _start_stateful(writer: DataStreamWriter, spark: SparkSession):
    """Start a stream whose state has about one partition per core.

    Every trigger writes files for each partition of each state, rows or not,
    so with the many partitions of a large shuffle most of a trigger's time
    goes there.  A checkpoint keeps the number that it was begun with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    wanted = max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), wanted)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def rejected_items_stream(records: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Append negatively priced lines of paid records to a Parquet rejects table."""
    writer = (
        rejected_items(records)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    _run(query, available_now)
    return query


# -- first paid record per order -------------------------------------------------------

_RECORD_COLUMNS = [f.name for f in ORDER_RECORDS.fields]


def order_dedup_stream(records: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Emit each paid order once per batch day, its first record in file order.

    Each trigger takes the first paid record of every order it holds, leaves
    out the orders that an earlier trigger emitted, and writes the rest and
    their keys under its own epoch, so a replayed trigger rewrites the same
    folders.  Keys are kept by batch day and only those of the trigger's own
    days are read, so its work does not grow with the days already done.
    Records arrive in ``(batch_date, file_name, order_seq)`` order, so an
    order's first paid record is in the first trigger that touches it.
    """
    spark = records.sparkSession
    keys_dir = f"{output}/_emitted_keys"

    def emit(batch: DataFrame, epoch_id: int) -> None:
        fresh = first_paid_records(batch.select(*_RECORD_COLUMNS))
        if h.path_exists(spark, keys_dir):
            keys = spark.read.schema("order_id STRING, epoch BIGINT, batch_date DATE").option("basePath", keys_dir).parquet(keys_dir)
            earlier = keys.where((F.col("epoch") < epoch_id) & F.col("batch_date").isin(sorted(h.present_batches(batch))))
            fresh = fresh.join(earlier, ["batch_date", "order_id"], "left_anti").select(*_RECORD_COLUMNS)
        written = f"{output}/epoch={epoch_id}"
        fresh.write.mode("overwrite").parquet(written)
        emitted = spark.read.schema(ORDER_RECORDS).parquet(written).select("batch_date", "order_id")
        emitted.write.mode("overwrite").partitionBy("batch_date").parquet(f"{keys_dir}/epoch={epoch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    _run(query, available_now)
    return query


def read_first_paid_orders(spark: SparkSession, output: str) -> DataFrame:
    """The deduplicated orders written by ``order_dedup_stream``."""
    return spark.read.schema(ORDER_RECORDS).parquet(f"{output}/epoch=*")


# -- refund totals ---------------------------------------------------------------------


def refund_totals_stream(refunds: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Keep per-order refund totals current as refunds stream in.

    A streaming aggregate keeps one state row per order id (in the
    checkpoint's state store) and, in ``update`` mode, emits per trigger only
    the orders whose totals changed, with their full current totals.  Each
    trigger writes those rows to a folder of its own epoch and touches no
    other, so the work follows the number of changed orders.  Earlier totals
    stay readable while a trigger writes, and a replayed trigger rewrites its
    own folder only.  ``read_refund_totals`` takes each order's latest row.
    """
    totals = refunds.groupBy("order_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("refunds_amount"),
        F.count(F.lit(1)).alias("refund_rows"),
        F.min("created_at").alias("first_refund_at"),
        F.max("created_at").alias("last_refund_at"),
    )

    def emit(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(emit)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = _start_stateful(writer, refunds.sparkSession)
    _run(query, available_now)
    return query


def read_refund_totals(spark: SparkSession, output: str) -> DataFrame:
    """Each order's totals as of the last trigger that changed them."""
    totals = ["refunds_amount", "refund_rows", "first_refund_at", "last_refund_at"]
    written = spark.read.option("basePath", output).parquet(output)
    return written.groupBy("order_id").agg(F.max_by(F.struct(*totals), "epoch").alias("latest")).select("order_id", "latest.*")


# -- daily city sales --------------------------------------------------------------------


def daily_city_sales_stream(
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    staging: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Maintain the daily city-channel summary as records stream in.

    Each micro-batch is written to ``staging/epoch=<id>/batch_date=<day>`` in
    overwrite mode (a replayed epoch rewrites the same folder), then the
    summary of every
    batch day the micro-batch touched is recomputed from all staged records
    of those days and replaces the days' partitions of the summary table.
    Late records of an earlier day simply recompute that day; none is dropped.
    """
    spark = records.sparkSession
    checkpoint_dir(spark)

    def process(batch: DataFrame, epoch_id: int) -> None:
        days = sorted(h.present_batches(batch))
        if not days:
            return
        batch.write.mode("overwrite").partitionBy("batch_date").parquet(f"{staging}/epoch={epoch_id}")
        staged = spark.read.option("basePath", staging).parquet(staging)
        selected = staged.where(F.col("batch_date").isin(days)).select(*_RECORD_COLUMNS)
        # Only refunds of these orders are summed; the write reads the summary more than once.
        own_refunds = refunds.join(selected.select("order_id"), "order_id", "left_semi")
        summary = daily_city_sales(order_revenue(selected, customers, own_refunds)).checkpoint()
        h.write_partitioned(summary, output, days, "replace_batch")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    _run(query, available_now)
    return query


def read_summary_table(spark: SparkSession, output: str) -> DataFrame:
    return h.read_history(spark, output).select(*SUMMARY_COLUMNS)


# -- hourly order counts with a watermark ------------------------------------------------


def hourly_orders_stream(
    records: DataFrame, output: str, checkpoint: str, lateness: str = "2 hours", available_now: bool = True
):
    """Paid orders per creation hour, each hour final after ``lateness``.

    Creation time is the record's own ``created_at`` (unreadable text is
    dropped).  Repeated records of one order are dropped within the
    watermark (``dropDuplicatesWithinWatermark`` on batch day and order id),
    then orders are counted per hour window.  Hours close once the watermark
    passes them; records later than the allowance are not counted, which is
    the price of bounded state.
    """
    timed = (
        paid_records(records)
        .where(F.col("order_id").isNotNull())
        .withColumn("created", parse_created_at("created_at").cast("timestamp"))
        .where(F.col("created").isNotNull())
        .withWatermark("created", lateness)
        .dropDuplicatesWithinWatermark(["batch_date", "order_id"])
    )
    hourly = (
        timed.groupBy(F.window("created", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("hour.end").cast("timestamp_ntz").alias("hour_end"),
            "orders",
        )
    )
    writer = (
        hourly.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = _start_stateful(writer, records.sparkSession)
    _run(query, available_now)
    return query


# -- raw day files ---------------------------------------------------------------------------


def read_file_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw order-file deliveries landing as Parquet files, as a stream."""
    reader = spark.readStream.schema(ORDER_FILES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def order_files_ingest_stream(
    deliveries: DataFrame, records_out: str, quarantine_out: str, checkpoint: str, available_now: bool = True
):
    """Parse raw day files as they land, exactly once, latest delivery winning.

    Per micro-batch, each file name's latest delivery is validated; the file's
    partition of the records table is replaced by its parsed records (none
    when invalid) and its partition of the quarantine table by its
    quarantine row (none when valid).  Replacing partitions is idempotent, so
    a replayed micro-batch writes the same result.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        latest = with_validation(latest_deliveries(batch)).checkpoint(eager=True)
        names = sorted(present_batches_of(latest))
        if not names:
            return
        records = typed_records(latest.where(F.col("reason").isNull()))
        quarantined = latest.where(F.col("reason").isNotNull()).select(
            "file_name", "received_at", F.length("body").cast("bigint").alias("body_chars"), "reason"
        )
        h.write_partitioned(records, records_out, names, "replace_batch", key="file_name")
        h.write_partitioned(quarantined, quarantine_out, names, "replace_batch", key="file_name")

    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    _run(query, available_now)
    return query


def present_batches_of(files: DataFrame) -> set:
    return h.present_batches(files, "file_name")


# -- orders matched with their refunds -----------------------------------------------------

REFUND_HOURS = 14 * 24
OUT_OF_ORDER = "1 day"  # how far rows of one stream may lag behind its latest one
_END = "end of stream"


def refund_match_stream(orders: DataFrame, refunds: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Match paid orders with refunds made within ``REFUND_HOURS`` of them.

    Writes order_id, ordered_at, refund_id, refunded_at, amount and outcome:
    ``refunded`` for each matching pair, ``kept`` for an order and ``unmatched``
    for a refund that found none.  The slower of the two streams sets the
    watermark, so either may run ahead.  Once it has passed an order's last
    refund time the order is settled and leaves the state.  The file sink
    commits each trigger once, also across restarts.
    """
    instant = lambda c: F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), c))
    paid = paid_records(orders).select("order_id", parse_created_at("created_at").alias("ordered_at")).where(F.col("ordered_at").isNotNull())
    paid = paid.withColumn("ordered", instant(F.col("ordered_at"))).withWatermark("ordered", OUT_OF_ORDER)
    given = refunds.select(F.col("order_id").alias("of_order"), "refund_id", F.col("created_at").alias("refunded_at"), "amount")
    given = given.withColumn("refunded", instant(F.col("refunded_at"))).withWatermark("refunded", OUT_OF_ORDER)
    in_time = F.expr(f"refunded >= ordered AND refunded <= ordered + INTERVAL {REFUND_HOURS} HOURS")
    outcome = F.when(F.col("order_id").isNull(), "unmatched").when(F.col("of_order").isNull(), "kept").otherwise("refunded")
    matched = paid.join(given, (F.col("order_id") == F.col("of_order")) & in_time, "full_outer").select(
        F.coalesce("order_id", "of_order").alias("order_id"), "ordered_at", "refund_id", "refunded_at", "amount", outcome.alias("outcome")
    )
    writer = matched.where(F.col("order_id") != _END).writeStream.format("parquet").option("path", output)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = _start_stateful(writer, orders.sparkSession)
    _run(query, available_now)
    return query


def end_marks(spark: SparkSession, last: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """An order and a refund that never were, far enough after ``last`` to settle all that is open when they arrive."""
    at = last + dt.timedelta(hours=REFUND_HOURS, days=30)
    order = (_END, None, None, at.isoformat(" ", "seconds"), "paid", [], at.date(), _END, 0)
    refund = (_END, _END, Decimal(0), None, at)
    return tuple(spark.createDataFrame([row], _nullable(schema)) for row, schema in ((order, ORDER_RECORDS), (refund, REFUNDS)))


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType) for f in schema.fields])
