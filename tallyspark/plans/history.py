"""Published outputs: history tables, CSV reports and the batch manifest.

Layout under one output folder::

    orders_clean/batch_date=<day>/       order rows (Parquet), the orders history
    daily_city_sales/batch_date=<day>/   summary rows (Parquet), the summary history
    reports/daily_summary/batch_date=<day>/   the day's summary as ';' text
    reports/rejected_items/batch_date=<day>/  the day's rejected lines as ';' CSV
    batch_manifest/                      one row per batch whose outputs are complete

History is partitioned by ``batch_date`` (the day of the input file), never by
the order's own date, so one batch always maps to one partition.  Two history
modes: ``append`` adds a run's rows (a rerun repeats them, as the daily job
always did) and ``replace_batch`` replaces exactly the partitions of the
batches the run processed, including partitions a rerun leaves empty.
Partition replacement uses Spark's dynamic partition overwrite, whose commit
moves each partition into place only after all tasks finished, so a failed
write never leaves a partial batch visible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.schemas import SUMMARY_COLUMNS, SUMMARY_CSV_HEADER

HISTORY_MODES = ("append", "replace_batch")

MANIFEST_SCHEMA = "batch_date date, run_id string, completed_at timestamp_ntz"


@dataclass(frozen=True)
class OutputLayout:
    """Paths of every published output under one root folder."""

    root: str

    @property
    def orders_clean(self) -> str:
        return f"{self.root}/orders_clean"

    @property
    def daily_city_sales(self) -> str:
        return f"{self.root}/daily_city_sales"

    @property
    def summary_csv(self) -> str:
        return f"{self.root}/reports/daily_summary"

    @property
    def rejects_csv(self) -> str:
        return f"{self.root}/reports/rejected_items"

    @property
    def manifest(self) -> str:
        return f"{self.root}/batch_manifest"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def batch_partition(path: str, batch, key: str = "batch_date") -> str:
    value = batch.isoformat() if isinstance(batch, dt.date) else str(batch)
    return f"{path}/{key}={value}"


def present_batches(df: DataFrame, key: str = "batch_date") -> set:
    """Values of ``key`` holding at least one row (one row per value reaches the driver)."""
    return {r[0] for r in df.select(key).distinct().collect()}


def write_partitioned(
    df: DataFrame,
    path: str,
    batches: list,
    mode: str,
    fmt: str = "parquet",
    key: str = "batch_date",
    **options: str,
) -> None:
    """Write ``df`` partitioned by ``key`` (the batch day) for the given values.

    ``append`` adds files.  ``replace_batch`` overwrites the partitions of
    ``batches`` with dynamic partition overwrite; a value without rows is
    overwritten with an empty result where it had rows before, so a rerun that
    produces nothing leaves none of the batch's old rows.
    """
    if mode not in HISTORY_MODES:
        raise ValueError(f"history mode must be one of {HISTORY_MODES}, got {mode!r}")
    # Rebalance on the partition key: adaptive execution packs small batches
    # into one file and splits a large batch over several tasks and files.
    writer_df = df.hint("rebalance", key)
    if mode == "append":
        writer_df.write.mode("append").partitionBy(key).format(fmt).options(**options).save(path)
        return
    present = present_batches(df, key) if batches else set()
    if present:
        (
            writer_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key)
            .format(fmt)
            .options(**options)
            .save(path)
        )
    absent = sorted(set(batches) - present)
    if present or path_exists(df.sparkSession, path):
        absent = [b for b in absent if path_exists(df.sparkSession, batch_partition(path, b, key))]
    else:
        absent = absent[:1]  # enough for an empty table that can be read
    for batch in absent:
        empty = df.where(F.lit(False)).drop(key)
        empty.coalesce(1).write.mode("overwrite").format(fmt).options(**options).save(
            batch_partition(path, batch, key)
        )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history table back, with its ``batch_date`` partition column."""
    return spark.read.option("basePath", path).parquet(path)


def summary_lines(summary: DataFrame, batches: list[dt.date]) -> DataFrame:
    """The published summary text: ``(batch_date, line_no, line)`` per batch.

    Line 0 is the header; data lines follow in ``(date, city, channel)`` order
    by code point, fields joined by ``;``: dates as yyyy-MM-dd, text as
    stored, integers plainly and money with exactly two decimals.  Every batch
    in ``batches`` gets at least its header.
    """
    spark = summary.sparkSession
    headers = spark.createDataFrame(
        [(b, 0, SUMMARY_CSV_HEADER) for b in batches], "batch_date date, line_no bigint, line string"
    )
    fields = [F.date_format("date", "yyyy-MM-dd")] + [
        F.col(c).cast("string") for c in SUMMARY_COLUMNS[2:]
    ]
    body = summary.select(
        "batch_date",
        # One window partition per batch day: a day's summary has one row per
        # date, city and channel, bounded by the number of cities and channels.
        F.row_number()
        .over(Window.partitionBy("batch_date").orderBy("date", "city", "channel"))
        .cast("bigint")
        .alias("line_no"),
        F.concat_ws(";", *fields).alias("line"),
    )
    return headers.unionByName(body)


def write_summary_csv(summary: DataFrame, out: OutputLayout, batches: list[dt.date]) -> None:
    """Write one ``;`` text file per batch day, replacing an earlier one.

    Each day's lines are assembled into the file's text in line order before
    the write, so the file content never depends on how the writer sorts rows.
    A day's summary is small: one line per date, city and channel present.
    """
    lines = summary_lines(summary, batches)
    files = lines.groupBy("batch_date").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]
            ),
            "\n",
        ).alias("value")
    )
    (
        files.repartition("batch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .text(out.summary_csv)
    )


def read_summary_csv(spark: SparkSession, out: OutputLayout) -> DataFrame:
    """The published summary files as ``(batch_date, line_no, line)``.

    Each file is read whole and split into lines, so line numbers follow the
    file exactly; a summary file holds one line per city and channel.
    """
    files = spark.read.option("basePath", out.summary_csv).text(out.summary_csv, wholetext=True)
    lines = F.split(F.regexp_replace("value", "\n$", ""), "\n")
    return files.select("batch_date", F.posexplode(lines).alias("line_no", "line")).select(
        "batch_date", F.col("line_no").cast("bigint").alias("line_no"), "line"
    )


def write_rejects_csv(rejects: DataFrame, out: OutputLayout, batches: list[dt.date]) -> None:
    """Write each batch's rejected lines as ``;`` CSV with a header.

    Each batch gets one folder; a small batch is one file, a large one is
    split over several part files (each with the header) so no single task
    writes a whole day.  A batch without rejects gets no folder; where
    an earlier run left one, its files are removed by overwriting.
    """
    present = present_batches(rejects)
    if present:
        (
            rejects.hint("rebalance", "batch_date")
            .sortWithinPartitions("batch_date", "file_name", "order_seq", "item_pos")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_date")
            .option("sep", ";")
            .option("header", True)
            .option("emptyValue", "")
            .csv(out.rejects_csv)
        )
    for batch in sorted(set(batches) - present):
        folder = batch_partition(out.rejects_csv, batch)
        if path_exists(rejects.sparkSession, folder):
            clear_folder(rejects.drop("batch_date"), folder)


def clear_folder(like: DataFrame, folder: str) -> None:
    """Overwrite an earlier run's folder with nothing: no data file stays.

    Rows written by partition open a file only when the first of them comes.
    """
    empty = like.where(F.lit(False))
    empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(empty.columns[0]).csv(folder)


def record_completed(spark: SparkSession, out: OutputLayout, batches: list[dt.date], run_id: str) -> None:
    """Append the batches whose outputs are fully written to the manifest."""
    if not batches:
        return
    rows = [(b, run_id) for b in batches]
    (
        spark.createDataFrame(rows, "batch_date date, run_id string")
        .withColumn("completed_at", F.localtimestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(out.manifest)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def completed_batches(spark: SparkSession, out: OutputLayout, run_id: str | None = None) -> set[dt.date]:
    """Batches recorded as complete, by any run or by one; an absent manifest means none."""
    if not path_exists(spark, out.manifest):
        return set()
    done = spark.read.schema(MANIFEST_SCHEMA).parquet(out.manifest)
    return present_batches(done.where(F.col("run_id") == run_id) if run_id else done)


def register_history_views(spark: SparkSession, out: OutputLayout) -> None:
    """Register the two history tables as temporary views for SQL.

    ``orders_clean`` and ``daily_city_sales`` can then be queried with
    ``spark.sql``, e.g. ``SELECT COUNT(*) FROM orders_clean`` or the latest
    summary rows ``ORDER BY date DESC LIMIT 5``.
    """
    read_history(spark, out.orders_clean).createOrReplaceTempView("orders_clean")
    read_history(spark, out.daily_city_sales).createOrReplaceTempView("daily_city_sales")
