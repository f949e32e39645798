"""The daily run of many sites from their text input folders, all in one job.

Every run sees its own customers, refunds and orders only: their ids carry the
run's name while the shared order logic works on all runs together.  A run with
a missing or malformed file publishes nothing and stops no other run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import money_sum0
from tallyspark.operators.lines import rejected_items
from tallyspark.operators.revenue import order_revenue
from tallyspark.operators.summary import daily_city_sales
from tallyspark.operators.customers import customer_export_history
from tallyspark.plans.history import OutputLayout, clear_folder, path_exists
from tallyspark.schemas import CUSTOMERS, REFUNDS, SUMMARY_COLUMNS, SUMMARY_CSV_HEADER
from tallyspark.session import checkpoint_dir
from tallyspark.sources.input_folders import folder_runs
from tallyspark.sources.order_files import typed_records

RUN = ["site", "batch_date"]


def _tagged(value: str) -> Column:
    """A value with its run behind it: a line break, the run's date, a line break, the site."""
    return F.concat(F.col(value), F.lit("\n"), F.col("run_date").cast("string"), F.lit("\n"), F.col("site"))


def _untagged(df: DataFrame, tagged: str, *others: str) -> DataFrame:
    """Add the site that ``tagged`` names and free it and ``others`` from their runs."""
    rest = F.char_length("site") + len("\n2025-01-01\n")
    plain = {c: F.substring(c, F.lit(1), F.char_length(c) - rest) for c in (tagged, *others)}
    return df.withColumn("site", F.substring_index(tagged, "\n", -1)).withColumns(plain)


def _rows(runs: DataFrame, column: str, schema, key: str) -> DataFrame:
    """The rows of one CSV file of every run, typed, ``key`` tagged with the run."""
    rows = runs.select("site", "run_date", F.explode(column).alias("row")).select("site", "run_date", "row.*")
    return rows.withColumn(key, _tagged(key)).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def _records(runs: DataFrame) -> DataFrame:
    """The order records of runs with readable order files, their ids tagged with the run."""
    records = typed_records(runs.withColumn("file_name", _tagged("file_name")))
    run_of_file = F.substring("file_name", F.instr("file_name", "\n"), F.char_length("file_name"))
    return records.withColumns({c: F.concat(c, run_of_file) for c in ("order_id", "customer_id")}).checkpoint()


def process(runs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders, summary and rejected lines of all runs without problem files, each with its site."""
    good = runs.where(F.col("problem_files").isNull())
    records = _records(good)
    customers = _rows(good, "customers", CUSTOMERS, "customer_id")
    orders = order_revenue(records, customers, _rows(good, "refunds", REFUNDS, "order_id"))
    orders = _untagged(orders, "order_id", "customer_id").checkpoint()
    rejects = _untagged(rejected_items(records), "file_name", "order_id", "customer_id")
    return orders, daily_city_sales(orders, ["site"]), rejects


def _write_reports(runs: DataFrame, summary: DataFrame, out: OutputLayout) -> None:
    """One summary text with a header for each of ``runs``, also without rows, in place of an earlier one."""
    line = F.concat_ws(";", *[F.col(c).cast("string") for c in SUMMARY_COLUMNS[1:]])
    lines = summary.groupBy(*RUN).agg(F.sort_array(F.collect_list(F.struct("date", "city", "channel", line.alias("line")))).alias("lines"))
    text = F.concat_ws("\n", F.lit(SUMMARY_CSV_HEADER), F.col("lines.line"))
    files = runs.select(*RUN).join(lines, RUN, "left").select(*RUN, text.alias("value"))
    files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*RUN).text(out.summary_csv)


def _replace(rows: DataFrame, runs: DataFrame, path: str, fmt: str, **options) -> None:
    """Write ``rows`` in place of what earlier jobs wrote for ``runs``; a run without rows keeps no data file."""
    if path_exists(rows.sparkSession, path):
        files = rows.sparkSession.read.format("binaryFile").option("basePath", path).load(path)
        if set(RUN) <= set(files.columns):  # otherwise there is no data file
            old = files.select(F.col("site").cast("string").alias("site"), "batch_date", F.regexp_replace("path", "/[^/]*$", "").alias("folder"))
            stale = old.distinct().join(runs.select(*RUN), RUN, "left_semi").join(rows.select(*RUN), RUN, "left_anti")
            for r in stale.collect():  # at most one folder for each run
                clear_folder(rows.drop(*RUN), r.folder)
    writer = rows.hint("rebalance", *RUN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*RUN).format(fmt).options(**options).save(path)


def publish(runs: DataFrame, orders: DataFrame, summary: DataFrame, rejects: DataFrame, out: OutputLayout) -> None:
    """Append to both histories and write the reports, in folders by site and batch day.

    Every published run has one summary text with a header, also when it has
    no rows; a run without rejected lines has no rejects.  A rerun replaces
    both reports.
    """
    published = runs.where(F.col("problem_files").isNull())
    _write_reports(published, summary, out)
    _replace(rejects, published, out.rejects_csv, "csv", sep=";", header=True, emptyValue="")
    orders.hint("rebalance", *RUN).write.mode("append").partitionBy(*RUN).parquet(out.orders_clean)
    summary.hint("rebalance", *RUN).write.mode("append").partitionBy(*RUN).parquet(out.daily_city_sales)


def run_folders(folders: DataFrame, out: OutputLayout) -> DataFrame:
    """Process and publish every run that has all its files; returns their summary rows with the site."""
    checkpoint_dir(folders.sparkSession)
    runs = folder_runs(folders).checkpoint()
    orders, summary, rejects = process(runs)
    summary = summary.checkpoint()
    publish(runs, orders, summary, rejects, out)
    return summary


def _ids(records: DataFrame, tagged: str) -> DataFrame:
    """The distinct values of a tagged column, with the site, day of the run and plain value that they hold."""
    found = _untagged(records.where(F.col(tagged).isNotNull()).select(tagged, F.col(tagged).alias("tagged")).distinct(), tagged)
    run_date = F.to_date(F.substring_index(F.substring("tagged", F.char_length(tagged) + 2, F.lit(10)), "\n", 1))
    return found.withColumn("run_date", run_date)


def rerun_past_days(folders: DataFrame, out: OutputLayout) -> DataFrame:
    """Run every past day again with all refunds known by now and the customers of that day.

    A day's customers are those valid on the morning of its run (see
    ``customer_export_history``), so a missing export is bridged by the one
    before it.  Refunds come from the site's latest readable refunds file.  A
    day whose orders file is missing or malformed has no rows.  The days are
    replaced in both histories and in the summary reports.  Returns their
    summary rows with the site.
    """
    checkpoint_dir(folders.sparkSession)
    runs = folder_runs(folders).checkpoint()
    readable = lambda name: F.find_in_set(name, F.coalesce("problem_files", F.lit(""))) == 0
    records = _records(runs.where(readable(F.col("file_name"))))

    valid = customer_export_history(runs.where(F.col("customers").isNotNull()).select("site", "run_date", "customers"))
    valid = valid.where("is_active").withColumnRenamed("site", "of_site").withColumnRenamed("customer_id", "of_customer")
    wanted = _ids(records, "customer_id")
    then = (F.col("valid_from") <= F.col("run_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("run_date")))
    known = wanted.join(valid, (F.col("site") == F.col("of_site")) & (F.col("customer_id") == F.col("of_customer")) & then)
    nothing = [F.lit(None).cast("string").alias(c) for c in ("first_name", "last_name", "email")]
    customers = known.select(F.col("tagged").alias("customer_id"), *nothing, "city", F.lit("true").alias("is_active"))

    latest = runs.where(readable(F.lit("refunds.csv"))).groupBy("site").agg(F.max_by("refunds", "run_date").alias("refunds"))
    latest = latest.select("site", F.explode("refunds").alias("row")).select("site", "row.*")
    orders = _ids(records, "order_id").select("site", "order_id", "tagged")
    refunds = latest.join(orders, ["site", "order_id"]).withColumn("order_id", F.col("tagged"))
    refunds = refunds.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in REFUNDS.fields])

    orders = _untagged(order_revenue(records, customers, refunds), "order_id", "customer_id").checkpoint()
    summary = daily_city_sales(orders, ["site"]).checkpoint()
    _replace(orders, runs, out.orders_clean, "parquet")
    _replace(summary, runs, out.daily_city_sales, "parquet")
    _write_reports(runs, summary, out)
    return summary


def run_log(folders: DataFrame) -> DataFrame:
    """One row per run: whether it can publish, which files stop it, and what it processes."""
    checkpoint_dir(folders.sparkSession)
    runs = folder_runs(folders).checkpoint()
    orders, _, rejects = process(runs)
    sums = orders.groupBy(*RUN).agg(F.count(F.lit(1)).alias("orders"), money_sum0("net_revenue").alias("net_revenue"))
    lines = rejects.groupBy(*RUN).agg(F.count(F.lit(1)).alias("rejected_lines"))
    published = F.col("problem_files").isNull()
    known = lambda c, kind: F.when(published, F.coalesce(c, F.lit(0))).cast(kind).alias(c)
    return (
        runs.withColumn("records", F.size("_elements"))
        .join(lines, RUN, "left")
        .join(sums, RUN, "left")
        .select(
            "site", "run_date", "batch_date", published.alias("published"), "problem_files",
            known("records", "bigint"), known("rejected_lines", "bigint"), known("orders", "bigint"), known("net_revenue", "decimal(38,2)"),
        )
    )
