"""Text input folders kept as a table: one row per file of a site's folder on the morning of a run.

Columns: site, run_date, file_name, body.  A run processes the day before
``run_date`` and reads ``customers.csv``, ``refunds.csv`` and
``orders_<day>.json``.  Every file is parsed inside Spark, so one job handles
the folders of all sites and mornings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.schemas import CUSTOMERS, REFUNDS
from tallyspark.session import checkpoint_dir
from tallyspark.sources.order_files import with_validation

# A record ends at a line end outside double quotes; a doubled quote closes and opens them again.
CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
CSV_FIELD = r',((?:"[^"]*+")++|[^,]*+)'
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def csv_fields(body: Column) -> Column:
    """All records of a comma-separated text, the header first, as arrays of text; empty fields are null."""

    def plain(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.char_length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    def fields(record: Column) -> Column:
        return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), F.lit(1)), plain)

    return F.transform(F.regexp_extract_all(body, F.lit(CSV_RECORD), F.lit(0)), fields)


def _with_csv_rows(runs: DataFrame, column: str, names: list[str]) -> DataFrame:
    """Replace a CSV body by its rows as structs of text; null when the file or one of its columns is missing."""
    header = F.get("_fields", F.lit(0))
    places = F.transform(F.array(*map(F.lit, names)), lambda n: F.array_position(header, n).cast("int") - 1)
    complete = F.coalesce(F.forall("_places", lambda i: i >= 0), F.lit(False))
    row = lambda r: F.struct(*[F.get(r, F.get("_places", F.lit(i))).alias(n) for i, n in enumerate(names)])
    rows = F.transform(F.slice("_fields", F.lit(2), F.greatest(F.size("_fields"), F.lit(1))), row)
    return (
        runs.withColumn("_fields", csv_fields(F.col(column)))
        .withColumn("_places", places)
        .withColumn(column, F.when(complete, rows))
        .drop("_fields", "_places")
    )


def customer_exports(folders: DataFrame) -> DataFrame:
    """site, run_date and customers (rows in file order) of every readable customer export."""
    exports = folders.where(F.col("file_name") == "customers.csv").groupBy("site", "run_date").agg(F.max("body").alias("customers"))
    checkpoint_dir(folders.sparkSession)
    # Parsed once before the filter, which would otherwise be pushed below the parsing and repeat it for every row.
    return _with_csv_rows(exports, "customers", CUSTOMERS.names).checkpoint().where(F.col("customers").isNotNull())


def folder_runs(folders: DataFrame) -> DataFrame:
    """One row per run: site, run_date, batch_date, file_name, customers, refunds, _elements and problem_files.

    ``_elements`` holds the texts of the order objects.  ``problem_files`` names
    the missing and malformed files of a run, and is null when it can go ahead.
    """
    day = F.date_sub("run_date", 1)
    orders_name = F.concat(F.lit("orders_"), day.cast("string"), F.lit(".json"))
    body = lambda name: F.max(F.when(F.col("file_name") == name, F.col("body")))
    runs = folders.groupBy("site", "run_date").agg(
        body("customers.csv").alias("customers"), body("refunds.csv").alias("refunds"), body(orders_name).alias("body")
    )
    runs = runs.select("*", day.alias("batch_date"), orders_name.alias("file_name"))
    runs = _with_csv_rows(_with_csv_rows(runs, "customers", CUSTOMERS.names), "refunds", REFUNDS.names)
    runs = with_validation(runs)

    def unreadable(refund: Column) -> Column:
        amount = refund["amount"]
        readable = amount.rlike(PLAIN_DECIMAL) & amount.try_cast(REFUNDS["amount"].dataType).isNotNull()
        return amount.isNotNull() & ~readable

    problems = F.array_compact(
        F.array(
            F.when(F.col("customers").isNull(), "customers.csv"),
            F.when(F.col("body").isNull() | F.col("reason").isNotNull(), F.col("file_name")),
            F.when(F.col("refunds").isNull() | F.exists("refunds", unreadable), "refunds.csv"),
        )
    )
    return runs.withColumn("problem_files", F.nullif(F.array_join(problems, ","), F.lit(""))).drop("body", "reason")
