"""Data-quality reports on the inputs, which the daily job itself never checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import active_flag, money, parse_created_at
from tallyspark.operators.lines import PAID, paid_records


def _is_paid() -> F.Column:
    return F.coalesce(F.col("payment_status") == PAID, F.lit(False))


def batch_completeness_check(records: DataFrame) -> DataFrame:
    """Files, records and paid records per calendar day, days without any included.

    The calendar from the first to the last batch day is generated with
    ``sequence`` from a one-row aggregate and left-joined to the per-day counts.
    """
    per_day = records.groupBy("batch_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(_is_paid()).alias("paid_records"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
    )
    calendar = records.agg(
        F.explode(F.sequence(F.min("batch_date"), F.max("batch_date"))).alias("batch_date")
    )
    zero = F.lit(0).cast("bigint")
    return calendar.join(per_day, "batch_date", "left").select(
        "batch_date",
        F.coalesce("files", zero).alias("files"),
        F.coalesce("records", zero).alias("records"),
        F.coalesce("paid_records", zero).alias("paid_records"),
        F.coalesce("null_order_ids", zero).alias("null_order_ids"),
        (F.coalesce("records", zero) == 0).alias("missing"),
    )


def payment_status_breakdown(records: DataFrame) -> DataFrame:
    """Records, lines and basket value per batch day and status as delivered."""
    zero = F.lit(0).cast("decimal(38,2)")
    value = F.aggregate(
        "items",
        zero,
        lambda acc, x: (
            acc + F.coalesce(x["qty"].cast("decimal(20,0)") * x["unit_price"], zero)
        ).cast("decimal(38,2)"),
    )
    return (
        records.select(
            "batch_date",
            "payment_status",
            F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).alias("_lines"),
            F.coalesce(value, zero).alias("_value"),
        )
        .groupBy("batch_date", "payment_status")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("_lines").cast("bigint").alias("lines"),
            money(F.sum("_value")).alias("basket_value"),
        )
        .withColumn("counted_as_paid", _is_paid())
    )


def _not_null_rule(table: str, column: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("not_null").alias("rule"),
        "violations",
    )


def _unique_rule(table: str, column: str, df: DataFrame) -> DataFrame:
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("rule"),
        "violations",
    )


def audit_key_constraints(customers: DataFrame, refunds: DataFrame, records: DataFrame) -> DataFrame:
    """Violations of the source database's keys and not-null rules, one row each."""
    checks = [
        _not_null_rule("customers", "customer_id", customers),
        _unique_rule("customers", "customer_id", customers),
        _not_null_rule("customers", "is_active", customers),
        _not_null_rule("refunds", "refund_id", refunds),
        _unique_rule("refunds", "refund_id", refunds),
        _not_null_rule("refunds", "order_id", refunds),
        _not_null_rule("refunds", "amount", refunds),
        _not_null_rule("refunds", "created_at", refunds),
        _not_null_rule("order_records", "order_id", records),
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_order_records(records: DataFrame) -> DataFrame:
    """Order ids delivered more than once in a batch and whether the copies agree."""
    content = F.struct("customer_id", "channel", "created_at", "payment_status", "items")
    first = F.min(F.struct("file_name", "order_seq"))
    return (
        records.where(F.col("order_id").isNotNull())
        .groupBy("batch_date", "order_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(_is_paid()).alias("paid_records"),
            (F.count_distinct(content) == 1).alias("identical"),
            first.alias("_first"),
        )
        .where(F.col("records") > 1)
        .select(
            "batch_date",
            "order_id",
            "records",
            "paid_records",
            "identical",
            F.col("_first.file_name").alias("first_file_name"),
            F.col("_first.order_seq").alias("first_order_seq"),
        )
    )


def order_ids_in_several_batches(records: DataFrame) -> DataFrame:
    """Order ids delivered on more than one batch day.

    An order's few batch days are gathered as a set, which takes one shuffle
    where a distinct count takes two.
    """
    return (
        records.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.size(F.collect_set("batch_date")).cast("bigint").alias("batches"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.col("batches") > 1)
    )


def late_order_records(records: DataFrame) -> DataFrame:
    """Records whose creation day differs from their file's day, by batch and lag."""
    created = parse_created_at("created_at")
    return (
        records.select(
            "batch_date",
            F.datediff("batch_date", F.to_date(created)).alias("lag_days"),
            _is_paid().alias("_paid"),
        )
        .where(F.col("lag_days").isNotNull() & (F.col("lag_days") != 0))
        .groupBy("batch_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("_paid").alias("paid_records"))
        .select("batch_date", F.col("lag_days").cast("int").alias("lag_days"), "records", "paid_records")
    )


def unmatched_order_lines(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid paid lines dropped because their customer is missing, unknown or inactive.

    Lines are measured inside each record with array functions, so baskets
    are not exploded; the measures are summed per batch and customer and then
    joined to one status row per customer id.
    """
    status = customers.groupBy("customer_id").agg(
        F.bool_or(active_flag("is_active")).alias("_active")
    )
    zero = F.lit(0).cast("decimal(38,2)")
    valid = F.filter("items", lambda x: x["unit_price"] >= 0)
    per_record = paid_records(records).select(
        "batch_date",
        "customer_id",
        F.size(valid).alias("_lines"),
        F.aggregate(valid, F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x["qty"], F.lit(0))).alias("_units"),
        F.aggregate(valid, F.lit(0).cast("bigint"), lambda a, x: a + F.when(x["qty"].isNotNull(), 1).otherwise(0)).alias("_qty_n"),
        F.aggregate(
            valid,
            zero,
            lambda a, x: (a + F.coalesce(x["qty"].cast("decimal(20,0)") * x["unit_price"], zero)).cast(
                "decimal(38,2)"
            ),
        ).alias("_amount"),
    ).where(F.col("_lines") > 0)
    # Summed per batch and customer before the join, so a customer holding a
    # large share of the records is one row per batch day.
    per_customer = per_record.groupBy("batch_date", "customer_id").agg(
        F.sum("_lines").alias("_lines"),
        F.sum("_units").alias("_units"),
        F.sum("_qty_n").alias("_qty_n"),
        F.sum("_amount").alias("_amount"),
    )
    joined = per_customer.join(status, "customer_id", "left").where(
        ~F.coalesce(F.col("_active"), F.lit(False))
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "null")
        .when(F.col("_active").isNull(), "unknown")
        .otherwise("inactive")
    )
    return (
        joined.withColumn("reason", reason)
        .groupBy("batch_date", "reason")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.when(F.sum("_qty_n") > 0, F.sum("_units")).cast("bigint").alias("units"),
            money(F.sum("_amount")).alias("amount"),
        )
    )


def orphan_refunds(refunds: DataFrame, records: DataFrame, parsed_files: DataFrame | None) -> DataFrame:
    """Refunds whose order id appears in no order record and no readable raw file."""
    known = records.select("order_id")
    if parsed_files is not None:
        known = known.union(parsed_files.select("order_id"))
    known = known.where(F.col("order_id").isNotNull())
    return refunds.join(known, "order_id", "left_anti").select(
        "refund_id", "order_id", "amount", "reason", "created_at"
    )


__all__ = [
    "audit_key_constraints",
    "batch_completeness_check",
    "duplicate_order_records",
    "late_order_records",
    "order_ids_in_several_batches",
    "orphan_refunds",
    "payment_status_breakdown",
    "unmatched_order_lines",
]
