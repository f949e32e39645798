"""Order lines: flattening baskets, the paid filter and price validation.

A line is one element of an order record's ``items`` basket.  The daily job
keeps a line when its record is paid (status exactly ``paid``), its unit price
is zero or more and its customer is active; a negative price sends the line to
the rejects output whatever the customer.  A missing price is neither kept nor
rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import line_total
from tallyspark.operators.customers import join_active_customers
from tallyspark.schemas import LINE_COLUMNS

PAID = "paid"

RECORD_FIELDS = [
    "order_id",
    "customer_id",
    "channel",
    "created_at",
    "payment_status",
    "batch_date",
    "file_name",
    "order_seq",
]


def paid_records(records: DataFrame) -> DataFrame:
    """Records whose status is exactly ``paid`` (case and blanks matter)."""
    return records.where(F.col("payment_status") == PAID)


def flatten_order_items(records: DataFrame) -> DataFrame:
    """One row per basket element with the record's fields copied onto it.

    Empty and null baskets give no row.  ``item_pos`` is the 0-based position
    in the basket, which together with ``(file_name, order_seq)`` identifies a
    line and orders the lines of a batch.
    """
    return records.select(
        *RECORD_FIELDS, F.posexplode("items").alias("item_pos", "item")
    ).select(
        F.col("item.sku").alias("sku"),
        F.col("item.qty").alias("qty"),
        F.col("item.unit_price").alias("unit_price"),
        *RECORD_FIELDS,
        "item_pos",
    )


def rejected_items(records: DataFrame) -> DataFrame:
    """Lines of paid records priced below zero, with their order fields.

    Customers are not consulted, so lines of inactive or unknown customers and
    of records without an order id are included.  Records without a negative
    price are dropped before the basket is exploded.
    """
    candidates = paid_records(records).where(F.exists("items", lambda x: x["unit_price"] < 0))
    return flatten_order_items(candidates).where(F.col("unit_price") < 0).select(*LINE_COLUMNS)


def valid_paid_lines(records: DataFrame) -> DataFrame:
    """Lines of paid records priced zero or more, before the customer check."""
    return flatten_order_items(paid_records(records)).where(F.col("unit_price") >= 0)


def enriched_order_lines(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Surviving lines with the customer's city and the line total.

    Surviving: paid record, unit price zero or more, customer id equal to an
    active customer's id.  The customer join is done per record, before the
    basket is exploded, so it moves one row per record rather than one per
    line; Catalyst broadcasts the customer side only when its estimated size
    is under the broadcast threshold, and adaptive execution splits a hot
    customer's partition when a shuffle join is chosen.
    """
    matched = join_active_customers(paid_records(records), customers)
    return (
        matched.select(*RECORD_FIELDS, "city", F.posexplode("items").alias("item_pos", "item"))
        .where(F.col("item.unit_price") >= 0)
        .select(
            F.col("item.sku").alias("sku"),
            F.col("item.qty").alias("qty"),
            F.col("item.unit_price").alias("unit_price"),
            *RECORD_FIELDS,
            "item_pos",
            "city",
            line_total("item.qty", "item.unit_price").alias("line_total"),
        )
    )


def line_validity_report(records: DataFrame) -> DataFrame:
    """Per batch, lines of paid records kept, rejected or lost to missing values."""
    lines = flatten_order_items(paid_records(records))
    price = F.col("unit_price")
    qty = F.col("qty")
    return lines.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(price >= 0).alias("kept"),
        F.count_if(price < 0).alias("rejected"),
        F.count_if(price.isNull()).alias("null_price"),
        F.count_if(price == 0).alias("zero_price"),
        F.count_if(qty.isNull()).alias("null_qty"),
        F.count_if(qty <= 0).alias("nonpositive_qty"),
    )
