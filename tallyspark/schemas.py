"""Schemas of the input tables and of the published outputs.

Inputs are read with these schemas rather than inferred, so that a change in
the feed surfaces as an error instead of a silent type change.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
"""Type of a single stored amount (a price or a refund)."""

MONEY_SUM = T.DecimalType(38, 2)
"""Type of every computed amount: sums of money widen to the largest decimal."""

ITEM = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("is_active", T.StringType()),
    ]
)

ORDER_RECORDS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("batch_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("order_seq", T.LongType()),
    ]
)

ORDER_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

REFUNDS = T.StructType(
    [
        T.StructField("refund_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("reason", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

INPUT_FOLDERS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

INPUT_TABLES = {
    "customers": CUSTOMERS,
    "order_records": ORDER_RECORDS,
    "order_files": ORDER_FILES,
    "refunds": REFUNDS,
    "input_folders": INPUT_FOLDERS,
    "store_orders": ORDER_RECORDS,
    "store_refunds": REFUNDS,
}

# Column order of the two published relations.
ORDERS_CLEAN_COLUMNS = [
    "batch_date",
    "order_id",
    "gross_revenue",
    "customer_id",
    "channel",
    "city",
    "created_at",
    "refunds_amount",
    "net_revenue",
    "date",
    "items_sold",
]

SUMMARY_KEYS = ["batch_date", "date", "city", "channel"]

SUMMARY_COLUMNS = SUMMARY_KEYS + [
    "orders_count",
    "unique_customers",
    "items_sold",
    "gross_revenue_eur",
    "refunds_eur",
    "net_revenue_eur",
]

# Header of the published summary CSV, the summary columns without batch_date.
SUMMARY_CSV_HEADER = ";".join(SUMMARY_COLUMNS[1:])

LINE_COLUMNS = [
    "sku",
    "qty",
    "unit_price",
    "order_id",
    "customer_id",
    "channel",
    "created_at",
    "payment_status",
    "batch_date",
    "file_name",
    "order_seq",
    "item_pos",
]
