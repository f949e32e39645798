"""Order-level revenue: the ``orders_clean`` relation and its parts.

An order is identified by ``(batch_date, order_id)``: the same id delivered on
two batch days is two orders.  Its lines are the surviving lines of all its
paid records, repeated records included (``duplicates="merge"``, what the
daily job has always computed) or of its first paid record only
(``duplicates="keep_first"``, the documented rule).

The per-line work is done inside each record with array functions, so the
basket is never exploded on this path: a record contributes its count of
surviving lines, its units and its gross amount, and only those small rows are
shuffled to the order aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import money, money_sum0, parse_created_at, sum0
from tallyspark.operators.customers import join_active_customers
from tallyspark.operators.lines import paid_records
from tallyspark.schemas import MONEY_SUM, ORDERS_CLEAN_COLUMNS

DUPLICATE_MODES = ("merge", "keep_first")


def first_paid_records(records: DataFrame) -> DataFrame:
    """The first paid record of each ``(batch_date, order_id)``, in file order.

    First means smallest ``(file_name, order_seq)`` among records with status
    exactly ``paid``; unpaid records are ignored even when they come first.
    """
    return _first_of_order(paid_records(records).where(F.col("order_id").isNotNull()))


def _first_of_order(paid: DataFrame) -> DataFrame:
    """The first row of each ``(batch_date, order_id)``, in file order.

    Few orders have more than one record, so records are shuffled before they
    are sorted: a task then sorts one share of the orders, not all it has read.
    """
    w = Window.partitionBy("batch_date", "order_id").orderBy("file_name", "order_seq")
    dealt = paid.repartition("batch_date", "order_id")
    return dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def record_contributions(records: DataFrame, duplicates: str = "merge") -> DataFrame:
    """Per paid record with an order id: its surviving-line measures.

    Columns: batch_date, order_id, customer_id, channel, created_at, file_name,
    order_seq, lines, items_sold, gross_revenue.  Records with no line priced
    zero or more are dropped here; the customer check comes next.  The first
    record of an order is chosen among these small rows, so that no basket is
    shuffled for it.
    """
    if duplicates not in DUPLICATE_MODES:
        raise ValueError(f"duplicates must be one of {DUPLICATE_MODES}, got {duplicates!r}")
    valid = F.filter("items", lambda x: x["unit_price"] >= 0)
    zero_money = F.lit(0).cast(MONEY_SUM)
    gross = F.aggregate(
        valid,
        zero_money,
        lambda acc, x: (
            acc + F.coalesce(x["qty"].cast("decimal(20,0)") * x["unit_price"], zero_money)
        ).cast(MONEY_SUM),
    )
    units = F.aggregate(
        valid, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["qty"], F.lit(0))
    )
    measured = (
        paid_records(records)
        .where(F.col("order_id").isNotNull())
        .select(
            "batch_date",
            "order_id",
            "customer_id",
            "channel",
            "created_at",
            "file_name",
            "order_seq",
            F.size(valid).alias("lines"),
            units.alias("items_sold"),
            gross.alias("gross_revenue"),
        )
    )
    counted = _first_of_order(measured) if duplicates == "keep_first" else measured
    return counted.where(F.col("lines") > 0)


def surviving_record_contributions(
    records: DataFrame, customers: DataFrame, duplicates: str = "merge"
) -> DataFrame:
    """Record contributions of active customers, with the customer's city.

    The equi-join on ``customer_id`` is left to Catalyst: the active-customer
    side is broadcast when its estimated size is under the broadcast threshold,
    otherwise both sides are shuffled, customers are hashed and adaptive
    execution splits the partition of a hot customer (a wholesale account can
    hold a large share of all records).
    """
    return join_active_customers(record_contributions(records, duplicates), customers)


def _first_non_null(column: str) -> F.Column:
    """Value of ``column`` on the first line, in file order, where it is set.

    Lines of one record share their order fields, so file order of records
    ``(file_name, order_seq)`` is line order; the city breaks the tie when one
    record matched two active export lines of its customer.
    """
    order_key = F.struct("file_name", "order_seq", "city")
    return F.min_by(column, F.when(F.col(column).isNotNull(), order_key)).alias(column)


def order_attributes(contributions: DataFrame) -> DataFrame:
    """Aggregate surviving record contributions to one row per order.

    The input is first hash-partitioned on ``order_id``; that partitioning also
    satisfies the ``(batch_date, order_id)`` aggregate and the later join with
    refund totals on ``order_id``, so neither needs another shuffle.
    """
    return contributions.repartition("order_id").groupBy("batch_date", "order_id").agg(
        money_sum0("gross_revenue").alias("gross_revenue"),
        sum0("items_sold").alias("items_sold"),
        sum0("lines").alias("lines"),
        _first_non_null("customer_id"),
        _first_non_null("channel"),
        _first_non_null("city"),
        _first_non_null("created_at"),
    )


def order_first_attributes(
    records: DataFrame, customers: DataFrame, duplicates: str = "merge"
) -> DataFrame:
    """First non-null customer, channel, city and creation text per order."""
    return order_attributes(surviving_record_contributions(records, customers, duplicates)).select(
        "batch_date", "order_id", "customer_id", "channel", "city", "created_at"
    )


def items_sold_per_order(
    records: DataFrame, customers: DataFrame, duplicates: str = "merge"
) -> DataFrame:
    """Units (not lines) and surviving lines per order."""
    contributions = surviving_record_contributions(records, customers, duplicates)
    return contributions.groupBy("batch_date", "order_id").agg(
        sum0("items_sold").alias("items_sold"), sum0("lines").alias("lines")
    )


def refunds_per_order(refunds: DataFrame) -> DataFrame:
    """Signed refund total, row count and first/last refund time per order id.

    Every row counts, repeated rows and reused refund ids included; signs are
    taken as stored.  A plain hash aggregate with map-side combine.
    """
    return refunds.groupBy("order_id").agg(
        money(F.sum("amount")).alias("refunds_amount"),
        F.count(F.lit(1)).alias("refund_rows"),
        F.min("created_at").alias("first_refund_at"),
        F.max("created_at").alias("last_refund_at"),
    )


def attach_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Left-join refund totals by order id and derive net revenue.

    Refunds are summed per order before the join, so several refunds never
    multiply an order.  A refund counts on its order whatever its own date,
    and net revenue is gross plus the (negative) refunds, unclamped.
    """
    totals = refunds.groupBy("order_id").agg(F.sum("amount").alias("_refunds"))
    return (
        orders.join(totals, "order_id", "left")
        .withColumn("refunds_amount", money(F.coalesce("_refunds", F.lit(0))))
        .withColumn("net_revenue", money(F.col("gross_revenue") + F.col("refunds_amount")))
        .drop("_refunds")
    )


def order_revenue(
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    duplicates: str = "merge",
    with_lines: bool = False,
) -> DataFrame:
    """The ``orders_clean`` relation: one row per order with a surviving line.

    gross_revenue and items_sold sum the surviving lines (nulls skipped, 0 if
    none); customer_id, channel, city and created_at are the first non-null
    values in line order; created_at is then read as a zone-less time (null
    when unreadable) and date is its calendar day; refunds_amount sums every
    refund row of the order id; net_revenue = gross_revenue + refunds_amount.
    ``with_lines`` adds the order's number of surviving lines.
    """
    orders = order_attributes(surviving_record_contributions(records, customers, duplicates))
    created = parse_created_at("created_at")
    return (
        attach_refunds(orders, refunds)
        .withColumn("created_at", created)
        .withColumn("date", F.to_date("created_at"))
        .select(*ORDERS_CLEAN_COLUMNS, *(["lines"] if with_lines else []))
    )


def negative_net_orders(order_rev: DataFrame, refunds: DataFrame) -> DataFrame:
    """Orders whose refunds exceed their gross revenue, with their refund count."""
    counts = refunds.groupBy("order_id").agg(F.count(F.lit(1)).alias("refund_rows"))
    return (
        order_rev.where(F.col("net_revenue") < 0)
        .join(counts, "order_id", "left")
        .select(
            "batch_date",
            "order_id",
            "customer_id",
            "city",
            "channel",
            "gross_revenue",
            "refunds_amount",
            "net_revenue",
            F.coalesce("refund_rows", F.lit(0).cast("bigint")).alias("refund_rows"),
        )
    )


def invalid_created_at(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose first creation text is missing or unreadable.

    They stay in the order history but leave every summary keyed by date.
    """
    attrs = order_first_attributes(records, customers)
    return attrs.where(parse_created_at("created_at").isNull()).select(
        "batch_date", "order_id", F.col("created_at").alias("created_at_text")
    )
