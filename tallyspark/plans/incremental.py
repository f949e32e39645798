"""A summary by date, city and channel that follows corrected order deliveries.

An order id that is delivered again replaces its earlier delivery, or removes
it when the new one holds no paid record.  Instead of computing the summary
anew, each batch day writes down what it changes: an order that is replaced is
taken back with its old values and added with its new ones.  Those signed rows
are the job's memory::

    order_changes/batch_date=<day>/   orders added (sign 1) and taken back (sign -1)
    current_summary/as_of=<day>/      the summary after the last day of each call

Distinct customers follow from the same rows: a customer joins a group with the
first order there and leaves it with the last.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import money
from tallyspark.operators.revenue import order_revenue
from tallyspark.plans import history as h
from tallyspark.schemas import SUMMARY_COLUMNS
from tallyspark.session import checkpoint_dir, stored

GROUP = ["date", "city", "channel"]
SUMS = {"items_sold": "items_sold", "gross_revenue_eur": "gross_revenue", "refunds_eur": "refunds_amount", "net_revenue_eur": "net_revenue"}
ORDER = ["customer_id", *GROUP, *SUMS.values()]
MEASURES = SUMMARY_COLUMNS[4:]


def order_changes(deliveries: DataFrame, orders: DataFrame, standing: DataFrame | None) -> DataFrame:
    """Signed order rows of each batch day: batch_date, sign, order_id and the order's values.

    ``deliveries`` names the orders that each day delivers, ``orders`` has the
    values of those that count, ``standing`` those of orders from earlier days.
    """
    versions = deliveries.join(orders.withColumn("counts", F.lit(True)), ["batch_date", "order_id"], "left")
    versions = versions.select("batch_date", "order_id", F.when(F.col("counts"), F.struct(*ORDER)).alias("order"))
    if standing is not None:
        versions = versions.unionByName(standing.withColumn("batch_date", F.lit(None).cast("date")))
    replaced = F.lead("batch_date").over(Window.partitionBy("order_id").orderBy(F.col("batch_date").asc_nulls_first()))
    entry = lambda day, sign: F.when(day.isNotNull(), F.struct(day.alias("batch_date"), F.lit(sign).alias("sign")))
    entries = F.array_compact(F.array(entry(F.col("batch_date"), 1), entry(F.col("replaced"), -1)))
    changes = versions.withColumn("replaced", replaced).where(F.col("order").isNotNull()).withColumn("entry", F.explode(entries))
    return changes.select("entry.batch_date", "entry.sign", "order_id", "order.*")


def summary_changes(changes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """What each batch day changes in the summary; groups whose measures all stay the same have no row.

    ``earlier`` holds the signed rows of days before, for customers who stood in a group already.
    """
    keyed = reduce(DataFrame.where, [F.col(c).isNotNull() for c in GROUP], changes)
    signed = {name: F.sum(F.col("sign") * F.col(column)) for name, column in SUMS.items()}
    sums = keyed.groupBy("batch_date", *GROUP).agg(F.sum("sign").alias("orders_count"), *[s.alias(name) for name, s in signed.items()])
    visits = keyed.where(F.col("customer_id").isNotNull()).groupBy("batch_date", *GROUP, "customer_id").agg(F.sum("sign").alias("n"))
    if earlier is not None:
        before = earlier.join(visits.select(*GROUP, "customer_id").distinct(), [*GROUP, "customer_id"], "left_semi")
        before = before.groupBy(*GROUP, "customer_id").agg(F.sum("sign").alias("n")).withColumn("batch_date", F.lit(None).cast("date"))
        visits = visits.unionByName(before)
    so_far = F.sum("n").over(Window.partitionBy(*GROUP, "customer_id").orderBy(F.col("batch_date").asc_nulls_first()))
    stands = lambda n: F.when(n > 0, 1).otherwise(0)
    joined = visits.withColumn("so_far", so_far).where(F.col("batch_date").isNotNull())
    joined = joined.groupBy("batch_date", *GROUP).agg(F.sum(stands(F.col("so_far")) - stands(F.col("so_far") - F.col("n"))).alias("unique_customers"))
    rows = sums.join(joined, ["batch_date", *GROUP], "left").fillna({"unique_customers": 0})
    typed = [money(F.col(c)).alias(c) if c.endswith("_eur") else F.col(c).cast("bigint").alias(c) for c in MEASURES]
    return rows.where(reduce(or_, [F.col(c) != 0 for c in MEASURES])).select("batch_date", *GROUP, *typed)


def apply_days(spark: SparkSession, records: DataFrame, customers: DataFrame, refunds: DataFrame, root: str) -> DataFrame:
    """Bring the summary kept under ``root`` up to date with the batch days in ``records``.

    Returns the changes of each of these days.  Days come in ascending order
    over all calls; the days of the latest call may be applied again.
    """
    checkpoint_dir(spark)
    log, table = f"{root}/order_changes", f"{root}/current_summary"
    days = sorted(h.present_batches(records))
    if not days:
        raise ValueError("no batch days to apply")
    earlier = standing = None
    delivered = records.where(F.col("order_id").isNotNull()).select("batch_date", "order_id").distinct()
    if h.path_exists(spark, log):
        known = h.read_history(spark, log)
        if known.where(F.col("batch_date") > F.lit(days[-1])).limit(1).count():
            raise ValueError(f"batch days after {days[-1]} are applied already")
        earlier = known.where(F.col("batch_date") < F.lit(days[0]))
        standing = (
            earlier.join(delivered.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.sum("sign").alias("n"), F.max_by(F.struct(*ORDER), F.when(F.col("sign") == 1, F.col("batch_date"))).alias("order"))
            .where(F.col("n") > 0)
            .drop("n")
        )
    orders = order_revenue(records, customers, refunds, "keep_first")
    changes = stored(order_changes(delivered, orders, standing), "order_changes")
    summary = summary_changes(changes, earlier).checkpoint()
    h.write_partitioned(changes, log, days, "replace_batch")

    current = summary.select(*GROUP, *MEASURES)
    if h.path_exists(spark, table):
        kept = h.read_history(spark, table).where(F.col("as_of") < F.lit(days[0]))
        latest = kept.agg(F.max("as_of")).first()[0]
        current = current.unionByName(kept.where(F.col("as_of") == F.lit(latest)).select(*GROUP, *MEASURES))
    current = current.groupBy(*GROUP).agg(*[(money(F.sum(c)) if c.endswith("_eur") else F.sum(c)).alias(c) for c in MEASURES])
    current = current.where(F.col("orders_count") > 0).withColumn("as_of", F.lit(days[-1]))
    h.write_partitioned(current, table, [days[-1]], "replace_batch", key="as_of")
    return summary


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary after the last day applied: date, city, channel and the measures."""
    table = h.read_history(spark, f"{root}/current_summary")
    return table.where(F.col("as_of") == table.select(F.max("as_of")).scalar()).drop("as_of")
