"""The summary kept current day by day against a full computation."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.plans import incremental
from tallyspark.sources import load_tables
from tests.oracle import assert_matches_sql
from tallyspark.operators.oracle_sql import INCREMENTAL_CITY_SALES_SQL


def test_days_applied_in_parts_and_again(spark, small_dir, scratch_dir):
    t = load_tables(spark, small_dir)
    parts = [F.col("batch_date") < "2025-09-21", F.col("batch_date").between("2025-09-21", "2025-10-05"), F.col("batch_date") > "2025-10-05"]
    changes = [incremental.apply_days(spark, t.order_records.where(p), t.customers, t.refunds, scratch_dir) for p in parts]
    together = changes[0].union(changes[1]).union(changes[2])
    assert_matches_sql(together, INCREMENTAL_CITY_SALES_SQL, small_dir)
    again = incremental.apply_days(spark, t.order_records.where(parts[2]), t.customers, t.refunds, scratch_dir)
    assert again.exceptAll(changes[2]).count() == changes[2].exceptAll(again).count() == 0
    sums = together.groupBy("date", "city", "channel").agg(*[F.sum(c).alias(c) for c in incremental.MEASURES]).where("orders_count > 0")
    current = incremental.current_summary(spark, scratch_dir)
    assert current.count() == sums.count() and current.exceptAll(sums.select(current.columns)).count() == 0
