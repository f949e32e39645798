"""Keep chosen rows of a table of documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir


def keep_rows(docs: DataFrame, kept: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Rows of ``docs`` whose ``keys`` stand in ``kept``, all columns unchanged, one row for each key.

    ``keys`` gives the columns of ``kept`` as expressions over ``docs``; null equals null.
    """
    checkpoint_dir(docs.sparkSession)
    counted = kept.groupBy(*keys).agg(F.count("*").alias("n")).checkpoint()
    wanted = counted.select(*[F.col(k).alias(f"kept_{k}") for k in keys])
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[c.alias(k) for k, c in keys.items()])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"kept_{k}")) for k in keys])
    rows = packed.join(wanted, same, "left_semi")
    if not counted.filter("n > 1").isEmpty():  # repeated rows; sorting all texts is needed only then
        rows = rows.dropDuplicates([*keys])
    return rows.select("doc.*")
