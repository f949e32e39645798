"""Find identical documents by the ordered list of their chunks' identifiers.

A text is cut where its own content says so, so equal passages give equal
chunks wherever they stand.  Each chunk gets a short identifier, which is
checked against the chunk's SHA-256 digest over the whole corpus; should two
different chunks ever share one, their digests take its place.  Documents are
then equal when their lists of identifiers are, and texts, however long, are
never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import keep_rows
from tallyspark.session import checkpoint_dir

# A chunk ends after 512 to 8192 characters, behind a letter or digit whose code is
# divisible by 8 and a space or line end; without such a place it is 8192 characters long.
LEAST, MOST = 512, 8192
MARKS = "".join(chr(c) for c in range(0x30, 0x7B) if c % 8 == 0 and chr(c).isalnum())
CHUNK = rf"(?s).{{{LEAST},{MOST}}}?(?<=[{MARKS}][ \n])|.{{1,{MOST}}}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and recipe (its chunks' identifiers in order) of every text; null counts as empty."""
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), chunks(text).alias("chunks"))
    named = cut.select(
        "doc_id",
        "text_sha256",
        F.transform("chunks", lambda c: F.xxhash64(c)).alias("ids"),
        F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
    ).checkpoint()
    pairs = named.select(F.explode(F.arrays_zip("ids", "digests")).alias("chunk")).select("chunk.*").distinct()
    unsure = pairs.groupBy("ids").count().filter("count > 1")
    return named.select("doc_id", "text_sha256", F.col("ids" if unsure.isEmpty() else "digests").alias("recipe"))


def duplicates(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id (the largest doc_id with the same text), group_size, kept, text_sha256.

    One row per input row.  Null and empty texts are one group.  Where a kept
    row is repeated, each repetition counts in group_size and says kept.  A
    null doc_id stays only in a group that has no other.  Columns other than
    doc_id and text are not looked at.
    """
    listed = recipes(docs)
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, the one with the largest doc_id."""
    kept = duplicates(docs).filter("kept").select("doc_id", "text_sha256")
    text = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return keep_rows(docs, kept, {"doc_id": F.col("doc_id").cast("long"), "text_sha256": text})
