"""Look up facts about many small keys without moving one row per key.

A corpus of n documents holds hundreds of times n words.  Sending each word
occurrence through a shuffle costs more than all the text.  Here documents are
gathered into *blocks* of some megabytes; every block asks for each of its
distinct keys once, in packed tables, one per *bucket* of the key space.  The
bucket's group sees the questions of all blocks, works out each key once, and
its packed answers go back to the block, where the documents are finished.

    documents -> ask -> group by bucket -> answer -> group by block -> finish

No group grows with a frequent key: a block mentions it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir

PACKED = "block long, bucket int, data binary"
BODY = -1
PARTS = "spark.sql.files.minPartitionNum"
BLOCK_BYTES = 16 << 20
PARTS_PER_BUCKET = 4
OUTPUT_ROWS = 256  # rows sent back to Spark at once, so that it never holds a whole finished block


def pack(table: pa.Table) -> bytes:
    """An Arrow table as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all().combine_chunks()


def blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[int, pa.Table]]:
    """Join (or cut) batches into tables of about ``block_bytes``, each named by its content."""
    waiting, held = [], 0
    for batch in batches:
        step = max(1, int(batch.num_rows * block_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            waiting.append(part)
            held += part.nbytes
            if held >= block_bytes:
                yield _named(waiting)
                waiting, held = [], 0
    if waiting:
        yield _named(waiting)


def _named(parts: list[pa.RecordBatch]) -> tuple[int, pa.Table]:
    table = pa.Table.from_batches(parts).combine_chunks()
    if not table.num_rows:
        return 0, table
    text = table["text"].chunk(0)
    ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1]
    name = xxhash.xxh3_64(table["doc_id"].fill_null(-1).to_numpy().tobytes())
    name.update(np.diff(ends).tobytes())
    if ends[-1] > ends[0]:
        name.update(memoryview(text.buffers()[2])[ends[0] : ends[-1]])
    return name.intdigest() - (1 << 63), table


def repeatable(df: DataFrame) -> DataFrame:
    """The rows of ``df`` in partitions that stay the same however often and whenever they are read.

    Rows straight from files are read again from them.  Spark cuts small files
    by the cores present when a scan starts, which a lost executor changes, so a
    session that does not say into how many parts at least gets today's number
    (spark.sql.files.minPartitionNum).  Rows out of a shuffle may come in
    another order, so they are checkpointed.
    """
    spark = df.sparkSession
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        checkpoint_dir(spark)
        return df.checkpoint()
    if not spark.conf.get(PARTS, None):
        spark.conf.set(PARTS, spark.sparkContext.defaultParallelism)
    return df


def questions(docs: DataFrame, ask: Callable, buckets: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The packed questions of all blocks: (block, bucket, data), each bucket in a partition of its own.

    A bucket costs work rather than bytes, so it must not share a task with others because it is small.
    """

    def run(batches):
        for block, table in blocks(batches, block_bytes):
            asked = [(block, bucket, pack(part)) for bucket, part in ask(table)]
            yield _packed(asked)

    return docs.mapInArrow(run, PACKED).repartitionById(buckets, F.col("bucket"))


def exchange(
    docs: DataFrame, ask: Callable, answer: Callable, finish: Callable, schema: str, buckets: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Finish every document with what the whole corpus knows about its keys.

    ``ask(block)`` yields (bucket below ``buckets``, table of keys); ``answer(tables)`` gets an
    iterator over one bucket's tables, each unpacked when its turn comes, from
    all blocks and returns as many tables in that order;
    ``finish(block, {bucket: answer})`` returns the output rows.  ``docs`` must
    be ``repeatable``: it is read once for the questions and once for the text.
    """

    def bodies(batches):
        for block, table in blocks(batches, block_bytes):
            yield _packed([(block, BODY, pack(table))])

    def by_bucket(group):
        answers = [pack(x) for x in answer(unpack(x.as_py()) for x in group["data"])]
        pa.default_memory_pool().release_unused()
        return pa.table([group["block"], group["bucket"], pa.array(answers, pa.binary())], names=["block", "bucket", "data"])

    def by_block(group):
        """Blocks of equal content come together here; each is finished."""
        rows = list(zip(group["bucket"].to_pylist(), group["data"].to_pylist()))
        answers = {k: unpack(v) for k, v in rows if k != BODY}
        done = pa.concat_tables([finish(unpack(v), answers) for k, v in rows if k == BODY])
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(done.to_batches(max_chunksize=OUTPUT_ROWS), done.schema)

    answered = questions(docs, ask, buckets, block_bytes).groupBy("bucket").applyInArrow(by_bucket, PACKED)
    return answered.unionByName(docs.mapInArrow(bodies, PACKED)).groupBy("block").applyInArrow(by_block, schema)


def bucket_count(docs: DataFrame) -> int:
    """As many buckets as shuffle partitions, and more for an input of very many parts, so that none outgrows a task."""
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions() // PARTS_PER_BUCKET)


def documents(docs: DataFrame) -> DataFrame:
    """Document number and text alone; a missing text is an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    block, bucket, data = zip(*rows) if rows else ((), (), ())
    return pa.record_batch(
        [pa.array(block, pa.int64()), pa.array(bucket, pa.int32()), pa.array(data, pa.binary())],
        names=["block", "bucket", "data"],
    )
