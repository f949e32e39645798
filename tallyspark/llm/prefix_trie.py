"""A trie of conversation beginnings: what a cache of shared prompts could save.

Every beginning of a conversation is a node, named by a 128-bit digest that
each turn adds to.  Conversations that begin alike meet in one *shard*, where
the distinct digests are numbered without gaps (a minimal perfect hash: a
digest's slot is its rank, found by comparing whole digests).  Flat numpy arrays
over these slots hold the counts, and each depth, from the deepest up, adds its
nodes to their parents' slots.

The root and other beginnings of very many conversations would pull too much
into one shard.  These *crowded* nodes are counted by an aggregation first;
shards start below them and pass their sums up to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir

CROWDED = 1_000  # conversations; more in a corpus of over CROWDED * MOST_CROWDED
MOST_CROWDED = 10_000  # crowded nodes of one depth
SHARD_ROWS = 500_000
NO_ENDS = sha256().hexdigest()

PATH = "conv_id long, depth int, node long, check long, parent long, parent_check long, bytes long, ends boolean"
NODE = "node long, check long, parent long, parent_check long, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 0: the node, its parent, and whether the conversation ends there.

    Texts stay behind: the shuffle moves a digest of each turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(True).alias("spoken"),
        F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text))).alias("said"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    start = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    start = start.select("conv_id", F.lit(False).alias("spoken"), F.lit(None).cast("long").alias("turn"), F.lit(b"").alias("said"), F.lit(0).cast("long").alias("bytes"))
    rows = said.unionByName(start).filter("conv_id is not null")
    # By a key of its own: a partitioning by conv_id left by an earlier join may have been split or merged since.
    rows = rows.withColumn("key", F.xxhash64("conv_id")).repartition("key").sortWithinPartitions("conv_id", "spoken", F.col("turn").asc_nulls_first(), "said")

    def run(batches):
        waiting, digest, depth = None, b"", 0
        for batch in batches:
            out = []
            columns = [batch[c].to_pylist() for c in ("conv_id", "spoken", "said", "bytes")]
            for conv_id, spoken, said, size in zip(*columns):
                if waiting:
                    out.append((*waiting, not spoken))
                before, digest = digest, xxhash.xxh3_128_digest(digest + said) if spoken else bytes(16)
                depth = depth + 1 if spoken else 0
                waiting = (conv_id, depth, digest, before if spoken else digest, size)
            yield _path_batch(out)
        if waiting:
            yield _path_batch([(*waiting, True)])

    return rows.mapInArrow(run, PATH)


def _path_batch(rows: list[tuple]) -> pa.RecordBatch:
    conv_id, depth, node, parent, size, ends = zip(*rows) if rows else ((),) * 6
    node, parent = (np.frombuffer(b"".join(x), np.int64).reshape(-1, 2) for x in (node, parent))
    columns = [
        pa.array(conv_id, pa.int64()), pa.array(depth, pa.int32()), pa.array(node[:, 0]), pa.array(node[:, 1]),
        pa.array(parent[:, 0]), pa.array(parent[:, 1]), pa.array(size, pa.int64()), pa.array(ends, pa.bool_()),
    ]
    return pa.record_batch(columns, names=["conv_id", "depth", "node", "check", "parent", "parent_check", "bytes", "ends"])


def slots(node: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each digest's slot, from 0 without gaps, and the first row of each slot.  Both halves of a digest count."""
    order = np.lexsort((check, node))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(node[order]) != 0) | (np.diff(check[order]) != 0)
    slot = np.empty(len(order), np.int64)
    slot[order] = np.cumsum(new) - 1
    return slot, order[new]  # lexsort is stable, so this is the earliest row


def add_upwards(parent: np.ndarray, depth: np.ndarray, sums: list[np.ndarray]) -> None:
    """Add every slot's sums to its parent's, the deepest slots first; a parent of -1 is none."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for values in sums:
            np.add.at(values, parent[level], values[level])


def _shard(rows: pa.Table) -> pa.RecordBatch:
    """Nodes of whole subtrees, from their conversations' paths sorted by subtree, conversation and depth."""
    conv_id, depth, node, check, parent, parent_check, size = (
        rows[c].to_numpy() for c in ("conv_id", "depth", "node", "check", "parent", "parent_check", "bytes")
    )
    ends = rows["ends"].to_numpy()
    slot, first = slots(node, check)
    inside = np.zeros(len(slot), bool)
    inside[1:] = (conv_id[1:] == conv_id[:-1]) & (depth[1:] == depth[:-1] + 1)  # the row before is the parent
    up = np.where(inside, np.r_[-1, slot[:-1]], -1)[first]
    count = np.bincount(slot)
    children = np.bincount(up[up >= 0], minlength=len(first))
    leaves = (children == 0).astype(np.int64)
    saved = (count - 1) * size[first]
    add_upwards(up, depth[first], [leaves, saved])
    digests = np.full(len(first), NO_ENDS, object)
    last = np.flatnonzero(ends)
    last = last[np.lexsort((conv_id[last], slot[last]))]
    for group in np.split(last, np.flatnonzero(np.diff(slot[last])) + 1) if len(last) else ():
        digests[slot[group[0]]] = sha256(",".join(map(str, conv_id[group].tolist())).encode()).hexdigest()
    above = pa.array(conv_id[first][up], mask=up < 0)
    columns = [
        node[first], check[first], parent[first], parent_check[first], conv_id[first], depth[first], above, count, children, leaves, saved, digests,
    ]
    return pa.record_batch([pa.array(c) for c in columns], names=[f.split()[0] for f in NODE.split(", ")])


def _in_shards(batches: Iterator[pa.RecordBatch], rows_held: int) -> Iterator[pa.RecordBatch]:
    """Work on whole subtrees, as many at once as make about ``rows_held`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if sum(b.num_rows for b in held) >= rows_held:
            top = batch["shard"].to_numpy()
            cuts = np.flatnonzero(np.diff(np.r_[held[-1]["shard"][-1].as_py(), top]))
            if len(cuts):
                yield _shard(pa.Table.from_batches([*held, batch.slice(0, cuts[0])]))
                held, batch = [], batch.slice(cuts[0])
        held.append(batch)
    if held:
        yield _shard(pa.Table.from_batches(held))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, crowded: int = CROWDED, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``ids`` may name conversations
    (conv_id) without any turn.  Turns are taken in the order of turn, null
    first, repeated numbers in a fixed order; a null role or text is empty;
    rows without a conv_id are left out; other columns are not looked at.

    Returns conv_id (the smallest that begins so), depth (turns),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (below, or
    the node itself), saved_bytes (bytes of the last turn's text for each
    conversation but one, summed over the subtree) and ends_sha256 (of the
    conversations that end here, ascending, joined by commas).  Without
    conversations there is no node.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    paths = _paths(turns, turns.select("conv_id") if ids is None else turns.select("conv_id").unionByName(ids.select("conv_id"))).checkpoint()
    conversations = paths.filter("depth = 0").count()
    limit = max(crowded, conversations // MOST_CROWDED)
    key = ["node", "check"]
    counted = paths.groupBy(*key).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("depth", "parent", "parent_check", "bytes")]
    )
    # At most MOST_CROWDED nodes of each depth, the root among them.
    top = counted.filter((F.col("n_convs") > limit) | (F.col("depth") == 0)).toPandas()
    busy = _digests(top["node"], top["check"])

    def below(batches):
        """Rows below the crowded nodes, each with its subtree: the first node of its conversation that is not crowded."""
        shard = np.zeros(1, np.int64)
        for batch in batches:
            node, check, parent, parent_check = (batch[c].to_numpy() for c in ("node", "check", "parent", "parent_check"))
            free = ~np.isin(_digests(node, check), busy)
            starts = free & np.isin(_digests(parent, parent_check), busy)
            at = np.maximum.accumulate(np.where(starts, np.arange(1, len(node) + 1), 0))
            shards = np.r_[shard, node][at]
            shard = shards[-1:] if len(shards) else shard
            yield batch.append_column("shard", pa.array(shards)).filter(pa.array(free))

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), conversations // shard_rows)
    dealt = paths.mapInArrow(below, PATH + ", shard long").repartition(parts, "shard").sortWithinPartitions("shard", "conv_id", "depth")
    nodes = dealt.mapInArrow(lambda batches: _in_shards(batches, shard_rows), NODE).checkpoint()

    passed = nodes.filter("parent_conv_id is null").groupBy("parent", "parent_check")
    passed = passed.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")).toPandas()
    crowd = spark.createDataFrame(_crowded(top, passed), NODE)
    ended = paths.filter("ends").join(F.broadcast(crowd.select(*key)), key).select(*key, "conv_id")
    ended = ended.repartition(*key).sortWithinPartitions(*key, "conv_id").mapInArrow(_ends, "node long, check long, ended string")
    crowd = crowd.join(ended, key, "left").withColumn("ends_sha256", F.coalesce("ended", "ends_sha256")).drop("ended")
    above = F.broadcast(crowd.select(F.col("node").alias("parent"), F.col("check").alias("parent_check"), F.col("conv_id").alias("above")))
    return (
        nodes.unionByName(crowd)
        .join(above, ["parent", "parent_check"], "left")
        .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "above")))
        .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
    )


def _digests(node, check) -> np.ndarray:
    """Both halves of each digest as one value that can be compared."""
    return np.column_stack((node, check)).astype(np.int64).view("V16").ravel()


def _crowded(top: pd.DataFrame, passed: pd.DataFrame) -> list[tuple]:
    """The crowded nodes with their sums, from their own counts and from what the subtrees below pass up."""
    keys = list(zip(top["node"], top["check"]))
    slot = {k: i for i, k in enumerate(keys)}
    depth = top["depth"].to_numpy(np.int64)
    up = np.array([slot[k] if d else -1 for k, d in zip(zip(top["parent"], top["parent_check"]), depth)], np.int64)
    sums = np.zeros((3, len(top)), np.int64)
    at = [slot[k] for k in zip(passed["parent"], passed["parent_check"])]
    sums[:, at] = passed[["n_children", "n_leaves", "saved_bytes"]].to_numpy(np.int64).T
    children, leaves, saved = sums
    np.add.at(children, up[up >= 0], 1)
    leaves[children == 0] = 1
    saved += (top["n_convs"].to_numpy(np.int64) - 1) * top["bytes"].to_numpy(np.int64)
    add_upwards(up, depth, [leaves, saved])
    named = zip(top["node"], top["check"], top["parent"], top["parent_check"], top["conv_id"], depth, top["n_convs"], children, leaves, saved)
    return [(*map(int, row[:6]), None, *map(int, row[6:]), NO_ENDS) for row in named]


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's conversations, read as a stream, however many they are."""
    key, digest = None, None

    def finished(rows):
        node, check, ended = zip(*rows) if rows else ((),) * 3
        return pa.record_batch([pa.array(node, pa.int64()), pa.array(check, pa.int64()), pa.array(ended, pa.string())], names=["node", "check", "ended"])

    for batch in batches:
        node, check, conv_id = (batch[c].to_numpy() for c in ("node", "check", "conv_id"))
        cuts = np.flatnonzero((np.diff(node) != 0) | (np.diff(check) != 0)) + 1
        out = []
        for start, end in zip([0, *cuts], [*cuts, len(node)]):
            if start == end:
                continue
            names = ",".join(map(str, conv_id[start:end].tolist()))
            if key == (here := (int(node[start]), int(check[start]))):
                digest.update(b",")
            else:
                if digest:
                    out.append((*key, digest.hexdigest()))
                key, digest = here, sha256()
            digest.update(names.encode())
        yield finished(out)
    if digest:
        yield finished([(*key, digest.hexdigest())])
