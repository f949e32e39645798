"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints that differ in at most ``radius`` of 64 bits agree in some choice
of ``blocks - radius`` out of ``blocks`` bit ranges, so candidates share one of
these partial keys.  Within a key, fingerprints are stored as bit planes: bit i
of all of them side by side.  Distances of many fingerprints then grow together
by carry-save counters, plane by plane, until every one is beyond the radius.
Each cell of comparisons reports its links as a star, never as all pairs.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.exchange import documents
from tallyspark.llm.rows import keep_rows
from tallyspark.operators.components import connected_components
from tallyspark.session import checkpoint_dir

BITS = 64
SEED = 42
CELL = 2048  # fingerprints of one key that are compared at once


def fingerprint(text: str, shingle: int = 3) -> int:
    """Bits set in over half the XXH64 values of the text's word shingles (A-Z lower-cased)."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(size)
    starts = (ends - size)[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], ">u8")
    ones, step = np.zeros(BITS, np.int64), 1 << 16
    for at in range(0, len(hashes), step):
        ones += np.unpackbits(hashes[at : at + step].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_sha256 and fingerprint (a signed 64-bit integer) of every text; a null or empty text has fingerprint 0."""

    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            digests = pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())
            yield pa.record_batch([batch["doc_id"], digests, pa.array(found.view(np.int64))], names=["doc_id", "text_sha256", "fingerprint"])

    return documents(docs).mapInArrow(run, "doc_id long, text_sha256 string, fingerprint long")


def _first_of_components(marked: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint with ``first``, the least (no_id, doc_id, text_sha256) of its component."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256")
    values = marked.groupBy("fingerprint").agg(F.min(row).alias("least"))
    joined = connected_components(links(values, radius))
    rooted = values.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("component", "fingerprint")
    )
    firsts = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")


def planes(values: np.ndarray) -> np.ndarray:
    """Bit i of all values, packed side by side, as row i."""
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits, axis=0).T.copy()


def near(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Whether left[i] and right[j] differ in at most ``radius`` bits, as a matrix."""
    stored = planes(right)
    ask = np.unpackbits(left.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1) * np.uint8(255)
    digits = [np.zeros((len(left), stored.shape[1]), np.uint8) for _ in range((radius + 1).bit_length())]
    beyond = np.zeros_like(digits[0])
    for i in range(BITS):
        carry = stored[i] ^ ask[:, i, None]
        for k, digit in enumerate(digits):
            digits[k], carry = digit ^ carry, digit & carry
        above = np.full_like(beyond, 255)  # equals radius + 1
        for k, digit in enumerate(digits):
            above &= digit if (radius + 1) >> k & 1 else ~digit
        beyond |= above
        if i >= radius and i % 8 == 7 and beyond.min() == 255:
            break
    return np.unpackbits(~beyond, axis=1, count=len(right)).astype(bool)


def _stars(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Every linked fingerprint of the cell with the smallest one that it reaches inside the cell."""
    if not (len(left) and len(right)):
        return left[:0], left[:0]
    close = near(left, right, radius)
    all_left, all_right = left.copy(), right.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(all_right, np.where(close, all_left[:, None], top).min(0))
        new_left = np.minimum(all_left, np.where(close, new_right, top).min(1))
        if (new_left == all_left).all() and (new_right == all_right).all():
            break
        all_left, all_right = new_left, new_right
    node, root = np.r_[left, right], np.r_[all_left, all_right]
    return node[node != root], root[node != root]


def links(values: DataFrame, radius: int = 3, ranges: int = 5, cell: int = CELL) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits, directly or through others."""
    edges = [BITS * i // ranges for i in range(ranges + 1)]
    masks = [
        sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in chosen) for chosen in combinations(range(ranges), ranges - radius)
    ]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = values.select(
        F.col("fingerprint").alias("value"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])).alias("key"),
    ).select("value", "key.*")
    shared = keyed.groupBy("mask", "part").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / cell).cast("int")
    own = F.pmod(F.xxhash64("value", F.lit(7)), parts).cast("int")
    cells = (  # a frequent key is cut in parts; every two of them meet in a cell of their own
        keyed.join(shared, ["mask", "part"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .groupBy("mask", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(
            F.collect_list(F.when(F.col("own") == F.least("own", "other"), F.col("value"))).alias("left"),
            F.collect_list(F.when(F.col("own") == F.greatest("own", "other"), F.col("value"))).alias("right"),
        )
    )

    def run(batches):
        for batch in batches:
            found = [_stars(np.array(a, np.int64), np.array(b, np.int64), radius) for a, b in zip(batch["left"].to_pylist(), batch["right"].to_pylist())]
            a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return cells.select("left", "right").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links.

    One row per input row.  Texts without words share fingerprint 0 and are
    linked like others; repeated rows fall in one component; a null doc_id
    stays null and is never a component's name unless no other is there;
    columns other than doc_id and text are not looked at.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    named = _first_of_components(marked, radius).select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each component, the one with the smallest doc_id, and among texts of one doc_id or none the smallest SHA-256."""
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_sha256") == F.col("first.text_sha256"))
    kept = marked.join(_first_of_components(marked, radius), "fingerprint").filter(first)
    text = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return keep_rows(docs, kept, {"doc_id": F.col("doc_id").cast("long"), "text_sha256": text})
