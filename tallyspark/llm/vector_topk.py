"""Exact inner-product search on a bit-sliced index.

Every vector component is a small integer.  An index block stores, for each
dimension and each binary digit, one bitmap over its vectors.  A query's scores
for the whole block are a sum of such bitmaps, weighted by powers of two and
added by bitwise full adders.  The result is again one bitmap per binary digit,
and the best rows are picked from the highest digit down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32_768
BLOCK_QUERIES = 256


def quantise(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """vec_id and x, the components as floor(scale * component).

    A vector that is null, or holds a null, infinite or NaN component, is left out.
    """
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    return vectors.filter(sound).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = column.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class BitSlicedIndex:
    """Bitmaps [digit][dimension] of the components above each dimension's least one."""

    def __init__(self, x: np.ndarray):
        self.rows, self.low = len(x), x.min(0)
        up = (x - self.low).T
        self.digits = max(1, int(up.max(initial=0)).bit_length())
        width = -(-self.rows // 64) * 64
        self.slices = np.zeros((self.digits, len(up), width // 64), np.uint64)
        for k in range(self.digits):
            bits = np.zeros((len(up), width), np.uint8)
            bits[:, : self.rows] = up >> k & 1
            self.slices[k] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Binary digits of every row's inner product with ``query``, lowest first, and what to add to them.

        A negative factor counts the complement of a component, so that only sums are needed.
        """
        factor, top = np.abs(query), (1 << self.digits) - 1
        base = int(query @ self.low) - top * int(factor[query < 0].sum())
        waiting: dict[int, list[np.ndarray]] = {}
        for k in range(int(factor.max(initial=0)).bit_length()):
            plus, minus = (np.flatnonzero((factor >> k & 1).astype(bool) & side) for side in (query > 0, query < 0))
            for j in range(self.digits):
                waiting.setdefault(j + k, []).append(np.concatenate([self.slices[j, plus], ~self.slices[j, minus]]))
        out, place = [], 0
        while waiting and place <= max(waiting):
            maps = np.concatenate(waiting.pop(place, [np.zeros((1, self.slices.shape[2]), np.uint64)]))
            while len(maps) > 1:  # three bitmaps become their sum's digit and a carry
                third = len(maps) // 3
                if third:
                    a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
                    half = a ^ b
                    total, carry = half ^ c, (a & b) | (half & c)
                else:
                    total, carry = maps[:1] ^ maps[1:], maps[:1] & maps[1:]
                waiting.setdefault(place + 1, []).append(carry)
                maps = np.concatenate([total, maps[3 * third :]]) if third else total
            out.append(maps[0] if len(maps) else np.zeros(self.slices.shape[2], np.uint64))
            place += 1
        return out, base

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers with the ``k`` highest scores, earlier rows first among equals, and the scores."""
        digits, base = self.scores(query)
        sure, open_ = np.zeros(self.slices.shape[2], np.uint64), _first(self.rows, self.slices.shape[2])
        need = k
        for digit in reversed(digits):
            ones = open_ & digit
            n = int(np.bitwise_count(ones).sum())
            if n > need:
                open_ = ones
            else:
                sure, open_, need = sure | ones, open_ & ~digit, need - n
            if not need:
                break
        at = np.r_[_places(sure), _places(open_)[:need]]
        value = np.full(len(at), base, np.int64)
        for i, digit in enumerate(digits):
            value += (digit[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << i
        return at, value


def _first(n: int, words: int) -> np.ndarray:
    bits = np.zeros(words * 64, np.uint8)
    bits[:n] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _in_blocks(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Rows dealt by hash into blocks of about ``rows``; one row per block."""
    n = max(1, -(-vectors.count() // rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    return vectors.groupBy(block.alias(name)).agg(F.sort_array(F.collect_list(F.struct("vec_id", "x"))).alias(f"{name}_rows")), n


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Each query's ``k`` highest inner products over all vectors but its own id.

    Both frames hold vec_id and whole-number vectors x (see ``quantise``).
    Returns query_id, rank, vec_id, score; equal scores go to the smaller
    vec_id, and fewer vectors than ``k`` give fewer rows.  Repeated rows are
    separate vectors; missing trailing dimensions count as zero.
    """
    index, n_index = _in_blocks(vectors, block_rows, "block")
    asked, _ = _in_blocks(queries, block_queries, "asked")
    pairs = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_index - 1)))).join(index, "block")

    def run(batches):
        for batch in batches:
            for stored, ask in zip(batch["block_rows"], batch["asked_rows"]):
                (ids, x), (query_ids, q) = ((rows.values.field("vec_id").to_numpy(zero_copy_only=False), _matrix(rows.values.field("x"))) for rows in (stored, ask))
                width = max(x.shape[1], q.shape[1])
                x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, q))
                built = BitSlicedIndex(x)
                for query_id, query in zip(query_ids.tolist(), q):
                    own = int((ids == query_id).sum())
                    at, score = built.best(query, min(k + own, len(x)))
                    other = ids[at] != query_id
                    at, score = at[other], score[other]
                    yield pa.record_batch(
                        [pa.array(np.full(len(at), query_id)), pa.array(ids[at]), pa.array(score)], names=["query_id", "vec_id", "score"]
                    )

    found = pairs.select("block_rows", "asked_rows").mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_sample(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Nearest vectors of each row whose vec_id is divisible by ``every``, against all rows."""
    whole = quantise(vectors)
    return search(whole, whole.filter(F.col("vec_id") % every == 0), k)
