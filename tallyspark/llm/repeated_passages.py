"""Remove passages that occur more than once anywhere in a corpus.

Every word position starts a suffix.  A suffix tree over all suffixes shows
each repeat as an internal node, but no machine holds that tree.  So suffixes
are split by their first words into groups that fit in memory, and only the
top of the tree down to the passage length is kept: a suffix is a 64-bit path,
whose high bits name its first ``PREFIX_WORDS`` words and whose low bits name
all ``window`` words.  Sorted paths are the subtree in order; neighbours that
share the whole path hang below one node at least ``window`` words deep, which
is a repeat.  Where many suffixes share their first words, a longer part of the
path, thus a longer prefix, divides them further.

Suffixes whose paths are equal must also agree in a 32-bit check, made of the
bits of both hashes that the path has no room for.  Two different passages pass
for one by chance with a probability of 2**-96, or 2**-64 if their first words
are the same: no more than a few in 10**13 passages.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.exchange import blocks, documents, exchange, repeatable

PREFIX_WORDS = 4
PREFIX_BITS = 16
GROUP_SUFFIXES = 2_000_000
TEXT_BYTES = 6 << 20  # of a block; each word of it takes some hundred bytes of memory
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def _passage_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive word hashes, by differences of one running sum."""
    with np.errstate(over="ignore"):
        step, back = np.full(len(words), _STEP, np.uint64), np.full(len(words), _STEP_BACK, np.uint64)
        step[0] = back[0] = 1
        total = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(step))]
        x = (total[length:] - total[:-length]) * np.cumprod(back)[: len(words) - length + 1]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(32))


def _suffixes(texts: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; where suffixes of ``window`` words or more start, counted over all texts; their paths and checks."""
    digest = xxhash.xxh3_64_intdigest
    hashes = [np.array([digest(w) for w in text.encode().split()], np.uint64) for text in texts]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    if sizes.max(initial=0) < window:
        return sizes, np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    hashes = np.concatenate(hashes)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(hashes))
    starts = np.flatnonzero(room >= window)
    high = _passage_hashes(hashes, min(PREFIX_WORDS, window))[starts]
    low = _passage_hashes(hashes, window)[starts]
    rest = np.uint64(64 - PREFIX_BITS)
    path = (high >> rest << rest) | (low >> np.uint64(PREFIX_BITS))
    check = (high.astype(np.uint32) << np.uint32(PREFIX_BITS)) | (low & np.uint64((1 << PREFIX_BITS) - 1)).astype(np.uint32)
    return sizes, starts, path, check


def _nodes(paths: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their paths, and where each distinct passage begins in that order."""
    order = np.argsort(paths)
    path, check = paths[order], checks[order]
    new = np.diff(path) != 0
    if np.any(~new & (np.diff(check) != 0)):  # different passages on one path
        order = np.lexsort((checks, paths))
        new = (np.diff(paths[order]) != 0) | (np.diff(checks[order]) != 0)
    return order, np.flatnonzero(np.r_[True, new]) if len(order) else order


def _cuts(counts: dict[int, int], most: int) -> np.ndarray:
    """Paths at which a new group begins: few prefixes join in a group, a frequent one is split by longer prefixes."""
    cuts, held = [], 0
    for prefix in sorted(counts):
        pieces = -(-counts[prefix] // most)
        if held and held + counts[prefix] > most:
            cuts.append(prefix << (64 - PREFIX_BITS))
            held = 0
        for i in range(1, pieces):
            cuts.append((prefix << (64 - PREFIX_BITS)) + (i << (64 - PREFIX_BITS)) // pieces)
        held = held + counts[prefix] if pieces == 1 else counts[prefix] // pieces
    return np.array(cuts, np.uint64)


def remove_repeats(docs: DataFrame, window: int = 35, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Cut every word covered by a ``window``-word passage that also starts anywhere else.

    Words are runs of characters other than ASCII white space.  Returns doc_id,
    n_words, n_removed, removed (the maximal runs cut: first word, number of
    words) and kept (the other words, joined by one space), one row per input
    row.  A null or empty text has no words; repeated rows are repeats of each
    other; a null doc_id stays null; other columns are not looked at.
    """
    docs = repeatable(documents(docs))

    def prefixes(batches):
        for _, block in blocks(batches, TEXT_BYTES):
            paths = np.unique(_suffixes(block["text"].to_pylist(), window)[2])
            prefix, n = np.unique(paths >> np.uint64(64 - PREFIX_BITS), return_counts=True)
            yield pa.record_batch([pa.array(prefix.astype(np.int32)), pa.array(n, pa.int64())], names=["prefix", "n"])

    counted = docs.mapInArrow(prefixes, "prefix int, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    cuts = _cuts({r.prefix: r.n for r in counted.collect()}, group_suffixes)  # at most 2**PREFIX_BITS rows

    def ask(block):
        _, _, paths, checks = _suffixes(block["text"].to_pylist(), window)
        order, first = _nodes(paths, checks)
        again = np.diff(first, append=len(order)) > 1
        paths, checks = paths[order[first]], checks[order[first]]
        ends = np.r_[0, np.searchsorted(paths, cuts), len(paths)]
        for group, (a, b) in enumerate(zip(ends, ends[1:])):
            if a < b:
                yield group, pa.table({"path": paths[a:b], "check": checks[a:b], "again": pa.array(again[a:b])})

    def answer(subtree):
        subtree = list(subtree)
        paths = np.concatenate([part["path"].to_numpy() for part in subtree])
        order, first = _nodes(paths, np.concatenate([part["check"].to_numpy() for part in subtree]))
        below = np.diff(first, append=len(order))
        deep = np.zeros(len(paths), bool)
        deep[order] = np.repeat(below > 1, below)
        at = 0
        for part in subtree:
            yield pa.table({"deep": pa.array(deep[at : at + len(part)] | part["again"].to_numpy())})
            at += len(part)

    def finish(block, answers):
        texts = block["text"].to_pylist()
        sizes, starts, paths, checks = _suffixes(texts, window)
        known = np.concatenate([answers[g]["deep"].to_numpy() for g in sorted(answers)]) if answers else np.zeros(0, bool)
        order, first = _nodes(paths, checks)
        repeated = starts[order[np.repeat(known, np.diff(first, append=len(order)))]]
        edges = np.cumsum(np.r_[0, sizes])
        change = np.zeros(edges[-1] + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + window, -1)
        cut = np.cumsum(change)[:-1] > 0
        removed, runs, kept = [], [], []
        for text, a, b in zip(texts, edges, edges[1:]):
            text, gone = text.encode().split(), cut[a:b]  # splits at a space and at \t \n \v \f \r
            removed.append(int(gone.sum()))
            turns = np.flatnonzero(np.diff(np.r_[False, gone, False])) if removed[-1] else ()
            runs.append([{"first": int(i), "words": int(j - i)} for i, j in zip(turns[::2], turns[1::2])])
            kept.append(b" ".join(compress(text, ~gone) if removed[-1] else text).decode())
        run = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())]))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": pa.array(np.diff(edges), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "removed": pa.array(runs, run),
                "kept": pa.array(kept, pa.string()),
            }
        )

    schema = "doc_id long, n_words long, n_removed long, removed array<struct<first:int,words:int>>, kept string"
    return exchange(docs, ask, answer, finish, schema, len(cuts) + 1, TEXT_BYTES)
