"""Tell good text from bad by how well a dictionary of either kind compresses it.

Two Zstandard dictionaries are built from pieces of good and of bad labelled
text.  A text is compressed with both; the bytes that the good dictionary saves
over the bad one, per byte of text, rise with quality.  A logistic curve fitted
on other labelled documents turns that figure into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import exp

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.exchange import documents

PIECE_BYTES = 2048  # short enough that the dictionary, not the text before, does the work
DICTIONARY_BYTES = 110_000
SAMPLE_DOCUMENTS = 6_000  # labelled documents of each kind that are learnt from at most
SAMPLE_PIECES = 4_000  # pieces of their text that each dictionary is built from at most
KEEP_FROM = 0.3
HELD_OUT_SHARE = 5


def pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training; one without a number is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_SHARE == 0, F.lit(False))


@dataclass
class Classifier:
    """Good and bad dictionary, and the curve from saved bytes to a probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    level: float = 0.0

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content), write_content_size=False, write_dict_id=False
            )
            for content in (self.bad, self.good)
        ]

    def saved(self, text: str) -> float:
        """Bytes the good dictionary saves over the bad one, per byte; 0 for an empty text."""
        data = text.encode()
        bad, good = (sum(len(c.compress(p)) for p in pieces(data)) for c in self.compressors)
        return (bad - good) / max(len(data), 1)

    def score(self, text: str) -> float:
        return 1 / (1 + exp(-min(max(self.slope * self.saved(text) + self.level, -500), 500)))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve, by Newton's steps with a slight pull to zero."""
    scale = x.std() or 1.0
    rows, w = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        hessian = rows.T @ (rows * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, rows.T @ (y - p) - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from a bounded sample of the labelled documents outside the held-out fifth.

    At most ``SAMPLE_DOCUMENTS`` of each kind are drawn, by a hash of their
    number; two thirds give text to the dictionaries, the others fit the curve.
    Labels other than 0 and 1 are ignored.  Where a kind has no document, every
    text scores the share of good ones among the labels seen (0.5 without any).
    """
    drawn = F.xxhash64("doc_id", F.lit(17))
    usable = labels.filter(~held_out() & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    sample = None
    for kind in (0, 1):
        some = usable.filter(F.col("quality") == kind).orderBy(drawn, "doc_id").limit(SAMPLE_DOCUMENTS)
        sample = some if sample is None else sample.unionByName(some)
    chosen = {r.doc_id: r.quality for r in sample.collect()}  # at most twice SAMPLE_DOCUMENTS numbers
    spark = docs.sparkSession
    few = F.broadcast(spark.createDataFrame(list(chosen.items()), "doc_id long, quality int"))
    texts = documents(docs).join(few, "doc_id").withColumn("curve", F.pmod(drawn, F.lit(3)) == 0).checkpoint()

    def cut(batches):
        for batch in batches:
            got = [(q, p) for q, t in zip(batch["quality"].to_pylist(), batch["text"].to_pylist()) for p in pieces(t.encode())]
            yield pa.record_batch([pa.array([q for q, _ in got], pa.int32()), pa.array([p for _, p in got], pa.binary())], names=["quality", "piece"])

    cuts = texts.filter("not curve").select("quality", "text").mapInArrow(cut, "quality int, piece binary")
    found = [
        [bytes(r.piece) for r in cuts.filter(F.col("quality") == kind).orderBy(F.xxhash64("piece"), "piece").limit(SAMPLE_PIECES).collect()]
        for kind in (0, 1)
    ]
    if not all(found):
        good, n = sum(chosen.values()), len(chosen)
        return Classifier(b"", b"", 0.0, float(np.log((good + 0.5) / (n - good + 0.5))))
    model = Classifier(good=_dictionary(found[1]), bad=_dictionary(found[0]))

    def measure(batches):
        for batch in batches:
            yield pa.record_batch([batch["quality"], pa.array([model.saved(t) for t in batch["text"].to_pylist()], pa.float64())], names=["quality", "saved"])

    rows = texts.filter("curve").select("quality", "text").mapInArrow(measure, "quality int, saved double").collect()
    if len({r.quality for r in rows}) == 2:
        model.slope, model.level = _curve(np.array([r.saved for r in rows]), np.array([r.quality for r in rows], float))
    else:
        model.slope = 100.0
    return Classifier(model.good, model.bad, model.slope, model.level)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from 0.3 up) of every whole text.

    One row per input row; a null text is scored as an empty one; a null doc_id
    stays null; repeated rows score alike; other columns are not looked at.
    """
    model = train(docs, labels)

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array([model.score(t) for t in batch["text"].to_pylist()], pa.float64())], names=["doc_id", "score"])

    scored = documents(docs).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is predicted good."""
    model = train(docs, labels)

    def run(batches):
        for batch in batches:
            good = [model.score(t or "") >= KEEP_FROM for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
