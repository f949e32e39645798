"""Probability of a text under a unigram model of word pieces, over all ways to split it.

The pieces come from an existing tokenizer's vocabulary, whose scores also say
how likely each one is to begin with.  Training adjusts that to the corpus by
expectation-maximisation: every way to cut a word counts for as much as it is
likely, and pieces become as likely as they were used.  The forward recursion
adds up the probabilities of all ways, in log space, once per distinct word of
the corpus.  A text's probability is the product over its words and one end mark.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.exchange import bucket_count, documents, exchange, questions, repeatable, unpack
from tallyspark.session import checkpoint_dir

END = b"\n"  # the end mark's place among the words, none of which can hold a line break
LEAD = "▁"  # starts a word in the vocabulary
HELD_OUT_SHARE = 10
SMOOTHING = 0.1
ROUNDS = 2  # of expectation-maximisation
WORDS_AT_ONCE = 4096
CELLS_AT_ONCE = 1 << 21  # words times characters of the longest, some 30 bytes each
KEYS_AT_ONCE = 1 << 16
_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)  # odd, so that hashes keep all 64 bits
_SLOT_BITS = 18


def piece_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of the vocabulary; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: int | None, share: int = HELD_OUT_SHARE) -> bool:
    """Whether a document is kept from training; one without a number is trained on."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % share == 0


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


class Lattice:
    """All ways to cut words into pieces of known log-probability, worked out for many words at once.

    Step j of the recursion looks at the j-th character of every word.  The
    pieces that can end there are found by the hashes of the last 1, 2, 3...
    characters.  A character that is no piece itself is spelled by its bytes.
    """

    def __init__(self, weights: dict[str, float], words: list[str]):
        self.texts = [LEAD + w for w in words]
        spelled = {c: [f"<0x{b:02X}>" for b in c.encode()] for c in sorted(set("".join(self.texts)) - weights.keys())}
        whole = [p for p in weights if p != END.decode() and not _is_byte(p)]
        self.parts = [[p] for p in whole] + [*spelled.values()]
        self.worth = np.array([weights[p] for p in whole] + [sum(weights[b] for b in bs) for bs in spelled.values()])
        names = np.array([*whole, *spelled])
        self.longest = names.dtype.itemsize // 4
        self.keys = np.zeros(len(names), np.uint64)
        for column in names.view(np.uint32).reshape(len(names), -1).T:
            self.keys = np.where(column > 0, self.keys * _BASE + column * _SPREAD, self.keys)
        self.powers = np.cumprod(np.full(self.longest, _BASE))[::-1, None]
        slot = self._slot(self.keys)
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.slots[slot] = np.arange(len(names))
        crowded = np.flatnonzero(self.slots[slot] != np.arange(len(names)))  # another piece has their slot
        self.crowded = np.append(crowded[np.argsort(self.keys[crowded])], 0)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def _ending(self, path: np.ndarray, alive: np.ndarray, backwards: bool = False):
        """For each step j the pieces that end behind j characters: where they start, word, piece.

        ``path`` has the hashes of all beginnings, below as many empty rows as the longest piece is long.
        """
        pad, last = self.longest, len(alive) - 1
        windows = np.lib.stride_tricks.sliding_window_view(path, pad, axis=0).transpose(0, 2, 1)
        several = max(1, KEYS_AT_ONCE // (pad * path.shape[1]))
        firsts = range(1, last + 1, several)
        for first in reversed(firsts) if backwards else firsts:
            end, n = min(first + several, last + 1), alive[first]
            reach = min(pad, end - 1)  # no piece starts before the word
            key = (path[first + pad : end + pad, None, :n] - windows[first:end, pad - reach :, :n] * self.powers[-reach:]).ravel()
            piece = self.slots[self._slot(key)]
            at = np.flatnonzero(piece >= 0)
            piece, key = piece[at], key[at]
            other = np.flatnonzero(self.keys[piece] != key)
            piece[other] = self.crowded[np.searchsorted(self.keys[self.crowded[:-1]], key[other])]
            right = np.flatnonzero(self.keys[piece] == key)
            place, word = np.divmod(at[right], n)
            step, back = np.divmod(place, reach)
            start, piece = step + back + (first - reach), piece[right]
            if reach > first:
                inside = start >= 0
                step, start, word, piece = step[inside], start[inside], word[inside], piece[inside]
            cuts = np.searchsorted(step, np.arange(end - first + 1)).tolist()
            steps = range(end - first)
            for i in reversed(steps) if backwards else steps:
                here = slice(cuts[i], cuts[i + 1])
                yield first + i, start[here], word[here], piece[here]

    def _batches(self):
        """Words of like length together, the longest first: their places, lengths, hashes and forward sums."""
        length = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        order = np.argsort(-length, kind="stable")
        at = 0
        while at < len(order):
            longest = length[order[at]]
            batch = order[at : at + max(1, min(WORDS_AT_ONCE, CELLS_AT_ONCE // longest))]
            at += len(batch)
            sizes = length[batch]
            codes = np.zeros((longest, len(batch)), np.uint32)
            text = np.frombuffer("".join([self.texts[i] for i in batch]).encode("utf-32-le"), np.uint32)
            word = np.repeat(np.arange(len(batch)), sizes)
            codes[np.arange(len(text)) - (np.cumsum(sizes) - sizes)[word], word] = text
            path, total = np.zeros((self.longest + longest + 1, len(batch)), np.uint64), np.zeros((longest + 1, len(batch)))
            for j, column in enumerate(codes, self.longest + 1):
                path[j] = path[j - 1] * _BASE + column * _SPREAD
            alive = np.searchsorted(-sizes, -np.arange(longest + 1), side="right")
            for j, start, word, piece in self._ending(path, alive):
                term = total[start, word] + self.worth[piece]
                top = np.full(alive[j], -np.inf)
                np.maximum.at(top, word, term)
                total[j, : alive[j]] = top + np.log(np.bincount(word, np.exp(term - top[word]), alive[j]))
            yield batch, sizes, alive, path, total

    def log_probabilities(self) -> np.ndarray:
        """Natural log of each word's probability, summed over all ways to cut it."""
        out = np.zeros(len(self.texts))
        for batch, sizes, _, _, total in self._batches():
            out[batch] = total[sizes, np.arange(len(batch))]
        return out

    def uses(self, counts: np.ndarray) -> dict[str, float]:
        """How often each piece is expected in the words, each of which occurs ``counts`` times."""
        used = np.zeros(len(self.worth))
        for batch, sizes, alive, path, total in self._batches():
            flow = np.zeros(total.shape)  # how often a cut is expected at each place
            flow[sizes, np.arange(len(batch))] = counts[batch]
            for j, start, word, piece in self._ending(path, alive, backwards=True):
                share = flow[j, word] * np.exp(total[start, word] + self.worth[piece] - total[j, word])
                flow[start, word] += share
                np.add.at(used, piece, share)
        out: dict[str, float] = {}
        for i in np.flatnonzero(used):
            for part in self.parts[i]:
                out[part] = out.get(part, 0.0) + float(used[i])
        return out


def _is_byte(piece: str) -> bool:
    return len(piece) == 6 and piece.startswith("<0x")


def _coded(block: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Each text's tokens as numbers, end to end; tokens per text; the distinct tokens."""
    number: dict[bytes, int] = {}
    codes, sizes = [], []
    for text in block["text"].to_pylist():
        words = [*text.encode().lower().split(), END]  # of bytes: lower-cases A-Z, splits at ASCII white space
        sizes.append(len(words))
        codes.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
    return np.concatenate(codes), np.array(sizes), list(number)


def _dealt(words: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(w) % buckets for w in words), np.int32, len(words))


def _asker(buckets: int):
    def ask(block):
        codes, sizes, words = _coded(block)
        trained = np.fromiter((not held_out(i) for i in block["doc_id"].to_pylist()), bool, len(sizes))
        count = np.bincount(codes, np.repeat(trained, sizes), len(words)).astype(np.int64)
        home, table = _dealt(words, buckets), pa.table({"word": pa.array(words, pa.binary()), "count": count})
        for bucket in np.unique(home):
            yield int(bucket), table.take(pa.array(np.flatnonzero(home == bucket)))

    return ask


def _summed(parts: list[pa.Table]) -> dict[bytes, int]:
    total: dict[bytes, int] = {}
    for part in parts:
        for word, n in zip(part["word"].to_pylist(), part["count"].to_pylist()):
            total[word] = total.get(word, 0) + n
    return total


def first_weights(vocabulary: bytes) -> dict[str, float]:
    """Log-probability of each piece before any training: inverse to its rank by the vocabulary's own scores."""
    pieces = _vocabulary(vocabulary)
    names = {pieces.id_to_piece(i): pieces.get_score(i) for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i))}
    ranked = sorted(names, key=lambda p: (_is_byte(p), -names[p], p))
    return _normalised({p: 1 / (rank + 10) for rank, p in enumerate(ranked)} | {END.decode(): 0.01})


def _normalised(uses: dict[str, float]) -> dict[str, float]:
    mass = sum(uses.values())
    return {p: log(n / mass) for p, n in uses.items()}


def train(docs: DataFrame, vocabulary: bytes, rounds: int = ROUNDS) -> tuple[dict[str, float], int, int]:
    """Log-probability of each piece, number of training tokens, and number of distinct ones.

    Each distinct training word is worked on once a round and counts as often
    as it occurs; what reaches the driver is one sum per piece.
    """

    def count(group):
        total = {w: n for w, n in _summed([unpack(x) for x in group["data"].to_pylist()]).items() if n}
        return pa.table({"word": pa.array([*total], pa.binary()), "n": pa.array([*total.values()], pa.int64())})

    docs = documents(docs)
    buckets = bucket_count(docs)
    checkpoint_dir(docs.sparkSession)
    counted = questions(docs, _asker(buckets), buckets).groupBy("bucket").applyInArrow(count, "word binary, n long").checkpoint()
    total = counted.agg(F.sum("n").alias("tokens"), F.count("*").alias("words"), F.sum(F.when(F.col("word") == F.lit(END), F.col("n"))).alias("ends")).first()
    weights = first_weights(vocabulary)
    for _ in range(rounds):

        def expect(batches, weights=weights):
            rows = [(w.decode(), n) for b in batches for w, n in zip(b["word"].to_pylist(), b["n"].to_pylist()) if w != END]
            if rows:
                words, counts = zip(*rows)
                uses = Lattice(weights, list(words)).uses(np.array(counts, float))
                yield pa.record_batch([pa.array([*uses]), pa.array([*uses.values()])], names=["piece", "n"])

        sums = counted.mapInArrow(expect, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        uses = {r.piece: r.n for r in sums.collect()} | {END.decode(): total.ends or 0}  # one row per piece of the vocabulary
        weights = _normalised({p: uses.get(p, 0) + SMOOTHING for p in weights})
    return weights, total.tokens or 0, total.words


def score(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Log10 probability of every text: by the piece model, and by smoothed word counts to compare with.

    One row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score, score.  A null or empty text is the
    end mark alone.  A null doc_id stays null; repeated rows count repeatedly;
    other columns are not looked at.
    """
    with open(vocabulary_path or piece_file(), "rb") as f:
        vocabulary = f.read()
    docs = repeatable(documents(docs))
    weights, tokens, distinct = train(docs, vocabulary)
    buckets = bucket_count(docs)

    def answer(parts):
        parts = list(parts)
        count = _summed(parts)
        words = [w for w in count if w != END]
        worth = dict(zip(words, Lattice(weights, [w.decode() for w in words]).log_probabilities() / log(10)))
        worth[END] = weights[END.decode()] / log(10)
        for part in parts:
            words = part["word"].to_pylist()
            yield pa.table({"count": [count[w] for w in words], "worth": [worth[w] for w in words]})

    def finish(block, answers):
        codes, sizes, words = _coded(block)
        home = _dealt(words, buckets)
        count, worth = np.zeros(len(words)), np.zeros(len(words))
        for bucket, found in answers.items():
            at = np.flatnonzero(home == bucket)
            count[at], worth[at] = found["count"].to_numpy(), found["worth"].to_numpy()
        base = np.log10((count + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
        first = np.cumsum(np.r_[0, sizes])[:-1]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": [held_out(i) for i in block["doc_id"].to_pylist()],
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64)[codes], first), pa.int64()),
                "train_tokens": pa.array([tokens] * len(sizes), pa.int64()),
                "base_score": np.add.reduceat(base[codes], first),
                "score": np.add.reduceat(worth[codes], first),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return exchange(docs, _asker(buckets), answer, finish, schema, buckets)
