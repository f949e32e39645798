"""Byte-level BPE over a whole corpus, each distinct word encoded once.

A word is cut before every space that starts it, which is also a cut of the
tokenizer's split pattern, so a text's tokens are its words' tokens in order.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.exchange import bucket_count, documents, exchange, repeatable

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Before a space that a character other than Unicode white space follows.
WORD_START = re.compile("(?= [^\t-\r \x85\xa0  -     　])")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> bytes:
    """The rank file's content, read once on the driver and sent with the tasks (under 1 MB)."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(content).items()}


def _coded(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each text's words as numbers, end to end; words per text; the distinct words."""
    number: dict[str, int] = {}
    codes, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = WORD_START.split(text.as_py())
        sizes[i] = len(words)
        codes.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
    return np.concatenate(codes), sizes, list(number)


def _dealt(words: list[str], buckets: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int32, len(words))


def _text_of(ids: np.ndarray, token: dict[int, bytes]) -> bytes:
    return b"".join([token[i] for i in ids.tolist()])


def encode(docs: DataFrame, ranks_path: str | None = None, decoded: bool = False) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, token_ids (little-endian unsigned 32-bit integers).

    With ``decoded``, also the bytes that the ids stand for, as ``decode`` adds them.

    One row per input row; a null or empty text has no tokens, a null doc_id
    stays null, repeated rows repeat, and columns other than doc_id and text
    are not looked at.  Special tokens are read as ordinary text.
    """
    content = read_ranks(ranks_path or rank_file())
    docs = repeatable(documents(docs))
    buckets = bucket_count(docs)

    def ask(block):
        words = _coded(block["text"])[2]
        home, table = _dealt(words, buckets), pa.table({"word": words})
        for bucket in np.unique(home):
            yield int(bucket), table.take(pa.array(np.flatnonzero(home == bucket)))

    def answer(parts):
        encoder, known = _encoder(content), {}
        for part in parts:
            words = part["word"].to_pylist()
            for w in words:
                if w not in known:
                    known[w] = np.array(encoder.encode_ordinary(w), np.uint32).tobytes()
            ids = [known[w] for w in words]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = np.frombuffer(b"".join(ids), np.uint32)
            yield pa.table({"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})

    def finish(block, answers):
        codes, sizes, words = _coded(block["text"])
        home = _dealt(words, buckets)
        length, start = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        flat, held = [], 0
        for bucket, answer in answers.items():
            ids, at = answer["ids"].chunk(0), np.flatnonzero(home == bucket)
            offsets = ids.offsets.to_numpy()
            length[at], start[at] = np.diff(offsets), held + offsets[:-1]
            flat.append(ids.values.to_numpy())
            held += len(flat[-1])
        flat = np.concatenate(flat) if flat else np.zeros(0, np.uint32)
        tokens, n_tokens, back, at = [], [], [], 0
        for size in sizes.tolist():
            code = codes[at : at + size]
            n = length[code]
            ends = np.cumsum(n)
            places = np.repeat(start[code] - ends + n, n) + np.arange(ends[-1])
            tokens.append(flat[places].astype("<u4").tobytes())
            if decoded:
                back.append(_text_of(flat[places], _token_bytes(content)))
            n_tokens.append(int(ends[-1]))
            at += size
        table = pa.table(
            {"doc_id": block["doc_id"], "n_tokens": pa.array(n_tokens, pa.int64()), "token_ids": pa.array(tokens, pa.binary())}
        )
        return table.append_column("decoded", pa.array(back, pa.binary())) if decoded else table

    schema = "doc_id long, n_tokens long, token_ids binary" + ", decoded binary" * decoded
    return exchange(docs, ask, answer, finish, schema, buckets)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``token_ids`` stand for.

    The token-byte table has as many rows as the vocabulary, so it goes to
    every task.  Null ids stay null.
    """
    content = read_ranks(ranks_path or rank_file())

    def run(batches):
        token = _token_bytes(content)
        for batch in batches:
            texts = [None if ids is None else _text_of(np.frombuffer(ids, "<u4"), token) for ids in batch["token_ids"].to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(run, ", ".join([*fields, "decoded binary"]))


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded bytes."""
    return encode(docs, ranks_path, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
