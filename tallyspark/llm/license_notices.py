"""Find license notices in texts, also those with typing errors.

A notice may differ from its wording in a few characters.  If the wording is
cut into one piece more than there may be errors, at least one piece stands in
the text unchanged.  So a text is searched for pieces, exactly and fast, and
only the surroundings of a hit go to the fuzzy matching of the regex library,
which confirms the number of errors and gives the place.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short phrases that name a license, found as they stand.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

# Wordings that may hold errors, and what must follow them unchanged, such as the version.
NOTICES = [
    ("agpl-3", "gnu affero general public license version", " 3"),
    ("apache-2", "licensed under the apache license version", " 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("cc-by-nc", "creative commons attribution noncommercial", ""),
    ("gpl-2", "gnu general public license version", " 2"),
    ("gpl-3", "gnu general public license version", " 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", ""),
    ("lgpl-2", "gnu lesser general public license version", " 2"),
    ("lgpl-3", "gnu lesser general public license version", " 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", ""),
    ("mit", "licensed under the", " mit"),
    ("mit", "released under the", " mit"),
    ("mpl-2", "mozilla public license version", " 2"),
]
CHARACTERS_PER_ERROR = 12

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes to lower case, and to a space where WORD ends.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Notice(NamedTuple):
    label: str
    wording: str
    errors: int  # allowed
    pattern: regex.Pattern
    pieces: tuple[tuple[int, str], ...]  # where in the wording, and the characters
    reach: int  # characters of the longest match


def prepare(label: str, wording: str, rest: str = "") -> Notice:
    """A notice ready to be searched for; one error is allowed for every dozen characters of its wording."""
    errors = len(wording) // CHARACTERS_PER_ERROR
    cuts = [len(wording) * i // (errors + 1) for i in range(errors + 2)]
    pieces = tuple((a, wording[a:b]) for a, b in zip(cuts, cuts[1:]))
    pattern = regex.compile(f"(?e)(?:{regex.escape(wording, literal_spaces=True)}){{e<={errors}}}{rest}(?![^ ])")
    return Notice(label, wording, errors, pattern, pieces, len(wording) + errors + len(rest) + 1)


def line_of(text: str | None) -> tuple[str, int]:
    """The words of a text in lower case, a space around each, and their number."""
    words = (text or "").encode().translate(FOLD).split()
    return f" {b' '.join(words).decode()} ", len(words)


def _places(line: str, piece: str) -> list[int]:
    at, found = line.find(piece), []
    while at >= 0:
        found.append(at)
        at = line.find(piece, at + 1)
    return found


def fuzzy(line: str, notices: list[Notice]) -> list[tuple[int, int, str, int, int]]:
    """Notices in a line of words: start, end, label, errors, length of the wording.

    Of notices that overlap, the one with fewer errors stays, then the longer one.
    """
    found = []
    for notice in notices:
        spots = [max(0, at - offset - notice.errors) for offset, piece in notice.pieces for at in _places(line, piece)]
        windows: list[list[int]] = []
        for start in sorted(spots):
            end = start + notice.errors + notice.reach
            if windows and start <= windows[-1][1]:
                windows[-1][1] = max(windows[-1][1], end)
            else:
                windows.append([start, end])
        for start, end in windows:
            for match in notice.pattern.finditer(line, start, end):
                found.append((sum(match.fuzzy_counts), -len(notice.wording), match.start(), match.end(), notice.label))
    kept: list[tuple[int, int, str, int, int]] = []  # in order, none overlapping
    for errors, length, start, end, label in sorted(found):
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
            kept.insert(at, (start, end, label, errors, -length))
    return kept


def spaces_before(line: str, places: list[int]) -> dict[int, int]:
    """How many spaces stand before each place, in one pass over the line."""
    out, done, count = {}, 0, 0
    for at in sorted(places):
        count += line.count(" ", done, at)
        out[at], done = count, at
    return out


@lru_cache(maxsize=4)
def _prepared(notices: tuple) -> list[Notice]:
    return [prepare(*n) for n in notices]


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple] = NOTICES) -> DataFrame:
    """License phrases and notices of every text, one row per input row.

    Words are runs of letters, digits and characters beyond ASCII; case and all
    else between them does not count.  Returns doc_id, n_words, phrases (label
    and first_word of every place where a phrase stands exactly) and notices
    (label, first_word, words, start and end in characters of the text, errors,
    similarity from 0 to 1).  A null or empty text has no words and no notices;
    a null doc_id stays null; repeated rows repeat; other columns are not looked at.
    """
    phrases, notices = list(phrases.items()), tuple(notices)

    def run(batches):
        wanted = _prepared(notices)
        for batch in batches:
            n_words, exact, close = [], [], []
            for text in batch["text"].to_pylist():
                line, words = line_of(text)
                n_words.append(words)
                places = sorted((at, label) for label, phrase in phrases for at in _places(line, f" {phrase} "))
                hits = fuzzy(line, wanted)
                before = spaces_before(line, [at for at, _ in places] + [at for start, end, *_ in hits for at in (start + 1, end)])
                exact.append([{"label": label, "first_word": before[at]} for at, label in places])
                spans = [m.span() for m in WORD.finditer(text)] if hits else []
                close.append([])
                for start, end, label, errors, length in hits:
                    first = max(before[start + 1] - 1, 0)
                    last = min(before[end] - 1, words - 1)
                    close[-1].append({
                        "label": label, "first_word": first, "words": last - first + 1,
                        "start": spans[first][0], "end": spans[last][1], "errors": errors, "similarity": 1 - errors / length,
                    })
            columns = {"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64())}
            columns |= {"phrases": pa.array(exact, EXACT), "notices": pa.array(close, CLOSE)}
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_words long, phrases array<struct<label:string,first_word:bigint>>, notices array<struct<"
        "label:string,first_word:bigint,words:bigint,start:bigint,end:bigint,errors:bigint,similarity:double>>"
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


EXACT = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
CLOSE = pa.list_(
    pa.struct([("label", pa.string()), *((n, pa.int64()) for n in ("first_word", "words", "start", "end", "errors")), ("similarity", pa.float64())])
)


def license_report(docs: DataFrame) -> DataFrame:
    """Licenses named in every text: how many phrases, where the first and last stand, all labels, and how sure they are."""
    phrase, both = F.col("phrases"), F.concat("phrases.label", "notices.label")
    starts = F.col("phrases.first_word")
    return find_notices(docs).select(
        "doc_id",
        "n_words",
        F.size(phrase).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(both)), ",").alias("labels"),
        F.when(F.size(phrase) > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))).alias("score"),
    )
