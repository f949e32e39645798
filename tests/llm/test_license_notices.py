"""License notices against plain edit distances.  All texts here are made up for the test."""

from __future__ import annotations

import random
import re

from tallyspark.llm import license_notices as ln


def _fewest_errors(line: str, wording: str, rest: str) -> int | None:
    """Errors of the closest place of ``wording`` that ``rest`` and a space follow, by a table of edit distances."""
    column, best = list(range(len(wording) + 1)), None
    for i in range(len(line) + 1):
        if line.startswith(rest, i) and line[i + len(rest) : i + len(rest) + 1] in ("", " "):
            best = column[-1] if best is None else min(best, column[-1])
        if i < len(line):
            new = [0]
            for j, c in enumerate(wording):
                new.append(min(column[j] + (c != line[i]), column[j + 1] + 1, new[j] + 1))
            column = new
    return best


def _damaged(text: str, errors: int, rng: random.Random) -> str:
    for _ in range(errors):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "q"]) + text[at + 1 :]
    return text


def test_fuzzy_search_finds_what_edit_distances_find():
    rng = random.Random(4)
    for label, wording, rest in ln.NOTICES:
        notice = ln.prepare(label, wording, rest)
        for errors in range(notice.errors + 3):
            for _ in range(4):
                line = f" some words {_damaged(wording, errors, rng)}{rest} and the rest "
                fewest = _fewest_errors(line, wording, rest)
                found = ln.fuzzy(line, [notice])
                assert bool(found) == (fewest <= notice.errors), (line, fewest)


def test_report_on_odd_texts(spark):
    texts = [
        None, "", " \n", "Released under the MIT License.", "Licensed under the Apache License,\nVersion 2.0.",
        "CC BY-NC 4.0 -- cc_by_nc, cc by nd", "licensed undr the MIT licenses", "This is under the GNU Genral Public Licence, version 3.",
        "GNU Lesser General Public License, version 3", "é " * 30_000 + "relased under the MIT license", "gnu general public license version 4",
    ]
    frame = spark.createDataFrame([*enumerate(texts), (None, texts[3])], "doc_id long, text string").selectExpr("*", "1 as label", "2 as n_words")
    got = {r.doc_id: r for r in ln.license_report(frame.repartition(3)).collect()}
    assert len(got) == len(texts) + 1
    assert [got[i].labels for i in range(len(texts))] == ["", "", "", "mit", "apache-2", "cc-by-nc", "mit", "gpl-3", "lgpl-3", "mit", ""]
    assert [got[i].base_labels for i in range(len(texts))] == ["", "", "", "mit", "apache-2", "cc-by-nc", "", "", "", "mit", ""]
    assert (got[5].n_words, got[5].n_base, got[5].first_word, got[5].last_word) == (11, 2, 0, 5)
    assert (got[3].first_word, got[3].score, got[0].first_word, got[0].score) == (1, 1.0, None, 0.0)
    assert got[None].labels == "mit" and 0.8 < got[7].score < 1
    assert ln.license_report(frame.limit(0)).count() == 0
    for r in ln.find_notices(frame).collect():
        for n in r.notices:
            text = texts[r.doc_id] if r.doc_id is not None else texts[3]
            assert ln.line_of(text[n.start : n.end])[1] == n.words
            assert len(re.findall(ln.WORD, text[: n.start])) == n.first_word
