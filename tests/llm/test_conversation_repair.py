"""Conversation repair against a search over all edits.  All turns here are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tallyspark.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")
BLANK = re.compile(r"[^\x20\x09-\x0D]")


def _plain(rows: list[tuple]) -> tuple:
    """Report of one conversation from its (turn, role, text), trying every edit."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip("\t\n\v\f\r ")[-1:]
        faults.append("blank" if not BLANK.search(text) else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))

    def keep_better(found: dict, last: str, way: tuple) -> None:
        if last not in found or way[:2] < found[last][:2]:
            found[last] = way

    def inserted(ways: dict) -> dict:
        found = dict(ways)
        for _ in range(2):
            for last, (cost, audit, turns) in list(found.items()):
                role = "assistant" if last == "u" else "user"
                keep_better(found, role[0], (cost + 5, audit + "I", [*turns, role + ":"]))
        return found

    ways: dict[str, tuple] = {"": (0, "", [])}  # cost, audit and turns, by the last role's initial
    for (_, role, text), fault in zip(rows, faults):
        found: dict = {}
        for last, (cost, audit, turns) in inserted(ways).items():
            keep_better(found, last, (cost + 2, audit + "D", turns))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 * (fault == "truncated")
            for letter, name, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                if (name[:1], last) in {("s", ""), ("u", ""), ("u", "s"), ("u", "a"), ("a", "u")}:
                    keep_better(found, name[0], (cost + price + extra, audit + letter, [*turns, f"{name}:{text}"]))
        ways = found
    cost, audit, turns = min((way for last, way in inserted(ways).items() if last in ("", "a")), key=lambda way: way[:2])
    assert SOUND.fullmatch("".join(t[0] for t in turns))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, sha256("\n".join(turns).encode()).hexdigest()


def _rows() -> list[tuple]:
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "so it", "", " \n", "Fine.  \n", None, "Über uns.", "two\nlines."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "User"]
    rows = []
    for conv in range(250):
        for turn in range(rng.randrange(1, 12)):
            number = None if rng.random() < 0.05 else turn + rng.randrange(2)
            rows.append((conv, number, rng.choice(roles), f"{rng.randrange(9)} {rng.choice(texts)}" if rng.random() < 0.7 else rng.choice(texts)))
    return [*rows, *rows[:20], (None, 0, "user", "Lost."), (None, 1, "assistant", "Found.")]


def test_report_equals_a_search_over_all_edits(spark):
    rows = _rows()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as fault", "'x' as known")
    by_conversation: dict = {}
    for conv, *row in rows:
        by_conversation.setdefault(conv, []).append(row)
    got = {r.conv_id: tuple(r)[1:] for r in cr.report(frame.repartition(5)).collect()}
    assert got == {conv: _plain(turns) for conv, turns in by_conversation.items()}
    assert cr.report(frame.limit(0)).count() == 0


def test_repaired_conversations_are_sound_and_need_no_edit(spark):
    frame = spark.createDataFrame(_rows(), "conv_id long, turn long, role string, text string")
    repaired = cr.repair(frame)
    shapes: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id or -1, r.position)):
        shapes[r.conv_id] = shapes.get(r.conv_id, "") + r.role[0]
    assert shapes and all(SOUND.fullmatch(s) for s in shapes.values())


def test_a_long_conversation_waits_on_disk(spark, monkeypatch):
    monkeypatch.setattr(cr, "IN_MEMORY", 1000)
    steps = cr.EditSteps()
    long, rng = cr._Conversation(1, steps), random.Random(8)
    rows = [(i, rng.choice(["user", "assistant", "tool"]), f"text {i}.") for i in range(3000)]
    for turn, role, text in rows:
        long.add(turn, 0, role, text)
    audit, edited = long.close()
    digest = sha256("\n".join(f"{role}:{text}" for _, role, text in edited).encode()).hexdigest()
    assert (long.cost, audit, digest) == _plain(rows)[-3:]
