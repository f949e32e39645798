"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Rows are dealt by conversation and sorted by turn, so a task
sees each conversation as a stream, whatever its length.  A dynamic program
reads that stream row by row: for each of four states it knows the cheapest
edits that lead there.  Costs are kept relative to the cheapest state and edit
histories by their order alone, which leaves a small number of situations.  A
step from one situation to the next is worked out once and then looked up.

What a row leaves behind is the number of its step, two bytes, from which the
edits are read backwards once the conversation ends.  Texts and steps wait in
memory, and on the task's own disk when a conversation is very long.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
REROLE, DELETE, INSERT, TRUNCATED_KEPT = 1, 2, 5, 5
# From any state, two inserts and one delete lead to all that another state can still reach.
HOPELESS = 2 * INSERT + DELETE
IN_MEMORY = 8 << 20  # bytes of one conversation's texts, and of its steps
ROWS_OUT = 5_000

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
AFTER = (USER, USER, ASSISTANT, USER)  # where the one user or assistant turn that fits next leads
ROLE = {USER: "user", ASSISTANT: "assistant"}
TO_END = ("", "II", "I", "")  # inserts that complete a conversation in each state


class EditSteps:
    """Steps between situations, each worked out when it first occurs.

    A situation has for each state None, or the cost above the cheapest state
    and the place of the state's edits among all states' edits in ASCII order.
    A state too dear ever to win is None, so there are few situations.
    """

    def __init__(self):
        self.situations = [((0, 0), None, None, None)]
        self.number = {self.situations[0]: 0}
        self.known: dict[tuple, int] = {}
        self.steps: list[tuple] = []  # next situation, cost, and for each state (state before, letters)
        self.textless: set[int] = set()  # steps of rows that must go

    def step(self, situation: int, must_go: bool, truncated: bool, initial: str) -> int:
        key = (situation, must_go, truncated, initial if initial in ("s", "u", "a") else "")
        found = self.known.get(key)
        if found is None:
            found = self.known[key] = len(self.steps)
            self.steps.append(self._work_out(*key))
            if must_go:
                self.textless.add(found)
        return found

    def _work_out(self, situation: int, must_go: bool, truncated: bool, initial: str) -> tuple:
        best: list[tuple | None] = [None] * 4
        for before, entry in enumerate(self.situations[situation]):
            if entry is None:
                continue
            (cost, place), state = entry, before
            for inserts in ("", "I", "II"):
                ways = [("D", state, DELETE)]
                if not must_go:
                    extra = TRUNCATED_KEPT if truncated else 0
                    ways.append(("R", AFTER[state], REROLE + extra))
                    if (state, initial) in KEPT:
                        ways.append(("K", KEPT[state, initial], extra))
                for letter, to, price in ways:
                    way = (cost + INSERT * len(inserts) + price, place, inserts + letter, before)
                    if best[to] is None or way < best[to]:
                        best[to] = way
                state = AFTER[state]
        least = min(way[0] for way in best if way)
        best = [way if way and way[0] - least <= HOPELESS else None for way in best]
        order = sorted(way[1:3] for way in best if way)
        after = tuple(way and (way[0] - least, order.index(way[1:3])) for way in best)
        if after not in self.number:
            self.number[after] = len(self.situations)
            self.situations.append(after)
        return self.number[after], least, tuple(way and (way[3], way[2]) for way in best)

    def end(self, situation: int) -> tuple[int, str, int]:
        """Cost of the cheapest complete conversation, the letters still missing, and the state before them."""
        ways = [(e[0] + INSERT * len(TO_END[s]), e[1], TO_END[s], s) for s, e in enumerate(self.situations[situation]) if e]
        cost, _, letters, state = min(ways)
        return cost, letters, state


class _Conversation:
    """One conversation while its rows come in."""

    def __init__(self, conv_id: int | None, steps: EditSteps):
        self.conv_id, self.steps = conv_id, steps
        self.situation = self.cost = self.rows = self.illegal = self.distinct = 0
        self.faults = [0, 0, 0, 0]
        self.first = self.last = None
        self.initial = ""
        self.texts = SpooledTemporaryFile(IN_MEMORY)
        self.trail = SpooledTemporaryFile(IN_MEMORY)

    def add(self, turn: int | None, fault: int, role: str, text: str) -> None:
        initial = role[:1]
        self.illegal += self.rows > 0 and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        self.faults[fault] += 1
        must_go = fault in (BLANK, DUPLICATE)
        step = self.steps.step(self.situation, must_go, fault == TRUNCATED, initial)
        self.situation, cost, _ = self.steps.steps[step]
        self.cost += cost
        self.rows += 1
        self.trail.write(struct.pack("<H", step))
        if not must_go:
            for part in (role.encode(), text.encode()):
                self.texts.write(struct.pack("<I", len(part)))
                self.texts.write(part)

    def close(self) -> tuple[str, Iterator[tuple[str, str, str]]]:
        """All edits' letters, and the edited turns as (letter, role, text)."""
        cost, letters, state = self.steps.end(self.situation)
        self.cost += cost
        backwards = [letters[::-1]]
        block = IN_MEMORY // 2
        for start in range((self.rows - 1) // block * block if self.rows else -1, -1, -block):
            self.trail.seek(2 * start)
            for step in reversed(array("H", self.trail.read(2 * block))):
                state, letters = self.steps.steps[step][2][state]
                backwards.append(letters if len(letters) == 1 else letters[::-1])
        audit = "".join(backwards)[::-1]
        return audit, self._edited(audit)

    def _edited(self, audit: str) -> Iterator[tuple[str, str, str]]:
        self.texts.seek(0)
        self.trail.seek(0)
        state = EMPTY
        for letter in audit:
            if letter == "I":
                state = AFTER[state]
                yield letter, ROLE[state], ""
                continue
            (step,) = struct.unpack("<H", self.trail.read(2))
            if step in self.steps.textless:
                continue
            role, text = (self.texts.read(struct.unpack("<I", self.texts.read(4))[0]).decode() for _ in range(2))
            if letter == "K":
                state = KEPT[state, role[:1]]
                yield letter, role, text
            elif letter == "R":
                state = AFTER[state]
                yield letter, ROLE[state], text
        self.texts.close()
        self.trail.close()


def _streams(turns: DataFrame) -> DataFrame:
    """Rows with their first fault, each conversation together and in order.

    One shuffle deals rows by conversation; finding repeats and ordering turns are sorts inside its partitions.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text"), F.lit(" ")).alias("text"),
    )
    # By a key of its own: a partitioning by conv_id left by an earlier join may have been split or merged since.
    rows = rows.withColumn("key", F.xxhash64("conv_id")).repartition("key")
    same = Window.partitionBy("key", "conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(0)
    )
    return (
        rows.withColumn("fault", fault)
        .sortWithinPartitions(F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "text")
        .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"), "fault", "role", "text")
        .withColumn("known", F.col("conv_id").isNotNull())
        .withColumn("conv_id", F.coalesce("conv_id", F.lit(0)))
    )


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[_Conversation]:
    """Conversations one after the other; one may begin in one batch and end many batches later."""
    steps, current, key = EditSteps(), None, None
    for frame in frames:
        columns = [frame[c].tolist() for c in ("conv_id", "known", "turn", "numbered", "fault", "role", "text")]
        for conv_id, known, turn, numbered, fault, role, text in zip(*columns):
            if current is None or (conv_id, known) != key:
                if current:
                    yield current
                key = (conv_id, known)
                current = _Conversation(conv_id if known else None, steps)
            current.add(turn if numbered else None, fault, role, text)
    if current:
        yield current


def _framed(rows: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield pd.DataFrame(held, columns=names, dtype=object)
            held = []
    if held:
        yield pd.DataFrame(held, columns=names, dtype=object)


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: conv_id, position (from 0), edit, role, text.

    ``turns`` has conv_id, turn, role and text; other columns are not looked
    at.  Rows are taken by turn, null first, equal ones by role and text.  A
    null role or text is one space, thus a role that fits nowhere or a blank
    text.  A row is blank without a character other than ASCII white space, a
    duplicate if role and text stood earlier in its conversation, truncated if
    its last such character is none of ``. ! ?``.

    Edits are Keep, Rerole to user or assistant (1), Delete (2, required for
    blank and duplicate rows) and Insert an empty user or assistant turn (5);
    a truncated row that is not deleted costs 5 more.  The cheapest edits are
    taken, of equally cheap ones those whose initials come first in ASCII
    order.  Rows without a conv_id form one conversation.
    """

    def run(frames):
        def rows():
            for conversation in _conversations(frames):
                for position, (letter, role, text) in enumerate(conversation.close()[1]):
                    yield conversation.conv_id, position, letter, role, text

        return _framed(rows(), ["conv_id", "position", "edit", "role", "text"])

    return _streams(turns).mapInPandas(run, "conv_id long, position long, edit string, role string, text string")


def report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what ``repair`` does about it, one row for each.

    conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated rows, each row counted by its first fault; illegal
    (neighbouring turns whose roles do not follow each other); cost and audit
    (initials of the edits in order); repaired_sha256 of the repaired turns,
    each as ``role:text``, joined by line breaks.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(frames):
        def rows():
            for c in _conversations(frames):
                audit, edited = c.close()
                digest, joint = sha256(), b""
                for _, role, text in edited:
                    digest.update(joint + f"{role}:{text}".encode())
                    joint = b"\n"
                gaps = c.last - c.first + 1 - c.distinct if c.distinct else 0
                yield c.conv_id, gaps, *c.faults[1:], c.illegal, c.cost, audit, digest.hexdigest()

        return _framed(rows(), ["conv_id", *counts, "audit", "repaired_sha256"])

    return _streams(turns).mapInPandas(run, f"conv_id long, {' long, '.join(counts)} long, audit string, repaired_sha256 string")
