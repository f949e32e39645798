"""Find passwords, keys and tokens in text.

Three kinds have a known form.  Others are told by their randomness: within a
candidate string, a window slides over the characters of one class, and its
Shannon entropy is kept up to date by the counts of the one character that
leaves and the one that enters.  Known harmless parts are left out.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.spans import spans

VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Kind, pattern; in the order in which spans with the same start are listed.
KNOWN = (
    ("assign", ASSIGNED + VALUE),
    ("access", r"AKIA[A-Z0-9]{14,}"),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)
LEAST_VALUE = 12
PART = 128  # characters over which a window slides at once
# Character class, window, and the bits per character from which its strings count as random: with a digit, and without.
# Words joined by signs come close to random letters, so strings with signs but no digit need more.
CLASSES = (
    ("[0-9A-F]", 24, 3.2, 3.2),
    ("[A-Za-z0-9+/_-]", 24, 3.9, 4.1),
    ("[A-Za-z0-9]", 16, 3.5, 3.6),
)
# Parts of candidates that are no secrets: identifiers, digests named as such, and words with a placeholder in them.
ALLOWED = (
    r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}",
    r"^sha(?:256-[A-Za-z0-9+/_-]{43}|384-[A-Za-z0-9+/_-]{64}|512-[A-Za-z0-9+/_-]{86})",
    r"(?i:[A-Z0-9]*(?:example|sample|dummy|placeholder|changeme|0123456789|abcdefgh)[A-Z0-9]*)",
)


def highest_entropy(text: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    Finding a character takes as long as its place is far from the start, so a
    long text is cut into parts that overlap by less than a window.
    """
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    following = F.slice(parts, F.lit(2), F.size(parts))
    whole = F.zip_with(parts, following, lambda part, rest: F.concat(part, F.coalesce(F.substring(rest, 1, window - 1), F.lit(""))))
    return F.coalesce(F.array_max(F.transform(whole, lambda part: _part_entropy(part, window))), F.lit(0.0))


def _part_entropy(text: Column, window: int) -> Column:
    """The same for one part; every step counts only the character that leaves and the one that enters."""
    # What the n-th occurrence of a character adds to the sum of n * log2(n).
    weights = [n * log2(n) if n else 0.0 for n in range(window + 1)]
    added = F.array(*[F.lit(b - a) for a, b in zip(weights, weights[1:])])
    entropy = lambda total: F.lit(log2(window)) - total / window

    def slide(state: Column, i: Column) -> Column:
        full = i > window
        inside = F.substring(text, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        others = lambda char: F.char_length(F.replace(inside, char, F.lit("")))
        enters, leaves = F.substring(text, i, F.lit(1)), F.substring(text, i - window, F.lit(1))
        before = F.least(i - 1, F.lit(window)) - others(enters) - F.when(full & (enters == leaves), 1).otherwise(0)
        less = F.when(full, F.element_at(added, F.lit(window) - others(leaves))).otherwise(0.0)
        best = F.when(full, F.greatest(state["best"], entropy(state["total"]))).otherwise(0.0)
        return F.struct((state["total"] - less + F.element_at(added, before + 1)).alias("total"), best.alias("best"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    last = lambda state: F.greatest(state["best"], entropy(state["total"]))
    return F.when(F.char_length(text) >= window, F.aggregate(F.sequence(F.lit(1), F.char_length(text)), start, slide, last)).otherwise(0.0)


def _random(text: Column, known: Column, allowed: tuple[str, ...], chars: str, window: int, least: float, least_plain: float) -> Column:
    """Spans of strings of one character class that no known span touches and that are random beside their allowed parts."""

    def random(part: Column) -> Column:
        enough = F.when(part.rlike("[0-9]"), least).otherwise(least_plain)
        return (F.char_length(part) >= window) & (highest_entropy(part, window) >= enough)

    def kept(x: Column) -> Column:
        free = ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
        parts = F.split(x["text"], "|".join(allowed), -1) if allowed else F.array(x["text"])
        return free & F.exists(parts, random)

    return F.filter(spans(text, rf"(?<!{chars}){chars}{{{window},}}"), kept)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """doc_id and secrets, an array of start, order, end and kind, by start, of every whole text.

    Kinds are assign, access, hex and random; places count characters, the end
    is exclusive.  One row per input row; a null or empty text has an empty
    array; a null doc_id stays null; other columns are not looked at.
    """
    text = F.col("text")

    def listed(found: Column, order: int, kind: str) -> Column:
        return F.transform(
            found, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    long_value = lambda x: F.char_length(F.regexp_replace(x["text"], "^" + ASSIGNED, "")) >= LEAST_VALUE
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", *[spans(text, pattern).alias(kind) for kind, pattern in KNOWN])
    rows = rows.withColumn("assign", F.filter("assign", long_value))
    known = F.concat(*[listed(F.col(kind), i, kind) for i, (kind, _) in enumerate(KNOWN)])
    rows = rows.select("doc_id", "text", known.alias("known"))
    for one in CLASSES:  # what one class has found is known to the next
        found = listed(_random(text, F.col("known"), allowed, *one), len(KNOWN), "random")
        rows = rows.select("doc_id", "text", F.concat("known", found).alias("known"))
    return rows.select("doc_id", F.array_sort("known").alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of every document as counts by known kind, a digest of the known spans, and the list of all."""

    def line(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    known = F.filter("secrets", lambda x: x["order"] < len(KNOWN))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind, _ in KNOWN]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(line(known), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"))
