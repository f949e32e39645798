"""Mix documents of several sources to target shares, repeating as few words as possible.

A document can belong to several sources.  Documents are summed up by the set
of sources that they belong to, which leaves a small flow network: words run
from a source's quota to the sets that hold it, and on through one channel per
repetition, each dearer than the one before.  The cheapest full flow says how
many words of each set the mix takes.  Documents are then taken in a seeded
order until that number is reached.
"""

from __future__ import annotations

import json
from collections import deque
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words in the mix, per word in the corpus
REPEATS = 2
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def size(text: str = "text"):
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, weights: tuple = WEIGHTS, share: float = SHARE, most: float = REPEATS) -> dict:
    """Each source's words in the mix: by weight, but at most ``most`` times its size, the excess shared again.

    Sources in the order of their names, null last, get the weights in turn.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left, open_ = left - sum(out[s] for s in full), open_ - full
    return out


def cheapest_flow(quotas: dict, sets: dict[tuple, int], repeats: int = REPEATS) -> dict[tuple, int]:
    """Words taken from each set of sources, so that quotas are met at the least cost.

    The n-th repetition of a word costs n - 1.  Flow is sent along the cheapest
    open path again and again; a path may take back what an earlier one sent.
    """
    edges: list[list[int]] = []  # to, open capacity, cost; the way back is the edge's neighbour
    at: dict[object, list[int]] = {}
    number = count()

    def link(a, b, room, cost):
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            at.setdefault(x, []).append(next(number))
            edges.append([y, r, c])

    for source, quota in quotas.items():
        link("start", ("source", source), round(quota), 0)
    for members, words in sets.items():
        for source in members:
            link(("source", source), ("set", members), repeats * words, 0)
        for n in range(repeats):
            link(("set", members), ("end", n), words, n)
    for n in range(repeats):
        link(("end", n), "end", repeats * sum(sets.values()), 0)
    while True:
        cost, via, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            x = queue.popleft()
            for e in at.get(x, ()):
                y, room, c = edges[e]
                if room and cost[x] + c < cost.get(y, float("inf")):
                    cost[y], via[y] = cost[x] + c, e
                    queue.append(y)
        if "end" not in via:
            break
        path, x = [], "end"
        while x != "start":
            path.append(via[x])
            x = edges[via[x] ^ 1][0]
        sent = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= sent
            edges[e ^ 1][1] += sent
    return {
        members: sum(edges[e ^ 1][1] for e in at[("set", members)] if edges[e][0][0] == "end" and not e & 1) for members in sets
    }


def words_taken(quotas: dict, sets: dict[tuple, int], repeats: int = REPEATS) -> dict[tuple, int]:
    """``cheapest_flow``, in which only sources that share documents need a search for paths.

    A source whose documents are all its own takes its quota from them, as far as they reach.
    """
    shared = {source for members in sets if len(members) > 1 for source in members}
    alone = {m: min(round(quotas[m[0]]), repeats * words) for m, words in sets.items() if len(m) == 1 and m[0] not in shared}
    return alone | cheapest_flow({s: q for s, q in quotas.items() if s in shared}, {m: w for m, w in sets.items() if m not in alone}, repeats)


def copies(docs: DataFrame, members=None, quotas=targets, seed: int = 0) -> DataFrame:
    """How often the mix takes each row: doc (the row itself), size, copies, source_size and target.

    ``members`` is a column with the array of sources that a row belongs to;
    without it that is ``source`` alone, null being a source of its own.
    ``quotas`` turns {source: size} into {source: words wanted}.  The last two
    columns speak of a row's first source.  The choice depends on seed and
    doc_id only, so reruns agree; rows of one doc_id are taken together, and so
    are rows without one.  Texts without words cost nothing and come along as
    their place in the order has it.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    own = F.array(F.col("source").cast("string")) if members is None else F.array_sort(F.array_distinct(members))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.to_json(own).alias("sources"),
        F.xxhash64(number, F.lit(seed)).alias("draw"),
        number.alias("number"),
        size().alias("size"),
    ).withColumn("bin", F.pmod("draw", F.lit(BINS)).cast("int"))
    binned = rows.groupBy("sources", "bin").agg(F.sum("size").alias("words")).checkpoint()
    found = binned.groupBy("sources").agg(F.sum("words").alias("words")).collect()  # one row for each set of sources
    sets = {tuple(json.loads(r.sources)): r.words for r in found}
    sizes: dict = {}
    for names, words in sets.items():
        for name in names:
            sizes[name] = sizes.get(name, 0) + words
    wanted = quotas(sizes)
    flow = words_taken(wanted, sets)
    plan = []
    for r in found:
        names = tuple(json.loads(r.sources))
        whole, part = divmod(flow[names], r.words) if r.words else (1, 0)
        plan.append((r.sources, whole, part, sizes[names[0]] if names else 0, float(wanted[names[0]]) if names else 0.0))
    spark = docs.sparkSession
    few = F.broadcast(spark.createDataFrame(plan, "sources string, whole int, part long, source_size long, target double"))
    # The bin in which a set's last documents are taken, and the words taken before it.
    order = Window.partitionBy("sources").orderBy("bin")
    last = (
        binned.withColumn("before", F.sum("words").over(order) - F.col("words"))
        .join(few, "sources")
        .filter("before < part and part <= before + words")
        .select("sources", "bin", (F.col("part") - F.col("before")).alias("left"))
    ).collect()  # at most one row for each set
    ends = F.broadcast(spark.createDataFrame([tuple(r) for r in last], "sources string, bin int, left long"))
    inside = Window.partitionBy("sources").orderBy("draw", "number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (
        rows.select("sources", "bin", "draw", "number", "size")
        .join(ends, ["sources", "bin"])
        .withColumn("middle", F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("sources", "bin")
        .agg(F.max(F.when(F.col("middle") <= F.col("left"), F.struct("draw", "number"))).alias("edge"))
    ).collect()
    edges = F.broadcast(
        spark.createDataFrame([(r.sources, r.bin, *(r.edge or (None, None))) for r in edge], "sources string, last_bin int, last_draw long, last_number long")
    )
    taken = F.col("bin") < F.col("last_bin")
    taken |= (F.col("bin") == F.col("last_bin")) & (F.struct("draw", "number") <= F.struct("last_draw", "last_number")) & F.col("last_draw").isNotNull()
    return (
        rows.join(few, "sources")
        .join(edges, "sources", "left")
        .select("doc", "size", (F.col("whole") + F.coalesce(taken, F.lit(False)).cast("int")).alias("copies"), "source_size", "target")
    )


def mix(docs: DataFrame, members=None, quotas=targets, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows taken, those taken twice standing twice, in the columns of ``docs``."""
    chosen = copies(docs, members, quotas, seed).filter("copies > 0")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixture_by_source(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken (words, repeats counted)."""
    chosen = copies(docs)
    return chosen.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
