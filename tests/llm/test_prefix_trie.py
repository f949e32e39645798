"""The trie of conversation beginnings against a dictionary of prefixes.  All turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from tallyspark.llm.prefix_trie import prefix_trie


def _plain(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p for q in members if len(q) == len(p) + 1)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ended = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        digest = sha256(",".join(map(str, ended)).encode()).hexdigest()
        out.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children), len(leaves), saved, digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowded,shard_rows", [(1000, 500_000), (3, 5)])
def test_trie_equals_a_dictionary_of_prefixes(spark, crowded, shard_rows):
    rng = random.Random(2)
    conversations = {}
    for conv in range(120):
        first = [("system", "")] if conv % 3 else [("user", "Same start é")]
        conversations[conv * 3] = [*first, *((rng.choice(["user", "assistant"]), rng.choice(["a", "bb", ""])) for _ in range(rng.randrange(5)))]
    for conv in range(40):
        conversations[1000 + conv] = [("user", "copy"), ("assistant", "of copies")]
    rows = [(c, i or None, role, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], "conv_id long, turn long, role string, text string")
    conversations |= {5000: [], 5001: []}
    ids = spark.createDataFrame([(5000,), (5001,), (0,)], "conv_id long")
    got = prefix_trie(frame.selectExpr("*", "1 as node", "2 as depth").repartition(4), ids, crowded, shard_rows)
    assert sorted(map(tuple, got.collect()), key=str) == _plain(conversations)
    assert prefix_trie(frame.limit(0)).count() == 0
