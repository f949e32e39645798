"""Vector search against plain matrix products."""

from __future__ import annotations

import numpy as np

from tallyspark.llm import vector_topk


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(0, 0.3, 16).astype("float32").tolist() for i in range(300)}
    vectors |= {301: vectors[0], 302: vectors[0], 320: [float("nan")] * 16, 340: None, 360: [None] * 16, 380: [0.0] * 16}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").selectExpr("*", "1 as x", "2 as score")
    sound = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v in vectors.items() if v and v[0] is not None and np.isfinite(v).all()}
    want = set()
    for q in (i for i in sound if i % 20 == 0):
        best = sorted((-int(sound[q] @ x), i) for i, x in sound.items() if i != q)[:20]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, vector_topk.search_sample(frame).collect())) == want
    whole = vector_topk.quantise(frame)
    cut = vector_topk.search(whole, whole.filter("vec_id % 20 = 0"), block_rows=37, block_queries=3)
    assert set(map(tuple, cut.collect())) == want
    assert vector_topk.search_sample(frame.limit(0)).count() == 0
