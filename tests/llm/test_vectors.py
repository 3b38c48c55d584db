"""Vector search against brute force, on vectors without structure and on copies."""

from __future__ import annotations

import numpy as np

from pitchline.llm.nearest_vectors import nearest_vectors


def test_recall_and_order(spark):
    x = np.random.default_rng(4).standard_normal((3000, 16))
    x[1000:1400] = x[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for q in range(0, 3000, 50):
        scores = (x * x[q]).sum(1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len({r.vec_id for r in found[q]} & set(best.tolist()))
        assert [(-r.score, r.vec_id) for r in found[q]] == sorted((-r.score, r.vec_id) for r in found[q])
    assert hits >= 0.9 * 600 and set(found) == set(range(0, 3000, 50))
    assert nearest_vectors(vectors.filter("vec_id >= 5000"), vectors).count() == 0
