"""Nearest neighbours equal a full comparison in double precision."""

from __future__ import annotations

import numpy as np

from orderlake.llm import neighbours


def test_equals_brute_force(spark, monkeypatch):
    for name in ("QUERY_BLOCK", "CANDIDATE_BLOCK"):
        monkeypatch.setattr(neighbours, name, 40)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # equal vectors: ties go to the smaller id
    vectors[200] = vectors[201] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [float("inf")] * 16), (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "2 as block")
    got = {}
    for r in neighbours.nearest(df.where("vec_id % 10 = 0 or vec_id > 899"), df).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact = vectors.astype(float)
    exact /= np.sqrt((exact ** 2).sum(axis=1, keepdims=True))
    assert set(got) == set(range(0, 300, 10))
    for q, found in got.items():
        scores = np.round(exact @ exact[q], 12)
        scores[q] = -9
        best = np.lexsort((np.arange(300), -scores))[:5]
        assert [found[k][0] for k in range(1, 6)] == best.tolist()
        assert np.allclose([found[k][1] for k in range(1, 6)], scores[best])


def test_few_and_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(df, df).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
