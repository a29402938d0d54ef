"""Nearest neighbours against brute force on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from ranklane.llm import neighbours


def test_recall_and_scores(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 3000)] + 0.7 * rng.normal(size=(3000, 16))).tolist()
    vectors[100:160] = [vectors[100]] * 60
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 1.0]]
    rows = [*enumerate(vectors), *[(3000 + i, v) for i, v in enumerate(odd)], (None, vectors[0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("shard", F.lit("clash"))
    index = neighbours.build_index(df, shard_rows=900)
    got = {}
    for r in neighbours.nearest(index, df.where("vec_id % 20 = 0 or vec_id >= 3000")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    v = np.array(vectors)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 20):
        score = v @ v[q]
        want = [i for i in np.lexsort((np.arange(3000), -score.round(12))) if i != q][:5]
        own = sorted(got[q])
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5] and q not in [i for _, i, _ in own]
        assert all(abs(score[i] - s) < 1e-12 for _, i, s in own)
        hits += len(set(want) & {i for _, i, _ in own})
    assert hits / 750 >= 0.95
    assert [i for _, i, _ in sorted(got[120])] == [100, 101, 102, 103, 104]
    assert got[3006][0][1] == 3007 and len(got[3006]) == 1
    assert set(got) == {*range(0, 3000, 20), 3006, 3007}


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(neighbours.build_index(none), none).count() == 0
