"""Line quality: exact marginals by brute force, held-out documents and odd rows, on made-up texts."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from ranklane.llm import quality as Q


def test_marginals_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    doc = np.repeat([0, 1, 2], [4, 1, 3])
    emit, stay = rng.normal(size=8), rng.normal(size=(2, 2))
    got = Q._good(*Q.Chains(doc).sums(emit, stay))
    for d in range(3):
        own = emit[doc == d]
        chance, total = np.zeros(len(own)), 0.0
        for labels in itertools.product([0, 1], repeat=len(own)):
            way = np.exp(sum(e for e, y in zip(own, labels) if y) + sum(stay[a, b] for a, b in zip(labels, labels[1:])))
            chance, total = chance + way * np.array(labels), total + way
        assert np.allclose(got[doc == d], chance / total)


def test_lines_and_features():
    lines = Q.Lines([b"Ab cd cd\n\n  x!! ", None, b"", "éß 12".encode()])
    assert lines.doc.tolist() == [0, 0, 0, 1, 2, 3] and lines.chars.tolist() == [8, 0, 6, 0, 0, 5]
    upper, digits, again, distinct = lines.features[:, [2, 3, 6, 7]].T
    assert upper[0] == 1 / 8 and digits[5] == 2 / 5 and again[0] == 1 / 3 and distinct[0] == 2 / 3 and not lines.features[[1, 3, 4]].any()
    assert Q.Lines([]).features.shape[0] == 0


def line(rng, good):
    words = ["".join(rng.choices(["ka", "lo", "mi", "ta", "né"], k=rng.randrange(1, 4))) for _ in range(rng.randrange(4, 15))]
    return " ".join(words).capitalize() + "." if good else rng.choice([" | ".join(words), " ".join([words[0]] * 12), "!! ".join(words).upper()])


def test_held_out_documents(spark):
    """Bad documents are partly clean, good ones have one bad line in many."""
    rng = random.Random(12)
    rows = []
    for i in range(600):
        good = i % 3 > 0
        lines = [line(rng, True) for _ in range(rng.randrange(1, 12))]
        lines += [line(rng, False) for _ in range(1 if good and len(lines) > 8 else 0 if good else len(lines) + 1)]
        rows.append((i, "\n".join(lines), int(good)))
    rows += [(1000, None, None), (1001, "", None), (1002, "\n\n", None), (1003, "Ka lo mi ta né.\n" * 40_000, None), (1004, rows[0][1], None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("predicted", F.lit("clash"))
    model = Q.learn_quality(df, df.where("doc_id < 400").select("doc_id", "quality"))
    got = {r.doc_id: r for r in Q.score_quality(df, model).collect()}
    assert sum(got[i].predicted == got[i].quality for i in range(400, 600)) >= 190
    assert all(0 <= r.score <= 1 and r.n_lines >= 1 and r.n_bad_lines <= r.n_lines for r in got.values())
    assert got[1000].score == got[1001].score and got[1002].n_lines == 3 and got[1004].score == got[0].score
    assert got[1003].n_lines == 40_001
    assert Q.learn_quality(df, df.where("quality = 1")) is None
    assert {r.score for r in Q.score_quality(df.limit(3), None).collect()} == {0.0}
    assert Q.score_quality(df.limit(0), model).count() == 0
