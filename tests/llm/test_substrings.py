"""Removal of repeated passages against brute force on small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from ranklane.llm import substrings


def brute(docs, length):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, ws in split:
        for s in range(len(ws) - length + 1):
            w = tuple(ws[s : s + length])
            first[w] = min(first.get(w, i), i)
    out = []
    for i, ws in split:
        gone = {s + k for s in range(len(ws) - length + 1) if first[tuple(ws[s : s + length])] < i for k in range(length)}
        out.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    shared = [[f"s{rng.randrange(30)}" for _ in range(rng.choice([12, 13, 14, 40]))] for _ in range(12)]
    docs = [(0, None), (1, ""), (2, " \n "), (3, "a " * 40), (4, "a " * 13), (5, "a b " * 14)]
    for i in range(6, 160):
        parts = [rng.choice([rng.choice(shared), [f"w{rng.randrange(40)}" for _ in range(rng.randrange(20))]]) for _ in range(rng.randrange(6))]
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    docs += [(20, docs[30][1]), (30, docs[20][1]), (30, docs[30][1]), (900, docs[40][1])]
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"n_removed": F.lit("clash"), "block": F.lit(1), "lang": F.lit(None).cast("string")})
    out = substrings.remove_repeats(df.repartition(5))
    assert out.columns == ["doc_id", "text", "block", "lang", "n_words", "n_removed"]
    got = sorted((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in out.collect())
    want = [(i, n, m, " ".join(t.split())) for i, n, m, t in brute(docs, 13)]
    assert got == sorted(want)
    assert sum(r[2] for r in got) > 500
    kept = {(r.doc_id, r.text) for r in out.where("n_removed = 0").collect()}
    assert kept <= set(docs)


def test_null_keys_come_last(spark):
    text = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(None, text), (5, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeats(df).collect()) == [(0, 20), (0, 20), (5, 0)]


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
