"""SimHash groups and benchmark passages against brute force on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ranklane.llm import decontaminate, simhash
from ranklane.llm.components import connected_components


def words(rng, n, names=400):
    return [f"w{rng.randrange(names)}" for _ in range(n)]


def groups(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def plain_print(text, k=4):
    ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hs = [xxhash.xxh64_intdigest(" ".join(ws[i : i + k]).encode(), 42) for i in range(max(1, len(ws) - k + 1))] if ws else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hs) * 2 > len(hs))


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one", "É é\u00a0x"]
    for _ in range(25):
        base = words(rng, rng.choice([3, 30, 300]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = "X"
            texts.append(rng.choice([" ", "\n\t"]).join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("print", F.lit("clash"))
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = [plain_print(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    near = [(i, j) for i in range(len(texts)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 4]
    root = groups(len(texts), near)
    assert [got[i].component_id for i in range(len(texts))] == root


def test_close_links_lose_no_group_in_large_files(spark):
    """Thousands of close fingerprints share their blocks, so files are split."""
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(3)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.choice([0, 2, 3]))) & (2**64 - 1) for b in base for _ in range(300)})
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4, file_size=64)
    at = {p: i for i, p in enumerate(signed)}
    got = groups(len(prints), [(at[r.a], at[r.b]) for r in links.collect()])
    want = groups(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 4])
    assert got == want


def test_bit_sliced_pairs_equal_brute_force():
    rng = np.random.default_rng(3)
    for radius in (0, 3, 4, 9):
        sizes = np.array([150, 70, 2, 1])
        prints = np.concatenate([rng.integers(0, 2**64, 1, np.uint64) ^ (np.uint64(1) << rng.integers(0, 64, (n, 4)).astype(np.uint64)).sum(axis=1, dtype=np.uint64) for n in sizes])
        a, b = simhash.close_pairs(prints, sizes, radius)
        of = np.repeat(np.arange(4), sizes)
        want = {(i, j) for j in range(len(prints)) for i in range(j) if of[i] == of[j] and bin(int(prints[i] ^ prints[j])).count("1") <= radius}
        assert set(zip(a.tolist(), b.tolist())) == want and len(a) == len(want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 199), (199, 200)]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 199: 199, 200: 199}


def test_passages_equal_brute_force(spark):
    """Items are planted whole, changed, cut off at a document's end, or not at all."""
    rng = random.Random(4)
    items = [words(rng, n, 5000) for n in (12, 25, 40, 41)] + [["too", "short"]]
    docs = []
    for item in items[:4]:
        end = list(item)
        end[-1] = "other"
        middle = list(item)
        middle[len(item) // 2] = "other"
        for planted in (item, end, middle, item[: len(item) * 9 // 10], item[3:]):
            docs.append(" ".join(words(rng, 30, 5000) + planted + words(rng, 20, 5000)))
        docs.append(" ".join(words(rng, 30, 5000) + item[:-1]))
        docs.append("  ".join(w.upper() + "," for w in item))
    docs += [None, "", "too short", " ".join(words(rng, 3000, 5000))]
    df = spark.createDataFrame([*enumerate(docs), (0, docs[0]), (None, docs[0])], "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    bench = spark.createDataFrame([*enumerate(" ".join(i) for i in items), (99, None)], "item_id long, text string")
    found = decontaminate.find_passages(df, bench)
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found.collect()}

    def shingles(ws):
        return Counter(tuple(ws[i : i + 5]) for i in range(len(ws) - 4))

    want = {}
    for d, text in enumerate(docs):
        ws = re.findall(r"\w+", (text or "").lower())
        for i, item in enumerate(items[:4]):
            b = shingles(item)
            for s in range(len(ws)):
                a = shingles(ws[s : s + len(item)])
                sim = sum((a & b).values()) / sum((a | b).values())
                if sim >= 0.8:
                    want[d, i] = max(want.get((d, i), 0), round(sim, 6))
    assert {k: v for k, v in got.items() if k[0] is not None} == want
    assert {k for k in got if k[0] is None} == {(None, i) for d, i in want if d == 0}
    kept = decontaminate.without_passages(df, found)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(docs)) if i not in {d for d, _ in want}]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(none, bench).count() == 0
