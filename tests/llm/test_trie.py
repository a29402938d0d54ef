"""The conversation trie against one built in plain Python, on made-up turns."""

import hashlib
import random

from pyspark.sql import functions as F

from ranklane.llm import trie


def nodes_of(talks):
    """All nodes of conversations, given as pairs of a key and a list of (role, text)."""
    members, ends = {}, {}
    for key, turns in talks:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(key)
        ends.setdefault(tuple(turns), []).append(key)
    out = []
    for path, keys in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        children = {p for p in below if len(p) == len(path) + 1}
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        sha = hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        out.append((min(keys), len(path), min(members[path[:-1]]) if path else None, len(keys), len(children), leaves, saved, sha))
    return sorted(out, key=str)


def check(spark, talks, partitions=None):
    df = spark.createDataFrame(talks, "conv_id long, turns array<struct<role string, text string>>").withColumn("depth", F.lit("clash"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many borders between partitions
    try:
        got = sorted([tuple(r) for r in trie.prefix_trie(df).collect()], key=str)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == nodes_of([(k, [(r or "", t or "") for r, t in turns or []]) for k, turns in talks if k is not None])


def test_shared_openings(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE", 3)
    rng = random.Random(13)
    talks = [(i * 3 - 50, [("user" if d % 2 else "system", rng.choice(["a", "bé", "ccc🙂"]) * rng.randrange(1, 3)) for d in range(rng.randrange(6))]) for i in range(300)]
    talks += [(2000 + i, [("user", "same"), ("assistant", "again")]) for i in range(150)]  # a hot path over several partitions
    talks += [(5000, None), (5001, []), (None, [("user", "no key")]), (5002, [(None, None), ("", "")]), (7, talks[19][1])]
    check(spark, talks)


def test_few_conversations(spark):
    check(spark, [])
    check(spark, [(4, [])])
    check(spark, [(4, [("user", "x" * 300_000)] * 40)])
    check(spark, [(1, [("us", "er")]), (2, [("u", "ser")])])


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "late"), (1, None, None, "first"), (1, 0, "a", None), (2, 5, "z", "only"), (1, 2, "a", "early")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in trie.in_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), "conv_id").collect()}
    assert got == {1: [("", "first"), ("a", ""), ("a", "early"), ("b", "late")], 2: [("z", "only")]}
