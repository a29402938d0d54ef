import numpy as np
import pytest
from ranklane.functions import towers as tw
from ranklane.operators import retrieval as rt


def test_embedding_candidates_match_brute_force(spark):
    # Made-up vectors for the test, with one duplicated item vector to force a tie.
    rng = np.random.default_rng(3)
    items = [(f"i{j:03d}", [float(x) for x in np.round(rng.normal(size=4), 1)]) for j in range(40)]
    items.append(("i999", list(items[5][1])))
    users = [(f"u{u}", [float(x) for x in np.round(rng.normal(size=4), 1)]) for u in range(15)]
    idf = spark.createDataFrame(items, "item_id string, vec array<double>")
    udf_ = spark.createDataFrame(users, "user_id string, vec array<double>")
    for block in (1000, 7):
        got = rt.embedding_candidates(udf_, idf, k=6, block_items=block).collect()
        by_user = {}
        for r in got:
            by_user.setdefault(r["user_id"], []).append((r["rank"], r["item_id"]))
        for u, uv in users:
            scores = sorted(((-float(np.dot(uv, iv)), i) for i, iv in items))[:6]
            want = [i for _, i in scores]
            assert [i for _, i in sorted(by_user[u])] == want


def test_true_ranks_match_brute_force():
    rng = np.random.default_rng(5)
    s = np.round(rng.normal(size=(30, 25)), 1)
    target = rng.integers(0, 25, size=30)
    got = tw.true_ranks(s, target)
    for r in range(30):
        order = sorted(range(25), key=lambda c: (-s[r, c], c))
        assert got[r] == order.index(target[r])
