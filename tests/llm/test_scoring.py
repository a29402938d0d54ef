"""Language-model scores: exact counts, proper probabilities and held-out gain on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ranklane.llm import scoring


def texts(rng, n):
    """Two made-up languages, so that the word before says much about the next."""
    words = [[f"{rng.choice('abcdef')}{rng.randrange(60)}{end}" for _ in range(80)] for end in ("ar", "ou")]
    return [" ".join(rng.choices(words[i % 2], [1 / (k + 1) for k in range(80)], k=rng.randrange(1, 60))) for i in range(n)]


def test_counts_and_held_out_gain(spark):
    rng = random.Random(6)
    docs = [(None, True), ("", False), (" \n ", None), ("UNSEEN É", False)] + [(t, i % 5 > 0) for i, t in enumerate(texts(rng, 600))]
    df = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(docs)], "doc_id long, text string, learn boolean").withColumns({"score": F.lit("clash"), "bucket": F.lit(1)})
    got = {r.doc_id: r for r in scoring.score_texts(df.repartition(4)).collect()}
    split = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t, _ in docs]
    count = Counter(w for ws, (_, learn) in zip(split, docs) if learn for w in ws)
    n, v = sum(count.values()), len(count)
    for i, ws in enumerate(split):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in count for w in ws), n)
        assert math.isclose(got[i].base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
    held = [i for i, (_, learn) in enumerate(docs) if not learn]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) + 0.1 * sum(got[i].n_tokens for i in held)


def test_probabilities_of_a_context_add_up_to_one():
    rng = np.random.default_rng(7)
    contexts, words, buckets = 3, 50, 4
    hashes = np.sort(rng.integers(0, 1 << 63, words, np.uint64) * np.uint64(2))
    context, word = np.divmod(np.arange(words * contexts), words)
    base = {"words": hashes, "ends": np.concatenate((context, word)), "customers": rng.poisson(rng.exponential(5, words * contexts))}
    base["customers"][:3] = 1, 0, 100_000
    tables, parent = np.minimum(base["customers"], 1), (0.0, 0.0)
    for step in range(5):
        rest = scoring.Restaurants(base, [scoring.add_up([sent])[0] for _, sent in scoring.tell_words(base, tables, parent, [0, step], buckets)])
        unseen = (rest.distinct + 1 - words) * rest.parent_new / (scoring.STRENGTH + rest.all_tables)
        for c in range(contexts):
            own = context == c
            share = (scoring.STRENGTH + rest.discount * tables[own].sum()) / (scoring.STRENGTH + base["customers"][own].sum())
            assert abs(rest.probabilities(tables)[own].sum() + share * unseen - 1) < 1e-9
        tables, parent = rest.sweep([0, step]), (rest.parent_new, rest.parent_discount)
        assert ((tables > 0) == (base["customers"] > 0)).all() and (tables <= base["customers"]).all()


def test_every_word_is_a_context_of_its_own(spark):
    """Each of 300 made-up words has one follower; all share their last two letters."""
    rng = random.Random(9)
    follower = {f"a{i}xx": f"b{rng.randrange(300)}yy" for i in range(300)}
    texts = [" ".join(f"{w} {follower[w]}" for w in rng.choices(list(follower), k=40)) for _ in range(400)]
    df = spark.createDataFrame([(t, i % 5 > 0) for i, t in enumerate(texts)], "text string, learn boolean")
    held = scoring.score_texts(df).where("not learn").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert held > -1.5  # half of the words are certain, the others one of 300


def test_seating_matches_one_by_one_seating():
    rng = np.random.default_rng(8)
    n, new, discount, trials = 400, 3.0, 0.6, 3000
    fast = scoring.seat(np.full(trials, n), np.full(trials, new), discount, rng).mean()
    tables = np.ones(trials)
    for seated in range(1, n):
        tables += rng.random(trials) < new / (new + seated - discount * tables)
    assert abs(fast - tables.mean()) < 0.04 * tables.mean()


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    row = scoring.score_texts(df).first()
    assert row.n_known == 0 and row.train_tokens == 0 and math.isfinite(row.score)
    assert scoring.score_texts(df.limit(0)).count() == 0


def test_pairs_travel_with_each_context_once():
    rng = np.random.default_rng(4)
    context = np.sort(rng.integers(0, 50, 1001).astype(np.uint64))
    word, seen = rng.integers(0, 1 << 63, 1001).astype(np.uint64), rng.integers(0, 1 << 32, 1001).astype(np.uint32)
    sent = scoring._pack_pairs(context, word, seen)
    assert len(sent) < 13 * 1001
    for got, want in zip(scoring._unpack_pairs(sent), (context, word, seen)):
        assert np.array_equal(got, want)


def test_bytes_are_set_apart_and_put_together():
    rng = np.random.default_rng(6)
    for kind in ("<i8", "<u4", ">u2"):
        for numbers in (rng.integers(0, 1 << 15, 1001).astype(kind), np.zeros(0, kind)):
            apart = scoring._apart(numbers)
            assert apart == numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
            assert np.array_equal(scoring._together(np.frombuffer(apart, np.uint8), kind), numbers)


def test_coins_are_draws_of_a_binomial():
    odds = np.append(np.random.default_rng(7).random(5000), [0.5, 1.0])
    coins = scoring._coins(odds, np.random.default_rng(8))
    assert np.array_equal(coins, np.random.default_rng(8).binomial(1, odds))
