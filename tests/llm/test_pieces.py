"""Sampled segmentations: exact round trips, and the right distribution on made-up texts."""

import itertools
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ranklane.llm import pieces as P

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  two  spaces ", "Hello world", "a\nb\tc", "▁literal ▁", "é🙂 漢字", "x" * 300, "the " * 50]


def test_round_trip(spark):
    df = spark.createDataFrame([*enumerate(TEXTS), (None, "null key"), (4, "Hello world")], "doc_id long, text string").withColumn("pieces", F.lit("clash"))
    out = P.sample_pieces(df, MODEL, k=3)
    assert out.columns == ["doc_id", "sample", "pieces", "log_prob", "inclusion", "restored"]
    rows = P.decode_pieces(out, MODEL).collect()
    for r in rows:
        assert r.text == ("null key" if r.doc_id is None else TEXTS[r.doc_id] or "")
        assert r.log_prob <= 0 and 0 < r.inclusion <= 1 and r.restored
    for i, text in enumerate(TEXTS):
        own = [tuple(r.pieces) for r in rows if r.doc_id == i and r.sample <= 3]
        assert len(set(own)) * (2 if text == "Hello world" else 1) == len(own)
        assert len(own) >= 1
    assert P.sample_pieces(df.limit(0), MODEL).count() == 0


def ways(text, pieces):
    """All segmentations of a word with their probabilities, by brute force."""
    text = "▁" + text
    names = {pieces.model.id_to_piece(i): i for i in range(259, pieces.model.get_piece_size())}
    out = {}
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(text)]
        parts = [text[a:b] for a, b in zip(at, at[1:])]
        if all(p in names for p in parts):
            out[tuple(names[p] for p in parts)] = math.exp(sum(pieces.weight[names[p]] for p in parts))
    total = sum(out.values())
    return {w: p / total for w, p in out.items()}


def test_samples_follow_the_lattice_without_replacement():
    pieces = P.Pieces(MODEL)
    a, b = ways("the", pieces), ways("an", pieces)
    chance = {x + y: p * q for (x, p), (y, q) in itertools.product(a.items(), b.items())}
    trials = 6000
    found = P.sample(["the an"] * trials, np.arange(trials) * 7919, pieces, 2)
    first, second = (Counter(tuple(f[i][0].tolist()) for f in found) for i in (0, 1))
    for way, p in chance.items():
        later = sum(q * p / (1 - q) for other, q in chance.items() if other != way)
        assert abs(first[way] / trials - p) < 0.03
        assert abs(second[way] / trials - later) < 0.03
    assert all(abs(math.exp(f[0][1]) - chance[tuple(f[0][0].tolist())]) < 1e-6 for f in found)
    every = P.sample(["an"], np.array([1]), pieces, len(b) + 3)[0]
    assert len(every) == len({tuple(w[0].tolist()) for w in every})
    assert {tuple(w[0].tolist()) for w in every} == set(b)
    word = ways("station", pieces)
    for k in (len(word) - 1, len(word)):  # down to the rarest
        found = P.sample(["station"], np.array([3]), pieces, k)[0]
        assert len(found) == k == len({tuple(w[0].tolist()) for w in found}) and {tuple(w[0].tolist()) for w in found} <= set(word)


def test_decoding_agrees_with_the_model(spark):
    """Any pieces decode as the model decodes them, controls and unknown ones included."""
    pieces = P.Pieces(MODEL)
    rng = np.random.default_rng(2)
    lists = [pieces.model.encode(t) for t in TEXTS if t] + [rng.integers(259, 32000, 30).tolist() for _ in range(200)] + [[1, 450, 2], [450, 0, 450], []]
    assert [t.decode() for t in pieces.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()] == [pieces.model.decode(i) for i in lists]


def test_samples_do_not_depend_on_other_texts():
    pieces = P.Pieces(MODEL)
    alone = P.sample(["some words here"], np.array([5]), pieces, 3)[0]
    among = P.sample(["other", "some words here", None], np.array([1, 5, 2]), pieces, 3)[1]
    assert [w[0].tolist() for w in alone] == [w[0].tolist() for w in among]


def test_the_largest_random_number_still_draws_a_piece():
    class Largest:
        """Made up for the test: it always draws the double just below one, which single precision rounds to one."""

        def random(self):
            return float(np.nextafter(1, 0))

    pieces = P.Pieces(MODEL)
    lattices = P.Lattices(["the", "station", "zqzqj", "x" * 300], pieces)
    for cell, size in enumerate(lattices.size):
        ids = lattices.draw_one(cell, Largest())
        assert min(ids) >= 0 and sum(len(pieces.model.id_to_piece(i)) for i in ids) == size
