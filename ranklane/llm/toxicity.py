"""Toxicity by compression distance.

Short windows of a text are compressed twice with zstandard: once with a
dictionary trained on ordinary text, once with that dictionary and phrases typical
of toxic text before it. Both dictionaries are equally long and end alike, so
ordinary windows come out at the same length and toxic ones shorter with the
second. How far and how often they do is turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.llm.blocks import texts_of
from ranklane.llm.common import distinct_sample, text_hash
from ranklane.session import ship_package

WINDOW = 8
SEARCH = {"strategy": zstandard.STRATEGY_LAZY2, "min_match": 4, "search_log": 5, "target_length": 16, "window_log": 17, "chain_log": 16, "hash_log": 15}
_OTHER = re.compile(rb"[^a-z\x80-\xff]+")


def _plain(text: bytes | None) -> list[bytes]:
    return _OTHER.sub(b" ", (text or b"").decode("utf-8", "replace").lower().encode()).split()


def _pieces(text: bytes) -> set[bytes]:
    """The first 5 to 12 bytes of the text's words, each with a space before and after."""
    padded = (b" " + w + b" " for w in set(_plain(text)))
    return {w[:n] for w in padded for n in range(5, min(len(w), 12) + 1)}


def typical_pieces(toxic: list[bytes], ordinary: list[bytes], size: int, texts: int = 25, lift: float = 12.0) -> bytes:
    """The word beginnings that most set toxic texts apart, up to ``size`` bytes, the best last.
    Each is in at least ``texts`` of them, ``lift`` times as often as in ordinary texts.
    The floor is a number, not a share, so that a rare language can add its own; of few
    toxic texts, 3% are enough."""
    found = [_pieces(t) for t in toxic]
    count = Counter(p for pieces in found for p in pieces)
    where = {p: set() for p, n in count.items() if n >= max(2, min(texts, 0.03 * len(toxic)))}
    for i, pieces in enumerate(found):
        for p in pieces & where.keys():
            where[p].add(i)
    common = Counter(p for t in ordinary for p in _pieces(t) & where.keys())
    odds = {p: (len(at) / len(toxic)) / ((common[p] + 0.5) / (len(ordinary) + 1)) for p, at in where.items()}
    best = sorted((p for p in odds if odds[p] >= lift), key=lambda p: (-len(where[p]) * np.log(odds[p]), -len(p), p))
    chosen: list[bytes] = []
    for piece in best:
        if sum(map(len, chosen)) + len(piece) > size:
            break
        if not any(_akin(piece, c) and len(where[piece] & where[c]) >= 0.8 * len(where[piece]) for c in chosen):
            chosen.append(piece)
    return b"".join(reversed(chosen))


def _akin(a: bytes, b: bytes) -> bool:
    """Whether two pieces have three bytes in common, as parts of one word have."""
    return any(a[i : i + 3] in b for i in range(len(a) - 2))


class CompressionModel:
    """A pair of dictionaries and the weights that turn compressed lengths into a probability."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes], toxic_bytes: int = 4 << 10, ordinary_bytes: int = 16 << 10):
        windows = [w for t in ordinary for w in self.windows(t)]
        try:
            shared = zstandard.train_dictionary(ordinary_bytes, windows).as_bytes()
        except zstandard.ZstdError:  # too little text to train on
            shared = b"".join(windows)[-ordinary_bytes:]
        typical = typical_pieces(toxic, ordinary, toxic_bytes)
        self.dictionaries = (shared[: len(typical)].ljust(len(typical)) + shared, typical + shared)
        self._compress = None
        parts = np.array([self.features(t) for t in [*toxic, *ordinary]]).reshape(-1, 5)
        self.weights = _fit(parts, np.repeat([1.0, 0.0], [len(toxic), len(ordinary)]))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compress": None}

    @staticmethod
    def windows(text: bytes | None) -> list[bytes]:
        words = _plain(text)
        return [b" " + b" ".join(words[i : i + WINDOW]) + b" " for i in range(0, len(words), WINDOW)]

    def features(self, text: bytes | None) -> np.ndarray:
        """Of the bytes that the toxic dictionary saves in each window: their mean, the most, and how many windows save 2 and 4 or more, by share and number."""
        if self._compress is None:
            # short matches, searched for thoroughly: pieces are short
            how = zstandard.ZstdCompressionParameters(**SEARCH, write_content_size=False)
            open_with = lambda d: zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=how).compress
            self._compress = [open_with(d) for d in self.dictionaries]
        plain, toxic = self._compress
        saved = np.array([len(plain(w)) - len(toxic(w)) for w in self.windows(text)] or [0])
        return np.array([saved.clip(0).mean(), min(saved.max(), 8) / 4, (saved >= 2).mean() * 4, (saved >= 4).mean() * 4, np.log1p((saved >= 4).sum())])

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return _chance(np.array([self.features(t) for t in texts]).reshape(-1, 5), self.weights)


def _chance(parts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(parts @ weights[1:] + weights[0], -30, 30)))


def _fit(parts: np.ndarray, label: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(parts)), parts])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * parts.shape[1])
    for _ in range(50):
        chance = _chance(parts, weights)
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + ridge, x.T @ (label - chance) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def learn_toxicity(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", texts_per_label: int = 1500) -> CompressionModel | None:
    """A model from up to ``texts_per_label`` distinct whole texts of either label, picked
    by a hash of the text. ``labels`` holds a ``label`` for the ``key`` of each labelled
    document; null keys match none. None unless both labels occur."""
    hashes = documents.where(F.col(text).isNotNull()).select(key, text_hash(text).alias("hash"))
    marks = hashes.join(labels.select(key, (F.col(label) == 1).alias("toxic")).where("toxic is not null"), key)
    texts = documents.select(F.col(text).alias("text"))
    sample = distinct_sample(texts, marks, "toxic", texts_per_label).orderBy(text_hash("text"), "toxic").toArrow()
    side = lambda toxic: texts_of(sample.filter(pc.equal(sample["toxic"], toxic)))
    return CompressionModel(side(True), side(False)) if side(True) and side(False) else None


_OUT = [("score", T.DoubleType()), ("predicted", T.IntegerType())]


def score_toxicity(documents: DataFrame, model: CompressionModel | None, *, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, how likely the whole text is toxic, and
    ``predicted``, 1 from a score of 0.5.

    Null, empty and wordless texts score as a text without toxic windows does.
    Without a model every score is 0. Repeated rows score alike. Other columns are
    kept; those named like the results are replaced.
    """
    documents = documents.drop(*[n for n, _ in _OUT]).withColumn(text, F.col(text).cast("string"))
    if model is None:
        return documents.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    ship_package(documents.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores(texts_of(batch, text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [*batch.schema.names, *[n for n, _ in _OUT]])

    return documents.mapInArrow(scored, T.StructType([*documents.schema.fields, *[T.StructField(*f) for f in _OUT]]))
