"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad. What speaks for either is how the line and its two
neighbours look (letters, symbols, repeated words, length), and that good lines
follow good ones. Forward and backward sums over all ways to label a document give
each line's probability of being good; their mean, weighted by length, says how much
of the document is good, and a curve fitted to labelled documents turns that into the
document's score.

Only documents are labelled. All their lines start with the document's label; lines of
bad documents that then look good are counted as good when the model is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.llm.blocks import texts_of
from ranklane.llm.common import distinct_sample, text_hash
from ranklane.llm.language import _chunks
from ranklane.llm.toxicity import _chance, _fit
from ranklane.session import ship_package

NEWLINE = 10
#: Kinds of bytes: 0 other signs, 1 lower case, 2 upper case, 3 other letters, 4 later bytes of a letter, 5 digits, 6 white space, 7 punctuation.
KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in ((1, range(97, 123)), (2, range(65, 91)), (3, range(192, 256)), (4, range(128, 192)), (5, range(48, 58)), (6, [*range(9, 14), 32]), (7, b".,;:!?'\"()-")):
    KINDS[list(_bytes)] = _kind
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
BINS = 8


class Lines:
    """The lines of some texts, at least one each: the text of each, its number of characters, and features."""

    def __init__(self, texts: list[bytes | None]):
        data = np.frombuffer(b"".join((t or b"") + b"\n" for t in texts), np.uint8)
        sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
        ends = np.flatnonzero(data == NEWLINE) + 1
        self.doc = np.searchsorted(np.cumsum(sizes), ends)
        edges = np.concatenate(([0], ends))
        kinds = KINDS[data]

        def count(flags: np.ndarray) -> np.ndarray:
            at = np.flatnonzero(flags)
            return np.diff(np.searchsorted(at, edges)).astype(float)

        by_kind = {k: count(kinds == k) for k in (0, 2, 4, 5, 7)}
        self.chars = np.diff(edges) - 1 - by_kind[4]
        start = np.flatnonzero((kinds != 6) & np.concatenate(([True], kinds[:-1] == 6))) if len(data) else np.zeros(0, np.int64)
        words = np.diff(np.searchsorted(start, edges)).astype(float)
        line = np.repeat(np.arange(len(ends)), words.astype(np.int64))
        hashes = self._hashes(data, kinds, start)
        again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]))) if len(start) else np.zeros(0, bool)
        order = np.lexsort((hashes, line))
        new = np.concatenate(([True], (np.diff(hashes[order]) != 0) | (np.diff(line[order]) != 0))) if len(start) else np.zeros(0, bool)
        distinct = np.bincount(line[order][new], minlength=len(ends))
        share = lambda part, of: part / np.maximum(of, 1)
        self.features = np.column_stack([
            np.log1p(self.chars), share(by_kind[0], self.chars), share(by_kind[2], self.chars), share(by_kind[5], self.chars), share(by_kind[7], self.chars),
            share(self.chars, words), share(np.bincount(line[again], minlength=len(ends)), words), share(distinct, words), share(by_kind[0] + by_kind[7], words),
        ])

    @staticmethod
    def _hashes(data: np.ndarray, kinds: np.ndarray, start: np.ndarray) -> np.ndarray:
        """A hash of each word; ``start`` is where they begin."""
        if not len(start):
            return np.zeros(0, np.uint64)
        at = np.arange(start[0], len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
        value = (data[start[0] :].astype(np.uint64) + np.uint64(1)) * _POWERS[at % 64]
        value[kinds[start[0] :] == 6] = 0
        return np.add.reduceat(value, start - start[0])


class Chains:
    """Documents as chains of lines, walked side by side, the longest first."""

    def __init__(self, doc: np.ndarray):
        sizes = np.bincount(doc)
        first = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        alive = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        self.steps = [first[order[:n]] + i for i, n in enumerate(alive)]

    def sums(self, emit: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line and label the log of all ways before it (with it) and after it. ``emit`` speaks
        for good, ``stay[i, j]`` for label j after label i."""
        before, after = np.zeros((len(emit), 2)), np.zeros((len(emit), 2))
        before[:, 1] = emit
        for at in self.steps[1:]:
            last = before[at - 1]
            before[at] += np.logaddexp(last[:, :1] + stay[0], last[:, 1:] + stay[1])
        for at in self.steps[:0:-1]:
            coming = after[at] + np.column_stack((np.zeros(len(at)), emit[at]))
            after[at - 1] = np.logaddexp(coming[:, :1] + stay[:, 0], coming[:, 1:] + stay[:, 1])
        return before, after


def _good(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    ways = before + after
    return 1 / (1 + np.exp(np.clip(ways[:, 0] - ways[:, 1], -50, 50)))


class LineModel:
    """What features of a line and its neighbours say, and how labels follow each other."""

    def __init__(self, good: list[bytes], bad: list[bytes], rounds: int = 3):
        lines = Lines([*good, *bad])
        self.cuts = [np.unique(np.quantile(f, np.arange(1, BINS) / BINS)) for f in lines.features.T]
        self.cuts = [np.unique(np.append(c, np.quantile(f[lines.doc >= len(good)], np.arange(1, BINS) / BINS))) for c, f in zip(self.cuts, lines.features.T)]
        self.width = sum(len(c) + 1 for c in self.cuts) + 1
        self.weights, self.stay = np.zeros(3 * self.width), np.zeros((2, 2))
        seen, chains = self.seen(lines), Chains(lines.doc)
        of_good = lines.doc < len(good)
        label = of_good.astype(float)
        # either kind of document weighs alike, whatever its number of lines
        weight = 1 / np.bincount(lines.doc)[lines.doc]
        for _ in range(rounds):
            self._learn(seen, chains, label, weight)
            chance = _good(*chains.sums(self.weights[seen].sum(axis=1), self.stay))
            label = np.where(of_good, 1.0, chance > 0.5)
            worst = np.full(len(good) + len(bad), 2.0)
            np.minimum.at(worst, lines.doc, chance)
            label[~of_good & (chance == worst[lines.doc])] = 0.0  # a bad document has a bad line
        self.curve = np.array([0.0, 1.0])
        self.curve = _fit(self.shares(lines, chance)[:, None], np.repeat([1.0, 0.0], [len(good), len(bad)]), 1e-3)

    def seen(self, lines: Lines) -> np.ndarray:
        """For each line the places of its weights: one for each of its features and of its neighbours'."""
        base = np.cumsum([0, *[len(c) + 1 for c in self.cuts]])
        own = np.column_stack([b + np.searchsorted(c, f, side="right") for b, c, f in zip(base, self.cuts, lines.features.T)])
        none = np.full((1, own.shape[1]), self.width - 1)
        new = np.append(True, np.diff(lines.doc) != 0)[:, None]
        before = np.where(new[: len(own)], none, np.vstack((none, own[:-1])))
        after = np.where(np.append(new[1 : len(own)], [[True]], axis=0), none, np.vstack((own[1:], none)))
        return np.hstack((own, before + self.width, after + 2 * self.width))

    def _learn(self, seen: np.ndarray, chains: Chains, label: np.ndarray, weight: np.ndarray, steps: int = 150, rate: float = 0.1, penalty: float = 1e-4) -> None:
        """Raise the likelihood of the labels by gradient steps (Adam)."""
        state = np.append(self.weights, self.stay)
        mean, square = np.zeros_like(state), np.zeros_like(state)
        later = np.concatenate([np.zeros(0, np.int64), *chains.steps[1:]])
        told = label.astype(int)
        pair = np.bincount(2 * told[later - 1] + told[later], weight[later], 4)
        for step in range(1, steps + 1):
            stay = state[-4:].reshape(2, 2)
            emit = state[:-4][seen].sum(axis=1)
            before, after = chains.sums(emit, stay)
            off = (label - _good(before, after)) * weight
            coming = after[later] + np.column_stack((np.zeros(len(later)), emit[later]))
            ways = before[later - 1][:, :, None] + stay + coming[:, None, :]
            ways = np.exp(ways - ways.max(axis=(1, 2), keepdims=True, initial=-np.inf))
            expected = (ways / ways.sum(axis=(1, 2), keepdims=True) * weight[later][:, None, None]).sum(axis=0)
            slope = np.append(np.bincount(seen.ravel(), np.repeat(off, seen.shape[1]), len(state) - 4), pair - expected.ravel()) / weight.sum() - penalty * state
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            state = state + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.stay = state[:-4], state[-4:].reshape(2, 2)

    def judge(self, lines: Lines) -> np.ndarray:
        """How likely each line is good."""
        return _good(*Chains(lines.doc).sums(self.weights[self.seen(lines)].sum(axis=1), self.stay))

    @staticmethod
    def shares(lines: Lines, good: np.ndarray) -> np.ndarray:
        """How much of each text is good, by characters; lines of an empty text count alike."""
        size = lines.chars + 1e-9
        return np.bincount(lines.doc, good * size) / np.bincount(lines.doc, size)

    def scores(self, share: np.ndarray) -> np.ndarray:
        return _chance(share[:, None], self.curve)


def learn_quality(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality", texts_per_label: int = 1500) -> LineModel | None:
    """A model from up to ``texts_per_label`` distinct whole texts of either label, picked
    by a hash of the text. ``labels`` holds a ``label`` (1 is good) for the ``key`` of each
    labelled document; null keys match none. None unless both labels occur."""
    hashes = documents.where(F.col(text).isNotNull()).select(key, text_hash(text).alias("hash"))
    marks = hashes.join(labels.select(key, (F.col(label) == 1).alias("good")).where("good is not null"), key)
    sample = distinct_sample(documents.select(F.col(text).alias("text")), marks, "good", texts_per_label).orderBy(text_hash("text"), "good").toArrow()
    side = lambda good: texts_of(sample.filter(pc.equal(sample["good"], good)))
    return LineModel(side(True), side(False)) if side(True) and side(False) else None


_OUT = [("score", T.DoubleType()), ("predicted", T.IntegerType()), ("good_share", T.DoubleType()), ("n_lines", T.LongType()), ("n_bad_lines", T.LongType())]


def score_quality(documents: DataFrame, model: LineModel | None, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``documents`` with ``score``, how likely the whole text is good, ``predicted``, 1 from a
    score of ``threshold``, ``good_share``, the part of its characters in good lines, and
    how many lines it has and how many of them are bad.

    Null and empty texts are one empty line. Without a model every score is 0. Repeated
    rows score alike. Other columns are kept; those named like the results are replaced.
    """
    documents = documents.drop(*[n for n, _ in _OUT]).withColumn(text, F.col(text).cast("string"))
    if model is None:
        return documents.withColumns({n: F.lit(0).cast(t) for n, t in _OUT})
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, text, 2 << 20):
            lines = Lines(texts_of(batch, text))
            good = shared.value.judge(lines)
            share = shared.value.shares(lines, good)
            score = shared.value.scores(share)
            own = [score, (score >= threshold).astype(np.int32), share, np.bincount(lines.doc), np.bincount(lines.doc, good < 0.5).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, own)], [*batch.schema.names, *[n for n, _ in _OUT]])

    return documents.mapInArrow(scored, T.StructType([*documents.schema.fields, *[T.StructField(*f) for f in _OUT]]))
