"""Sampled SentencePiece segmentations, without replacement, and decoding.

All ways to cut a text into pieces form a lattice; a way's probability is the
product of its pieces' weights. The ``k`` ways with the largest Gumbel-perturbed
log-probabilities are a sample without replacement. An A* search finds them: the
best way of a set is drawn, the rest of the set splits by the first word that
differs, and the set with the largest perturbed bound is opened next.

Words don't share pieces, so lattices are built once for each distinct word of a
batch, and first draws are made for all words at once.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Generator, Iterator
from functools import cache
from itertools import chain, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.llm.language import _chunks
from ranklane.session import ship_package

SPACE = 0x2581
LITERAL = 1 << 24  # marks a U+2581 of the text itself, which is no space
RARE = 1e-5  # sets of ways that are less likely than this within a cell are not opened
AT_ONCE = 1 << 13  # draws made together, few enough for the processor's cache
BELOW_ONE = np.nextafter(np.float32(1), np.float32(0))
CELL = 64  # longer words are cut here; no piece crosses a cut


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one after another."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Pieces:
    """The pieces of a model, by length and hash, with their weights."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        score = np.array([self.model.get_score(i) for i in range(size)])
        # merge ranks stand in for frequencies, which fall about as one over the rank
        self.weight = -np.log(10 - score) if (score == np.round(score)).all() else score
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) or self.model.is_byte(i) for i in range(size)]
        names = [self.model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(n[1:-1], 16): i for i, n in enumerate(names) if self.model.is_byte(i)}
        usable = [i for i in range(size) if not special[i] and names[i] and chr(SPACE) not in names[i][1:]]
        self.longest = min(CELL, max(len(names[i]) for i in usable))
        surface = [b"" if self.model.is_control(i) else self.model.decode([i]).encode() if self.model.is_unknown(i) else n.replace(chr(SPACE), " ").encode() for i, n in enumerate(names)]
        for value, i in self.bytes.items():
            surface[i] = bytes([value])
        self.surface = pa.array([*surface, *[t.removeprefix(b" ") for t in surface]], pa.binary())  # inside a text and at its start
        self.spelled = self.weight[list(self.bytes.values())].mean() if self.bytes else self.weight.min()  # for a byte
        self.tables = []
        for n in range(1, self.longest + 1):
            own = np.array([i for i in usable if len(names[i]) == n], np.int64)
            signs = np.frombuffer("".join(names[i] for i in own).encode("utf-32-le"), "<u4").reshape(-1, n)
            key = np.zeros(len(own), np.uint64)
            for column in signs.T[::-1]:
                key = self.step(key, column)
            order = np.argsort(key)
            key, own = key[order], own[order]
            slot = (key >> np.uint64(46)).astype(np.int64)
            some, first = np.zeros(1 << 18, bool), np.zeros(1 << 18, np.int32)
            some[slot] = True
            first[slot[::-1]] = np.arange(len(key))[::-1]  # the smallest of equal slots is written last
            self.tables.append((some, first, np.bincount(slot).max(initial=0), key, own))

    @staticmethod
    def step(key: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """The hash of a string with one more character before it."""
        return (key ^ (sign + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15) + (key >> np.uint64(29))

    def find(self, key: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed strings are pieces, and the pieces."""
        some, first, most, keys, ids = self.tables[length - 1]
        slot = key >> np.uint64(46)
        at = np.flatnonzero(some[slot])
        if not len(at):
            return at, at
        i, wanted = first[slot[at]], key[at]
        for _ in range(most - 1):
            i += keys[i] < wanted
            np.minimum(i, len(keys) - 1, out=i)
        hit = keys[i] == wanted
        return at[hit], ids[i[hit]]

    def weights(self, ids: np.ndarray) -> np.ndarray:
        """Log-weights of pieces; characters spelled in bytes weigh as much as one to four of them."""
        out = self.weight[np.maximum(ids, 0)]
        bare = np.flatnonzero(ids < 0)
        if len(bare):
            sign = (-2 - ids[bare].astype(np.int64)) % LITERAL
            out[bare] = self.spelled * (1 + (sign > 0x7F).astype(int) + (sign > 0x7FF) + (sign > 0xFFFF))
        return out

    def spell(self, sign: int) -> list[int]:
        """A character that is no piece, as its bytes' pieces."""
        return [self.bytes.get(b, self.model.unk_id()) for b in chr(sign % LITERAL).encode()]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The texts that lists of pieces spell, in UTF-8; the first piece's space is no part of them."""
        offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy().copy()
        values[offsets[:-1][np.diff(offsets) > 0]] += len(self.surface) // 2
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.surface.take(pa.array(values)), mask=ids.is_null() if ids.null_count else None), b"")


@cache
def _pieces(name: str) -> Pieces:
    return Pieces(SparkFiles.get(name))


class Lattices:
    """The lattices of all distinct words, in cells of up to ``CELL`` characters.

    A place is an end of a piece. All cells' first places come first, then their
    second ones, and so on, longer cells before shorter ones, so that each step
    of the sums runs over neighbouring values of all cells that reach so far.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        self.pieces = pieces
        sizes = np.array([len(w) for w in words], np.int64)
        signs = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        signs = np.where(signs == SPACE, SPACE + LITERAL, signs)
        signs = np.insert(signs, np.cumsum(sizes) - sizes, SPACE)
        sizes += 1
        self.cells = -(-sizes // CELL)
        self.first_cell = np.cumsum(self.cells) - self.cells
        start = _ranges(np.zeros(len(words), np.int64), self.cells) * CELL + np.repeat(np.cumsum(sizes) - sizes, self.cells)
        self.size = np.minimum(start + CELL, np.repeat(np.cumsum(sizes), self.cells)) - start
        order = np.argsort(-self.size, kind="stable")
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        deepest = int(self.size.max(initial=0))
        self.reach = np.searchsorted(-self.size[order], -np.arange(deepest + 1), side="right")  # cells with so many characters
        self.level = np.concatenate(([0], np.cumsum(self.reach)))
        level = np.repeat(np.arange(deepest + 1), self.reach)
        cell = np.arange(len(level)) - self.level[level]
        self._find(signs[np.maximum(start[order][cell] + level - 1, 0)], np.arange(len(level)) - self.reach[level - 1])
        self._sum()

    def _find(self, signs: np.ndarray, before: np.ndarray) -> None:
        """For every place the pieces that end there, by length; ``signs`` are the characters before the places."""
        width = -(-self.pieces.longest // 8) * 8
        self.ids = np.full((len(signs), width), -1, np.int32)
        key, at = np.zeros(len(signs), np.uint64), np.arange(len(signs))
        unsigned = signs.astype(np.uint64)
        for n in range(1, min(self.pieces.longest, len(self.reach) - 1) + 1):
            first, passed = self.level[n], self.reach[n - 1]
            key, at = key[passed:], at[passed:]
            key = self.pieces.step(key, unsigned[at])
            hit, ids = self.pieces.find(key, n)
            self.ids[first + hit, n - 1] = ids
            at = before[at]
        bare = np.flatnonzero(self.ids[:, 0] < 0)
        self.ids[bare, 0] = -2 - signs[bare]

    def _sum(self) -> None:
        """For every place the sum over all ways to get there, and how the last piece's length is distributed."""
        tilt = -np.median(self.pieces.weight)  # for each character, which keeps the sums of long cells in range
        self.below = np.full(self.ids.shape, 2, np.float32)
        total = np.ones(len(self.ids))
        weight = np.append(np.exp(self.pieces.weight), 0)
        for p in range(1, len(self.reach)):
            here = slice(self.level[p], self.level[p + 1])
            ids, longest, count = self.ids[here], min(p, self.pieces.longest), self.reach[p]
            shares, so_far = np.empty((longest, count)), np.zeros(count)
            for n in range(1, longest + 1):
                own = weight[np.maximum(ids[:, n - 1], -1)]
                if n == 1:
                    bare = np.flatnonzero(ids[:, 0] < 0)
                    own[bare] = np.exp(self.pieces.weights(ids[bare, 0]))
                so_far = so_far + own * np.exp(n * tilt) * total[self.level[p - n] : self.level[p - n] + count]
                shares[n - 1] = so_far
            total[here] = so_far
            self.below[here, :longest] = (shares / so_far).T
        self.total = np.log(total[self.level[self.size] + self.rank]) - tilt * self.size

    def draw(self, cells: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A random way through each of ``cells``: all pieces in order, their number, and the way's log-probability."""
        parts = [self._draw(cells[i : i + AT_ONCE], seeds[i : i + AT_ONCE]) for i in range(0, max(len(cells), 1), AT_ONCE)]
        return tuple(np.concatenate(column) for column in zip(*parts))

    def _draw(self, cells: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rank, left, counts, steps = self.rank[cells], self.size[cells], np.zeros(len(cells), np.int64), []
        walk = np.arange(len(cells))
        while len(walk):
            place = self.level[left] + rank
            u = (_mix(seeds + np.uint64((len(steps) + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            shorter = np.bitwise_count((self.below[place] <= u[:, None]).view(np.uint64))
            length = np.minimum(1 + sum(column.astype(np.int64) for column in shorter.T), left)
            steps.append((walk, self.ids[place, length - 1]))
            counts[walk] += 1
            left = left - length
            on = np.flatnonzero(left)
            walk, rank, left, seeds = walk[on], rank[on], left[on], seeds[on]
        ends = np.cumsum(counts)
        ids = np.empty(counts.sum(), np.int32)
        for step, (walk, chosen) in enumerate(steps):
            ids[ends[walk] - 1 - step] = chosen
        chance = np.add.reduceat(self.pieces.weights(ids), ends - counts) if len(cells) else np.zeros(0)
        return ids, counts, np.minimum(chance - self.total[cells], 0)

    def draw_one(self, cell: int, rng: np.random.Generator) -> list[int]:
        """A random way through one cell."""
        left, rank, ids = int(self.size[cell]), self.rank[cell], []
        while left:
            place = self.level[left] + rank
            u = min(np.float32(rng.random()), BELOW_ONE)  # rounding may have made it 1, which is beyond all pieces
            length = min(1 + int(self.below[place].searchsorted(u, side="right")), left)
            ids.append(int(self.ids[place, length - 1]))
            left -= length
        return ids[::-1]

    def every_way(self, cell: int) -> Iterator[list[int]]:
        """All ways through one cell."""
        open_ends = [(int(self.size[cell]), [])]
        while open_ends:
            left, ids = open_ends.pop()
            if not left:
                yield ids
                continue
            place = self.level[left] + self.rank[cell]
            open_ends += [(left - n, [int(self.ids[place, n - 1]), *ids]) for n in range(1, min(left, self.pieces.longest) + 1) if self.ids[place, n - 1] != -1]

    def chance(self, cell: int, ids: list[int]) -> float:
        return min(float(self.pieces.weights(np.array(ids)).sum() - self.total[cell]), 0.0)


def _top(cells: np.ndarray, lattices: Lattices, k: int, rng: np.random.Generator) -> Generator[int, tuple, list[tuple[np.ndarray, float, float]]]:
    """The ``k`` ways through one text with the largest perturbed log-probabilities: pieces, log-probability and inclusion score.

    For each way it yields the first cell, and is sent an independent way through the
    cells from there on. A set of ways is given by the words before a cell, and the
    ways of that cell that are taken already.
    """
    sets, found, bound = [], [], rng.gumbel()
    draw = ids, counts, log = yield 0
    way, ends, at, banned = ids, np.concatenate(([0], np.cumsum(counts))), 0, []
    while True:
        found.append((way, float(log.sum()), bound))
        taken = [*banned, way[ends[at] : ends[at + 1]].tolist()] if len(cells) else []
        later = at + np.flatnonzero(log[at:] < -RARE)
        rest = np.full(len(log), -np.inf)
        rest[later] = np.log(-np.expm1(log[later]))
        if len(cells) and banned:
            gone = sum(np.exp(lattices.chance(cells[at], b)) for b in taken)
            rest[at] = np.log(1 - gone) if gone < 1 - RARE else -np.inf
        mass = np.cumsum(log) - log + rest
        with np.errstate(over="ignore"):
            limits = -np.log(np.exp(-bound) + np.exp(-(mass + rng.gumbel(size=len(mass)))))
        sets.append((limits, (way, ends, log), at, taken))
        best = max(range(len(sets)), key=lambda i: sets[i][0].max(initial=-np.inf))
        limits, (before, before_ends, before_log), first, taken = sets[best]
        bound = limits.max(initial=-np.inf)
        if bound == -np.inf or len(found) == k:
            break
        at = int(limits.argmax())
        limits[at] = -np.inf
        banned = taken if at == first else [before[before_ends[at] : before_ends[at + 1]].tolist()]
        ids, counts, chance = yield at + 1
        own, logp = _other(lattices, cells[at], banned, rng)
        way = np.concatenate((before[: before_ends[at]], own, ids))
        ends = np.concatenate((before_ends[: at + 1], before_ends[at] + len(own) + np.concatenate(([0], np.cumsum(counts)))))
        log = np.concatenate((before_log[:at], [logp], chance))
    ways = [(way, log, float(-np.expm1(-np.exp(min(log - bound, 50.0))))) for way, log, _ in found]
    return ways if len(ways) == k else ways + _rare(ways, draw, cells, lattices, k)


def _rare(ways: list[tuple], draw: tuple, cells: np.ndarray, lattices: Lattices, k: int) -> list[tuple[np.ndarray, float, float]]:
    """Ways through a text beyond ``ways``, after which only very rare ones are left, until there are
    ``k`` or none is left. They differ in as few of the last cells as need be."""
    known = {tuple(way.tolist()) for way, _, _ in ways}
    edge = np.concatenate(([0], np.cumsum(draw[1])))
    ends, count, at = [], 1, len(cells)
    while at and count <= k:
        at -= 1
        ends.insert(0, list(islice(lattices.every_way(cells[at]), k + 1)))
        count *= len(ends[0])
    fixed, log = draw[0][: edge[at]].tolist(), float(draw[2][:at].sum())
    found = []
    for last in product(*ends):
        way = (*fixed, *chain(*last))
        if way not in known:
            chance = log + sum(lattices.chance(c, w) for c, w in zip(cells[at:], last))
            found.append((np.array(way, np.int32), chance, float(np.exp(chance)) if count > k else 1.0))
            if len(found) + len(ways) == k:
                break
    return found


def _other(lattices: Lattices, cell: int, banned: list[list[int]], rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """A random way through a cell that is none of ``banned``."""
    for _ in range(8):
        ids = lattices.draw_one(cell, rng)
        if ids not in banned:
            return np.array(ids, np.int32), lattices.chance(cell, ids)
    tries = 64
    while True:
        ids, counts, chance = lattices.draw(np.full(tries, cell), rng.integers(0, 2**63, tries).astype(np.uint64))
        at = 0
        for count, log in zip(counts.tolist(), chance.tolist()):
            if ids[at : at + count].tolist() not in banned:
                return ids[at : at + count], log
            at += count
        tries = min(tries * 4, 1 << 16)


def sample(texts: list[str | None], keys: np.ndarray, pieces: Pieces, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` distinct segmentations; the same for the same text and key, whatever the other texts."""
    codes: defaultdict[str, int] = defaultdict()
    codes.default_factory = codes.__len__
    parts = [np.fromiter(map(codes.__getitem__, t.split(" ")), np.int64) if t else np.zeros(0, np.int64) for t in texts]
    lattices = Lattices(list(codes), pieces)
    word = np.concatenate([np.zeros(0, np.int64), *parts])
    cells = _ranges(lattices.first_cell[word], lattices.cells[word])
    sizes = np.array([lattices.cells[p].sum() for p in parts], np.int64)
    at = _ranges(np.zeros(len(texts), np.int64), sizes).astype(np.uint64)
    seeds = _mix(np.repeat(keys.astype(np.uint64), sizes)) + at * np.uint64(0xD6E8FEB86659FD93)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    searches = [_top(cells[b:e], lattices, k, np.random.Generator(np.random.SFC64(key % 2**63))) for key, b, e in zip(keys.tolist(), begins, ends)]
    out, going, first = [[]] * len(texts), np.arange(len(texts)), np.array([next(s) for s in searches], np.int64)
    for i in range(k):
        counts_of = sizes[going] - first
        wanted = _ranges(begins[going] + first, counts_of)
        ids, counts, chance = lattices.draw(cells[wanted], _mix(seeds[wanted] + np.uint64(i)))
        edge = np.concatenate(([0], np.cumsum(counts)))
        to = np.cumsum(counts_of)
        on = []
        for n, b, e in zip(going.tolist(), (to - counts_of).tolist(), to.tolist()):
            try:
                on.append((n, searches[n].send((ids[edge[b] : edge[e]], counts[b:e], chance[b:e]))))
            except StopIteration as done:
                out[n] = done.value
        going, first = np.array(on, np.int64).reshape(-1, 2).T
    return out


def _spelled(ids: np.ndarray, pieces: Pieces) -> np.ndarray:
    if not (ids < 0).any():
        return ids
    return np.array([p for i in ids.tolist() for p in ([i] if i >= 0 else pieces.spell(-2 - i))], np.int32)


_OUT = [("sample", T.IntegerType()), ("pieces", T.ArrayType(T.IntegerType())), ("log_prob", T.DoubleType()), ("inclusion", T.DoubleType()), ("restored", T.BooleanType())]


def sample_pieces(documents: DataFrame, model_file: str, *, key: str = "doc_id", text: str = "text", k: int = 2) -> DataFrame:
    """Up to ``k`` rows for each document, without ``text``: ``sample`` (from 1),
    ``pieces``, the segmentation's ``log_prob``, its ``inclusion`` score, the
    probability that it is among the ``k`` given the best one left out (1 if none is),
    and whether decoding the pieces ``restored`` the text, byte for byte.

    The sample depends on the text and its key alone. Pieces don't reach over
    spaces. Where only ways that are very rare for a word are left, they are taken
    in a fixed order; fewer than ``k`` are returned only if there are no more. Null texts count as empty, and an empty text has one segmentation
    without pieces. Rows with equal keys and texts get equal samples; null keys
    count as one key. Other columns are kept; those named like the results are
    replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    documents = documents.drop(*[n for n, _ in _OUT]).withColumns({text: F.col(text).cast("string"), "_seed": F.xxhash64(key)})
    kept = [f for f in documents.schema.fields if f.name not in (text, "_seed")]

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name)
        for batch in _chunks(batches, text, 1 << 19):
            found = sample(batch.column(text).to_pylist(), batch.column("_seed").to_numpy(), pieces, k)
            rows = pa.array([i for i, ways in enumerate(found) for _ in ways], pa.int64())
            ways = [w for ways in found for w in ways]
            ids = [_spelled(w[0], pieces) for w in ways]
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)))
            columns = [batch.column(f.name).take(rows) for f in kept]
            restored = pc.equal(pieces.decode(lists), pc.fill_null(batch.column(text).cast(pa.binary()), b"").take(rows))
            number = pa.array([n + 1 for ways in found for n in range(len(ways))], pa.int32())
            yield pa.RecordBatch.from_arrays([*columns, number, lists, pa.array([w[1] for w in ways]), pa.array([w[2] for w in ways]), restored], [*[f.name for f in kept], *[n for n, _ in _OUT]])

    return documents.mapInArrow(sampled, T.StructType([*kept, *[T.StructField(*f) for f in _OUT]]))


def decode_pieces(encoded: DataFrame, model_file: str, *, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with the ``text`` that its ``pieces`` spell; null stays null."""
    spark = encoded.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    encoded = encoded.drop(text)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else t.decode("utf-8", "replace") for t in _pieces(name).decode(batch.column(pieces)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))
