"""Language-model scores by a hierarchical Pitman-Yor model of words.

Every distinct word has a restaurant of its own, whose customers are the words
seen after it; the first word of a text follows an end. The restaurants share one
parent, whose customers are their tables, and the parent's own parent deals all
words alike.

Seating is sampled by Gibbs sweeps: every word's customers in every restaurant
leave and are seated again by the Chinese-restaurant rule, given how the
restaurants looked after the sweep before. Pairs of neighbouring words are dealt to
cells by both words, so the followers of a common word are spread over many. After
a sweep the cells send their counts for each word to the word's bucket, which adds
them up, seats the parent's customers and answers. Nothing passes through the
driver. Predictive probabilities are averaged over the last sweeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.llm import blocks as B
from ranklane.llm.common import stored

END = np.uint64(1)  # stands among the hashes of words for the end of a text
STRENGTH = 1.0


def _apart(numbers: np.ndarray) -> bytes:
    """The first bytes of all ``numbers``, then their second bytes, and so on. Copied plane
    by plane, which takes a tenth of the time of writing out a transposed array."""
    own = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize)
    planes = np.empty(own.shape[::-1], np.uint8)
    for i, plane in enumerate(planes):
        plane[:] = own[:, i]
    return planes.tobytes()


def _together(planes: np.ndarray, kind: str) -> np.ndarray:
    """The numbers whose bytes ``_apart`` has set apart."""
    planes = planes.reshape(np.dtype(kind).itemsize, -1)
    own = np.zeros(planes.shape[::-1], np.uint8)
    for i, plane in enumerate(planes):
        if plane.any():
            own[:, i] = plane
    return own.view(kind)[:, 0]


def _planes(counts: np.ndarray) -> bytes:
    """64-bit counts with all their first bytes first, and so on, since most are small and then compress well."""
    return _apart(counts.astype("<i8", copy=False))


def _counts(planes: bytes, rows: int) -> np.ndarray:
    return _together(np.frombuffer(planes, np.uint8), "<i8").reshape(rows, -1)


def _logs(chance: np.ndarray) -> bytes:
    """Probabilities as their log10 in steps of 1/4096, the first bytes of all before the second ones."""
    steps = np.rint(np.clip(np.log10(chance) * -4096, 0, 65535)).astype(">u2")
    return _apart(steps)


def _logs_back(steps: bytes) -> np.ndarray:
    return _together(np.frombuffer(steps, np.uint8), ">u2") / -4096


def _steps(keys: np.ndarray) -> bytes:
    """Sorted hashes by how far each is from the one before."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _keys(steps: bytes) -> np.ndarray:
    return np.cumsum(_counts(steps, 1)[0].view(np.uint64), dtype=np.uint64)


def _pack_pairs(context: np.ndarray, word: np.ndarray, seen: np.ndarray) -> bytes:
    """Pairs sorted by context, each context written once with a bit at its first pair."""
    first = np.append(True, context[1:] != context[:-1])
    return b"".join((len(word).to_bytes(8, "little"), word.tobytes(), _apart(seen.astype("<u4", copy=False)), np.packbits(first).tobytes(), context[first].tobytes()))


def _unpack_pairs(sent: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = int.from_bytes(sent[:8], "little")
    word = np.frombuffer(sent, np.uint64, n, 8)
    counts = _together(np.frombuffer(sent, np.uint8, 4 * n, 8 + 8 * n), "<u4")
    bits = -(-n // 8)
    first = np.unpackbits(np.frombuffer(sent, np.uint8, bits, 8 + 12 * n), count=n)
    context = np.frombuffer(sent, np.uint64, -1, 8 + 12 * n + bits)
    return context[np.cumsum(first, dtype=np.int64) - 1], word, counts


class Tokens:
    """A block's tokens in order (each text's words, then one end), and its distinct pairs of a word and the one before, sorted by cell."""

    def __init__(self, rows: pa.Table, text: str, buckets: int):
        words, sizes = B.lower_word_hashes(B.texts_of(rows, text))
        self.sizes = sizes + 1
        self.doc = np.repeat(np.arange(len(sizes)), self.sizes)
        hashes, tokens = np.unique(np.append(np.insert(words, np.cumsum(sizes), END), END), return_inverse=True)
        tokens, end = tokens[:-1], tokens[-1]
        before = np.concatenate(([end], tokens[:-1]))
        pairs, pair = np.unique(before * len(hashes) + tokens, return_inverse=True)
        context, word = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
        side = 2 * isqrt(buckets)  # small cells, to hold few at a time in memory
        cell = (B.bucket_of(context, side) * np.uint64(side) + B.bucket_of(word, side)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.context, self.word, self.pair = context[order], word[order], rank[pair]
        self.edges = np.concatenate(([0], np.cumsum(np.bincount(cell, minlength=side * side))))


def ask_pairs(row: dict, text: str, learn: str, buckets: int) -> Iterator[tuple[int, bytes]]:
    """For each pair the hashes of both words and how often it occurs in texts to learn from."""
    rows = B.rows_of(row["rows"])
    tokens = Tokens(rows, text, buckets)
    learned = rows.column(learn).fill_null(False).to_numpy()[tokens.doc]
    seen = np.bincount(tokens.pair, learned, len(tokens.word)).astype(np.uint32)
    for cell, (a, b) in enumerate(zip(tokens.edges[:-1], tokens.edges[1:])):
        if b > a:
            yield cell, _pack_pairs(tokens.context[a:b], tokens.word[a:b], seen[a:b])


def open_cell(sent: list[bytes]) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """A cell's distinct words, its pairs as places in them with their customers, and where each block's pairs are among these."""
    parts = [_unpack_pairs(s) for s in sent]
    sizes = [len(word) for _, word, _ in parts]
    context, word, seen = (np.concatenate(p) for p in zip(*parts))
    del parts
    words, ends = np.unique(np.concatenate((context, word)), return_inverse=True)
    context, word = ends.reshape(2, -1)
    pairs, pair = np.unique(context * len(words) + word, return_inverse=True)
    base = {"words": words, "ends": np.concatenate(np.divmod(pairs, len(words))), "customers": np.bincount(pair, seen, len(pairs)).astype(np.int64)}
    return base, np.split(pair, np.cumsum(sizes)[:-1])


def tell_words(base: dict, tables: np.ndarray, parent: tuple[float, float], seed: list[int], buckets: int) -> Iterator[tuple[int, bytes]]:
    """For each word of a cell its customers and tables, as a restaurant and then as a guest. Before them stand
    how many pairs have one and two customers (told to one bucket only), how the parent seats, and a seed."""
    context, word = base["ends"].reshape(2, -1)
    counts = np.stack([np.bincount(at, x, len(base["words"])) for at in (context, word) for x in (base["customers"], tables)])
    ones = [(base["customers"] == 1).sum(), (base["customers"] == 2).sum()]
    for bucket, part in enumerate(B.deal(base["words"], buckets)):
        head = np.array([*(ones if bucket == 0 else (0, 0)), *parent, *seed, bucket], float)
        yield bucket, head.tobytes() + _steps(base["words"][part]) + _planes(counts[:, part])


def add_up(sent: list[bytes]) -> list[bytes]:
    """For each cell that asked: this bucket's sums over all its words, then for each word asked for its
    counts over all cells and its tables at the parent."""
    heads = np.array([np.frombuffer(s, float, 7) for s in sent])
    sizes = [(len(s) - 56) // 40 for s in sent]
    words, at = np.unique(np.concatenate([_keys(s[56 : 56 + 8 * n]) for s, n in zip(sent, sizes)]), return_inverse=True)
    told = np.concatenate([_counts(s[56 + 8 * n :], 4) for s, n in zip(sent, sizes)], axis=1)
    counts = np.stack([np.bincount(at, x, len(words)) for x in told]).astype(np.int64)
    new, discount, *seed = heads[0, 2:]
    guests = counts[3]
    parent = seat(guests, np.full(len(words), new), discount, np.random.default_rng([int(x) for x in seed]))
    total = np.array([*heads[:, :2].sum(axis=0), (guests > 0).sum(), parent.sum(), (guests == 1).sum(), (guests == 2).sum(), guests.sum(), counts[2].sum()], float).tobytes()
    counts = np.vstack([counts, parent])
    return [total + _planes(counts[:, i]) for i in np.split(at, np.cumsum(sizes)[:-1])]


class Restaurants:
    """A cell's pairs under what the words' buckets answered."""

    def __init__(self, base: dict, answers: list[bytes]):
        one, two, self.distinct, parent_tables, parent_one, parent_two, self.all_tables, self.learned = np.sum([np.frombuffer(a, float, 8) for a in answers], axis=0)
        customers, tables, self.count, guests, seated = np.concatenate([_counts(a[64:], 5) for a in answers], axis=1)
        context, word = base["ends"].reshape(2, -1)
        self.customers = base["customers"]
        # the usual estimate of a discount from how many words are seen once and twice
        self.discount = np.clip(one / max(1.0, one + 2 * two), 0.05, 0.95)
        self.parent_discount = np.clip(parent_one / max(1.0, parent_one + 2 * parent_two), 0.05, 0.95)
        self.parent_new = (STRENGTH + self.parent_discount * parent_tables) / (self.distinct + 1)
        parent = (guests - self.parent_discount * seated + self.parent_new) / (STRENGTH + self.all_tables)
        self.count = self.count[word]
        self.new = (STRENGTH + self.discount * tables)[context] * parent[word]
        self.all_customers = customers[context]

    def sweep(self, seed: list[int]) -> np.ndarray:
        return seat(self.customers, self.new, self.discount, np.random.default_rng(seed))

    def probabilities(self, tables: np.ndarray) -> np.ndarray:
        """Of each pair: how likely the second word follows the first, given the tables that the answers count."""
        return (self.customers - self.discount * tables + self.new) / (STRENGTH + self.all_customers)


def _coins(odds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """What ``rng.binomial(1, odds)`` draws, in a fraction of its time."""
    luck = rng.random(len(odds))
    return np.where(odds > 0.5, luck <= odds, luck > 1 - odds)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each word takes when its customers sit down in turn; ``new``
    weighs a new table. The first 16 come one by one, later ones in groups of a
    sixteenth of those seated, over which the odds hardly change."""
    tables = np.minimum(customers, 1)
    at, seated = np.flatnonzero(customers > 1), 1
    while len(at):
        group = max(1, seated // 16)
        odds = np.clip(new[at] / (new[at] + seated - discount * tables[at]), 0, 1)
        tables[at] += _coins(odds, rng) if group == 1 else rng.binomial(np.minimum(customers[at] - seated, group), odds)
        seated += group
        at = at[customers[at] > seated]
    return tables


_CELL = "block long, words binary, pairs binary, customers binary, asked array<long>, places array<binary>"


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            base, places = open_cell([s["sent"] for s in row["asked"]])
            context, word = base["ends"].reshape(2, -1)
            pairs = (context * len(base["words"]) + word).view(np.uint64)
            values = [row["bucket"], _steps(base["words"]), _steps(pairs), _planes(base["customers"]), [s["block"] for s in row["asked"]], [_steps(p.view(np.uint64)) for p in places]]
            types = [pa.int64(), *[pa.binary()] * 3, pa.list_(pa.int64()), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["block", "words", "pairs", "customers", "asked", "places"])


def _base(row: dict) -> dict[str, np.ndarray]:
    words = _keys(row["words"])
    return {"words": words, "ends": np.concatenate(np.divmod(_keys(row["pairs"]).view(np.int64), len(words))), "customers": _counts(row["customers"], 1)[0]}


def _first_seats(row: dict, seed: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Each word at one table wherever it is a guest."""
    base = _base(row)
    return tell_words(base, np.minimum(base["customers"], 1), (0.0, 0.0), [seed, 0], buckets)


def _sweep(row: dict, seed: int, step: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    base = _base(row)
    now = Restaurants(base, row[f"seats{step - 1}"])
    return tell_words(base, now.sweep([seed, step, row["block"]]), (now.parent_new, now.parent_discount), [seed, step], buckets)


def _reply(row: dict, seed: int, steps: range) -> Iterator[tuple[int, bytes]]:
    """For every block that asked: the numbers of learned and distinct words, then of each of its pairs how often the word occurs in all and the pair's probability."""
    base, chance = _base(row), 0.0
    now = Restaurants(base, row[f"seats{steps.start - 1}"])
    for step in steps:
        tables = now.sweep([seed, step, row["block"]])  # as they were drawn in that sweep
        now = Restaurants(base, row[f"seats{step}"])
        chance = chance + now.probabilities(tables) / len(steps)
    head = np.array([now.learned, now.distinct]).tobytes()
    for block, places in zip(row["asked"], row["places"]):
        at = _keys(places).view(np.int64)
        yield block, head + _planes(now.count[at]) + _logs(chance[at])


def _replies(batches: Iterator[pa.RecordBatch], seed: int, steps: range) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            told, answers = zip(*_reply(row, seed, steps))
            yield pa.RecordBatch.from_arrays([pa.array(told, pa.int64()), pa.array([row["block"]] * len(told), pa.int32()), pa.array(answers, pa.binary())], ["block", "bucket", "answer"])


def _score(batches: Iterator[pa.RecordBatch], text: str, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            rows = B.rows_of(row["rows"])
            tokens = Tokens(rows, text, buckets)
            learned, distinct = np.frombuffer(row["answers"][0], float, 2)
            sizes = [(len(a) - 16) // 10 for a in row["answers"]]
            count = np.concatenate([_counts(a[16 : 16 + 8 * n], 1)[0] for a, n in zip(row["answers"], sizes)])[tokens.pair]
            chance = np.concatenate([_logs_back(a[16 + 8 * n :]) for a, n in zip(row["answers"], sizes)])[tokens.pair]
            add = lambda x: np.bincount(tokens.doc, x, len(tokens.sizes))
            out = {"n_tokens": tokens.sizes, "n_known": add(count > 0).astype(np.int64), "train_tokens": np.full(len(tokens.sizes), int(learned)),
                   "base_score": add(np.log10((count + 1.0) / (learned + distinct + 1))), "score": add(chance)}
            rows = rows.drop_columns([text])
            for name, values in out.items():
                rows = rows.append_column(name, pa.array(values))
            yield from rows.to_batches()


_OUT = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("train_tokens", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())]


def score_texts(documents: DataFrame, *, text: str = "text", learn: str = "learn", burn_in: int = 2, samples: int = 2, seed: int = 0) -> DataFrame:
    """``documents`` without ``text`` and with ``score``, the log10 probability of
    each whole text, learned from the rows where ``learn`` is true.

    Also ``n_tokens`` (words, A-Z lower-cased, and one end), ``n_known`` (tokens
    that occur in the learned texts), ``train_tokens`` and ``base_score``, the
    log10 probability by single-word counts with one added. Perplexity is
    ``10 ** (-score / n_tokens)``.

    Null, empty and blank texts are one end token; a null ``learn`` is false.
    With nothing to learn from, all words are alike. Repeated rows are kept and
    count as often as they occur. Other columns are kept; those named like the
    results are replaced.
    """
    documents = documents.drop(*[n for n, _ in _OUT]).withColumn(text, F.col(text).cast("string"))
    spark = documents.sparkSession
    buckets = B.buckets_for(documents, text, 10 << 20)
    blocks = B.in_blocks(documents, buckets, text, 2 << 20)
    run = B.Kept(buckets)

    def seats(step: int, told: DataFrame) -> DataFrame:
        return run.keep(B.answer(told, add_up).withColumnRenamed("answers", f"seats{step}"), f"seats{step}")

    # shuffled counts go once they are added up and stored, and the large rows travel to Python a few at a time
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        asked = B.ask(blocks, lambda r: ask_pairs(r, text, learn, buckets)).groupBy("bucket").agg(F.collect_list(F.struct("block", "sent")).alias("asked"))
        cells = run.keep(asked.mapInArrow(_open, _CELL), "restaurants")
        base = cells.select("block", "words", "pairs", "customers")
        kept = [seats(0, B.ask(base, lambda r: _first_seats(r, seed, buckets)))]
        for step in range(1, burn_in + samples + 1):
            kept.append(seats(step, B.ask(base.join(kept[-1].hint("shuffle_hash"), "block"), lambda r, s=step: _sweep(r, seed, s, buckets))))
            if step <= burn_in:
                run.remove(spark, f"seats{step - 1}")
        for sample in kept[burn_in:]:
            cells = cells.join(sample.hint("shuffle_hash"), "block")
        steps = range(burn_in + 1, burn_in + samples + 1)
        said = cells.mapInArrow(lambda b: _replies(b, seed, steps), "block long, bucket int, answer binary")
        answers = stored(B.by_block(said), "chances")
        run.remove(spark, "restaurants", *[f"seats{s}" for s in range(burn_in, steps.stop)])
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    schema = T.StructType([f for f in documents.schema.fields if f.name != text] + [T.StructField(*f) for f in _OUT])
    return blocks.join(answers, "block").mapInArrow(lambda b: _score(b, text, buckets), schema)
