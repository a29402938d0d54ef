"""Removal of passages that repeat across documents.

A window is a run of consecutive words of one document. A word is removed if a
window that covers it also starts in a document with a smaller id.

1. Every window picks the phrase with the smallest hash among those inside it, so
   equal windows pick the same one. Only phrases picked in two documents can
   belong to a recurring window, and a few bytes for each suffice to find them.
2. Windows around such phrases are compared by 64-bit hash over all documents,
   which confirms the recurring passages and the first document of each.
3. The passages of each block of documents are compiled into an Aho-Corasick
   automaton over words, and the block's documents are streamed through it to
   mark every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.llm import blocks as B
from ranklane.llm.common import stored

LAST = np.iinfo(np.int64).max
NONE = np.iinfo(np.int64).min


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` values."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + count]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


class Windows:
    """The windows of a block's documents: where they start, their documents' ids, hashes and picked phrases."""

    def __init__(self, rows: pa.Table, key: str, text: str, length: int):
        self.texts = B.texts_of(rows, text)
        self.codes, self.sizes, self.words = B.encode(self.texts)
        ids = rows.column(key).to_pylist()
        self.ids = np.array([LAST if i is None else i for i in ids], np.int64)
        self.length = length
        self.doc = np.repeat(np.arange(len(ids)), self.sizes)
        hashes = B.hash_words(self.words)[self.codes] if len(self.codes) else np.zeros(0, np.uint64)
        every = _runs(hashes, length)
        self.start = np.flatnonzero(self.doc[: len(every)] == self.doc[length - 1 :]) if len(every) else np.zeros(0, np.int64)
        self.hash = every[self.start]
        size = max(1, length - 5)
        phrases = _runs(hashes, size)
        picked = phrases[: len(every)].copy()
        for k in range(1, length - size + 1):
            np.minimum(picked, phrases[k : k + len(every)], out=picked)
        self.phrase = picked[self.start]
        self.id = self.ids[self.doc[self.start]]

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct phrases, and which of them are picked in several documents."""
        new = np.ones(len(self.start), bool)
        new[1:] = (self.phrase[1:] != self.phrase[:-1]) | (self.id[1:] != self.id[:-1])
        phrase, doc = self.phrase[new], self.id[new]
        keys, first, group = np.unique(phrase, return_index=True, return_inverse=True)
        several = np.zeros(len(keys), bool)
        several[group[doc != doc[first][group]]] = True
        return keys, several

    def recurring(self, answers: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of the windows whose phrase recurs: distinct hashes, their smallest ids here, positions, and the hash of each."""
        keys, _ = self.phrases()
        known = np.frombuffer(b"".join(answers), np.uint8).astype(bool)
        at = np.flatnonzero(known[np.searchsorted(keys, self.phrase)]) if len(keys) else np.zeros(0, np.int64)
        hashes, group = np.unique(self.hash[at], return_inverse=True)
        first = np.full(len(hashes), LAST)
        np.minimum.at(first, group, self.id[at])
        return hashes, first, at, group


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """32 bits of each key beyond those that chose its bucket, in the keys' order."""
    return ((((keys >> np.uint64(24)) * np.uint64(buckets)) & np.uint64((1 << 40) - 1)) >> np.uint64(8)).astype(np.uint32)


def ask_phrases(row: dict, key: str, text: str, length: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    keys, several = Windows(B.rows_of(row["rows"]), key, text, length).phrases()
    short = _short(keys, buckets)
    for bucket, part in enumerate(B.deal(keys, buckets)):
        yield bucket, short[part].tobytes() + np.packbits(several[part]).tobytes()


def _phrase_parts(sent: bytes) -> tuple[np.ndarray, np.ndarray]:
    count = len(sent) * 8 // 33
    return np.frombuffer(sent, np.uint32, count), np.unpackbits(np.frombuffer(sent, np.uint8, offset=4 * count), count=count).astype(bool)


def answer_phrases(sent: list[bytes]) -> list[bytes]:
    """For each phrase whether it is picked in two documents or more."""
    parts = [_phrase_parts(s) for s in sent]
    keys = np.sort(np.concatenate([np.concatenate([k, k[several]]) for k, several in parts]))
    twice = np.unique(keys[1:][keys[1:] == keys[:-1]])
    if not len(twice):
        return [bytes(len(k)) for k, _ in parts]
    at = lambda k: np.minimum(np.searchsorted(twice, k), len(twice) - 1)
    return [(twice[at(k)] == k).astype(np.uint8).tobytes() for k, _ in parts]


def ask_windows(row: dict, key: str, text: str, length: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    hashes, first, _, _ = Windows(B.rows_of(row["rows"]), key, text, length).recurring(row["phrases"] or [])
    for bucket, part in enumerate(B.deal(hashes, buckets)):
        yield bucket, hashes[part].tobytes() + first[part].tobytes()


def answer_windows(sent: list[bytes]) -> list[bytes]:
    """For each window whether it starts in a document with a smaller id than the asking block has."""
    parts = [(np.frombuffer(s, np.uint64, len(s) // 16), np.frombuffer(s, np.int64, offset=len(s) // 2)) for s in sent]
    keys, group = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
    first = np.full(len(keys), LAST)
    np.minimum.at(first, group, np.concatenate([f for _, f in parts]))
    return [(first[np.searchsorted(keys, h)] < f).astype(np.uint8).tobytes() for h, f in parts]


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edge[::2], edge[1::2]


def covered(windows: Windows, phrases: list[bytes], earlier: list[bytes]) -> np.ndarray:
    """Marks the words that a window of an earlier document covers."""
    hashes, first, at, group = windows.recurring(phrases)
    before = np.frombuffer(b"".join(earlier), np.uint8).astype(bool)
    marks = np.zeros(len(windows.codes) + 1, np.int32)
    if not len(at):
        return marks[:-1].astype(bool)
    known_from = np.where(before, NONE, first)[group]
    gone = known_from < windows.id[at]
    starts, known_from = windows.start[at[gone]], known_from[gone]
    if not len(starts):
        return marks[:-1].astype(bool)
    cut = np.concatenate(([0], np.flatnonzero((np.diff(starts) != 1) | (np.diff(windows.doc[starts]) != 0)) + 1))
    ends = np.concatenate((starts[cut[1:] - 1], starts[-1:])) + windows.length
    latest = np.maximum.reduceat(known_from, cut)

    as_text = len(windows.words) < 0x10F000
    if as_text:
        letters = (windows.codes + np.where(windows.codes >= 0xD800, 0x800, 0)).astype("<u4").tobytes().decode("utf-32-le")
        automaton, piece = ahocorasick.Automaton(), lambda a, b: letters[a:b]
    else:
        automaton, piece = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE), lambda a, b: tuple(windows.codes[a:b].tolist())
    for a, b, doc in zip(starts[cut].tolist(), ends.tolist(), latest.tolist()):
        automaton.add_word(piece(a, b), (b - a, doc))
    automaton.make_automaton()
    begin = 0
    for size, own in zip(windows.sizes.tolist(), windows.ids.tolist()):
        if size >= windows.length:
            for end, (length, doc) in automaton.iter(piece(begin, begin + size)):
                if doc < own:
                    marks[begin + end + 1 - length] += 1
                    marks[begin + end + 1] -= 1
        begin += size
    return np.cumsum(marks[:-1]) > 0


def _without(batches: Iterator[pa.RecordBatch], key: str, text: str, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            rows = B.rows_of(row["rows"])
            windows = Windows(rows, key, text, length)
            gone = covered(windows, row["phrases"] or [], row["windows"] or [])
            texts, removed, begin = [], [], 0
            for old, size in zip(windows.texts, windows.sizes.tolist()):
                cut = gone[begin : begin + size]
                removed.append(int(cut.sum()))
                texts.append(b" ".join([windows.words[c] for c in windows.codes[begin : begin + size][~cut].tolist()]) if removed[-1] else old)
                begin += size
            out = rows.set_column(rows.schema.get_field_index(text), text, pa.array(texts, pa.binary()).cast(pa.string()))
            for name, values in (("n_words", windows.sizes), ("n_removed", removed)):
                out = out.append_column(name, pa.array(values, pa.int64()))
            yield from out.to_batches()


def remove_repeats(documents: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 13) -> DataFrame:
    """``documents`` with ``text`` freed of passages of ``length`` words or more
    that start in a document with a smaller ``key``, and with ``n_words`` (before)
    and ``n_removed``.

    A text that loses words is joined anew by single spaces; others stay as they
    are. Null texts stay null and have no words. Rows with equal keys don't count
    as repeats of each other. A null key counts as larger than any other. All
    other columns are kept; two that are named like the counts are replaced.
    """
    documents = documents.drop("n_words", "n_removed").withColumn(text, F.col(text).cast("string"))
    buckets = B.buckets_for(documents, text)
    blocks = B.in_blocks(documents, buckets, text)
    phrases = B.answer(B.ask(blocks, lambda r: ask_phrases(r, key, text, length, buckets)), answer_phrases)
    phrases = stored(phrases.withColumnRenamed("answers", "phrases"), "phrases")
    first = blocks.join(phrases, "block", "left")
    windows = B.answer(B.ask(first, lambda r: ask_windows(r, key, text, length, buckets)), answer_windows).withColumnRenamed("answers", "windows")
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return first.join(windows, "block", "left").mapInArrow(lambda b: _without(b, key, text, length), schema)
