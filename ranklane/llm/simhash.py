"""SimHash near-duplicate groups.

Documents get a 64-bit fingerprint of their word shingles. Equal fingerprints
are one vertex. Two fingerprints within the radius agree in some of their bit
blocks, so each is filed under every choice of blocks that must survive, and the
members of a file are compared bit-sliced: the n-th machine word of plane k holds
bit k of 64 fingerprints, and carry-save counters add up 64 distances at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.llm.common import stored
from ranklane.llm.components import connected_components
from ranklane.session import ship_package

BITS = 64


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    n = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    hashes = [xxhash.xxh64_intdigest(line[i:j], 42) for i, j in zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        some = np.array(hashes[at : at + 65536], "<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t, shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc", "print"])


def fingerprints(documents: DataFrame, shingle: int = 4, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, the key as it is, and ``print``, the fingerprint as a signed 64-bit number."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(lambda b: _fingerprints(b, shingle), T.StructType([rows.schema["doc"], T.StructField("print", T.LongType())]))


def block_choices(count: int, radius: int, file_size: int) -> list[int]:
    """Bit masks, one for each choice of blocks that fingerprints within the
    radius may agree in. More blocks make longer keys: take as few as keep a file
    of ``count`` random fingerprints under ``file_size``, whatever the count."""
    for blocks in range(radius + 1, 2 * radius + 5):
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        kept = blocks - radius
        if count >> (BITS * kept // blocks) < file_size:
            break
    part = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(blocks)]
    masks = [sum(part[i] for i in chosen) for chosen in combinations(range(blocks), kept)]
    assert len(masks) == comb(blocks, kept)
    return masks


def _shifted(plane: np.ndarray, by: int, words: int) -> np.ndarray:
    word, bit = divmod(by, 64)
    low = plane[word : word + words]
    return low if not bit else (low >> np.uint64(bit)) | (plane[word + 1 : word + words + 1] << np.uint64(64 - bit))


def close_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs within the radius. ``prints`` holds files of
    ``sizes`` members each, the largest first. Step d compares every member with
    the d-th after it, for all files that are large enough at once."""
    total = len(prints)
    words = -(-total // 64)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, (2 * words + 2) * 64), np.uint8)
    padded[:, :total] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    stops = np.repeat(np.cumsum(sizes), sizes)
    widths = max(1, radius.bit_length())
    left, right = [], []
    for step in range(1, int(sizes[0]) if len(sizes) else 0):
        lanes = int(sizes[sizes > step].sum())
        alive = np.arange(-(-lanes // 64))
        counter = np.zeros((widths, len(alive)), np.uint64)
        over = np.zeros(len(alive), np.uint64)
        for k in range(BITS):
            carry = planes[k, alive] ^ _shifted(planes[k], step, words)[alive]
            for digit in counter:
                digit ^= carry
                carry = carry & ~digit
            over |= carry
            if k % 8 == 7:
                far = over | _exceeds(counter, radius)
                keep = far != np.uint64(0xFFFFFFFFFFFFFFFF)
                if not keep.all():
                    alive, counter, over = alive[keep], np.ascontiguousarray(counter[:, keep]), over[keep]
                if not len(alive):
                    break
        if len(alive):
            near = ~(over | _exceeds(counter, radius))
            lane, bit = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            i = alive[lane] * 64 + bit
            i = i[i < lanes]
            i = i[i + step < stops[i]]
            left.append(i)
            right.append(i + step)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _exceeds(counter: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count, given as binary digits from the lowest, is over the radius."""
    over, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            over |= equal & counter[k]
            equal &= ~counter[k]
    return over


def _forest(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest position that each one is linked with, directly or not."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        was = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == was).all():
            return root


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(0)
        sizes = np.diff(lists.offsets.to_numpy())
        order = np.argsort(-sizes, kind="stable")
        prints = lists.take(pa.array(order)).flatten().to_numpy(zero_copy_only=False)
        a, b = close_pairs(prints.view(np.uint64), sizes[order], radius)
        root = _forest(a, b, len(prints))
        own = np.flatnonzero(root != np.arange(len(prints)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[own]), pa.array(prints[root[own]])], ["a", "b"])


def close_links(prints: DataFrame, radius: int = 4, file_size: int = 2048) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values within
    the radius: each file gives a spanning forest of its close pairs, not every
    pair. Files of over ``file_size`` members are dealt into parts, and each two
    parts are compared in a task of their own."""
    ship_package(prints.sparkSession)
    masks = block_choices(prints.count(), radius, file_size // 8)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits")) for i, m in enumerate(masks)])
    filed = prints.select("print", F.explode(keys).alias("file"))
    sizes = filed.groupBy("file").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / file_size).cast("int")
    filed = filed.join(sizes, "file").select("print", "file", parts.alias("parts"), F.pmod(F.xxhash64("print"), parts).cast("int").alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    filed = filed.select("print", "file", "own", other.alias("other"))
    lists = filed.groupBy("file", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_list("print").alias("prints"))
    return lists.where(F.size("prints") > 1).select("prints").mapInArrow(lambda b: _links(b, radius), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, *, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key reachable over fingerprints that differ in ``radius`` bits or fewer.

    Words are split at ASCII white space, A-Z lower-cased. Texts of fewer words
    than a shingle are one shingle; null, empty and blank texts have fingerprint
    zero and are linked like any other. Repeated rows are kept. Null keys are
    kept, and their group is named by its smallest key that is not null, if any.
    Other columns are ignored.
    """
    prints = stored(fingerprints(documents, shingle, key=key, text=text), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("doc").alias("first")), "distinct_fingerprints")
    groups = connected_components(close_links(first.select("print"), radius)).withColumnRenamed("vertex", "print")
    member = stored(first.join(groups, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component")), "fingerprint_groups")
    names = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(F.col("doc").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
