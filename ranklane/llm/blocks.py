"""Corpus-wide look-ups for whole blocks of documents.

Many corpus statistics ask the same of every word or phrase: what do all other
documents know about it? A row for each of them would be many times the size of
the text. Here documents are grouped into blocks of some megabytes. A block sends
one array of hashed keys to each of many buckets, a bucket sees what all blocks
sent for its part of the keys, and answers each block with an array in the same
order. Documents themselves are never shuffled: they are stored bucketed by block,
and only answers travel to them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.session import fresh_dir, ship_package



def _pack(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    part, count = TaskContext.get().partitionId(), 0
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text).cast(pa.large_binary())), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // max_bytes, prepend=0)) if len(size) else []
        for at, to in zip([0, *cuts], [*cuts, batch.num_rows]):
            if to > at:
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(batch.slice(at, to - at))
                yield pa.RecordBatch.from_arrays([pa.array([(part << 32) + count]), pa.array([out.getvalue().to_pybytes()])], ["block", "rows"])
                count += 1


def buckets_for(documents: DataFrame, text: str = "text", bytes_each: int = 16 << 20) -> int:
    """How many buckets to deal the keys of ``documents`` to, so that each gets those of about ``bytes_each`` of text."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(8, -(-size // bytes_each))


def bucketed(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """``df`` stored under ``path`` in ``buckets`` by ``block``, so that joins by block need no shuffle."""
    spark, name = df.sparkSession, f"blocks_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name in the catalog; the files stay, as their folder was given
    return table


def in_blocks(documents: DataFrame, buckets: int, text: str = "text", max_bytes: int = 4 << 20) -> DataFrame:
    """``documents`` stored as ``block`` and ``rows`` (a compressed Arrow stream of about
    ``max_bytes`` of text with all columns), in ``buckets`` by block."""
    ship_package(documents.sparkSession)
    packed = documents.mapInArrow(lambda b: _pack(b, text, max_bytes), "block long, rows binary")
    return bucketed(packed, fresh_dir(documents.sparkSession, "blocks"), buckets)


def rows_of(stream: bytes) -> pa.Table:
    return pa.ipc.open_stream(stream).read_all()


def texts_of(rows: pa.Table, text: str = "text") -> list[bytes | None]:
    return rows.column(text).cast(pa.large_binary()).to_pylist()


def encode(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words split at ASCII white space: their codes in order, the number of words of each text, and the distinct words by code."""
    codes: defaultdict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    parts = [np.fromiter(map(codes.__getitem__, t.split()), np.int32) if t else np.zeros(0, np.int32) for t in texts]
    return np.concatenate([np.zeros(0, np.int32), *parts]), np.array([len(p) for p in parts], np.int64), list(codes)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lower_word_hashes(texts: list[bytes | None], at_once: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased, in order, and the number of words of each text."""
    data = np.frombuffer(b"".join((t or b"") + b"\n" for t in texts), np.uint8)
    letter = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    after = np.cumsum([0, *[len(t or b"") + 1 for t in texts]])
    powers = np.cumprod(np.full((ends - starts).max(initial=0), _FACTOR))
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(0, len(starts), at_once):
        begin, size = starts[i : i + at_once], (ends - starts)[i : i + at_once]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        own = (_LOWER[data[place + np.repeat(begin, size)]] + np.uint64(1)) * powers[place]
        hashes[i : i + at_once] = np.add.reduceat(own, first)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32)), np.diff(np.searchsorted(starts, after))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets in the order of the keys."""
    return ((keys >> np.uint64(24)) * np.uint64(buckets)) >> np.uint64(40)


def deal(keys: np.ndarray, buckets: int) -> list[slice]:
    """Where each bucket's part of the sorted keys lies."""
    edges = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1, dtype=np.uint64))
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _sent(batches: Iterator[pa.RecordBatch], question: Callable[..., Iterator[tuple[int, bytes]]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            parts = [p for p in question(row) if p[1]]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()), pa.array([p[1] for p in parts], pa.binary())], ["bucket", "block", "sent"])


def _answered(table: pa.Table, answer: Callable[[list[bytes]], list[bytes]]) -> pa.Table:
    return pa.table({"block": table["block"], "bucket": table["bucket"], "answer": pa.array(answer(table["sent"].to_pylist()), pa.binary())})


def ask(blocks: DataFrame, question: Callable[[dict], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """What every block (a row of ``blocks`` as a dict) sends to the buckets: ``bucket``, ``block``, ``sent``."""
    return blocks.mapInArrow(lambda b: _sent(b, question), "bucket int, block long, sent binary")


def answer(asked: DataFrame, reply: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """``answers`` for each ``block``: one from each bucket it asked, in their
    order. ``reply`` gets what all blocks sent to one bucket."""
    said = asked.groupBy("bucket").applyInArrow(lambda t: _answered(t, reply), "block long, bucket int, answer binary")
    return by_block(said)


def by_block(said: DataFrame) -> DataFrame:
    """``answers`` for each ``block`` out of the rows ``block``, ``bucket``, ``answer``."""
    return said.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "answer"))).alias("a")).select("block", F.col("a.answer").alias("answers"))


class Kept:
    """Tables of one run with a row for each block, each removed once nothing reads it any more."""

    def __init__(self, buckets: int):
        self._buckets, self._paths = buckets, {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` stored under ``name``."""
        self._paths[name] = fresh_dir(df.sparkSession, name)
        return bucketed(df, self._paths[name], self._buckets)

    def remove(self, spark: SparkSession, *names: str) -> None:
        for name in names:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
