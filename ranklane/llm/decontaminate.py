"""Benchmark decontamination: finds passages of benchmark items in documents.

Windows as long as an item are fingerprinted with SimHash, blocks of the
fingerprints are looked up in an index over the items, and whatever lies within
the radius is compared exactly by the weighted Jaccard similarity of its
five-word shingles (a shingle weighs as often as it occurs).

Only windows that could reach the wanted similarity are fingerprinted. Such a
window of m shingles shares at least ``similarity * m`` with the item, so one of
its first ``(1 - 2s / (1 + s)) * m`` shingles is shared as well; window starts are
taken there and nowhere else. This loses no match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklane.llm.common import broadcast_if_small, let, stored

SHINGLE = 5


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles_of(words: Column) -> Column:
    """A 64-bit hash for each run of five words; none for shorter texts."""
    starts = lambda w: F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(0), F.size(w) - SHINGLE)).otherwise(F.array().cast("array<int>"))
    return let(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])))


def simhash(shingles: Column) -> Column:
    """64-bit SimHash: a bit is set if it is in over half of the hashes."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    most = lambda hs, k: F.size(F.filter(hs, lambda h: F.getbit(h, k) == 1)) * 2 > F.size(hs)
    put = lambda hs: lambda bits, k: bits.bitwiseOR(F.when(most(hs, k), F.call_function("shiftleft", one, k)).otherwise(zero))
    return let(shingles, lambda hs: F.aggregate(F.sequence(F.lit(0), F.lit(63)), zero, put(hs)))


def blocks_of(fingerprint: Column, radius: int) -> Column:
    """``radius + 1`` numbered bit blocks: two fingerprints within the radius agree in one at least."""
    edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    part = lambda i: F.shiftrightunsigned(fingerprint, edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))
    return F.array(*[part(i) * 64 + i for i in range(radius + 1)])


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of shingles."""
    times = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    min_similarity: float = 0.8, radius: int = 20, max_broadcast_shingles: int = 1_000_000,
) -> DataFrame:
    """One row for each document and benchmark item that it holds a passage of:
    ``key``, ``text_hash`` (XXH64 of the document's text, to tell documents with
    one id apart), ``item_key``, ``start`` (0-based word) and ``similarity`` of
    the best window.

    ``radius`` is the largest SimHash distance that is looked at; at similarity
    0.8 the expected distance is 10 bits.

    Null and empty texts match nothing, nor do items of under five words. A
    document that ends within a passage is compared up to its end. Repeated
    rows give one result; null ids are kept as they are. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_key).alias("item"), words_of(F.col(item_text)).alias("w")).distinct()
    items = stored(items.select("item", F.size("w").alias("n"), shingles_of(F.col("w")).alias("shingles")).where(F.size("shingles") > 0), "benchmark_items")
    items = items.withColumn("m", F.size("shingles"))

    known = items.select("item", "n", "m", F.explode(F.array_distinct("shingles")).alias("h"))
    known = broadcast_if_small(known, max_broadcast_shingles)
    docs = documents.select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    at = docs.select("id", "text_hash", F.posexplode(shingles_of(words_of(F.col("text")))).alias("p", "h"))
    hits = at.join(known, "h").groupBy("id", "text_hash", "item", "n", "m").agg(F.collect_set("p").alias("p"))
    hits = hits.where(F.size("p") >= F.col("m") * min_similarity)

    slack = F.floor(F.col("m") * (1 - 2 * min_similarity / (1 + min_similarity))).cast("int")
    starts = F.array_distinct(F.flatten(F.transform("p", lambda p: F.sequence(F.greatest(p - slack, F.lit(0)), p))))
    near = lambda s: F.size(F.filter("p", lambda p: p.between(s, s + F.col("m") - 1)))
    starts = F.filter(starts, lambda s: near(s) >= F.col("m") * min_similarity)
    spots = stored(hits.select("id", "text_hash", "n", starts.alias("starts")).where(F.size("starts") > 0), "passage_spots")
    spots = spots.groupBy("id", "text_hash").agg(F.collect_set(F.struct("n", "starts")).alias("spots"))

    same = [docs["id"].eqNullSafe(spots["id"]), docs["text_hash"] == spots["text_hash"]]
    found = docs.join(broadcast_if_small(spots, 10_000), same).select(docs["id"], docs["text_hash"], "text", "spots").dropDuplicates(["id", "text_hash"])
    found = found.select("id", "text_hash", shingles_of(words_of(F.col("text"))).alias("all"), F.explode("spots").alias("spot"))
    windows = found.select("id", "text_hash", "all", F.col("spot.n").alias("n"), F.explode("spot.starts").alias("start")).distinct()
    windows = windows.select("id", "text_hash", "n", "start", F.slice("all", F.col("start") + 1, F.col("n") - SHINGLE + 1).alias("ours"))
    windows = stored(windows.withColumn("print", simhash(F.col("ours"))), "passage_windows")

    index = items.select("item", "n", "shingles", simhash(F.col("shingles")).alias("item_print"))
    index = index.withColumn("block", F.explode(blocks_of(F.col("item_print"), radius)))
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    pairs = windows.withColumn("block", F.explode(blocks_of(F.col("print"), radius))).join(index, ["n", "block"]).where(apart <= radius)
    pairs = pairs.dropDuplicates(["id", "text_hash", "item", "n", "start"]).withColumn("similarity", similarity(F.col("ours"), F.col("shingles")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    out = pairs.where(F.col("similarity") >= min_similarity).groupBy("id", "text_hash", "item").agg(best.alias("b"))
    return out.select(F.col("id").alias(key), "text_hash", F.col("item").alias(item_key), (-F.col("b.back")).alias("start"), F.col("b.similarity").alias("similarity"))


def without_passages(documents: DataFrame, found: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold none of the passages in ``found``."""
    hit = found.select(F.col(key).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return documents.join(hit, documents[key].eqNullSafe(hit["_id"]) & (F.xxhash64(documents[text]) == hit["_hash"]), "left_anti")
