"""Approximate nearest neighbours by cosine.

Vectors are dealt to shards. Each shard is a hierarchical navigable small-world
graph, stored as flat neighbour arrays. Blocks of queries visit every shard, and
the shards' results are merged by exact score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane.llm.common import stored
from ranklane.session import ship_package


class SmallWorld:
    """A small-world graph over unit vectors. ``links`` has one flat array of ``width`` neighbours a vector for each level, filled up with -1."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None, entry: int = 0, width: int = 32):
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        self.units = (vectors / norms).astype(np.float32)
        self.links, self.entry, self.width = links or [], entry, width

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 32, breadth: int = 64, seed: int = 0) -> SmallWorld:
        graph = cls(vectors, width=width)
        levels = np.minimum(np.random.default_rng(seed).exponential(1 / np.log(width / 2), len(vectors)).astype(int), 8)
        graph.links = [np.full(len(vectors) * width, -1, np.int32) for _ in range(levels.max(initial=0) + 1)]
        top = -1
        for i, level in enumerate(levels.tolist()):
            if i:
                graph._insert(i, level, top, breadth)
            if level > top:
                graph.entry, top = i, level
        return graph

    def _insert(self, i: int, level: int, top: int, breadth: int) -> None:
        at = [self.entry]
        for n in range(top, -1, -1):
            found = self._search(self.units[i], at, n, breadth if n <= level else 1)
            at = [v for _, v in found]
            if n <= level:
                own = self._spread(i, np.array(at), self.width // 2)
                self.links[n][i * self.width : i * self.width + len(own)] = own
                for v in own.tolist():
                    self._link(v, i, n)

    def _link(self, v: int, new: int, n: int) -> None:
        row = self.links[n][v * self.width : (v + 1) * self.width]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        kept = self._spread(v, np.append(row, new), self.width * 3 // 4)
        row[:] = -1
        row[: len(kept)] = kept

    def _spread(self, i: int, others: np.ndarray, most: int) -> np.ndarray:
        """The nearest of ``others`` that are nearer to ``i`` than to those taken before; then the nearest of the rest."""
        near = self.units[others] @ self.units[i]
        others = others[np.argsort(-near)]
        near = np.sort(near)[::-1]
        between = self.units[others] @ self.units[others].T
        taken, left = [], np.ones(len(others), bool)
        while left.any() and len(taken) < most:
            k = int(left.argmax())
            taken.append(k)
            left[k] = False
            left &= between[k] < near
        if len(taken) < most:
            taken += [k for k in range(len(others)) if k not in taken][: most // 2 - len(taken)] if len(taken) < most // 2 else []
        return others[taken]

    def _search(self, unit: np.ndarray, start: list[int], n: int, breadth: int) -> list[tuple[float, int]]:
        links, width, units = self.links[n], self.width, self.units
        seen = np.zeros(len(units), bool)
        seen[start] = True
        first = [(float(s), v) for s, v in zip(units[start] @ unit, start)]
        ahead = [(-s, v) for s, v in first]
        heapq.heapify(ahead)
        best = heapq.nlargest(breadth, first)
        heapq.heapify(best)
        while ahead:
            far, v = heapq.heappop(ahead)
            if len(best) == breadth and -far < best[0][0]:
                break
            near = links[v * width : (v + 1) * width]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            score = units[near] @ unit
            if len(best) == breadth:
                better = score > best[0][0]
                near, score = near[better], score[better]
            for s, w in zip(score.tolist(), near.tolist()):
                if len(best) < breadth:
                    heapq.heappush(best, (s, w))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, w))
                else:
                    continue
                heapq.heappush(ahead, (-s, w))
        return sorted(best, reverse=True)

    def nearest(self, vector: np.ndarray, count: int, breadth: int = 96) -> list[int]:
        unit = (vector / np.linalg.norm(vector)).astype(np.float32)
        at = [self.entry]
        for n in range(len(self.links) - 1, -1, -1):
            at = [v for _, v in self._search(unit, at, n, max(breadth, count) if n == 0 else 1)]
        return at[:count]


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


_INDEX = "size int, shard int, entry int, levels int, ids array<array<long>>, vectors binary, links binary"


def _build(table: pa.Table) -> pa.Table:
    size = table["size"][0].as_py()
    vectors = _matrix(table["v"], size)
    graph = SmallWorld.build(vectors)
    row = {"size": size, "shard": table["shard"][0].as_py(), "entry": graph.entry, "levels": len(graph.links), "ids": table["ids"].to_pylist(), "vectors": vectors.tobytes(), "links": np.concatenate(graph.links).tobytes()}
    types = [pa.int32()] * 4 + [pa.list_(pa.list_(pa.int64())), pa.binary(), pa.binary()]
    return pa.Table.from_pylist([row], pa.schema(list(zip(row, types))))


def build_index(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", k: int = 5, shard_rows: int = 8192) -> DataFrame:
    """One row for each shard of about ``shard_rows`` distinct vectors: the
    vectors, their keys and the graph's flat neighbour arrays. Of equal vectors the
    ``k + 1`` smallest keys are enough for any list of ``k`` neighbours."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & _usable(F.col("v")))
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= k + 1)
    distinct = stored(first.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")), "distinct_vectors")
    shards = max(1, -(-distinct.count() // shard_rows))
    dealt = distinct.select("v", "ids", F.size("v").alias("size"), F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard"))
    return stored(dealt.groupBy("size", "shard").applyInArrow(_build, _INDEX), "vector_index")


def _visit(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: dict[str, list] = {"query": [], "id": [], "score": []}
    if index.num_rows and queries.num_rows:
        row = index.to_pylist()[0]
        vectors = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
        graph = SmallWorld(vectors, np.split(np.frombuffer(row["links"], np.int32), row["levels"]), row["entry"])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        for query, v in zip(queries["query"].to_pylist(), _matrix(queries["v"], row["size"])):
            near = graph.nearest(v, k + 1)
            scores = (vectors[near] * v).sum(axis=1) / (norms[near] * np.sqrt((v * v).sum()))
            for i, score in zip(near, scores.tolist()):
                for other in row["ids"][i]:
                    if other != query:
                        found["query"].append(query)
                        found["id"].append(other)
                        found["score"].append(score)
    return pa.table(found, pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))


def nearest(index: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding", k: int = 5, block_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest vectors of every query but its own row, by cosine:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id.

    Vectors that are null, zero or hold a null or non-finite value take no part,
    nor do rows without a key; vectors of another length are no candidates.
    Repeated queries with one key are asked once. Other columns are ignored.
    """
    asked = queries.select(F.col(key).cast("long").alias("query"), F.col(vector).cast("array<double>").alias("v")).where(F.col("query").isNotNull() & _usable(F.col("v"))).dropDuplicates(["query"])
    asked = stored(asked, "vector_queries")
    blocks = max(1, -(-asked.count() // block_rows))
    shards = [r.shard for r in index.select("shard").distinct().collect()] or [0]
    asked = asked.select("query", "v", F.size("v").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(max(shards)))).alias("shard"), F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"))
    visited = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    by = ["size", "shard", "block"]
    found = visited.groupBy(*by).cogroup(asked.groupBy(*by)).applyInArrow(lambda i, q: _visit(i, q, k), "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
