"""The prefix trie of conversations: which openings are shared, how often, and what
caching them would save.

A conversation becomes a path, 16 bytes for each turn, and paths are sorted into range
partitions. A node's members are neighbours in that order, so only nodes that lie on
both sides of a border between partitions can be incomplete in one of them. These
nodes, prefixes of the paths at which the partitions split, form the skeleton, a small
trie that every task gets. Each partition is then walked in order with a stack of open
nodes: it finishes all other nodes alone and tells its share of the skeleton's, which
are added up. A path shared by many conversations is split between partitions by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklane.llm.common import stored
from ranklane.session import ship_package

STEP = 16  # bytes of a path for each turn
PIECE = 1 << 16  # keys told together
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def in_turns(rows: DataFrame, *keys: str, turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each value of ``keys`` with its ``turns``, an array of roles and texts ordered
    by ``turn`` (null first, equal ones by role and text). Null roles and texts become empty."""
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(turn).isNotNull(), F.coalesce(turn, F.lit(0)), blank(role), blank(text))))
    return rows.groupBy(*keys).agg(F.transform(ordered, lambda t: F.struct(t[role].alias("role"), t[text].alias("text"))).alias("turns"))


def _step(turn: Column) -> Column:
    """A turn's part of the path, in hex: half of a SHA-256 of role and text, told apart by the role's length."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * STEP)


class _Node:
    __slots__ = ("children", "convs", "first", "key", "leaves", "pending", "saved", "sha")

    def __init__(self, key: bytes | None):
        self.key = key  # the path of a skeleton node, None for others
        self.first = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.pending: list[list] = []
        self.sha = hashlib.sha256() if key is None else []


class _Walk:
    """The open nodes of a partition, from the root down, and what is finished."""

    def __init__(self, skeleton: set[bytes]):
        self.skeleton = skeleton
        self.open: list[_Node] = []
        self.path, self.chars = b"", []
        self.nodes: list[list] = []
        self.shares: list[list] = []
        self.ends: list[tuple] = []
        self.told = 0

    def tell(self, node: _Node) -> None:
        self.ends.append((node.key, self.told, ",".join(map(str, node.sha))))
        self.told += 1
        node.sha = []

    def close(self, depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        while len(self.open) > depth + 1:
            node, at = self.open.pop(), len(self.open)
            above = self.open[-1]
            chars = self.chars[at - 1]
            if node.key is None:
                for row in node.pending:
                    row[2] = node.first
                self.nodes += node.pending
                leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * chars
                row = [node.first, at, None, node.convs, node.children, leaves, saved, node.sha.hexdigest(), above.key]
                (above.pending if above.key is None else self.nodes).append(row)
                above.convs += node.convs
                above.first = node.first if above.first is None else min(above.first, node.first)
                above.children += 1
                above.leaves += leaves
                above.saved += saved
            else:
                self.share(node, at, chars)

    def share(self, node: _Node, depth: int, chars: int) -> None:
        if node.sha:
            self.tell(node)
        self.shares.append([node.key, node.first, depth, chars, node.convs, node.children, node.leaves, node.saved])

    def add(self, key: int, path: bytes, chars: list[int]) -> None:
        same, most = 0, min(len(path), len(self.path))
        while same < most and path[same : same + STEP] == self.path[same : same + STEP]:
            same += STEP
        self.close(same // STEP)
        self.path, self.chars = path, chars
        for depth in range(len(self.open), len(chars) + 1):
            prefix = path[: depth * STEP]
            self.open.append(_Node(prefix if prefix in self.skeleton else None))
        last = self.open[-1]
        last.convs += 1
        last.first = key if last.first is None else min(last.first, key)
        if last.key is None:
            last.sha.update((b"," if last.convs > 1 else b"") + str(key).encode())
        else:
            last.sha.append(key)
            if len(last.sha) == PIECE:
                self.tell(last)

    def end(self) -> None:
        if self.open:
            self.close(0)
            self.share(self.open.pop(), 0, 0)
        self.path, self.chars = b"", []


_WALKED = pa.schema([("node", pa.list_(pa.int64())), ("sha", pa.string()), ("path", pa.binary()), ("share", pa.list_(pa.int64())), ("shard", pa.int64()), ("piece", pa.int64()), ("ends", pa.string())])


def _walked(batches: Iterator[pa.RecordBatch], skeleton: set[bytes]) -> Iterator[pa.RecordBatch]:
    """Rows of three kinds: finished nodes (``node``, ``sha`` and the ``path`` of a parent in
    the skeleton), shares of skeleton nodes (``path``, ``share``) and the keys of
    conversations that end there (``path``, ``shard``, ``piece``, ``ends``)."""
    walk, shard = _Walk(skeleton), None

    def found() -> pa.RecordBatch:
        rows = [{"node": r[:7], "sha": r[7], "path": r[8]} for r in walk.nodes]
        rows += [{"path": r[0], "share": r[1:]} for r in walk.shares]
        rows += [{"path": path, "shard": shard, "piece": piece, "ends": ends} for path, piece, ends in walk.ends]
        walk.nodes, walk.shares, walk.ends = [], [], []
        return pa.RecordBatch.from_pylist(rows, schema=_WALKED)

    for batch in batches:
        for own, key, path, chars in zip(*[batch.column(c).to_pylist() for c in ("shard", "key", "path", "chars")]):
            if own != shard:
                walk.end()
                yield found()
                shard = own
            walk.add(key, path, chars)
        yield found()
    walk.end()
    yield found()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest for each path of its pieces of ``ends``, which come in order; they are never held together."""
    path, sha = None, None
    out = lambda: pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([sha.hexdigest()])], ["path", "ends_sha256"])
    for batch in batches:
        for own, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
            if sha is None or own != path:
                if sha is not None:
                    yield out()
                path, sha = own, hashlib.sha256()
            else:
                sha.update(b",")
            sha.update(ends.encode())
    if sha is not None:
        yield out()


def _skeleton(sorted_rows: DataFrame) -> set[bytes]:
    """The nodes on both sides of a border between partitions, and the root. Only the two paths at each border are looked at."""
    edge = lambda pick: pick(F.struct("path", "key"))["path"]
    edges = sorted_rows.groupBy("shard").agg(edge(F.min).alias("low"), edge(F.max).alias("high")).orderBy("shard").collect()
    nodes = {b""}
    for left, right in zip(edges, edges[1:]):
        a, b = bytes(left["high"]), bytes(right["low"])
        for at in range(STEP, min(len(a), len(b)) + 1, STEP):
            if a[:at] != b[:at]:
                break
            nodes.add(a[:at])
    return nodes


def prefix_trie(conversations: DataFrame, *, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """A row for each distinct opening of the conversations, the empty one included.

    ``conversations`` has a whole number as ``key`` and ``turns``, an array of structs with
    ``role`` and ``text``. A node is named by ``conv_id``, the smallest key among its members
    (the conversations that begin with it), and ``depth``, its number of turns;
    ``parent_conv_id`` names its parent. ``n_convs`` counts members, ``n_children`` children and
    ``n_leaves`` childless nodes below it (itself, if childless). ``saved_tokens`` is what
    sharing saves below it, in characters: of each node's last text all copies but one.
    ``ends_sha256`` is a digest of the keys of the members that have no further turn,
    ascending and joined by commas.

    Null turns, roles and texts count as empty; a conversation without turns ends at the
    root. Rows without a key are left out, and repeated keys count as often as they
    occur. Other columns are ignored. Without conversations there are no nodes.
    """
    ship_package(conversations.sparkSession)
    said = F.coalesce(F.col(turns), F.array())
    paths = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"),
        F.unhex(F.array_join(F.transform(said, _step), "")).alias("path"),
        F.transform(said, lambda t: F.length(F.coalesce(t["text"], F.lit("")))).alias("chars"),
    )
    rows = stored(paths.repartitionByRange("path", "key").withColumn("shard", F.spark_partition_id().cast("long")), "conversation_paths")
    skeleton = _skeleton(rows)
    in_order = rows.repartition("shard").sortWithinPartitions("shard", "path", "key")
    kinds = "node array<long>, sha string, path binary, share array<long>, shard long, piece long, ends string"
    walked = stored(in_order.mapInArrow(lambda b: _walked(b, skeleton), kinds), "trie_parts")

    part = lambda i: F.col("share")[i]
    shares = walked.where("share is not null").groupBy("path").agg(
        F.min(part(0)).alias("conv_id"), F.max(part(1)).alias("depth"), F.max(part(2)).alias("chars"),
        *[F.sum(part(i)).alias(n) for i, n in ((3, "n_convs"), (4, "children"), (5, "leaves"), (6, "saved"))],
    )
    # a share leaves out what lies below other skeleton nodes, so every node adds its own to all nodes above it
    above = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("depth")), lambda d: F.struct(d.alias("depth"), F.substring("path", F.lit(1), (d * STEP).cast("int")).alias("path"))))
    upward = shares.select(above.alias("up"), F.col("depth").alias("own_depth"), "conv_id", "n_convs", "chars", "children", "leaves", "saved", "path")
    totals = upward.groupBy(F.col("up.path").alias("path"), F.col("up.depth").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.count_if(F.col("own_depth") == F.col("up.depth") + 1).alias("below"),
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
        F.max(F.when(F.col("own_depth") == F.col("up.depth"), F.col("chars"))).alias("chars"),
        F.max(F.when(F.col("own_depth") == F.col("up.depth"), F.col("children"))).alias("children"),
    )
    totals = stored(totals.withColumn("bare", (F.col("children") + F.col("below") == 0).cast("long")).withColumn("own", (F.col("n_convs") - 1) * F.col("chars")), "skeleton")
    up = totals.select(above.alias("up"), "bare", "own").groupBy(F.col("up.path").alias("path")).agg(F.sum("bare").alias("bare"), F.sum("own").alias("own"))
    ends = walked.where("ends is not null").select("path", "shard", "piece", "ends").repartition("path").sortWithinPartitions("path", "shard", "piece")
    ends = ends.mapInArrow(_digests, "path binary, ends_sha256 string")
    parent = totals.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    upper = totals.drop("bare", "own").join(up, "path").join(ends, "path", "left")
    upper = upper.withColumn("above", F.when(F.col("depth") > 0, F.substring("path", F.lit(1), ((F.col("depth") - 1) * STEP).cast("int")))).join(parent, "above", "left")
    upper = upper.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", (F.col("children") + F.col("below")).alias("n_children"),
        (F.col("leaves") + F.col("bare")).alias("n_leaves"), (F.col("saved") + F.col("own")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
    node = lambda i: F.col("node")[i]
    # the skeleton has at most as many nodes as partitions times turns
    lower = walked.where("node is not null").join(F.broadcast(parent), F.col("path") == F.col("above"), "left").select(
        node(0).alias("conv_id"), node(1).alias("depth"), F.coalesce(node(2), "parent_conv_id").alias("parent_conv_id"),
        *[node(i).alias(n) for i, n in ((3, "n_convs"), (4, "n_children"), (5, "n_leaves"), (6, "saved_tokens"))], F.col("sha").alias("ends_sha256"),
    )
    return lower.unionByName(upper)
