"""The tree of shared beginnings of conversations.

A node stands for a sequence of turns with which at least one conversation
begins; its children are the sequences that go on with one more turn. The tree
shows what training or serving can share: each node's turns need computing once.

Equal conversations are counted first, then sorted by their turns, so that
those with a long common beginning are neighbours. In a block of sorted
conversations, the number of turns that two neighbours share is an edge. A
union-find takes the edges from the deepest on; each merge of components is a
node that branches, and the nodes between two merges have a single child. Only
nodes on the way to a block's first or last conversation can have more members
elsewhere. These open nodes, two paths a block, are what a block's forest is
contracted to; a second union-find merges them across the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators.dimensions import bounded_broadcast
from vaultline.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of a turn's digest.
WIDTH = 16
#: Conversations and bytes of digests in a block; both bound the memory of a task.
BLOCK, BLOCK_BYTES = 50_000, 32_000_000
#: Equal conversations are gathered by ranges of so many ids.
RANGE = 1000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


@dataclass(slots=True)
class Part:
    """A component: the conversations first to last of a block, and the node that they share at depth.

    children, leaves and saved count what lies below the node, without open nodes.
    """

    depth: int
    first: int
    last: int
    n: int
    conv: int
    ends: str = NO_ENDS
    children: int = 0
    leaves: int = 0
    saved: int = 0


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from their start."""
    d, n = 0, min(len(a), len(b))
    while d < n and a[d:d + WIDTH] == b[d:d + WIDTH]:
        d += WIDTH
    return d // WIDTH


def find(up: list[int], i: int) -> int:
    while up[i] != i:
        up[i] = i = up[up[i]]
    return i


class Forest:
    """Nodes of a block of sorted, different conversations (turn digests, words per turn, count, smallest id, ends)."""

    COLUMNS = "block long, no long, up long, turn binary, words long, " + NODE

    def __init__(self, block: int, rows: list[tuple[bytes, list[int], int, int, str]]):
        self.block, self.keys, self.words, self.end = block, [r[0] for r in rows], [r[1] for r in rows], len(rows) - 1
        self.out: list[tuple] = []
        parts = [Part(len(k) // WIDTH, i, i, n, conv, ends) for i, (k, _, n, conv, ends) in enumerate(rows)]
        up = list(range(len(rows)))
        shared = [shared_turns(a, b) for a, b in zip(self.keys, self.keys[1:])]
        edges = sorted((i for i, d in enumerate(shared) if d), key=lambda i: -shared[i])
        for depth, some in groupby(edges, shared.__getitem__):
            merged: dict[int, list[Part]] = {}
            for i in some:
                a, b = find(up, i), find(up, i + 1)
                up[b] = a
                merged.setdefault(a, [parts[a]]).append(parts[b])
            for a, below in merged.items():
                parts[a] = self.branch(depth, below)
        self.write(self.branch(0, [parts[i] for i, u in enumerate(up) if u == i]), 0, 0)

    def is_open(self, p: Part) -> bool:
        return p.first == 0 or p.last == self.end

    def branch(self, depth: int, below: list[Part]) -> Part:
        """The node at depth that joins components; a conversation of just that depth ends there."""
        node = Part(depth, below[0].first, below[-1].last, sum(p.n for p in below), min(p.conv for p in below))
        for p in below:
            if p.depth == depth:
                node.ends = p.ends
                continue
            self.write(p, depth + 1, node.conv, 2 * depth + (node.first > 0) if self.is_open(node) else None)
            if not self.is_open(p):
                node.children, node.leaves, node.saved = node.children + 1, node.leaves + p.leaves, node.saved + p.saved
        return node

    def write(self, p: Part, top: int, parent: int, up: int | None = None) -> None:
        """Write the node of a component and those above it, up to depth top; an open parent is named by up."""
        key, words, is_open = self.keys[p.first], self.words[p.first], self.is_open(p)
        if not is_open and not p.children:
            p.leaves = 1
        for d in range(p.depth, top - 1, -1):
            n_words = words[d - 1] if d else 0
            if is_open:
                self.out.append((self.block, 2 * d + (p.first > 0), None, key[d * WIDTH - WIDTH:d * WIDTH] if d else b"", n_words,
                                 p.conv, d, None, p.n, p.children, p.leaves, p.saved, p.ends))
                p.children = p.leaves = p.saved = 0
            else:
                p.saved += (p.n - 1) * n_words
                self.out.append((self.block, None, up if d == top else None, None, None,
                                 p.conv, d, parent if d == top else p.conv, p.n, p.children, p.leaves, p.saved, p.ends))
                p.children = 1
            p.ends = NO_ENDS


def merge_open(rows: list[dict]) -> Iterator[tuple]:
    """Merge the open nodes of all blocks: (block, no, is_node, columns of NODE) for each of them.

    Open nodes on the way to a block's first conversation have even numbers,
    twice their depth; those that only the last one passes have odd ones.
    is_node marks one of those that turn out to be the same node.
    """
    rows.sort(key=lambda r: (r["block"], r["no"]))
    at = {(r["block"], r["no"]): i for i, r in enumerate(rows)}
    up, parent = list(range(len(rows))), {}
    left: list[int] = []
    for block, of in groupby(range(len(rows)), lambda i: rows[i]["block"]):
        of = list(of)
        first = [i for i in of if rows[i]["no"] % 2 == 0]
        odd = [i for i in of if rows[i]["no"] % 2]
        last = first[: rows[odd[0]]["depth"]] + odd if odd else first
        for path in (first, last):
            parent |= zip(path[1:], path)
        same = 0
        while same < min(len(left), len(first)) and rows[left[same]]["turn"] == rows[first[same]]["turn"]:
            same += 1
        for d in reversed(range(same)):
            up[find(up, first[d])] = find(up, left[d])
        left = last
    nodes: dict[int, Part] = {}
    for i, r in enumerate(rows):
        p = nodes.setdefault(find(up, i), Part(r["depth"], i, i, 0, r["conv_id"]))
        p.n, p.conv = p.n + r["n_convs"], min(p.conv, r["conv_id"])
        p.children, p.leaves, p.saved = p.children + r["n_children"], p.leaves + r["n_leaves"], p.saved + r["saved_tokens"]
        if r["ends_sha256"] != NO_ENDS:
            p.ends = r["ends_sha256"]
    for i in sorted(nodes, key=lambda i: -nodes[i].depth):
        p = nodes[i]
        p.leaves = p.leaves if p.children else 1
        p.saved += (p.n - 1) * rows[i]["words"]
        if p.depth:
            above = nodes[find(up, parent[i])]
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + p.leaves, above.saved + p.saved
    for (block, no), i in at.items():
        p = nodes[root := find(up, i)]
        above = nodes[find(up, parent[i])].conv if p.depth else None
        yield block, no, i == root, p.conv, p.depth, above, p.n, p.children, p.leaves, p.saved, p.ends


def _batch(rows: Iterable[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, schema.field(n).type) for c, n in zip(columns, names)], names)


def _arrow(ddl: str) -> tuple[list[str], pa.Schema]:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in ddl.split(", ")]
    return [n for n, _ in fields], pa.schema([(n, kinds[k]) for n, k in fields])


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[int], int, int, str]]:
    """One row per conversation from its rows by range of ids, in order."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    for key, of in groupby(rows, lambda r: r[0]):
        digest, n, conv, words = hashlib.sha256(), 0, None, []
        for _, _, words, more, smallest, ids in of:
            digest.update(ids.encode() if conv is None else b"," + ids.encode())
            n, conv = n + more, smallest if conv is None else conv
        yield key, words, n, conv, digest.hexdigest()


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, schema = _arrow(Forest.COLUMNS)
    block, rows, size = TaskContext.get().partitionId() << 32, [], 0
    for row in _distinct(batches):
        rows.append(row)
        size += len(row[0])
        if len(rows) == BLOCK or size > BLOCK_BYTES:
            yield _batch(Forest(block, rows).out, names, schema)
            block, rows, size = block + 1, [], 0
    if rows:
        yield _batch(Forest(block, rows).out, names, schema)


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, schema = _arrow("block long, no long, is_node boolean, " + NODE)
    yield _batch(merge_open([r for b in batches for r in b.to_pylist()]), names, schema)


def _filled(turn: Column, field: str) -> Column:
    return F.coalesce(turn[field], F.lit(""))


def _digest(turn: Column) -> Column:
    role = _filled(turn, "role")
    return F.md5(F.concat_ws(":", F.length(role).cast("string"), role, _filled(turn, "text")))


def by_conversation(rows: DataFrame) -> DataFrame:
    """conv_id and turns of each conversation from one row per turn (conv_id, turn, role, text).

    Turns are in order of turn, null first, and equal ones in order of role and
    text. A null role or text counts as empty. Rows without conv_id are left out.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree over conversations (conv_id, turns: an array of role and text).

    conv_id         smallest conversation that begins with the node's turns
    depth           how many turns these are; the root has 0
    parent_conv_id  conv_id of the parent (root: null)
    n_convs         conversations that begin so
    n_children, n_leaves  children, and nodes without children at or below the node
    saved_tokens    words that the conversations share at and below the node:
                    words of each node's last turn, times its conversations but one
    ends_sha256     SHA-256 of the ids of the conversations that end here, ascending
                    and separated by commas

    A conversation without turns, or with null, ends at the root. An empty table has no nodes. A null
    role or text counts as empty. Rows that repeat a conv_id count as further
    conversations; those without conv_id are left out. A conversation is one
    row, of 24 bytes a turn.
    """
    spark = conversations.sparkSession
    keyed = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.coalesce(F.array_join(F.transform("turns", _digest), ""), F.lit(""))).alias("key"),
        F.coalesce(F.transform("turns", lambda t: F.regexp_count(_filled(t, "text"), F.lit(WORD)).cast("long")),
                   F.array().cast("array<long>")).alias("words"))
    ids = F.sort_array(F.collect_list("conv_id"))
    counted = (keyed.groupBy("key", F.floor(F.col("conv_id") / RANGE).alias("range"))
               .agg(F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                    F.array_join(ids.cast("array<string>"), ",").alias("ids")))
    folder = work_dir(spark, "conversation-tree")
    (counted.repartitionByRange("key").sortWithinPartitions("key", "range")
     .mapInArrow(_grow, Forest.COLUMNS).write.parquet(f"{folder}/forests"))
    forests = spark.read.parquet(f"{folder}/forests")
    forests.where("no is not null").coalesce(1).mapInArrow(
        _join_blocks, "block long, no long, is_node boolean, " + NODE).write.parquet(f"{folder}/open")
    merged = spark.read.parquet(f"{folder}/open")
    columns = [c.split()[0] for c in NODE.split(", ")]
    parents = bounded_broadcast(merged.select("block", F.col("no").alias("up"), F.col("conv_id").alias("above")))
    closed = forests.where("no is null").join(parents, ["block", "up"], "left").withColumn(
        "parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return closed.select(columns).union(merged.where("is_node").select(columns))
