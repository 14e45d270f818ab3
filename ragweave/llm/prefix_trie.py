"""A trie of conversations that share their first turns.

Every conversation is its sequence of turns, each a digest of role and text
with the text's size. The distinct sequences are sorted over all tasks. A task
cuts its range into shards of bounded size, encodes the digests of a shard as
small numbers and inserts the sequences into a ternary search tree, the median
first, so that the tree is balanced. One pass from the youngest node to the root then
sums up members, leaves and savings. Only nodes on the edges of a shard can go
on in the next one; these are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.session import checkpoint, stored

DIGEST = 16
#: bytes of a turn in a sequence: its digest and its text's size
UNIT = DIGEST + 4
SHARD_TURNS = 200_000
IDS_PER_BLOCK = 1024
#: merged edge nodes that may be broadcast, of about 50 bytes each
BROADCAST_ROWS = 500_000
_NOTHING = hashlib.sha256(b"").hexdigest()
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_bytes long, ends_sha256 string")


class SearchTree:
    """A ternary search tree: ``low`` and ``high`` lead to the siblings of a
    turn, ``down`` to what follows it. Node 0 is the root, without a turn."""

    def __init__(self):
        self.turn, self.low, self.high, self.down, self.parent = [-1], [-1], [-1], [-1], [-1]

    def _new(self, turn: int, parent: int) -> int:
        for values, value in ((self.turn, turn), (self.low, -1), (self.high, -1), (self.down, -1), (self.parent, parent)):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node at which the sequence ends."""
        own, low, high, down = self.turn, self.low, self.high, self.down
        node = 0
        for turn in turns:
            at, side, last = down[node], down, node
            while at >= 0 and own[at] != turn:
                side, last = (low if turn < own[at] else high), at
                at = side[at]
            if at < 0:
                at = side[last] = self._new(turn, node)
            node = at
        return node


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = deque([(0, n)])
    while ranges:
        a, b = ranges.popleft()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += ((a, middle), (middle + 1, b))


def _shared(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two sequences share."""
    if a is None or b is None:
        return 0
    n = min(len(a), len(b)) // UNIT
    x, y = (np.frombuffer(s, np.uint8, n * UNIT).reshape(n, UNIT) for s in (a, b))
    differ = np.flatnonzero((x != y).any(axis=1))
    return int(differ[0]) if len(differ) else n


def _shard_nodes(rows: list[tuple], before: int, after: int) -> pa.RecordBatch:
    """All nodes of a shard. ``rows`` are (sequence, smallest id, members, hash
    of the members' ids), in order. The shard shares the first ``before``
    turns of its first sequence with the shard before it and ``after`` turns of
    its last sequence with the next. Nodes on these edges, and the root, get a key in
    ``node``; what they share with an earlier shard is counted there."""
    lengths = np.array([len(r[0]) // UNIT for r in rows])
    units = np.frombuffer(b"".join(r[0] for r in rows), np.dtype([("digest", f"S{DIGEST}"), ("size", ">u4")]))
    codes = np.unique(units["digest"], return_inverse=True)[1].tolist()
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    tree, end = SearchTree(), [0] * len(rows)
    for row in _medians(len(rows)):
        end[row] = tree.insert(codes[firsts[row]:firsts[row + 1]])

    n, parent = len(tree.turn), tree.parent
    size_of = np.zeros(len(codes) + 1, dtype=np.int64)
    size_of[codes] = units["size"]
    size = size_of[tree.turn].tolist()
    members, conv, ends = [0] * n, [None] * n, [_NOTHING] * n
    for (_, first, count, digest), node in zip(rows, end):
        members[node], conv[node], ends[node] = count, first, digest

    keys: list[bytes | None] = [None] * n
    keys[0] = hashlib.sha256().digest()[:DIGEST]
    counted = [1] * n
    counted[0] = 0
    for row, most in ((0, before), (len(rows) - 1, after)):
        path, node = [], end[row]
        while node:
            path.append(node)
            node = parent[node]
        so_far = hashlib.sha256()
        for depth, node in enumerate(path[::-1][:most]):
            so_far.update(rows[row][0][depth * UNIT:(depth + 1) * UNIT])
            keys[node] = so_far.copy().digest()[:DIGEST]
            if not row and depth < before:
                counted[node] = 0

    # a parent is older than its children, so one pass from the youngest node sums up all subtrees
    children, leaves, read, stored_once = [0] * n, [0] * n, [0] * n, [0] * n
    goes_on = end[-1] if after == lengths[-1] and after else -1
    for node in range(n - 1, -1, -1):
        if tree.down[node] < 0 and node != goes_on:
            leaves[node] = 1
        read[node] += members[node] * size[node]
        stored_once[node] += counted[node] * size[node]
        up = parent[node]
        if up >= 0:
            members[up] += members[node]
            conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
            children[up] += counted[node]
            leaves[up] += leaves[node]
            read[up] += read[node]
            stored_once[up] += stored_once[node]
    depths = [0] * n
    for node in range(1, n):
        depths[node] = depths[parent[node]] + 1
    up_keys = [keys[p] if p >= 0 else None for p in parent]
    up_convs = [None if p < 0 or keys[p] else conv[p] for p in parent]
    columns = [keys, up_keys, conv, depths, up_convs, members, children, leaves, [a - b for a, b in zip(read, stored_once)], ends]
    kinds = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [f.split()[0] for f in _NODES.split(", ")])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str,
                   text_col: str) -> DataFrame:
    """(conv_id, sequence): each conversation's turns as one binary value."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    role = F.coalesce(F.col(role_col), F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, DIGEST)
    size = F.unhex(F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    units = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.concat(digest, size).alias("unit"))
    if conversations is not None:
        units = units.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    joined = F.expr("listagg(unit) within group (order by turn nulls first, unit)")
    return (units.where("conv_id is not null").groupBy("conv_id")
            .agg(F.coalesce(joined, F.lit(b"")).alias("sequence")))


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """(part, sequence, conv_id, n, ends_sha256) in order of the sequences,
    ``part`` being the task. Members' ids reach the hash in blocks, one after
    the other, so copies without number need no memory."""
    blocks = (sequences.groupBy("sequence", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block"))
              .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                   F.expr("listagg(cast(conv_id as string), ',') within group (order by conv_id)").alias("ids")))

    def merge(batches):
        from pyspark import TaskContext

        part, last, first, n, hashed = TaskContext.get().partitionId(), None, None, 0, None
        for batch in batches:
            out = []
            for sequence, conv, count, ids in zip(*(batch.column(c).to_pylist() for c in ("sequence", "conv_id", "n", "ids"))):
                if sequence != last:
                    if last is not None:
                        out.append((part, last, first, n, hashed.hexdigest()))
                    last, first, n, hashed = sequence, conv, 0, hashlib.sha256()
                hashed.update(("," * (n > 0) + ids).encode())
                n += count
            yield _rows(out)
        if last is not None:
            yield _rows([(part, last, first, n, hashed.hexdigest())])

    def _rows(out):
        columns = list(zip(*out)) or [()] * 5
        kinds = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["part", "sequence", "conv_id", "n", "ends_sha256"])

    return (blocks.repartitionByRange("sequence").sortWithinPartitions("sequence", "block")
            .mapInArrow(merge, "part int, sequence binary, conv_id long, n long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any.

    conv_id: smallest conversation that starts with it; depth; parent_conv_id,
    null for the root; n_convs, the conversations that start with it;
    n_children; n_leaves, childless nodes below it or itself; saved_bytes, the
    UTF-8 bytes of text that its subtree saves by storing every node once;
    ends_sha256, SHA-256 of the ids that end here, ascending and joined by commas.

    A conversation's turns go by ``turn_col``, null first, repeated numbers by
    role and text digest; null roles and texts count as empty, repeated rows as
    turns of their own. Turns without a conversation are left out.
    ``conversations`` may list ids that have no turns; they end at the root.
    Empty tables give no rows. A task holds the turns of ``shard_turns`` turns
    and one conversation as 20 bytes each, never their texts.
    """
    ordered = checkpoint(_distinct_sequences(turn_sequences(turns, conversations, conv_col, turn_col, role_col, text_col)))
    edges = ordered.groupBy("part").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last")).orderBy("part").collect()
    # two sequences of each task come to the driver, and two numbers go back
    shared = [_shared(bytes(a["last"]), bytes(b["first"])) for a, b in zip(edges, edges[1:])]
    around = {e["part"]: ends for e, ends in zip(edges, zip([0, *shared], [*shared, 0]))}

    def build(batches):
        rows, size, before = [], 0, None
        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= shard_turns:
                    after = _shared(rows[-1][0], row[0])
                    yield _shard_nodes(rows, before, after)
                    rows, size, before = [], 0, after
                if before is None:
                    before = around[part][0]
                rows.append(row)
                size += len(row[0]) // UNIT
        if rows:
            yield _shard_nodes(rows, before, around[part][1])

    nodes = stored(ordered.mapInArrow(build, _NODES), "conversation_trie")
    edge = (nodes.where("node is not null").groupBy("node")
            .agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                 *(F.sum(c).alias(c) for c in _SUMS),
                 F.coalesce(F.max(F.when(F.col("ends_sha256") != _NOTHING, F.col("ends_sha256"))), F.lit(_NOTHING)).alias("ends_sha256")))
    edge = stored(edge, "conversation_trie")
    parents = edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    if edge.count() <= BROADCAST_ROWS:
        parents = F.broadcast(parents)
    inner = nodes.where("node is null")
    below = inner.where("parent is not null").drop("parent_conv_id").unionByName(edge)
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    return (inner.where("parent is null").select(*columns)
            .unionByName(below.join(parents, "parent", "left").select(*columns)))
