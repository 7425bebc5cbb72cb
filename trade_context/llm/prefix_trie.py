"""Prefix trie of conversations: which opening turns they share, and what storing each shared turn once would save.

The trie is built as a burst trie. Conversations become sequences of turn ids and lie in containers, each under the head
that its members share. A container with too many members bursts: its head becomes a node and the members move on by their
next turn. The containers that remain are dealt over the cluster, sorted, and swept once, so that a task holds only the
path from its head to the current turn. Heads are few, since each has many members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trade_context.llm.storage import landed
from trade_context.llm.text import mix

#: A container bursts when it has more conversations than this and than its share of all turns.
CONTAINER = 1000
#: Containers are at least this share of all turns, so no more heads than this burst, besides the root.
MOST_HEADS = 1 << 16
#: Length of a turn id, a digest in hexadecimal.
ID = 32
#: Key of the root, the head that every conversation begins with.
ROOT = 0

NUMBERS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ", ".join([*(f"{n} bigint" for n in NUMBERS), "ends_sha256 string"])
SWEPT = pa.schema([*((n, pa.int64()) for n in ["head", "container", *NUMBERS]), ("ends_sha256", pa.string())])


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row (conv_id, turns) for each conversation of a table of single turns, in the order of ``turn``, nulls first.

    Turns with the same number follow by role and text. Null roles and texts become empty. The whole conversation is one
    row, as in files of conversations, so it must fit in a task's memory.
    """
    order = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull(), "turn", _text("role"), _text("text"))))
    said = F.transform(order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(said.alias("turns"))


def _text(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias(name)


def _sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, chars): the ids of a conversation's turns, one after the other, and the length of each turn's text."""

    def role(t):
        return F.coalesce(t["role"], F.lit(""))

    def said(t):
        return F.coalesce(t["text"], F.lit(""))

    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    ids = F.transform(turns, lambda t: F.md5(F.concat_ws(":", F.length(role(t)), role(t), said(t)).cast("binary")))
    return conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.array_join(ids, "").alias("path"),
        F.transform(turns, lambda t: F.length(said(t)).cast("bigint")).alias("chars"),
    )


def _heads(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all heads of each sequence, shortest first and without the root, and where each sequence's begin."""
    whole = paths.cast(pa.large_string())
    _, offsets, data = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    words = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].copy().view(np.uint64) if data else np.zeros(0, np.uint64)
    first = (bounds - bounds[0]) // ID
    size = np.diff(first)
    ids = np.zeros(len(words) // 4, np.uint64)
    for k in range(4):
        ids = mix(ids * np.uint64(3) + words[k::4])
    place = np.arange(len(ids)) - np.repeat(first[:-1], size)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ids + mix(place.astype(np.uint64) + np.uint64(1))))])
    return mix(total[1:] - np.repeat(total[first[:-1]], size)).view(np.int64), first


@dataclass
class Head:
    """The head of a burst container: a node of the trie whose children lie in containers of their own."""

    parent: int
    depth: int
    chars: int
    n_convs: int
    conv_id: int


def _burst_heads(sequences: DataFrame) -> dict[int, Head]:
    """The heads of all burst containers by key. The root always bursts, if there is any conversation."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first = _heads(batch.column("path"))
            size = np.diff(first)
            depth = np.arange(len(keys)) - np.repeat(first[:-1], size) + 1
            parent = np.where(depth > 1, np.roll(keys, 1), ROOT)
            chars = np.asarray(batch.column("chars").flatten())
            conv_id = np.repeat(np.asarray(batch.column("conv_id")), size)
            order = np.argsort(keys, kind="stable")
            at = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
            n = np.diff(np.append(at, len(keys)))
            smallest = np.minimum.reduceat(conv_id[order], at) if len(keys) else conv_id
            columns = [*(c[order][at] for c in (keys, parent, depth, chars)), n, smallest]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["key", "parent", "depth", "chars", "n_convs", "conv_id"]
    size = sequences.agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum(F.size("chars")).alias("turns")
    ).first()
    if not size["n_convs"]:
        return {}
    most = max(CONTAINER, size["turns"] // MOST_HEADS)
    heads = {ROOT: Head(ROOT, 0, 0, size["n_convs"], size["conv_id"])}
    if size["n_convs"] > most:
        counted = sequences.mapInArrow(count, ", ".join(f"{n} bigint" for n in names)).groupBy(*names[:4])
        counted = counted.agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
        heads |= {r["key"]: Head(*r[1:]) for r in counted.where(F.col("n_convs") > most).collect()}
    return heads


def _in_containers(sequences: DataFrame, heads: Broadcast) -> DataFrame:
    """Add the ``head`` under which each sequence lies, its ``container`` and the ``depth`` of that container's top node.

    The container is named for the node after the head. A sequence that ends at its head lies in one named for the head.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        burst = np.sort(np.fromiter(heads.value, np.int64))
        for batch in batches:
            keys, first = _heads(batch.column("path"))
            size = np.diff(first)
            inside = np.append(np.isin(keys, burst), False).astype(np.int64)
            depth = np.where(size > 0, np.add.reduceat(inside, first[:-1]), 0) if len(size) else size
            known = np.append(keys, ROOT)
            head = np.where(depth > 0, known[first[:-1] + depth - 1], ROOT)
            ended = depth == size
            container = np.where(ended, head, known[np.minimum(first[:-1] + depth, len(keys))])
            columns = [pa.array(c) for c in (head, container, depth + ~ended)]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns], [*names, *batch.schema.names])

    names = ["head", "container", "depth"]
    types = "head bigint, container bigint, depth bigint, conv_id bigint, path string, chars array<bigint>"
    return sequences.mapInArrow(place, types)


class _Node:
    """A node on the path that is being swept. The rows of its children wait here for its smallest member."""

    __slots__ = ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "chars", "ends", "waiting")

    def __init__(self, chars: int, conv_id: int) -> None:
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = conv_id, 0, 0, 0, 0
        self.chars, self.ends, self.waiting = chars, hashlib.sha256(), []


def _shared_turns(one: str, two: str) -> int:
    at = 0
    while one[at : at + ID] == two[at : at + ID] != "":
        at += ID
    return at // ID


class _Sweep:
    """Turns sorted sequences into nodes, holding only the path to the current turn."""

    def __init__(self, heads: dict[int, Head]) -> None:
        self.heads, self.stack, self.done = heads, [], []
        self.head = self.container = self.depth = self.path = None

    def leave(self, keep: int) -> None:
        """Close the nodes of the current path below its first ``keep``."""
        while len(self.stack) > keep:
            node = self.stack.pop()
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.chars
            self.done += [(None, None, *row[:2], node.conv_id, *row[2:]) for row in node.waiting]
            row = (node.conv_id, self.depth + len(self.stack), node.n_convs, node.n_children, node.n_leaves, node.saved)
            row += (node.ends.hexdigest(),)
            if self.stack:
                above = self.stack[-1]
                above.conv_id = min(above.conv_id, node.conv_id)
                above.n_children += 1
                above.n_leaves += node.n_leaves
                above.saved += node.saved
                above.waiting.append(row)
            else:
                self.done.append((self.head, self.container, *row[:2], self.heads[self.head].conv_id, *row[2:]))

    def add(self, head: int, container: int, depth: int, conv_id: int, path: str, chars: list[int]) -> None:
        if container != self.container or head != self.head:
            self.leave(0)
            self.head, self.container, self.depth = head, container, depth
        elif path != self.path:
            self.leave(max(0, _shared_turns(path, self.path) - depth + 1))
        self.path = path
        for place in range(depth + len(self.stack), len(chars) + 1):
            self.stack.append(_Node(chars[place - 1] if place else 0, conv_id))
        for node in self.stack:
            node.n_convs += 1
        last = self.stack[-1]
        last.conv_id = min(last.conv_id, conv_id)
        last.ends.update(f",{conv_id}".encode() if last.n_convs > 1 else str(conv_id).encode())

    def rows(self) -> pa.RecordBatch:
        columns = zip(*self.done, strict=True) if self.done else [[]] * len(SWEPT.names)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SWEPT.types, strict=True)], SWEPT.names)


def _swept(placed: DataFrame, heads: Broadcast) -> DataFrame:
    """The nodes of all containers. ``head`` and ``container`` are set at the topmost node of each."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = _Sweep(heads.value)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                nodes.add(*row)
            yield nodes.rows()
        nodes.leave(0)
        yield nodes.rows()

    dealt = placed.repartition("head", "container").sortWithinPartitions("head", "container", "path", "conv_id")
    return dealt.mapInArrow(sweep, f"head bigint, container bigint, {NODE}")


def _head_nodes(heads: dict[int, Head], swept: DataFrame) -> list[tuple]:
    """The nodes of the burst heads: sums over the topmost nodes of their containers, then over the heads below them."""
    ended = F.col("container") == F.col("head")
    sums = swept.where("head is not null").groupBy("head").agg(
        F.count(F.when(~ended, 1)).alias("n_children"),
        F.coalesce(F.sum(F.when(~ended, F.col("n_leaves"))), F.lit(0)).alias("n_leaves"),
        F.coalesce(F.sum(F.when(~ended, F.col("saved_tokens"))), F.lit(0)).alias("saved_tokens"),
        F.max(F.when(ended, F.col("ends_sha256"))).alias("ends_sha256"),
    )
    total = {key: [0, 0, 0, hashlib.sha256().hexdigest()] for key in heads}
    for key, children, leaves, saved, ends in sums.collect():
        total[key] = [children, leaves, saved, ends or total[key][3]]
    rows = []
    for key, head in sorted(heads.items(), key=lambda h: -h[1].depth):
        children, leaves, saved, ends = total[key]
        leaves += not children
        saved += (head.n_convs - 1) * head.chars
        if key != ROOT:
            above = total[head.parent]
            above[:3] = above[0] + 1, above[1] + leaves, above[2] + saved
        parent = None if key == ROOT else heads[head.parent].conv_id
        rows.append((head.conv_id, head.depth, parent, head.n_convs, children, leaves, saved, ends))
    return rows


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations (conv_id, turns), the empty one included.

    ``turns`` is an array of (role, text), as ``gather_turns`` makes it. ``conv_id`` is the smallest of those that begin
    with the opening, ``depth`` its number of turns, and ``parent_conv_id`` that of the opening one turn shorter.
    ``n_convs`` counts the conversations that begin with it, ``n_children`` the different next turns and ``n_leaves`` the
    openings below that nothing follows. ``saved_tokens`` is the text, in characters, that need not be stored again if
    each node below or at it is stored once. ``ends_sha256`` is the digest of the ids that end here, in order.

    Null roles, texts and turn lists count as empty ones, and rows without an id are left out. Rows that repeat an id are
    conversations of their own. Without any conversation there is no node.
    """
    spark = conversations.sparkSession
    sequences = landed(_sequences(conversations), "trie-sequences")
    heads = _burst_heads(sequences)
    shared = spark.sparkContext.broadcast(heads)
    swept = landed(_swept(_in_containers(sequences, shared), shared), "trie-nodes")
    below = swept.where("head is null or container != head").drop("head", "container")
    return below.unionByName(spark.createDataFrame(_head_nodes(heads, swept), NODE))
