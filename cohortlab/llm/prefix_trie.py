"""Trie of the openings that conversations share.

Conversations are sorted by their turns, so that those with a common opening stand
together, and parted into slices of bounded size.  A task holds one slice with the
number of turns that each conversation shares with the one before.  A node of the
trie is an opening, and its members are the widest interval around one of them in
which neighbours share as many turns: for every opening on its own, two binary
searches over a sparse table of range minima give the left and the right end.  Sums
over an interval are differences of running sums.

Openings that reach across slices are few, at most those of the slices' first and last
conversations.  Each slice adds up its part of them, and the parts are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import whole_text, written

#: Turns in a slice, about, and conversations without any.
SLICE_TURNS = 300_000
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_chars")
NODES = (
    "key binary, parent binary, slice long, conv_id long, depth long, parent_conv_id long, "
    + ", ".join(f"{c} long" for c in COUNTS)
    + ", ends string, ends_sha256 string"
)
_KINDS = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
NODE_SCHEMA = pa.schema([(name, _KINDS[kind]) for name, kind in map(str.split, NODES.split(", "))])
NOTHING = hashlib.sha256().hexdigest()


class RangeMinima:
    """Sparse table: minima of all stretches whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Minimum from ``left`` to ``right``, both included."""
        level, out = np.frexp(right - left + 1)[1] - 1, np.empty(len(left), self.levels[0].dtype)
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self.levels[k][left[some]], self.levels[k][right[some] - 2**k + 1])
        return out

    def last_reached(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The furthest place after which all values up to it, from just after ``at``, are ``floor`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            fits = at + 1 < len(values)
            fits[fits] = values[at[fits] + 1] >= floor[fits]
            at[fits] += 2**k
        return at

    def first_reached(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The lowest place such that all values after it, up to ``at``, are ``floor`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            start = at - 2**k + 1
            fits = start >= 1
            fits[fits] = self.levels[k][start[fits]] >= floor[fits]
            at[fits] -= 2**k
        return at


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _opening_keys(turns: np.ndarray) -> list[bytes]:
    """A key for each opening of a conversation, from the empty one to the whole."""
    digest = hashlib.sha256()
    keys = [digest.digest()]
    for turn in turns:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def slice_nodes(rows: pa.Table) -> pa.Table:
    """Nodes of one slice: rows with ``slice``, ``at``, ``conv_id``, ``path`` and ``chars``.

    A row from a neighbouring slice (by ``at``) only tells what the slice shares with it.
    """
    rows = rows.sort_by("at")
    number, at, ids = (rows[c].to_numpy() for c in ("slice", "at", "conv_id"))
    size = pc.list_value_length(rows["path"]).to_numpy().astype(np.int64)
    turns = np.frombuffer(b"".join(pc.list_flatten(rows["path"]).to_pylist()), np.int64).reshape(-1, 2)
    offset, spent = _running(size), _running(pc.list_flatten(rows["chars"]).to_numpy())
    own = np.flatnonzero(at >> 33 == number)
    first, last = own[0], own[-1]
    before = lambda row, depth: spent[offset[row] + depth] - spent[offset[row]]

    row = np.repeat(np.arange(len(ids)), size)
    depth = np.arange(len(turns)) - offset[row]
    both = (row > 0) & (depth < np.where(row > 0, size[row - 1], 0))
    equal = np.zeros(len(turns), bool)
    equal[both] = (turns[both] == turns[offset[row[both] - 1] + depth[both]]).all(axis=1)
    shared = size.copy()
    np.minimum.at(shared, row[~equal], depth[~equal])
    shared[0] = 0
    after = np.append(shared[1:], -1)

    # Candidates: each row's openings that the row before lacks, and all of the first row.
    start = np.where(np.arange(len(ids)) == first, 0, shared + 1)
    count = np.where((np.arange(len(ids)) >= first) & (np.arange(len(ids)) <= last), np.maximum(size - start + 1, 0), 0)
    base = _running(count)
    row = np.repeat(np.arange(len(ids)), count)
    depth = start[row] + np.arange(len(row)) - base[row]
    minima = RangeMinima(shared)
    left, right = minima.first_reached(row, depth), minima.last_reached(row, depth)
    crosses = (left < first) | (right > last)
    left, right = np.maximum(left, first), np.minimum(right, last)

    least_id = RangeMinima(ids).least(left, right)
    leaves = _running(after < size)
    common = before(np.arange(len(ids)), shared)
    known = before(row, np.maximum(depth - 1, 0))
    saved = _running(common)[right + 1] - _running(common)[left + 1] - (right - left) * known
    saved += np.where((left > 0) & (shared[left] >= depth), common[left] - known, 0)

    inner = depth > 0
    parent = np.full(len(row), -1)
    parent_row = np.maximum(minima.first_reached(row[inner], depth[inner] - 1), first)
    parent[inner] = base[parent_row] + depth[inner] - 1 - start[parent_row]
    new = inner & ((row > first) | (first == 0) | (depth > shared[row]))
    children = np.bincount(parent[new], minlength=len(row))

    copies = (size == shared) & (np.arange(len(ids)) > 0) & (np.append(-1, size[:-1]) == size)
    groups = np.append(np.flatnonzero(~copies), len(ids))
    keys = np.full(len(row), None, object)
    for edge in {int(first), int(last)}:
        names = _opening_keys(turns[offset[edge] : offset[edge + 1]])
        for i in np.flatnonzero(crosses & (left <= edge) & (right >= edge)):
            keys[i] = names[depth[i]]
    ends, digests = np.full(len(row), None, object), np.full(len(row), NOTHING, object)
    for i in np.flatnonzero(depth == size[row]):
        stop = min(groups[np.searchsorted(groups, row[i], "right")], last + 1)
        listed = ",".join(map(str, ids[row[i] : stop].tolist()))
        if crosses[i]:
            ends[i] = listed
        else:
            digests[i] = hashlib.sha256(listed.encode()).hexdigest()
    above = np.where(inner, keys[parent], None) if len(row) else keys
    columns = (
        keys, above, np.full(len(row), number[0]), least_id, depth, pa.array(least_id[parent], mask=~inner),
        right - left + 1, children, leaves[right + 1] - leaves[left], saved, ends, digests,
    )
    return pa.table([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, NODE_SCHEMA.types)], NODE_SCHEMA)


def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its parts, which follow each other in the order of their slices."""
    parts = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
    for _, own in groupby(parts, key=lambda part: part["key"]):
        node, digest, listed = None, hashlib.sha256(), False
        for part in own:
            if node is None:
                node = dict(part)
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                node |= {c: node[c] + part[c] for c in COUNTS}
            if part["ends"] is not None:
                digest.update(("," * listed + part["ends"]).encode())
                listed = True
        yield pa.RecordBatch.from_pylist([node | {"ends": None, "ends_sha256": digest.hexdigest()}], NODE_SCHEMA)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``path`` (digests of its turns in order) and ``chars`` (their lengths)."""
    role, text = whole_text("role"), whole_text("text")
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    short = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("t"))
    paths = short.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.col("t.digest").alias("path"), F.col("t.chars").alias("chars")
    )
    if conversations is not None:
        none = F.array()
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("path", none.cast("array<binary>")).alias("path"), F.coalesce("chars", none.cast("array<bigint>")).alias("chars")
        )
    return paths.select(F.col("conv_id").cast("long").alias("conv_id"), "path", "chars")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, from the empty one on, as a node of their trie.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other
    columns are ignored.  ``conversations`` may name all ids, for conversations
    without turns.  Turns are taken in the order of ``turn`` (null first), then role,
    then a digest; null roles and texts are empty.  Rows that repeat are turns of their
    own.  Without conversations there are no nodes.  Texts are only read to digest
    them; a conversation's digests are held together, however long it is.

    Returns ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes from here on),
    ``saved_chars`` (characters that need not be processed again from here on if each node
    is processed once) and ``ends_sha256``, a digest of the ids of the members that end here.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    weight = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    place = F.monotonically_increasing_id()
    ordered = written(
        paths.repartitionByRange(1 + weight // SLICE_TURNS, "path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn("at", place),
        "ordered-conversations",
    ).withColumn("slice", F.shiftright("at", 33))
    # One row per slice: its first and last row also go to the neighbours.
    edges = ordered.groupBy("slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    line = Window.orderBy("slice")
    sent = F.array(
        F.struct(F.col("first").alias("at"), F.lag("slice").over(line).alias("slice")),
        F.struct(F.col("last").alias("at"), F.lead("slice").over(line).alias("slice")),
    )
    sent_rows = edges.select(sent.alias("sent")).select(F.inline("sent")).where("slice is not null")
    neighbours = ordered.drop("slice").join(sent_rows, "at")
    nodes = written(ordered.unionByName(neighbours).groupBy("slice").applyInArrow(slice_nodes, NODES), "trie-nodes")
    parts = nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "slice")
    merged = written(parts.mapInArrow(merge_parts, NODES), "merged-nodes")
    every = nodes.where("key is null").unionByName(merged)
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("merged_parent"))
    inside = every.where("parent is null").withColumn("merged_parent", F.lit(None).cast("long"))
    below = every.where("parent is not null").join(parents, "parent")
    return inside.unionByName(below).select(
        "conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), *COUNTS, "ends_sha256"
    )
