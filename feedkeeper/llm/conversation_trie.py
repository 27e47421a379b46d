"""What conversations have in common: a trie of their shared first turns.

Every distinct sequence of first turns is a node. Where many conversations start
alike, a node shows how much text a shared prefix saves.

Spark sorts the conversations by their turns, so each task sees a run of neighbours.
It writes their trie as balanced parentheses, a node opening before and
closing after its subtree. The excess of opened over closed ones, with its minimum over blocks of
every size, finds a node's closing parenthesis; sums over the nodes up to there, less
those before it, give the subtree's members, leaves and savings.

Only the outermost paths of a run, its spines, can go on in the next one. Their
nodes are merged at the end: a few for each run, whatever the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import stored

# A task encodes its conversations in runs of about so many turns, which bounds its memory.
RUN_TURNS = 1 << 19

NOTHING = hashlib.sha256(b"").hexdigest()

PARTS = (
    "node_key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, text_bytes long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, first_end long, ends string"
)
SPINE = (
    "node_key binary, parent_key binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long"
)


class BlockMinima:
    """Minima of an array over aligned blocks of 1, 2, 4, ... values, searched for many positions at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.width = 1 << max(1, int(len(values)).bit_length())
        self.minima = np.full(2 * self.width, np.iinfo(np.int64).max)
        self.minima[self.width : self.width + len(values)] = values
        level = self.width
        while level > 1:
            self.minima[level // 2 : level] = self.minima[level : 2 * level].reshape(-1, 2).min(axis=1)
            level //= 2

    def first_at_most(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first position from each ``start`` on whose value is at most its ``bound``; there must be one."""
        block = start + self.width
        open_ = np.arange(len(block))
        while len(open_):
            # The largest block that begins here.
            block[open_] //= block[open_] & -block[open_]
            open_ = open_[self.minima[block[open_]] > bound[open_]]
            block[open_] += 1
        while len(inner := np.flatnonzero(block < self.width)):
            block[inner] *= 2
            block[inner] += self.minima[block[inner]] > bound[inner]
        return block - self.width

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value of each range ``start`` to ``end`` (exclusive)."""
        low, high = start + self.width, end + self.width
        found = np.full(len(low), np.iinfo(np.int64).max)
        while (low < high).any():
            odd = (low < high) & (low % 2 == 1)
            found[odd] = np.minimum(found[odd], self.minima[low[odd]])
            low = low + odd
            odd = (low < high) & (high % 2 == 1)
            high = high - odd
            found[odd] = np.minimum(found[odd], self.minima[high[odd]])
            low, high = low // 2, high // 2
        return found


@dataclass
class Run:
    """Neighbouring conversations: ids, where each one's turns start (and the last end), and turns' digests and bytes."""

    ids: np.ndarray
    starts: np.ndarray
    turns: np.ndarray
    sizes: np.ndarray

    def shared(self) -> np.ndarray:
        """How many first turns each conversation has in common with the one before it."""
        lengths = np.diff(self.starts)
        of = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(of)) - self.starts[of]
        here = np.flatnonzero((of > 0) & (place < lengths[of - 1]))
        same = np.zeros(len(of), dtype=bool)
        same[here] = (self.turns[here] == self.turns[self.starts[of[here] - 1] + place[here]]).all(axis=1)
        common = lengths.copy()
        np.minimum.at(common, of[~same], place[~same])
        return common

    def trie(self) -> pa.RecordBatch:
        """A row per node. Nodes on a spine have a key, and sums without their own and other spine nodes' shares."""
        lengths, common = np.diff(self.starts), self.shared()
        opened, closed = lengths - common, np.append(0, lengths[:-1]) - common
        turns = np.stack((closed, opened), axis=1).ravel()
        kinds = np.tile([False, True], len(lengths))
        parentheses = np.concatenate(([True], np.repeat(kinds, turns), np.zeros(lengths[-1] + 1, dtype=bool)))

        opens = np.flatnonzero(parentheses)
        nodes = len(opens)
        excess = np.cumsum(np.where(parentheses, 1, -1))
        closes = BlockMinima(excess).first_at_most(opens, excess[opens] - 1)
        after = np.cumsum(parentheses)[closes]  # the first node past each subtree
        at = np.arange(nodes)
        depth = excess[opens] - 1
        by_depth = np.sort(depth * nodes + at)
        parent = by_depth[np.searchsorted(by_depth, (depth - 1) * nodes + at) - 1] % nodes

        def subtree(values: np.ndarray) -> np.ndarray:
            upto = np.append(0, np.cumsum(values))
            return upto[after] - upto[at]

        first = np.repeat(self.starts[:-1] + common, opened)
        new = first + np.arange(nodes - 1) - np.repeat(np.cumsum(opened) - opened, opened)
        size = np.append(0, self.sizes[new])
        end = np.cumsum(opened)
        members = subtree(np.bincount(end, minlength=nodes))
        least_end = np.full(nodes, np.iinfo(np.int64).max)
        np.minimum.at(least_end, end, self.ids)
        smallest = BlockMinima(least_end).least(at, after)

        spine = (at <= lengths[0]) | (after == nodes)
        leaf = ~parentheses[opens + 1]
        children = np.bincount(parent[1:][~spine[1:]], minlength=nodes)

        keys: dict[int, bytes] = {0: b""}
        for node in np.flatnonzero(spine)[1:].tolist():
            keys[node] = hashlib.blake2b(keys[int(parent[node])] + self.turns[new[node - 1]].tobytes(), digest_size=16).digest()
        digests, first_ends, ends = [NOTHING] * nodes, [None] * nodes, [None] * nodes
        cuts = np.flatnonzero(np.diff(end, prepend=-1))
        for start, stop in zip(cuts.tolist(), [*cuts[1:].tolist(), len(end)]):
            node, listed = int(end[start]), ",".join(map(str, self.ids[start:stop].tolist()))
            if node in keys:
                first_ends[node], ends[node] = int(self.ids[start]), listed
            else:
                digests[node] = hashlib.sha256(listed.encode()).hexdigest()
        return pa.RecordBatch.from_arrays(
            [
                pa.array([keys.get(k) for k in range(nodes)], pa.binary()),
                pa.array([None, *(keys.get(k) for k in parent[1:].tolist())], pa.binary()),
                pa.array(smallest),
                pa.array(depth),
                pa.array(smallest[parent], mask=spine[parent]),
                pa.array(size),
                pa.array(members),
                pa.array(children),
                pa.array(subtree(leaf & ~spine)),
                pa.array(subtree(np.where(spine, 0, (members - 1) * size))),
                pa.array(digests, pa.string()),
                pa.array(first_ends, pa.int64()),
                pa.array(ends, pa.string()),
            ],
            names=[column.split()[0] for column in PARTS.split(", ")],
        )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[Run]:
    def joined(parts: list[pa.RecordBatch]) -> Run:
        table = pa.Table.from_batches(parts).combine_chunks()
        path = table.column("path").combine_chunks()
        lengths = path.value_lengths().to_numpy()
        steps = path.flatten()
        a, b, size = (steps.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        return Run(table.column("conv_id").to_numpy(), np.append(0, np.cumsum(lengths, dtype=np.int64)), np.column_stack((a, b)), size)

    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += batch.num_rows + len(batch.column("path").flatten())
            if turns >= RUN_TURNS:
                yield joined(held)
                held, turns = [], 0
    if held:
        yield joined(held)


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches):
        yield run.trie()


def _add_up(spines: pd.DataFrame) -> pd.DataFrame:
    """Adds to every spine node its own share and those of the spine nodes below it."""
    nodes = {row["node_key"]: row | {"leaves": 0, "saved": 0} for row in spines.to_dict("records")}
    for row in sorted(nodes.values(), key=lambda row: -row["depth"]):
        row["leaves"] += int(row["n_children"] == 0)
        row["saved"] += (row["n_convs"] - 1) * row["text_bytes"]
        if row["depth"]:
            above = nodes[row["parent_key"]]
            above["n_children"] += 1
            above["leaves"] += row["leaves"]
            above["saved"] += row["saved"]
        row["n_leaves"] += row["leaves"]
        row["saved_tokens"] += row["saved"]
    return pd.DataFrame(nodes.values())[[column.split()[0] for column in SPINE.split(", ")]]


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come in order, a piece at a time."""

    def row(key: bytes, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["ended_key", "ends_sha256"])

    key = digest = None
    for batch in batches:
        for next_key, ends in zip(batch.column("node_key").to_pylist(), batch.column("ends").to_pylist()):
            if next_key == key:
                digest.update(b"," + ends.encode())
            else:
                if digest:
                    yield row(key, digest)
                key, digest = next_key, hashlib.sha256(ends.encode())
    if digest:
        yield row(key, digest)


def _merged(parts: DataFrame) -> DataFrame:
    """One row per spine node, from its parts in all runs."""
    spines = parts.where("node_key is not null")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    whole = (
        spines.groupBy("node_key", "parent_key", "depth", "text_bytes")
        .agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in sums))
        # Two paths for each run of conversations, so this stays small.
        .groupBy()
        .applyInPandas(_add_up, SPINE)
    )
    pieces = spines.where("ends is not null").select("node_key", "first_end", "ends").repartition("node_key")
    ends = pieces.sortWithinPartitions("node_key", "first_end").select("node_key", "ends")
    digests = ends.mapInArrow(_digest_ends, "ended_key binary, ends_sha256 string")
    named = whole.join(digests, whole["node_key"] == digests["ended_key"], "left").drop("ended_key")
    return stored(named.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))), "trie-spines")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) names conversations that may have no turns; they are members of the root.

    A node is a distinct sequence of a conversation's first ``depth`` turns, role and text.
    It has the least ``conv_id`` of its members and of its parent's (null for the root), the number of members
    ``n_convs``, of children ``n_children`` and of childless nodes in its subtree ``n_leaves``. ``saved_tokens``
    are the bytes of text that its subtree's nodes save by being stored once. ``ends_sha256`` digests the
    ids of the conversations that end at it, in order and joined by commas.

    Turns follow ``turn``, null first, then role and a digest of the text; rows that repeat are turns of their own. Null role
    or text counts as empty. Rows without a ``conv_id`` are left out. Empty tables give no node.
    One conversation's turns, at 24 bytes each, must fit in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            "turn",
            role.alias("role"),
            F.xxhash64(role, text).alias("a"),
            F.xxhash64(F.lit(1), text, role).alias("b"),
            F.octet_length(text).cast("long").alias("size"),
        ).alias("step"),
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        digests = digests.unionByName(named.distinct(), allowMissingColumns=True)
    steps = F.sort_array(F.collect_list("step"))
    paths = digests.groupBy("conv_id").agg(
        F.transform(steps, lambda s: F.struct(s["a"].alias("a"), s["b"].alias("b"), s["size"].alias("size"))).alias("path")
    )
    paths = stored(paths, "trie-paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stored(ordered.mapInArrow(_encode, PARTS), "trie-nodes")

    spines = _merged(parts)
    above = spines.select(F.col("node_key").alias("above_key"), F.col("conv_id").alias("above"))
    inner = parts.where("node_key is null")
    outer = inner.where("parent_key is not null").unionByName(spines, allowMissingColumns=True)
    outer = outer.join(above, outer["parent_key"] == above["above_key"], "left").withColumn("parent_conv_id", F.col("above"))
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return inner.where("parent_key is null").select(*columns).unionByName(outer.select(*columns))
