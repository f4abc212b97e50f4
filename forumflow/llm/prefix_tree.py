"""The prefix tree of a set of conversations: what they share, and what a cache of common prefixes saves.

Every distinct sequence of first turns is a node, named by a digest of these turns.
Spark counts the conversations of each node. The sums over subtrees are made in
numpy: a minimal perfect hash gives each node of a shard a slot in flat arrays, and
counts are added from the deepest nodes up through an array of parents' slots.

Shards are pieces of the tree that cannot grow with the data. Nodes with up to
1,000 conversations, those with up to a million and so on are one band each, and a
shard is what hangs together within a band: at any depth it has fewer than
1,000 nodes. Bands follow one another, and a finished shard hands its sums to the node above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumflow.llm.arrays import mix
from forumflow.llm.tables import saved

BAND = 1000
BANDS = 6
ROOT = bytes(16)
NO_IDS = hashlib.sha256(b"").hexdigest()

_SUMS = "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint"


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: n keys get the slots 0 to n - 1.

    Keys that are alone at their place in a bit array get a slot there, the others go on to a
    smaller array. Each slot keeps its key, so that a lookup is never wrong.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, first = [], np.empty_like(keys), 0
        while len(keys):
            place = self._place(keys, 2 * len(keys))
            taken = np.bincount(place, minlength=2 * len(keys)) == 1
            slot = first + np.cumsum(taken) - 1
            alone = taken[place]
            self.keys[slot[place[alone]]] = keys[alone]
            self.levels.append((taken, slot))
            if len(self.levels) > 100:
                raise ValueError("keys must be distinct")
            first, keys = first + int(alone.sum()), keys[~alone]

    def _place(self, keys: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        seed = np.uint64(len(self.levels) if level is None else level)
        return (mix(keys[:, 0] + mix(keys[:, 1] ^ mix(seed + np.zeros(1, np.uint64)))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that are not in the table."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (taken, slot) in enumerate(self.levels):
            place = self._place(keys[left], len(taken), level)
            here = taken[place]
            found[left[here]] = slot[place[here]]
            left = left[~here]
        wrong = (self.keys[found] != keys).any(axis=1) if len(self.keys) else np.ones(len(keys), bool)
        found[wrong] = -1
        return found


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation and number of first turns, with the digest of these turns."""
    for batch in batches:
        members, depths, nodes, sizes, ends = [], [], [], [], []
        for member, turns in zip(batch.column("member").to_pylist(), batch.column("turns").to_pylist()):
            node = ROOT
            members.extend([member] * (len(turns) + 1))
            depths.extend(range(len(turns) + 1))
            nodes.append(node)
            for turn in turns:
                node = hashlib.md5(node + turn["key"]).digest()
                nodes.append(node)
            sizes.extend([0, *(turn["bytes"] for turn in turns)])
            ends.extend([False] * len(turns) + [True])
        columns = [pa.array(members, pa.int64()), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()), pa.array(ends, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["member", "depth", "node", "bytes", "ends"])


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    """Digests as pairs of integers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Children, leaves and saved tokens of each node of whole shards.

    A row is a node, or the sums that finished shards below hand to a node (``n_convs`` is null).
    """
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    given, rows = rows.filter(rows["n_convs"].is_null()), rows.filter(rows["n_convs"].is_valid())
    keys = _keys(rows["node"])
    table = SlotTable(keys)
    at = table.slots(keys)
    node, depth, parent, saved_tokens, children, leaves = (np.zeros(len(rows), np.int64) for _ in range(6))
    node[at] = np.arange(len(rows))
    depth[at] = rows["depth"].to_numpy()
    saved_tokens[at] = (rows["n_convs"].to_numpy() - 1) * rows["bytes"].to_numpy()
    inside = rows.column("inside").to_numpy()
    parent[at] = np.where(inside, table.slots(_keys(rows["parent"])), -1)
    np.add.at(children, parent[parent >= 0], 1)
    below = table.slots(_keys(given["node"]))
    for total, name in ((children, "n_children"), (leaves, "n_leaves"), (saved_tokens, "saved_tokens")):
        np.add.at(total, below, given[name].to_numpy())
    leaves += children == 0
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for total in (leaves, saved_tokens):
            np.add.at(total, parent[level], total[level])
    yield from pa.table(
        {"node": rows["node"].take(pa.array(node)), "n_children": children, "n_leaves": leaves, "saved_tokens": saved_tokens}
    ).to_batches(max_chunksize=1 << 16)


def _ids_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined pieces of each node, which follow one another."""
    current, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node != current:
                if digest:
                    nodes.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a digest of the ids of the conversations that end at a node, in ascending order.

    Ids are joined in stretches of 1,000 first, so that the task that digests those of a very common conversation reads little.
    """
    stretch = F.col("member") - F.pmod("member", F.lit(1000))
    pieces = prefixes.where("ends").groupBy("node", stretch.alias("first")).agg(F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_ids_digests, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree, the root included.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns go in ascending order, null first, and
    those with equal numbers in an order that depends on their content alone; a null role or text counts as empty. ``conversations`` may name conversations by conv_id that
    have no turns: they end at the root. A null conv_id is no conversation.

    Columns: ``conv_id``, the smallest id of the conversations that begin with the node's turns; ``depth``, their number;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children in the subtree; ``saved_tokens``, the
    bytes of text that need not be read again if each node of the subtree is read once; ``ends_sha256`` over the ids of those that end here.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", key.alias("key"), F.octet_length(text).cast("bigint").alias("bytes"))
    rows = turns.select(F.col("conv_id").alias("member"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").alias("member")), allowMissingColumns=True)
    paths = rows.where(F.col("member").isNotNull()).groupBy("member").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    prefixes = saved(paths.mapInArrow(_prefixes, "member bigint, depth bigint, node binary, bytes bigint, ends boolean"))

    counts = prefixes.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs"), F.min("member").alias("conv_id"))
    band = reduce(lambda a, b: a + b, [(F.col("n_convs") > BAND**i).cast("int") for i in range(1, BANDS)])
    path = Window.partitionBy("member").orderBy("depth")
    nodes = saved(
        prefixes.drop("ends").join(counts, "node").withColumn("band", band)
        .withColumn("top", F.first("node").over(Window.partitionBy("member", "band").orderBy("depth")))
        .withColumns({f"parent_{c}": F.lag(c).over(path) for c in ("conv_id", "band", "top")} | {"parent": F.lag("node").over(path)})
        .where(F.col("member") == F.col("conv_id")).drop("member")
    )
    highest = nodes.agg(F.max("band")).first()[0]
    sums = ("n_children", "n_leaves", "saved_tokens")
    done, given = [], []
    for number in range(0 if highest is None else highest + 1):
        own = nodes.where(F.col("band") == number)
        inside = F.coalesce(F.col("top") != F.col("node"), F.lit(False))
        shards = own.select("top", "node", F.coalesce("parent", F.lit(ROOT)).alias("parent"), inside.alias("inside"), "depth", "n_convs", "bytes", *[F.lit(None).cast("bigint").alias(c) for c in sums])
        below = [g.where(F.col("parent_band") == number).select(F.col("parent_top").alias("top"), F.col("parent").alias("node"), *sums) for g in given]
        for part in below:
            shards = shards.unionByName(part, allowMissingColumns=True)
        found = saved(shards.repartition("top").mapInArrow(_subtree_sums, _SUMS))
        done.append(found)
        tops = own.where((F.col("top") == F.col("node")) & F.col("parent").isNotNull()).join(found, "node")
        given.append(tops.groupBy("parent", "parent_top", "parent_band").agg(
            F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
        ))
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", *sums)
    if not done:
        return nodes.select(*[F.lit(0).cast("bigint").alias(c) for c in columns], F.lit("").alias("ends_sha256"))
    tree = nodes.join(reduce(DataFrame.unionByName, done), "node").join(_ends(prefixes), "node", "left")
    return tree.select(*columns, F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
