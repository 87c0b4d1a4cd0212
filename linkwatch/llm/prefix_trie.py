"""Shared beginnings of conversations, as a tree of turns.

Conversations are sorted by their turns and cut into shards that each cover a range
of beginnings. A shard packs its part of the tree into a double array over dense
turn numbers: the child of node ``s`` by turn ``c`` is ``base[s] + c``, where
``check`` names its parent. Walking all conversations through the array gives the
nodes and what their subtrees hold. Only beginnings of a shard's first or last
conversation can go on in another shard; what the shards know of these upper nodes
is merged over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.llm.tables import stored

#: Conversation ids that are joined into one piece of text before a group's pieces meet in one task.
PIECE = 1000
#: Free places tried at once for the children of a node.
TRIED = 1 << 16
EMPTY = -1

SHARD = """upper string, depth long, node binary, parent binary, conv_id long, parent_conv_id long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string"""


def gathered(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns``, each with a ``mark`` of role and text and its number of words.

    ``turns`` has columns conv_id, turn, role and text. A null role or text reads
    as empty. Turns are ordered by number, null first, and those of equal number by
    role and mark. Rows without a conversation id belong to no conversation and are
    left out. One task holds a whole conversation, 20 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        F.struct(
            "turn", role.alias("role"),
            F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("mark"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ).alias("t"),
    )
    return rows.groupBy("conv_id").agg(F.expr("transform(sort_array(collect_list(t)), t -> struct(t.mark, t.words))").alias("turns"))


def digests(members: DataFrame) -> DataFrame:
    """``path, ends_sha256``: SHA-256 of each path's ``conv_id`` values, ascending and joined by commas.

    A group of any size passes through in order; no task holds more of it than a few pieces.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            cuts = [i for i in range(len(ids)) if not i or paths[i] != paths[i - 1] or i % PIECE == 0]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
            yield pa.RecordBatch.from_pydict({"path": [paths[i] for i in cuts], "first": [ids[i] for i in cuts], "ids": texts})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if new == path:
                    state.update(b",")
                else:
                    if state:
                        done.append((path, state.hexdigest()))
                    path, state = new, sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"path": pa.array([d[0] for d in done], pa.binary()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends_sha256": [state.hexdigest()]})

    pieces = members.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = pieces.mapInArrow(joined, "path binary, first long, ids string")
    return pieces.repartition("path").sortWithinPartitions("path", "first").mapInArrow(hashed, "path binary, ends_sha256 string")


class DoubleArray:
    """Tree of sequences of dense codes; node 0 is the root, before any code."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray) -> None:
        """Pack sequences of ``sizes`` codes each, which lie behind one another in ``codes``.

        ``nodes`` gets the node behind each code, ``levels`` the nodes of each depth.
        """
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, EMPTY)
        self.check[0], self.free = 0, 1
        self.nodes, self.ends, self.levels = np.zeros(len(codes), np.int64), np.zeros(len(sizes), np.int64), [np.zeros(1, np.int64)]
        begins, span = np.cumsum(sizes) - sizes, int(codes.max(initial=0)) + 1
        live = np.flatnonzero(sizes)
        while len(live):
            depth = len(self.levels) - 1
            steps = codes[begins[live] + depth]
            parents, children = np.divmod(np.unique(self.ends[live] * span + steps), span)
            self.add(parents, children)
            self.levels.append(self.base[parents] + children)
            self.ends[live] = self.nodes[begins[live] + depth] = self.base[self.ends[live]] + steps
            live = live[sizes[live] > depth + 1]

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Place the children of nodes without any yet, given as sorted pairs."""
        starts = np.flatnonzero(np.diff(parents, prepend=EMPTY))
        counts = np.diff(starts, append=len(parents))
        single = starts[counts == 1]
        # An only child fits into any free place.
        self.reserve(self.free + len(single))
        while len(places := self.free + np.flatnonzero(self.check[self.free :] == EMPTY)[: len(single)]) < len(single):
            self.reserve(2 * len(self.check))
        self.base[parents[single]], self.check[places] = places - codes[single], parents[single]
        for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
            gaps = codes[start : start + count] - codes[start]
            at = self.free
            while True:
                width = max(1, TRIED // count)
                self.reserve(at + width + int(gaps[-1]) + 1)
                tried = at + np.flatnonzero(self.check[at : at + width] == EMPTY)
                fits = tried[(self.check[tried[:, None] + gaps] == EMPTY).all(axis=1)]
                if len(fits):
                    break
                at += width
            parent = parents[start]
            self.base[parent], self.check[fits[0] + gaps] = fits[0] - codes[start], parent
        rest = np.flatnonzero(self.check[self.free :] == EMPTY)
        self.free = self.free + int(rest[0]) if len(rest) else len(self.check)

    def reserve(self, size: int) -> None:
        """Make room for at least ``size`` places."""
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, EMPTY))


def _shard_nodes(batch: pa.RecordBatch, name: str) -> pa.RecordBatch:
    """Nodes of a shard of sorted, distinct conversations; those that other shards may share have ``upper`` set."""
    turns, members, first, ends = (batch.column(i) for i in range(4))
    sizes, flat = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), turns.flatten()
    marks = flat.field("mark")
    tree = DoubleArray(pc.dictionary_encode(marks).indices.to_numpy().astype(np.int64), sizes)
    size, members, owner = len(tree.check), members.to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    words, n_convs, least = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    words[tree.nodes] = flat.field("words").to_numpy()
    n_convs[0], least[0] = members.sum(), first.to_numpy().min()
    np.add.at(n_convs, tree.nodes, members[owner])
    np.minimum.at(least, tree.nodes, first.to_numpy()[owner])
    ended = np.full(size, EMPTY)
    ended[tree.ends] = np.arange(len(sizes))

    begins = np.cumsum(sizes) - sizes
    paths = [np.append(0, tree.nodes[begins[i] : begins[i] + sizes[i]]) for i in sorted({0, len(sizes) - 1})]
    upper = np.zeros(size, bool)
    for path in paths:
        upper[path] = True
    # From the deepest nodes up: each hands its subtree to its parent. Of upper nodes, only what lies below them counts so far.
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    depth = np.zeros(size, np.int64)
    for level in range(len(tree.levels) - 1, 0, -1):
        nodes = tree.levels[level]
        depth[nodes] = level
        inner = nodes[~upper[nodes]]
        leaves[inner] += children[inner] == 0
        saved[inner] += (n_convs[inner] - 1) * words[inner]
        for total, own in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(total, tree.check[inner], own)

    nodes = np.concatenate([np.concatenate(tree.levels)[~upper[np.concatenate(tree.levels)]], *paths])
    n_inner = len(nodes) - sum(map(len, paths))
    keys: dict[int, bytes] = {}
    for path, i in zip(paths, sorted({0, len(sizes) - 1})):
        state = blake2b(digest_size=16)
        keys[0] = state.digest()
        for node, mark in zip(path[1:].tolist(), marks[begins[i] : begins[i] + sizes[i]].to_pylist()):
            state.update(mark)
            keys[node] = state.digest()
    # A node on both paths is counted on the first one only.
    again = np.zeros(len(nodes), bool)
    if len(paths) == 2:
        again[-len(paths[1]) :] = np.isin(paths[1], paths[0])
    parents = tree.check[nodes]
    names = np.repeat(np.array([None, *(f"{name}-{i}" for i in range(len(paths)))], object), [n_inner, *map(len, paths)])
    count = lambda values: pa.array(np.where(again, 0, values[nodes]))
    under_upper = upper[parents] & (nodes != 0)
    return pa.RecordBatch.from_arrays([
        pa.array(names, pa.string()),
        pa.array(depth[nodes]),
        pa.array([keys.get(n) for n in nodes.tolist()], pa.binary()),
        pa.array([keys[p] if u else None for p, u in zip(parents.tolist(), under_upper.tolist())], pa.binary()),
        pa.array(least[nodes]),
        pa.array(least[parents], mask=upper[parents]),
        count(n_convs), count(children), count(leaves), count(saved),
        pa.array(words[nodes]),
        ends.take(pa.array(ended[nodes], mask=ended[nodes] == EMPTY)),
    ], names=[c.split()[0] for c in SHARD.split(",")])


def _merged(shards: DataFrame) -> DataFrame:
    """The upper nodes of all shards, each once, with whole subtrees.

    Every node belongs to the first of the paths that it lies on. A path adds up
    what its own nodes hold from the bottom, and a node's total is the sum over its paths.
    """
    paths = shards.where("upper is not null")
    nodes = paths.groupBy("node").agg(
        F.min("upper").alias("owner"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("words").alias("words"), F.max("ends_sha256").alias("ends_sha256"),
    )
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("upper_children"))
    nodes = stored(
        nodes.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("upper_children", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")),
        "upper-nodes",
    )
    upward = Window.partitionBy("upper").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = nodes.select("node", "owner", "n_leaves", "saved_tokens")
    totals = paths.select("upper", "depth", "node").join(own, "node").select(
        "node", *(F.sum(F.when(F.col("upper") == F.col("owner"), F.col(c)).otherwise(0)).over(upward).alias(c) for c in ("n_leaves", "saved_tokens"))
    )
    totals = totals.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return nodes.drop("n_leaves", "saved_tokens").join(totals, "node")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, as made by ``gathered``.

    A node stands for the first ``depth`` turns of its ``n_convs`` conversations;
    the root has no turns. It is named by its smallest conversation ``conv_id``,
    and its parent by ``parent_conv_id``. ``n_leaves`` counts the nodes without
    children in its subtree, itself included. ``saved_tokens`` adds up, over the
    subtree, the words of each node's last turn that need not be processed again
    for all but one of its conversations. ``ends_sha256`` is the digest of the ids,
    ascending and joined by commas, of the conversations that end here. Without
    conversations there are no nodes.
    """
    path = F.unhex(F.md5(F.expr("array_join(transform(turns, t -> hex(t.mark)), '')")))
    members = stored(conversations.select("conv_id", "turns", path.alias("path")), "conversations")
    distinct = members.groupBy("path", "turns").agg(F.count("*").alias("members"), F.min("conv_id").alias("first"))
    sequences = distinct.join(digests(members), "path").select("turns", "members", "first", "ends_sha256")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                name = blake2b(str(batch.column(2)[0].as_py()).encode(), digest_size=16).hexdigest()
                yield _shard_nodes(batch, name)

    shards = stored(sequences.repartitionByRange("turns").sortWithinPartitions("turns").mapInArrow(run, SHARD), "shards")
    upper = stored(_merged(shards), "upper")
    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_conv_id"))
    every = shards.where("upper is null").unionByName(upper.drop("owner", "upper_children"), allowMissingColumns=True)
    return every.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "upper_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
