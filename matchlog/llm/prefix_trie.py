"""The trie of all conversations by their common beginnings, and what storing them once would save.

Every beginning has a number that depends on its turns alone, so tasks agree on
the nodes without meeting. Sums over subtrees come from shards of
conversations: each writes its part of the trie as balanced parentheses, in
which the subtree of a node lies between its parenthesis and the closing one.
Nodes that several shards hold are merged by adding up their sums. What lies
below the last shared turn of a conversation is a plain path, whose values are
known without any shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.llm.storage import stored

_PRIME = (1 << 127) - 1
_BASE = 0x2D99787926D46932A4C1F32680F70C55
_BLOCK = 256
_SHARD_ROWS = 200_000
_CHUNK = 1 << 16
NODE = ["high", "low"]


class Parentheses:
    """Balanced parentheses (1 opens, -1 closes) with the least depth of every block, to find closing ones."""

    def __init__(self, signs: np.ndarray):
        self.depth = np.cumsum(signs, dtype=np.int64)
        self.least = np.minimum.reduceat(self.depth, np.arange(0, len(signs), _BLOCK))

    def close(self, at: int) -> int:
        """The position that closes the parenthesis opened at ``at``."""
        outside = self.depth[at] - 1
        block = at // _BLOCK
        end = (block + 1) * _BLOCK
        near = self.depth[at:end] == outside
        if not near.any():
            block += 1 + int(np.argmax(self.least[block + 1:] <= outside))
            at, near = block * _BLOCK, self.depth[block * _BLOCK:(block + 1) * _BLOCK] == outside
        return at + int(np.argmax(near))


def subtree_sums(paths: list[list[int]], leaf: np.ndarray, saved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of ``paths`` with the leaves and savings in their subtrees.

    A path lists node numbers from the root down; ``leaf`` and ``saved`` hold
    each node's own share.
    """
    signs, opened, before = [], [], []
    for path in sorted(paths):
        common = next((i for i, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
        signs += [-1] * (len(before) - common) + [1] * (len(path) - common)
        opened += path[common:]
        before = path
    signs = np.array(signs + [-1] * len(before), np.int8)
    opened, starts, tree = np.array(opened, np.int64), np.flatnonzero(signs == 1), Parentheses(signs)
    ends = np.fromiter(map(tree.close, starts.tolist()), np.int64, len(starts))
    pair = np.zeros(len(signs) + 1, np.int64)
    pair[starts + 1] = leaf[opened] & (signs[starts + 1] == -1)
    gain = np.zeros(len(signs) + 1, np.int64)
    gain[starts + 1] = saved[opened]
    pairs, gains = np.cumsum(pair), np.cumsum(gain)
    return opened, pairs[ends] - pairs[starts], gains[ends] - gains[starts]


def _digests(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, a ``digest`` of role and text, and the text's ``bytes``; a null role or text is empty."""

    def digest(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(3).to_pylist()]
            roles = [r or b"" for r in batch.column(2).to_pylist()]
            values = [xxhash.xxh3_128_digest(b"%d %b%b" % (len(r), r, t)) for r, t in zip(roles, texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.binary()), pa.array(list(map(len, texts)), pa.int64())],
                                             ["conv_id", "turn", "digest", "bytes"])

    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                                                      F.col("role").cast("binary"), F.col("text").cast("binary"))
    return rows.mapInArrow(digest, "conv_id bigint, turn bigint, digest binary, bytes bigint")


def _halves(numbers: list[int]) -> list[pa.Array]:
    both = np.frombuffer(b"".join(n.to_bytes(16, "big") for n in numbers), ">i8").reshape(-1, 2)
    return [pa.array(both[:, i].astype(np.int64)) for i in (0, 1)]


_PATH = ["conv_id", "depth", "bytes", "high", "low", "parent_high", "parent_low"]


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: its ``depth`` in turns, its number and that of the one before.

    Turns are spread by ranges of conversation and order, so a very long
    conversation lies in many tasks. Each numbers its own turns; the two ends
    of every range then tell where the next one has to go on.
    """

    def number(batches):
        part, conv, value, depth = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            values, befores, depths = [], [], []
            for c, digest in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if c != conv:
                    conv, value, depth = c, 0, 0
                befores.append(value)
                value, depth = (value * _BASE + int.from_bytes(digest, "big") + 1) % _PRIME, depth + 1
                values.append(value)
                depths.append(depth)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(depths, pa.int64()), batch.column(3), *_halves(values), *_halves(befores),
                                              pa.array([part] * len(depths), pa.int32())], [*_PATH, "part"])

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    types = ", ".join(f"{c} bigint" for c in _PATH)
    placed = stored(_digests(turns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(number, f"{types}, part int"), "beginnings")
    place = F.struct("conv_id", "depth")
    ends = placed.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct(place.alias("at"), *NODE)).alias("last")).orderBy("part").collect()
    carried, conv, value, depth = {}, None, 0, 0
    for end in ends:
        last = end["last"]
        own = int.from_bytes(np.array([last["high"], last["low"]], ">i8").tobytes(), "big")
        if end["first"] == conv:
            carried[end["part"]] = conv, value, depth
        if last["at"]["conv_id"] == conv:
            value, depth = (value * pow(_BASE, last["at"]["depth"], _PRIME) + own) % _PRIME, depth + last["at"]["depth"]
        else:
            conv, value, depth = last["at"]["conv_id"], own, last["at"]["depth"]

    def go_on(batches):
        for batch in batches:
            columns = {name: batch.column(i).to_numpy(zero_copy_only=False).copy() for i, name in enumerate([*_PATH, "part"])}
            for part in set(columns["part"].tolist()) & carried.keys():
                conv, value, depth = carried[part]
                for i in np.flatnonzero((columns["part"] == part) & (columns["conv_id"] == conv)).tolist():
                    for high, low, steps in (("high", "low", columns["depth"][i]), ("parent_high", "parent_low", columns["depth"][i] - 1)):
                        own = int.from_bytes(np.array([columns[high][i], columns[low][i]], ">i8").tobytes(), "big")
                        both = (value * pow(_BASE, int(steps), _PRIME) + own) % _PRIME
                        columns[high][i], columns[low][i] = np.frombuffer(both.to_bytes(16, "big"), ">i8")
                    columns["depth"][i] += depth
            yield pa.RecordBatch.from_arrays([pa.array(columns[c]) for c in _PATH], _PATH)

    return stored(placed.mapInArrow(go_on, types), "whole-beginnings") if carried else placed.drop("part")


def list_hashes(members: DataFrame) -> DataFrame:
    """Per node, ``ends_sha256`` of its ``conv_id`` values, ascending and joined by commas.

    The list of a node with very many members is written in pieces by many
    tasks; only the hashing itself reads them one after the other.
    """

    def join(batches):
        node, first, ids, size = None, None, [], 0
        row = lambda: pa.RecordBatch.from_pylist([{"high": node[0], "low": node[1], "first": first, "ids": ",".join(ids)}], pa.schema(
            [("high", pa.int64()), ("low", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))
        for batch in batches:
            for high, low, conv in zip(*[c.to_pylist() for c in batch.columns]):
                if node != (high, low) or size > _CHUNK:
                    if ids:
                        yield row()
                    node, first, ids, size = (high, low), conv, [], 0
                ids.append(str(conv))
                size += len(ids[-1]) + 1
        if ids:
            yield row()

    def digest(batches):
        node, sha = None, None
        kinds = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for high, low, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 3)]):
                if node == (high, low):
                    sha.update(b",")
                else:
                    if node:
                        done.append({"high": node[0], "low": node[1], "ends_sha256": sha.hexdigest()})
                    node, sha = (high, low), hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_pylist(done, kinds)
        if node:
            yield pa.RecordBatch.from_pylist([{"high": node[0], "low": node[1], "ends_sha256": sha.hexdigest()}], kinds)

    pieces = (members.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(join, "high bigint, low bigint, first bigint, ids string"))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(digest, "high bigint, low bigint, ends_sha256 string"))


def _shard_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Leaves and savings below every node of one shard's conversations."""
    rows = rows.sort_values(["conv_id", "depth"])
    nodes = rows.groupby(NODE, sort=False)
    number = nodes.ngroup().to_numpy()
    own = nodes[["leaf", "saved"]].max()
    starts = np.flatnonzero(np.diff(rows["conv_id"].to_numpy())) + 1
    root = len(own)
    paths = [[root, *p.tolist()] for p in np.split(number, starts)]
    opened, leaves, saved = subtree_sums(paths, np.append(own["leaf"].to_numpy(bool), False), np.append(own["saved"].to_numpy(np.int64), 0))
    names = np.vstack([np.array(own.index.to_list(), np.int64).reshape(-1, 2), [0, 0]])[opened]
    return pd.DataFrame({"high": names[:, 0], "low": names[:, 1], "n_leaves": leaves, "saved_tokens": saved})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, with what their subtrees hold.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns go by ``turn``, nulls first; those with the same number
    by a hash of their content, repeated rows included. ``conversations``
    (``conv_id``) adds ones without turns. Rows without conv_id are no part of
    any conversation. Without conversations the result is empty.

    Returns a row per distinct beginning, the empty one (the root) included:
    ``conv_id`` (its smallest conversation), ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs`` beginning so,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (bytes of text saved in the subtree if each node is stored
    once) and ``ends_sha256`` (of the conversations that end there).

    A shard holds each of its conversations down to its last shared turn.
    """
    paths = beginnings(turns)
    lengths = stored(paths.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last")).select("conv_id", "last.*"), "ends")
    empty = lambda ids: ids.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in ("depth", *NODE)])
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("bigint")).filter("conv_id is not null").distinct().join(lengths, "conv_id", "left_anti")
        lengths = stored(lengths.unionByName(empty(others)), "all-ends")
    root = lengths.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        *[F.lit(0).cast("bigint").alias(c) for c in NODE], "n_convs", "conv_id",
        *[F.lit(0).cast("bigint").alias(c) for c in ("depth", "bytes", "parent_high", "parent_low")])
    counted = paths.groupBy(*NODE).agg(F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("conv_id", "depth", "bytes", "parent_high", "parent_low")])
    nodes = stored(counted.unionByName(root), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes-with-children")

    # A conversation owns the nodes that no smaller one has: the lower end of its path.
    below = nodes.filter("depth > 0")
    owners = stored(below.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.min(F.when(F.col("n_convs") == 1, F.col("depth"))).alias("alone")), "owners")
    reach = F.col("alone").isNull() | (F.col("depth") <= F.col("alone"))
    own = below.join(owners, "conv_id").filter(reach).select(
        "conv_id", "depth", *NODE, ((F.col("n_convs") == 1) | (F.col("n_children") == 0)).alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    above = paths.join(owners, "conv_id").filter("depth < owned").select(
        "conv_id", "depth", *NODE, F.lit(False).alias("leaf"), F.lit(0).cast("bigint").alias("saved"))
    spread = stored(own.unionByName(above), "shard-rows")
    shards = spread.count() // _SHARD_ROWS + 1
    sums = (spread.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")).applyInPandas(
        _shard_sums, "high bigint, low bigint, n_leaves bigint, saved_tokens bigint")
        .groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    parents = nodes.filter("n_convs > 1 or depth = 0").select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent"))
    value = lambda name, other: F.coalesce(F.col(name), F.lit(other)).alias(name)
    return (nodes.join(sums, NODE, "left").join(list_hashes(lengths), NODE, "left").join(parents, ["parent_high", "parent_low"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        value("n_leaves", 1), value("saved_tokens", 0), value("ends_sha256", hashlib.sha256(b"").hexdigest())))
