"""The trie of all conversations: one node for each distinct sequence of first turns.

Turns are compared by 16 bytes of their SHA-256, so a conversation is a short string of
bytes, and sorting these strings puts conversations with a common start side by side.
The sorted rows are cut into shards of bounded size, wherever that is. A shard encodes its
part of the trie as balanced parentheses. Nodes that a cut runs through are in several
shards; each shard counts only what no later shard meets again, so their parts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.parentheses import BalancedParentheses
from shoplake.sources.store import saved

DIGEST = 16
SHARD_TURNS = 1 << 19
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
PART = NODE + ", shard int, key binary, parent_key binary, ends string"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _shared(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two paths have in common; -1 if there is no second path."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    differs = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return int(differs[0] if len(differs) else n) // DIGEST


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    state, keys = hashlib.sha256(), []
    for d in range(depth + 1):
        keys.append(state.copy().digest()[:DIGEST])
        state.update(path[d * DIGEST: (d + 1) * DIGEST])
    return keys


class ShardTrie:
    """The nodes of one shard in preorder, from the paths of its conversations in order."""

    def __init__(self, paths: pa.Array, sizes: pa.Array):
        _, offsets, data = paths.buffers()
        offsets = np.frombuffer(offsets, np.int64)[paths.offset: paths.offset + len(paths) + 1]
        turns = np.frombuffer(data, np.uint64).reshape(-1, 2) if data and data.size else np.zeros((0, 2), np.uint64)
        first, lengths = offsets[:-1] // DIGEST, np.diff(offsets) // DIGEST
        # turns that a conversation has in common with the one before it
        row = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        before = np.append(0, lengths[:-1])[row]
        other = np.where((row > 0) & (at < before), np.append(0, first[:-1])[row] + at, -1)
        new = (other < 0) | (turns[first[row] + at] != turns[other]).any(axis=1)
        common = lengths.copy()
        np.minimum.at(common, row[new], at[new])
        opened = lengths - common
        # a node for the root, then one for each turn that is new in its place
        fresh = at >= common[row]
        self.row = np.append(0, row[fresh])
        self.depth = np.append(0, at[fresh] + 1)
        self.characters = np.append(0, sizes.values.to_numpy()[fresh])
        self.last = np.cumsum(opened)  # the node with which each conversation ends
        n = len(self.depth)
        closed = np.cumsum(np.append(0, lengths[:-1]) - common)
        self.at = np.arange(n) + np.append(0, closed[row[fresh]])
        opens = np.zeros(2 * n, bool)
        opens[self.at] = True
        self.tree = BalancedParentheses(opens)
        close = self.tree.find_close(self.at)
        self.end = np.arange(n) + (close - self.at + 1) // 2
        self.leaves = self.tree.leaves_within(self.at, close)
        level = self.depth * n + np.arange(n)
        by_level = np.argsort(level, kind="stable")
        self.parent = by_level[np.searchsorted(level[by_level], level - n) - 1]
        self.parent[0] = 0
        self.levels = np.split(by_level, np.flatnonzero(np.diff(self.depth[by_level])) + 1)

    def within(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        total = np.concatenate(([0], np.cumsum(values)))
        return total[self.end] - total[:-1]

    def least(self, values: np.ndarray) -> np.ndarray:
        """The least of ``values`` in each node's subtree."""
        values = values.copy()
        for nodes in reversed(self.levels[1:]):
            np.minimum.at(values, self.parent[nodes], values[nodes])
        return values

    def ancestors(self, node: int, depth: int) -> np.ndarray:
        """The nodes on the way to ``node``, from the root to ``depth``."""
        found = [node]
        while found[-1]:
            found.append(int(self.parent[found[-1]]))
        return np.array(found[::-1][: depth + 1], np.int64)


def _encode(shard: pa.Table, neighbours: pa.Table) -> pa.Table:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                        ("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string())])
    if not shard.num_rows:
        return schema.empty_table()
    shard = shard.sort_by([("path", "ascending"), ("id", "ascending")]).combine_chunks()
    ids = shard.column("id").to_numpy()
    paths = pa.concat_arrays(shard.column("path").cast(pa.large_binary()).chunks)
    trie = ShardTrie(paths, pa.concat_arrays(shard.column("sizes").chunks))
    n = len(trie.depth)
    before, after = neighbours.column("before")[0].as_py(), neighbours.column("after")[0].as_py()
    first, last = paths[0].as_py(), paths[-1].as_py()
    from_before, goes_on = _shared(first, before), _shared(last, after)

    open_nodes = trie.ancestors(int(trie.last[-1]), goes_on) if goes_on >= 0 else np.zeros(0, np.int64)
    closed = np.ones(n, np.int64)
    closed[open_nodes] = 0
    convs = trie.within(np.bincount(trie.last, minlength=n))
    leaves = trie.leaves.copy()
    if len(open_nodes) == trie.depth[trie.last[-1]] + 1:
        leaves[open_nodes] -= 1  # what follows the last conversation's end is in a later shard
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, trie.last, ids)
    smallest = trie.least(smallest)

    keys: list[bytes | None] = [None] * n
    first_nodes = trie.ancestors(int(trie.last[0]), from_before) if from_before >= 0 else np.zeros(0, np.int64)
    for path, nodes in ((first, first_nodes), (last, open_nodes)):
        for node, key in zip(nodes.tolist(), _prefix_keys(path, len(nodes) - 1), strict=True):
            keys[node] = key
    digests: list[str | None] = [hashlib.sha256(b"").hexdigest()] * n
    texts: list[str | None] = [None] * n
    runs = np.flatnonzero(np.append(True, trie.last[1:] != trie.last[:-1]))
    for a, b in zip(runs.tolist(), [*runs[1:].tolist(), len(ids)], strict=True):
        node, own = int(trie.last[a]), ",".join(map(str, ids[a:b].tolist()))
        if keys[node] is None:
            digests[node] = hashlib.sha256(own.encode()).hexdigest()
        else:
            texts[node] = own
    parents = trie.parent.tolist()
    parent_keys = [None, *(keys[p] for p in parents[1:])]
    known = np.array([x is None for x in parent_keys])
    known[0] = False
    children = np.bincount(trie.parent[1:], weights=closed[1:], minlength=n).astype(np.int64)
    columns = [smallest, trie.depth, pa.array(smallest[trie.parent], mask=~known), convs, children, leaves,
               trie.within(convs * trie.characters - closed * trie.characters), digests,
               np.full(n, shard.column("shard")[0].as_py(), np.int32), keys, parent_keys, texts]
    return pa.table([x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from rows in the order of (key, shard); the ids that end there are hashed as they come."""
    def finished(row: dict) -> pa.RecordBatch:
        row["ends_sha256"] = row.pop("state").hexdigest()
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), *((c, pa.int64()) for c in SUMS), ("ends_sha256", pa.string()),
                        ("key", pa.binary()), ("parent_key", pa.binary())])
    current = None
    for batch in batches:
        for part in batch.to_pylist():
            if current is None or part["key"] != current["key"]:
                if current is not None:
                    yield finished(current)
                current = {c: part[c] for c in ("conv_id", "depth", "key", "parent_key")} | dict.fromkeys(SUMS, 0)
                current |= {"state": hashlib.sha256(), "any": False}
            current["conv_id"] = min(current["conv_id"], part["conv_id"])
            for c in SUMS:
                current[c] += part[c]
            if part["ends"] is not None:
                current["state"].update(("," if current["any"] else "").encode() + part["ends"].encode())
                current["any"] = True
    if current is not None:
        yield finished(current)


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turn) on.

    ``conversations`` has one row each, with ``turns`` an array of (role, text). A null role or text is
    empty, a null array has no turns, and repeated rows are conversations of their own. An empty table
    gives no rows. Returns ``conv_id`` (the smallest whose conversation starts so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it, or itself, without
    children), ``saved_tokens`` (characters that need not be read again if each node's text is read once
    for all its conversations, summed over the node and all below it) and ``ends_sha256`` (of the ids of
    conversations that end there, ascending, joined by commas).
    """
    def digest(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)

    given = F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>"))
    paths = saved(conversations.select(
        F.col(conv_id).cast("bigint").alias("id"), F.unhex(F.array_join(F.transform(given, digest), "")).alias("path"),
        F.transform(given, lambda x: F.coalesce(F.char_length(x["text"]), F.lit(0)).cast("bigint")).alias("sizes")), "conversation-paths")
    total = paths.agg(F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0))).first()[0]
    shards = saved(paths.repartitionByRange(total // shard_turns + 1, "path", "id").withColumn("shard", F.spark_partition_id()), "trie-shards")
    in_order = Window.orderBy("shard")  # one row per shard
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    parts = saved(shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_encode, PART), "trie-parts")

    cut = parts.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "shard")
    joined = saved(cut.select("conv_id", "depth", *SUMS, "key", "parent_key", "ends").mapInArrow(
        _add_up, "conv_id bigint, depth bigint, " + ", ".join(f"{c} bigint" for c in SUMS) + ", ends_sha256 string, key binary, parent_key binary"), "trie-spines")
    names = [x.split()[0] for x in NODE.split(", ")]
    whole = parts.where("key IS NULL")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent_key IS NOT NULL").drop("parent_conv_id", "shard", "ends").unionByName(joined)
    found = whole.where("parent_key IS NULL").select(*names).unionByName(below.join(parents, "parent_key", "left").select(*names))
    return found.withColumnRenamed("conv_id", conv_id)
