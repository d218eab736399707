"""Prefix trie of conversations: which turns many conversations share, and what sharing saves.

Conversations are sorted by their turns and dealt out in ranges.  Each range is
one shard, whose trie is written as balanced parentheses, one pair per node.  A
tree of range minima over the excess of opened pairs finds where a node closes,
and so which conversations, leaves and bytes lie below it.  A node that reaches
into the next shard lies on the spine between the two; the parts of such nodes
are added up, less what both shards counted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codesweep.llm import storage

SHARD_TURNS = 500_000
KEY_BYTES = 16
PARTS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
         "first_end long, n_convs long, n_children long, n_leaves long, saved_bytes long")


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the pairs opened at ``opens`` close: the first later place of lower excess.

    ``tree[i]`` is the least excess below node ``i`` of a binary tree over all
    places.  A search climbs until a node holds a value low enough, then
    descends to its first such place.
    """
    size = 1 << max(1, int(len(excess) - 1).bit_length())
    tree = np.full(2 * size, np.iinfo(np.int64).min)
    tree[size:size + len(excess)] = excess
    level = size
    while level > 1:
        np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2], out=tree[level // 2:level])
        level //= 2
    wanted = excess[opens] - 1
    node = opens + 1 + size
    above = tree[node] > wanted
    while above.any():
        # The next range to the right is the sibling of a left node, or the parent's sibling.
        node = np.where(above, np.where(node % 2 == 1, (node + 1) // 2, node + 1), node)
        above = tree[node] > wanted
    while (inner := node < size).any():
        left = node * 2
        node = np.where(inner, left + (tree[np.where(inner, left, 1)] > wanted), node)
    return node - size


def least_in_ranges(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least value of each range ``first`` to ``last``, both included."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    power = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), values.dtype)
    for k in np.unique(power):
        at = power == k
        out[at] = np.minimum(table[k][first[at]], table[k][last[at] + 1 - (1 << int(k))])
    return out


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Number of first turns that two paths have in common; -1 if there is no other path."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b)) // KEY_BYTES
    if a[:size * KEY_BYTES] == b[:size * KEY_BYTES]:
        return size
    pair = np.frombuffer(a, np.uint8, size * KEY_BYTES) != np.frombuffer(b, np.uint8, size * KEY_BYTES)
    return int(pair.argmax()) // KEY_BYTES


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes from the root to ``depth`` on a path."""
    running, keys = hashlib.blake2b(digest_size=KEY_BYTES), []
    for d in range(depth + 1):
        keys.append(running.copy().digest())
        running.update(path[d * KEY_BYTES:(d + 1) * KEY_BYTES])
    return keys


def encode_shard(rows: pd.DataFrame, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """Nodes of the trie over ``rows`` (``conv_id``, ``path``, ``sizes``), sorted by path and id.

    ``before`` and ``after`` are the neighbouring shards' last and first path.
    Nodes shared with a neighbour have a ``key`` and hold this shard's part.
    """
    paths, ids = rows["path"].tolist(), rows["conv_id"].to_numpy(np.int64)
    length = np.array([len(p) // KEY_BYTES for p in paths])
    # Turns shared with the conversation before; the first one also opens the root.
    common = np.array([-1] + [shared_turns(a, b) for a, b in zip(paths, paths[1:])])
    closing = np.append(0, length[:-1] - common[1:])
    runs = np.stack([closing, length - common], axis=1)
    bits = np.repeat(np.tile([-1, 1], len(rows)), runs.ravel())
    bits = np.append(bits, np.full(length[-1] + 1, -1))
    written = runs.sum(axis=1).cumsum()  # where each conversation's last own node is open
    excess = np.cumsum(bits)
    opens = np.flatnonzero(bits == 1)
    closes = find_close(excess, opens)
    depth = excess[opens] - 1
    n_nodes = len(opens)

    first = np.searchsorted(written, opens, side="right")
    last = np.searchsorted(written, closes, side="right") - 1
    n_convs = last - first + 1
    sizes = np.concatenate([np.append(0, s)[c + 1:] for s, c in zip(rows["sizes"], common)])
    leaves = np.append(0, np.cumsum((bits[:-1] == 1) & (bits[1:] == -1)))
    saved = np.append(0, np.cumsum((n_convs - 1) * sizes))
    below = np.arange(n_nodes) + (closes - opens + 1) // 2

    order = np.lexsort((np.arange(n_nodes), depth))
    ranked = depth[order] * n_nodes + order
    parent = order[np.searchsorted(ranked, (depth - 1) * n_nodes + np.arange(n_nodes)) - 1]
    parent[0] = -1
    out = pd.DataFrame({
        "key": None, "parent_key": None, "conv_id": least_in_ranges(ids, first, last),
        "depth": depth, "parent_conv_id": None,
        "first_end": pd.array(ids[first], "Int64"), "n_convs": n_convs,
        "n_children": np.bincount(parent[1:], minlength=n_nodes),
        "n_leaves": leaves[closes] - leaves[opens], "saved_bytes": saved[below] - saved[:-1]})
    out.loc[length[first] != depth, "first_end"] = pd.NA

    keys = np.full(n_nodes, None, object)
    left = shared_turns(before, paths[0])
    keys[:left + 1] = prefix_keys(paths[0], left)
    right = shared_turns(paths[-1], after)
    if right >= 0:
        # The spine to the next shard: nodes that stay open to the end, root first.
        spine = np.flatnonzero(closes >= len(bits) - length[-1] - 1)[:right + 1]
        keys[spine] = prefix_keys(paths[-1], right)
        bytes_to = np.append(0, np.cumsum(np.append(0, rows["sizes"].iloc[-1])))
        out.loc[spine[:-1], "n_children"] -= 1
        out.loc[spine, "n_leaves"] -= int(right == length[-1])
        out.loc[spine, "saved_bytes"] += bytes_to[right + 1] - bytes_to[:right + 1]
    out["key"] = keys
    above = np.append(None, keys[parent[1:]])
    out["parent_key"] = above
    known = np.array([k is None for k in above])
    known[0] = False
    out["parent_conv_id"] = pd.array(out["conv_id"].to_numpy()[parent], "Int64")
    out.loc[~known, "parent_conv_id"] = pd.NA
    return out


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): digests of a conversation's turns in a row, and their text bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    keyed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct(
            "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(keyed.schema["turn"].dataType).alias("turn")))
    gathered = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
        .alias("path"), F.col("turns.size").alias("sizes"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths``.

    ``paths`` comes from ``conversation_paths``.  A node is named by its
    ``depth``, the number of turns, and ``conv_id``, the least conversation that
    starts with them; ``parent_conv_id`` names the node one turn shorter.
    ``first_end`` is the least conversation that ends there, null if none does.
    ``n_convs`` conversations start with the node's turns, ``n_children`` nodes
    are one turn longer and ``n_leaves`` nodes below, itself included, have no
    children.  ``saved_bytes`` is the text that need not be stored again when all
    nodes from here on are stored once.  The root has depth 0; without
    conversations there is none.  Turns without a ``conv_id`` are left out, null
    roles and texts are empty, equal turn numbers are put in the order of their
    digests.
    """
    spark = paths.sparkSession
    paths = storage.stored(paths, "paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ordered = storage.stored(
        paths.repartitionByRange(total // SHARD_TURNS + 1, "path", "conv_id")
        .withColumn("shard", F.spark_partition_id()), "sorted-paths")
    # One row per shard meets here.
    by_shard = Window.orderBy("shard")
    around = ordered.groupBy("shard").agg(F.min("path").alias("head"), F.max("path").alias("tail")).select(
        "shard", F.lag("tail").over(by_shard).alias("before"), F.lead("head").over(by_shard).alias("after"))

    def encode(rows: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        return encode_shard(rows.sort_values(["path", "conv_id"], ignore_index=True),
                            near["before"].iloc[0], near["after"].iloc[0])

    parts = storage.stored(ordered.groupBy("shard").cogroup(around.groupBy("shard"))
                           .applyInPandas(encode, PARTS), "trie-parts")
    least = [F.min(c).alias(c) for c in ("parent_key", "conv_id", "depth", "parent_conv_id", "first_end")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    spines = storage.stored(parts.where("key IS NOT NULL").groupBy("key").agg(*least, *sums), "spines")
    nodes = parts.where("key IS NULL").unionByName(spines)
    names = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("spine_conv_id"))
    return nodes.join(names, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("spine_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "first_end", "n_convs", "n_children", "n_leaves", "saved_bytes")
