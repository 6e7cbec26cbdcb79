"""The prefix trie of conversations, with what sharing its prefixes would save.

Each distinct sequence of first turns is a node. Conversations are sorted by their turns,
so those below a node stand next to each other, and are cut into shards of nearly equal
size; a first turn or a whole conversation that is very common thus spreads over many
shards. A shard writes its part of the trie as balanced parentheses and works out every
node that lies wholly within it. Only the nodes on the paths of a shard's first and last
conversation can go on in another shard. These two paths of each shard are merged into a
trie of their own.

The texts stay where they are: what travels is 16 bytes of a turn's SHA-256 digest and the
text's length. All turns of one conversation meet in one row, at some 50 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.parentheses import Trie, build_trie
from barwise.session import ship_package, write_table

SHARD_CONVERSATIONS = 100_000
LEAST_SHARD = 500
NAME_BYTES = 16
NO_IDS = hashlib.sha256(b"").hexdigest()

_NODE = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
         "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string"}
# A shard's rows are nodes, its two outer paths, or ids of conversations that end on these.
_SHARD = _NODE | {"kind": "string", "shard": "int", "key": "binary", "ids": "binary", "path": "binary", "sums": "binary"}
# What a shard knows of each node on an outer path; the last four leave out the path's own nodes.
_SUMS = ["n_convs", "conv_id", "length", "n_children", "n_leaves", "saved_tokens"]


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _turn_name(role: Column, text: Column) -> Column:
    whole = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.unhex(F.sha2(whole.cast("binary"), 256)), 1, NAME_BYTES)


def conversation_paths(turns: DataFrame, others: DataFrame | None, conv_col: str, turn_col: str, role_col: str,
                       text_col: str) -> DataFrame:
    """(conv_id, path, lengths): the names of a conversation's turns, joined, and its texts' lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).isNotNull().alias("numbered"), F.col(turn_col).alias("turn"),
                    _turn_name(role, text).alias("name"), F.char_length(text).cast("long").alias("length"))
    steps = turns.select(F.col(conv_col).cast("long").alias("conv_id"), turn.alias("turn"))
    if others is not None:
        steps = steps.unionByName(others.select(F.col(conv_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    names = F.array_join(F.transform("turns", lambda turn: F.hex(turn["name"])), "")
    return ordered.select("conv_id", F.unhex(names).alias("path"), F.col("turns.length").alias("lengths"))


def _as_steps(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    steps = np.frombuffer(b"".join(paths), dtype=np.uint64).reshape(-1, NAME_BYTES // 8)
    return steps, np.array([len(path) // NAME_BYTES for path in paths])


def _keys(path: bytes) -> list[bytes]:
    """A name for each node on a path, the root included."""
    digest, found = hashlib.sha256(), [b"root"]
    for at in range(0, len(path), NAME_BYTES):
        digest.update(path[at:at + NAME_BYTES])
        found.append(digest.copy().digest()[:NAME_BYTES])
    return found


def _joined_ids(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _frame(columns: dict[str, object], size: int) -> pd.DataFrame:
    """Rows with all columns of a shard's table; the missing ones are null."""
    return pd.DataFrame({name: columns.get(name, np.full(size, None)) for name in _SHARD}, index=range(size))


def _first_ids(trie: Trie, ids: np.ndarray) -> np.ndarray:
    """The least id among the sequences of each node."""
    bounds = np.column_stack([trie.first_row, trie.stop_row]).ravel()
    return np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), bounds)[::2]


def _shard_rows(shard: int, paths: list[bytes], lengths: np.ndarray, ids: np.ndarray) -> Iterator[pd.DataFrame]:
    """The nodes that lie within a shard, then its outer paths and the ids that end there."""
    trie = build_trie(*_as_steps(paths))
    sizes = np.array([len(path) // NAME_BYTES for path in paths])
    length = np.where(trie.step < 0, 0, np.append(lengths, 0)[trie.step])
    n_convs, conv_id = trie.stop_row - trie.first_row, _first_ids(trie, ids)
    outer, keys, sides = np.zeros(len(length), bool), {}, []
    for row in dict.fromkeys((0, len(paths) - 1)):
        nodes = trie.on_path(np.full(sizes[row] + 1, row), np.arange(sizes[row] + 1))
        keys |= dict(zip(nodes.tolist(), _keys(paths[row]), strict=True))
        sides.append((paths[row], nodes, ~outer[nodes]))
        outer[nodes] = True

    saved = trie.below((n_convs - 1) * length)
    n_children = np.bincount(trie.parent[1:], minlength=len(length))
    end = trie.on_path(np.arange(len(paths)), sizes)
    starts = np.flatnonzero(np.diff(end, prepend=-1))
    ended = list(zip(end[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(end)], strict=True))
    digests = np.full(len(length), NO_IDS, dtype=object)
    for node, a, b in ended:
        if not outer[node]:
            digests[node] = hashlib.sha256(_joined_ids(np.sort(ids[a:b]))).hexdigest()

    own = np.flatnonzero(~outer)
    parent = trie.parent[own]
    yield _frame({"kind": "node", "shard": shard, "conv_id": conv_id[own], "depth": trie.depth[own],
                  "parent_conv_id": conv_id[parent], "n_convs": n_convs[own], "n_children": n_children[own],
                  "n_leaves": trie.leaves[own], "saved_tokens": saved[own], "ends_sha256": digests[own],
                  "key": [keys.get(x) for x in parent.tolist()]}, len(own))
    hanging = outer[parent]  # whole subtrees below an outer path
    sums = np.zeros((len(length), len(_SUMS)), np.int64)
    sums[:, 0], sums[:, 1], sums[:, 2] = n_convs, conv_id, length
    for column, values in ((3, np.ones(len(own), np.int64)), (4, trie.leaves[own]), (5, saved[own])):
        np.add.at(sums[:, column], parent[hanging], values[hanging])
    for path, nodes, new in sides:
        mine = sums[nodes]
        mine[np.ix_(~new, [0, 3, 4, 5])] = 0  # told by the other path
        yield _frame({"kind": "path", "shard": shard, "path": [path], "sums": [mine.tobytes()]}, 1)
    there = [(keys[node], _joined_ids(np.sort(ids[a:b]))) for node, a, b in ended if outer[node]]
    yield _frame({"kind": "ids", "shard": shard, "key": [x[0] for x in there], "ids": [x[1] for x in there]}, len(there))


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [batch for batch in batches if len(batch)]
    if parts:
        rows = pd.concat(parts, ignore_index=True)
        yield from _shard_rows(int(rows["shard"].iloc[0]), list(rows["path"]),
                               np.concatenate(rows["lengths"].to_list()).astype(np.int64), rows["conv_id"].to_numpy())


def _merge_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes on the outer paths of all shards, summed."""
    rows = [row for batch in batches for row in zip(batch["path"], batch["sums"], strict=True)]
    if not rows:
        return
    rows.sort(key=lambda row: row[0])
    paths = [row[0] for row in rows]
    steps, sizes = _as_steps(paths)
    trie = build_trie(steps, sizes)
    told = np.frombuffer(b"".join(row[1] for row in rows), np.int64).reshape(-1, len(_SUMS))
    depth = np.concatenate([np.arange(size + 1) for size in sizes])
    node = trie.on_path(np.repeat(np.arange(len(rows)), sizes + 1), depth)
    sums = np.zeros((len(trie.depth), len(_SUMS)), np.int64)
    np.add.at(sums, node, told)
    conv_id, length = np.full(len(sums), np.iinfo(np.int64).max), np.zeros(len(sums), np.int64)
    np.minimum.at(conv_id, node, told[:, 1])
    length[node] = told[:, 2]
    n_children = sums[:, 3] + np.bincount(trie.parent[1:], minlength=len(sums))
    keys = np.full(len(sums), None)
    for row, path in enumerate(paths):
        keys[trie.on_path(np.full(sizes[row] + 1, row), np.arange(sizes[row] + 1))] = _keys(path)
    parent = pd.array(conv_id[trie.parent], dtype="Int64")
    parent[0] = pd.NA
    yield pd.DataFrame({
        "conv_id": conv_id, "depth": trie.depth, "parent_conv_id": parent, "n_convs": sums[:, 0], "n_children": n_children,
        "n_leaves": trie.below(sums[:, 4] + (n_children == 0)),
        "saved_tokens": trie.below(sums[:, 5] + (sums[:, 0] - 1) * length), "key": keys})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each key's ids, which come in order; only one part of them is held at a time."""
    key, digest = None, None
    for batch in batches:
        for new, ids in zip(batch["key"], batch["ids"], strict=True):
            if new == key:
                digest.update(b"," + ids)
                continue
            if digest:
                yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})
            key, digest = new, hashlib.sha256(ids)
    if digest:
        yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, *, others: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``others`` may hold ids of conversations that have no turns; they end at the root.
    Returns ``conv_id`` (the least of the conversations that begin so), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that need not be held or read again if all
    conversations share their prefixes, over the whole subtree) and ``ends_sha256`` (a digest
    of the ids of conversations that end here, joined by commas in rising order).

    Ids are whole numbers; rows without one belong to no conversation. Turns without a
    number come first, and turns with the same number are put in the order of their
    digests, repeated rows included. A null role or text is an empty one. Other columns are
    ignored. Without any conversation there are no nodes.
    """
    spark = turns.sparkSession
    ship_package(spark)
    paths = write_table(conversation_paths(turns, others, conv_col, turn_col, role_col, text_col), "conversation-paths")
    n = paths.count()
    shards = max(1, -(-n // shard_conversations), min(spark.sparkContext.defaultParallelism, n // LEAST_SHARD))
    order = ["path", "conv_id"]
    sharded = paths.repartitionByRange(shards, *order).sortWithinPartitions(*order).withColumn("shard", F.spark_partition_id())
    parts = write_table(sharded.mapInPandas(_shards, _schema(_SHARD)), "trie-shards")
    # two paths from each shard
    merged = parts.filter("kind = 'path'").select("path", "sums").coalesce(1).mapInPandas(
        _merge_paths, _schema({k: v for k, v in _NODE.items() if k != "ends_sha256"} | {"key": "binary"}))
    merged = write_table(merged, "trie-paths")
    digests = (parts.filter("kind = 'ids'").select("key", "shard", "ids").repartition("key")
               .sortWithinPartitions("key", "shard").mapInPandas(_digests, "key binary, ends_sha256 string"))
    outer = merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS)))
    parents = merged.select("key", F.col("conv_id").alias("merged_parent"))
    inner = parts.filter("kind = 'node'").join(parents, "key", "left").withColumn(
        "parent_conv_id", F.coalesce("merged_parent", "parent_conv_id"))
    return outer.select(*_NODE).unionByName(inner.select(*_NODE))
