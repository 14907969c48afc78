"""The trie of conversation prefixes: which chats begin alike, and what a shared prefix saves.

Chats that branch from one another repeat their first turns. A node of the trie
is a distinct sequence of first turns; its members are the conversations that
begin with it. A prefix is known by a 128-bit digest of its turns.

Whole conversations are dealt to shards. A shard numbers its distinct prefixes
with a minimal perfect hash, so each is a slot of flat numpy arrays, and each
slot knows its parent's. The shards' counts are then added up by digest. What a
subtree holds is accumulated in the shards once more, from the deepest slots
upwards, where a node counts only in the shard of its first member. The sums
over all shards are therefore those of the whole trie, however many shards a
prefix is spread over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.llm.text import WORD, sorted_groups
from honeyflow.session import materialize

NODE = ["key1", "key2"]
_SLOTS = ("shard long, slot int, parent int, depth int, key1 long, key2 long, words long, n_convs long, conv_id long, "
          "inner boolean, ends array<long>")
_SUMS = "key1 long, key2 long, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def scatter(x: np.ndarray) -> np.ndarray:
    """64-bit numbers mixed so that any change spreads over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_slots(key1: np.ndarray, key2: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each 128-bit key, and the number of slots: equal keys share one, others never do, and none is empty.

    Keys are hashed into a table with room to spare. A place is taken if all keys
    that fall on it are equal, which is verified; the others go on to a table of
    their own, until none is left.
    """
    slots = np.empty(len(key1), np.int64)
    todo, used, level = np.arange(len(key1)), 0, 0
    while len(todo):
        size = 2 * len(todo)
        seed = np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
        place = (scatter(key1[todo] ^ scatter(key2[todo] + seed)) % np.uint64(size)).astype(np.int64)
        holder = np.full(size, -1)
        holder[place] = todo
        other = (key1[todo] != key1[holder[place]]) | (key2[todo] != key2[holder[place]])
        taken = holder >= 0
        taken[place[other]] = False
        number = np.cumsum(taken) - 1 + used
        placed = taken[place]
        slots[todo[placed]] = number[place[placed]]
        todo, used, level = todo[~placed], used + int(taken.sum()), level + 1
    return slots, used


def _number_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct prefixes of each shard's conversations, which come whole and in order, each with a root row first."""
    from pyspark import TaskContext

    shard = TaskContext.get().partitionId() << 33
    for block in sorted_groups(batches, "conv_id"):
        rows = np.arange(len(block["conv_id"]))
        first = np.flatnonzero(block["root"])
        begin = np.repeat(first, np.diff(np.append(first, len(rows))))
        depth = rows - begin
        keys = []
        for name in ("hash1", "hash2"):  # a prefix's digest is the sum without carry of its turns' hashes, each mixed with its place
            turn = np.where(block["root"], np.uint64(0), scatter(block[name].astype(np.uint64) + scatter(depth.astype(np.uint64))))
            so_far = np.bitwise_xor.accumulate(turn)
            keys.append(so_far ^ so_far[begin])
        slots, n = perfect_slots(*keys)
        back = rows[::-1]  # so that a slot keeps what its first row has
        table = {name: np.zeros(n, np.int64) for name in ("parent", "depth", "key1", "key2", "words", "conv_id")}
        above = np.where(depth > 0, slots[rows - 1], -1)
        for name, values in (("parent", above), ("depth", depth), ("key1", keys[0].view(np.int64)), ("key2", keys[1].view(np.int64)),
                             ("words", block["words"]), ("conv_id", block["conv_id"])):
            table[name][slots[back]] = values[back]
        inner = np.zeros(n, bool)
        inner[above[above >= 0]] = True
        last = np.append(first[1:], len(rows)) - 1
        by_slot = last[np.argsort(slots[last], kind="stable")]
        ends = pa.ListArray.from_arrays(pa.array(np.searchsorted(slots[by_slot], np.arange(n + 1)), pa.int32()), pa.array(block["conv_id"][by_slot], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, shard)), pa.array(np.arange(n), pa.int32()), pa.array(table["parent"], pa.int32()), pa.array(table["depth"], pa.int32()),
             *[pa.array(table[x]) for x in ("key1", "key2", "words")], pa.array(np.bincount(slots, minlength=n)), pa.array(table["conv_id"]), pa.array(inner), ends],
            ["shard", "slot", "parent", "depth", "key1", "key2", "words", "n_convs", "conv_id", "inner", "ends"])
        shard += 1


def _accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to the subtrees of its prefixes."""
    for rows in sorted_groups(batches, "shard"):
        for at in np.split(np.arange(len(rows["shard"])), np.flatnonzero(np.diff(rows["shard"])) + 1):
            slot = rows["slot"][at]
            table = {name: np.empty(len(at), values.dtype) for name, values in rows.items()}
            for name, values in rows.items():
                table[name][slot] = values[at]
            parent, own = table["parent"], table["conv_id"] == table["owner"]
            leaves = (own & ~table["inner"]).astype(np.int64)
            saved = np.where(own, (table["n_convs"] - 1) * table["words"], 0)
            children = np.bincount(parent[own & (parent >= 0)], minlength=len(at))
            by_depth = np.argsort(-table["depth"], kind="stable")
            for level in np.split(by_depth, np.flatnonzero(np.diff(table["depth"][by_depth])) + 1)[:-1]:
                np.add.at(leaves, parent[level], leaves[level])
                np.add.at(saved, parent[level], saved[level])
            above = pa.array(table["owner"][parent], mask=parent < 0)
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(table[x]) for x in ("key1", "key2", "depth", "owner")], above, *map(pa.array, (table["n_convs"], children, leaves, saved))],
                ["key1", "key2", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(nodes, ends)`` of the trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn``, nulls first; turns that share
    a number follow each other in a fixed order, and repeated rows are turns of
    their own. A null role or text counts as empty, and rows without a
    ``conv_id`` are left out. ``conversations`` may list more ids, of
    conversations without turns.

    ``nodes`` has one row per distinct prefix, the empty one included:
    ``conv_id`` (its smallest member, which with ``depth`` identifies the node),
    ``parent_conv_id`` (null for the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` (nodes without children below it, or itself) and
    ``saved_tokens``: the words that are read once instead of once per member
    if all prefixes of its subtree are shared. ``ends`` lists the conversations
    that end at a node, in ascending pieces ``ids``. Both name a node by the
    digest ``key1``, ``key2``. No conversations give no nodes.

    A task holds the turns of some whole conversations as numbers, never texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(False).alias("root"), F.col("turn").cast("long"), F.xxhash64(role, text).alias("hash1"),
        F.xxhash64(F.lit(1), text, role).alias("hash2"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ids = said.select("conv_id") if conversations is None else said.select("conv_id").union(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    none = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", F.lit(True).alias("root"), none.alias("turn"), none.alias("hash1"), none.alias("hash2"), none.alias("words"))
    rows = materialize(said.unionByName(roots), "trie-turns")
    order = ["conv_id", F.desc("root"), F.asc_nulls_first("turn"), "hash1", "hash2"]
    slots = materialize(rows.repartitionByRange("conv_id").sortWithinPartitions(*order).drop("turn").mapInArrow(_number_prefixes, _SLOTS), "trie-slots")
    whole = slots.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.sum("n_convs").alias("n_convs"), F.max("inner").alias("inner"))
    local = slots.select("shard", "slot", "parent", "depth", *NODE, "words", "conv_id").join(whole, NODE)
    sums = local.repartition("shard").sortWithinPartitions("shard").mapInArrow(_accumulate, _SUMS)
    same = ["depth", "conv_id", "parent_conv_id", "n_convs"]
    nodes = sums.groupBy(*NODE).agg(*[F.max(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    return nodes, slots.where(F.size("ends") > 0).select(*NODE, F.col("ends").alias("ids"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for key1, key2, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")], strict=True):
            text = ",".join(map(str, ids)).encode()
            if (key1, key2) == node:
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (key1, key2), hashlib.sha256(text)
        yield _digests(done)
    yield _digests([(*node, digest.hexdigest())] if node else [])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], [*NODE, "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, ascending and joined by commas.

    The ids of a node stream through one task, which holds one piece of them at a time.
    """
    first = F.col("ids")[0]
    return ends.repartition(*NODE).sortWithinPartitions(*NODE, first).mapInArrow(_digest_ids, "key1 long, key2 long, ends_sha256 string")
