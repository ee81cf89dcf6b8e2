"""Prefix trie of conversations: which first turns they share, and how much text sharing them saves.

Turns become digests, and conversations rows of digests that Spark sorts into ranges.  The task of a range
numbers its turns and inserts its conversations into a ternary search tree, the middle one first and then
the middles of both halves, so that the turns that follow one another in a place form balanced trees.  One
walk from the last node to the first adds up members, leaves and savings.  Only nodes along the first and
last conversation of a range can continue in another one; these are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import read_table, written

# Hex digits of a turn's digest, and turns of one range.
DIGEST = 32
RANGE_TURNS = 40_000

NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, key string, parent string, chars long"
)


def digested(conversations: DataFrame) -> DataFrame:
    """One row per conversation: the digests of its turns in order and their numbers of characters.

    Turns with the same number are ordered by role, then by how their text begins, then by digest.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, DIGEST)
    turn = F.struct(
        "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), digest.alias("digest"),
        F.char_length(text).alias("chars"),
    )
    ordered = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars"))


def with_shared_starts(conversations: DataFrame, block: int = 100, most: int = 6) -> DataFrame:
    """Give each conversation the start of the first one of its block of ids.

    The number of turns taken over, less than ``most``, follows from the id; as many of its own go.
    """
    first = F.col("conv_id") - F.col("conv_id") % block
    starts = conversations.where(first == F.col("conv_id")).select(
        F.col("conv_id").alias("_first"), *(F.slice(c, 1, most - 1).alias(f"_{c}") for c in ("digests", "chars"))
    )
    taken = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")

    def rebuilt(name: str) -> F.Column:
        own = F.slice(name, taken + 1, F.greatest(F.size(name), F.lit(1)))
        return F.concat(F.coalesce(F.slice(f"_{name}", F.lit(1), taken), F.slice(name, 1, 0)), own).alias(name)

    return conversations.join(starts, first == F.col("_first"), "left").select("conv_id", rebuilt("digests"), rebuilt("chars"))


def equal_conversations(rows: DataFrame) -> DataFrame:
    """Per different ``code``: least conversation, their number and the digest of all their ids in order.

    The ids of one code stream through a task in rising order and are not held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_code, first, copies, state = None, 0, 0, None
        for batch in batches:
            done = []
            codes = batch.column(0).to_numpy(zero_copy_only=False)
            ids = pc.cast(batch.column(1), pa.string()).to_pylist()
            edges = np.flatnonzero(codes[1:] != codes[:-1]) + 1
            for start, stop in zip([0, *edges], [*edges, len(ids)], strict=True):
                if start == stop:
                    continue
                part = ",".join(ids[start:stop]).encode()
                if codes[start] == open_code:
                    state.update(b"," + part)
                    copies += stop - start
                    continue
                if state:
                    done.append((first, copies, state.hexdigest()))
                open_code, first, copies, state = codes[start], int(ids[start]), stop - start, hashlib.sha256(part)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["conv_id", "copies", "ends"])
        if state:
            last = [pa.array([value]) for value in (first, copies, state.hexdigest())]
            yield pa.RecordBatch.from_arrays(last, ["conv_id", "copies", "ends"])

    dealt = rows.select("code", "conv_id").repartition("code").sortWithinPartitions("code", "conv_id")
    return dealt.mapInArrow(digest, "conv_id long, copies long, ends string")


class Trie:
    """A ternary search tree over numbered turns; node 0 is the root, and parents come before children."""

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.below, self.parent = [-1], [0], [0], [0], [0]

    def insert(self, turns: list[int]) -> int:
        """The node at the end of these turns."""
        at = 0
        for turn in turns:
            node, branch, last = self.below[at], self.below, at
            while node and self.turn[node] != turn:
                branch, last = self.lower if turn < self.turn[node] else self.higher, node
                node = branch[node]
            if not node:
                node = branch[last] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(at)
                for links in (self.lower, self.higher, self.below):
                    links.append(0)
            at = node
        return at


def middles(count: int) -> Iterator[int]:
    """0 to count - 1: the middle first, then the middles of what lies on either side."""
    spans = [(0, count)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of the conversations of one range; those with a ``key`` may go on in other ranges."""
    paths = table["path"].to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(path) // DIGEST for path in paths])])
    turns, codes = np.unique(np.frombuffer("".join(paths).encode(), f"S{DIGEST}"), return_inverse=True)
    lengths = np.zeros(len(turns), np.int64)
    lengths[codes] = table["chars"].combine_chunks().flatten().to_numpy()
    trie, ends = Trie(), np.zeros(len(paths), np.int64)
    for i in middles(len(paths)):
        ends[i] = trie.insert(codes[bounds[i] : bounds[i + 1]].tolist())
    count = len(trie.turn)
    members, first, children, leaves, saved = [0] * count, [1 << 63] * count, [0] * count, [0] * count, [0] * count
    depth, ids = [0] * count, [NO_ENDS] * count
    columns = (table[name].to_pylist() for name in ("copies", "conv_id", "ends"))
    for node, copies, conversation, digest in zip(ends.tolist(), *columns, strict=True):
        members[node], first[node], ids[node] = copies, conversation, digest
    keys: list[str | None] = [None] * count
    for end in (int(ends[0]), int(ends[-1])):
        path = [end]
        while path[-1]:
            path.append(trie.parent[path[-1]])
        keys[0] = ""
        for above, node in zip(path[:0:-1], path[-2::-1], strict=True):
            keys[node] = hashlib.md5(keys[above].encode() + turns[trie.turn[node]]).hexdigest()
    chars = [0, *lengths[trie.turn[1:]].tolist()]
    for node in range(count - 1, -1, -1):
        above = trie.parent[node]
        if keys[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * chars[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if node:
            members[above] += members[node]
            first[above] = min(first[above], first[node])
    for node in range(1, count):
        depth[node] = depth[trie.parent[node]] + 1
    parents = [None, *(first[above] for above in trie.parent[1:])]
    above = [None, *(keys[above] for above in trie.parent[1:])]
    return pa.table(
        {
            "conv_id": first, "depth": depth, "parent_conv_id": pa.array(parents, pa.int64()), "n_convs": members,
            "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": ids,
            "key": pa.array(keys, pa.string()), "parent": pa.array(above, pa.string()), "chars": chars,
        }
    )


def merge_border(nodes: DataFrame) -> DataFrame:
    """Put together the parts of nodes that lie in several ranges.

    There are two paths of them for each range.  They pass through one task from the deepest up, which
    holds the sums for one depth at a time.
    """
    whole = nodes.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends_sha256"),
        F.first("chars").alias("chars"),
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below: dict[str, list[int]] = {}
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                sums = below.pop(row["key"], [0, 0, 0])
                row["n_children"] += sums[0]
                row["n_leaves"] = row["n_leaves"] + sums[1] or 1
                row["saved_tokens"] += sums[2] + (row["n_convs"] - 1) * row["chars"]
                if row["depth"]:
                    above = below.setdefault(row["parent"], [0, 0, 0])
                    above[0] += 1
                    above[1] += row["n_leaves"]
                    above[2] += row["saved_tokens"]
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    ordered = whole.coalesce(1).sortWithinPartitions(F.desc("depth"))
    return ordered.mapInArrow(add_up, whole.schema).fillna(NO_ENDS, "ends_sha256")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per different start of the conversations of (conv_id, digests, chars).

    ``conv_id`` is the smallest of the conversations that begin so, ``n_convs`` their number, and
    ``parent_conv_id`` the smallest for the start that is one turn shorter.  ``n_leaves`` counts the starts at
    or below this one that none continues, ``saved_tokens`` the characters saved at and below it if each start's
    last text is kept once, and ``ends_sha256`` is the digest of the ids that end here, joined by commas.
    A conversation without turns belongs to the root alone; an empty table has no nodes.  A conversation's
    digests, 36 bytes a turn, are held by one task.
    """
    path = F.array_join("digests", "")
    rows = written(conversations.select("conv_id", path.alias("path"), "chars", F.md5(path).alias("code")), "turn-paths")
    different = written(rows.drop("code").join(equal_conversations(rows), "conv_id"), "different-turn-paths")
    turns = different.agg(F.sum(F.size("chars") + 1)).first()[0] or 0

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from range_nodes(pa.Table.from_batches(held)).to_batches(max_chunksize=20_000)

    ranges = different.repartitionByRange(turns // RANGE_TURNS + 1, "path").sortWithinPartitions("path")
    found = written(ranges.mapInArrow(nodes, NODE), "turn-nodes")
    border = written(merge_border(found.where("key IS NOT NULL")), "border-nodes")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = border.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = found.where("key IS NULL")
    return (
        inner.where("parent IS NULL").select(result)
        .unionByName(inner.where("parent IS NOT NULL").drop("parent_conv_id").join(parents, "parent").select(result))
        .unionByName(border.join(parents, "parent", "left").select(result))
    )


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prefix trie of the conversations, each given the start of its block of ids."""
    rows = written(digested(read_table(spark, base_dir, "conversations")), "turn-digests")
    return prefix_nodes(with_shared_starts(rows))
