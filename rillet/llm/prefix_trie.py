"""The trie of conversations that begin with the same turns.

Every distinct beginning of a conversation is a node.  The trie shows what conversations
share: how much text a prompt cache saves, or how often a corpus repeats itself.

Conversations are sorted by their turns and cut into shards.  Inside a shard their turns form
matrices, one row per conversation; where a row differs from the one before, a node begins, and
so do all nodes below it.  Nodes that reach over the edge of a shard are put together from the
parts that the shards found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.blocks import map_blocks
from rillet.llm.tables import BROADCAST_ROWS, stash

#: Turns in a shard, about.
SHARD_TURNS = 500_000
#: Columns of a matrix of turns.  Longer conversations go on in the next matrix.
COLUMNS = 32
#: Bytes that stand for a turn.
KEY = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
PARTS = NODES + ", path binary, parent_path binary, ends string, shard long"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: an array of ``key`` (a digest of
    role and text) and ``n_chars`` (code points of the text).

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A null turn
    number comes first; equal ones are ordered by role and digest.  A null role or text
    counts as empty, a repeated row as another turn.  Rows without conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, KEY)
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), key.alias("key"),
                 F.length(text).cast("long").alias("n_chars")).alias("t"))
    return rows.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_list("t")), lambda t: F.struct(t["key"].alias("key"), t["n_chars"].alias("n_chars"))).alias("turns"))


class _Rows:
    """The conversations of a shard, with their turns as numbers in one long array."""

    def __init__(self, table: pa.Table):
        paths = table["path"].to_pylist()
        self.length = np.array([len(p) // KEY for p in paths])
        self.path = paths
        halves = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
        order = np.lexsort((halves[:, 1], halves[:, 0]))
        new = (halves[order][1:] != halves[order][:-1]).any(1)
        #: Equal turns have equal numbers, in the order of their digests.  The last number fills gaps.
        self.turn = np.full(len(order) + 1, -1)
        self.turn[order] = np.append(0, np.cumsum(new))[:len(order)]
        self.chars = table["chars"].combine_chunks().flatten().to_numpy()
        self.first = np.cumsum(self.length) - self.length
        self.id = table["id"].to_numpy()
        #: -1: the last conversation of the shard before; 1: the first one of the shard after.
        self.side = table["side"].to_numpy()

    def padded(self, rows: np.ndarray, at: int) -> np.ndarray:
        """The turns of ``rows`` from ``at`` on as a matrix, -1 behind the last one."""
        column = np.arange(at, at + COLUMNS)
        inside = column < self.length[rows][:, None]
        return self.turn[np.where(inside, self.first[rows][:, None] + column, -1)]

    def sorted(self) -> np.ndarray:
        """Rows by their turns, then by id; neighbours of the shard come first and last."""
        order = np.lexsort((self.id, self.side))
        inner = np.flatnonzero(self.side[order] == 0)
        group, at = np.zeros(len(inner), np.int64), 0
        while len(inner):
            rows = order[inner]
            block = self.padded(rows, at)
            at += COLUMNS
            longer = self.length[rows] > at
            by = np.lexsort((longer, *block.T[::-1], group))
            order[inner] = rows[by]
            block, group, longer = block[by], group[by], longer[by]
            change = np.append(True, (block[1:] != block[:-1]).any(1) | (group[1:] != group[:-1]))
            inner, group = inner[longer], np.cumsum(change)[longer]
        return order


def _nodes_of(table: pa.Table) -> dict[str, np.ndarray]:
    """All nodes of a shard.  Those that a neighbouring shard may share carry their ``path``."""
    rows = _Rows(table)
    order = rows.sorted()
    side = rows.side[order]
    real = (side == 0).astype(np.int64)
    ids, length, first = rows.id[order], rows.length[order], rows.first[order]
    # Depth by depth: the rows that are so long, and where among them a node begins.
    levels = [(np.arange(len(order)), np.array([0]), np.zeros(0, np.int64))]
    node = np.zeros(len(order), np.int64)
    for at in range(0, int(length.max(initial=0)), COLUMNS):
        rest = np.flatnonzero(length > at)
        block = rows.padded(order[rest], at)
        change = block[1:] != block[:-1]
        change[:, 0] |= node[rest][1:] != node[rest][:-1]
        np.logical_or.accumulate(change, axis=1, out=change)
        change = np.vstack([np.ones((1, COLUMNS), bool), change])
        for column in range(COLUMNS):
            there = block[:, column] >= 0
            if not there.any():
                break
            inside, begins = rest[there], change[there, column]
            starts = np.flatnonzero(begins)
            levels.append((inside, starts, node[inside[starts]]))
            node[inside] = np.cumsum(begins) - 1

    # A conversation ends at a leaf unless the next one is equal or goes on from there.
    goes_on = np.zeros(len(order), bool)
    ends_at = np.zeros(len(order), np.int64)
    for depth, (inside, starts, _) in enumerate(levels):
        begins = np.zeros(len(order), bool)
        begins[inside[starts]] = True
        follow = inside[(length[inside] == depth) & (inside + 1 < len(order))]
        goes_on[follow] = ~begins[follow + 1] & (length[follow + 1] >= depth)
    leaf = real * ~goes_on

    # From the deepest nodes up: what a row adds to every node above it.
    found, saved, children = [], np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        inside, starts, parent = levels[depth]
        born = np.zeros(len(order), np.int64)
        born[inside[starts]] = real[inside[starts]]
        if depth:
            saved[inside] += (real[inside] - born[inside]) * rows.chars[first[inside] + depth - 1]
        n_convs, n_children, n_leaves, saved_tokens, ends = (
            np.add.reduceat(v[inside], starts) for v in (real, children, leaf, saved, real * (length == depth)))
        found.append({
            "conv_id": np.minimum.reduceat(np.where(real[inside] == 1, ids[inside], np.iinfo(np.int64).max), starts),
            "depth": np.full(len(starts), depth), "parent": parent, "n_convs": n_convs, "n_children": n_children,
            "n_leaves": n_leaves, "saved_tokens": saved_tokens, "first": inside[starts], "ends": ends,
            "shared": n_convs < np.diff(np.append(starts, len(inside)))})
        children = born
    found.reverse()

    edges = {where: _path_digests(rows.path[order[at]]) for where, at in ((-1, 0), (1, -1)) if side[at] == where}
    out: dict[str, list] = {c: [] for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                            "saved_tokens", "ends_sha256", "path", "parent_path", "ends")}
    above_id, above_path = np.zeros(1, np.int64), np.array([b""], object)
    for depth, level in enumerate(found):
        path = np.full(len(level["depth"]), b"", object)
        for i in np.flatnonzero(level["shared"]):
            path[i] = edges[-1 if side[level["first"][i]] == -1 else 1][depth]
        texts = np.full(len(path), "", object)
        for i in np.flatnonzero(level["ends"]):
            at = level["first"][i] + (side[level["first"][i]] == -1)
            texts[i] = ",".join(map(str, ids[at:at + level["ends"][i]].tolist()))
        own = level["n_convs"] > 0
        parent = level["parent"] if depth else np.zeros(1, np.int64)
        level |= {"path": path, "parent_path": above_path[parent], "parent_conv_id": above_id[parent],
                  "ends_sha256": np.array([hashlib.sha256(t.encode()).hexdigest() if t else NO_ENDS for t in texts], object),
                  "ends": np.where(level["shared"], texts, "")}
        above_id, above_path = level["conv_id"], path
        for c, values in out.items():
            values.append(level[c][own])
    return {c: np.concatenate(v) for c, v in out.items()} | {"shard": np.full(sum(map(len, out["depth"])), table["block"][0].as_py())}


def _path_digests(path: bytes) -> list[bytes]:
    """A digest of every beginning of a conversation, the empty one included."""
    digest = hashlib.sha256()
    found = [digest.digest()]
    for at in range(0, len(path), KEY):
        digest.update(path[at:at + KEY])
        found.append(digest.digest())
    return found


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts nodes together from their parts, which come sorted by path and shard."""
    node, digest = None, None

    def close() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for part in batch.to_pylist():
            ends = part.pop("ends").encode()
            if node and node["path"] == part["path"]:
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += part[c]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                if ends and node["any_ends"]:
                    digest.update(b",")
            else:
                if node:
                    yield close()
                node, digest = part | {"any_ends": False}, hashlib.sha256()
            node["any_ends"] |= bool(ends)
            digest.update(ends)
    if node:
        yield close()


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """The nodes of the trie of ``sequences`` (see :func:`turn_sequences`).

    Needs ``conv_id`` (unique, not null) and ``turns``; null turns count as none.  A node is a distinct
    beginning of one or more conversations, its members; the root is the empty one.  Returns per node:
    ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id`` (of the node one
    turn shorter; null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children at or below it), ``saved_tokens`` (code points at or below it that are
    repeated: all but one copy of every node's last text) and ``ends_sha256`` (digest of
    the members that end here, ascending and comma-joined).  No conversations give no nodes.
    """
    spark = sequences.sparkSession
    turns = F.coalesce("turns", F.array().cast(sequences.schema["turns"].dataType))
    rows = stash(sequences.select(
        F.col("conv_id").cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t["key"])), "")).alias("path"),
        F.transform(turns, lambda t: t["n_chars"]).alias("chars")), "conversation-paths")
    n_turns = rows.agg(F.sum(F.size("chars"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, n_turns // SHARD_TURNS + 1)
    placed = stash(rows.repartitionByRange(shards, "path", "id")
                   .withColumn("block", F.spark_partition_id().cast("long")).withColumn("side", F.lit(0)), "conversation-shards")

    # Every shard also gets the conversation before its first one and the one after its last.
    row, by_shard = F.struct("path", "id"), Window.orderBy("block")
    edges = (placed.groupBy("block").agg(F.min(row).alias("least"), F.max(row).alias("most"))
             .select("block", F.lag("most").over(by_shard).alias("before"), F.lead("least").over(by_shard).alias("after"))
             .select("block", F.explode(F.array(F.struct(F.col("before").alias("row"), F.lit(-1).alias("side")),
                                                F.struct(F.col("after").alias("row"), F.lit(1).alias("side")))).alias("e"))
             .where("e.row is not null")
             .select("e.row.id", "e.row.path", F.array_repeat(F.lit(0).cast("long"), (F.length("e.row.path") / KEY).cast("int")).alias("chars"),
                     "block", "e.side"))
    parts = stash(map_blocks(placed.unionByName(edges), _nodes_of, PARTS), "trie-parts")
    shared = stash(parts.where("path <> ''").repartition("path").sortWithinPartitions("path", "shard")
                   .mapInArrow(_joined, NODES + ", path binary, parent_path binary"), "trie-edges")

    columns = [f.split()[0] for f in NODES.split(", ")]
    nodes = parts.where("path = ''").select(*columns, "parent_path").union(shared.select(*columns, "parent_path"))
    tops = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("top"))
    above = nodes.where("parent_path <> ''").join(tops, "parent_path").withColumn("parent_conv_id", F.col("top"))
    return (nodes.where("parent_path = ''").select(*columns).union(above.select(*columns))
            .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id"))))
