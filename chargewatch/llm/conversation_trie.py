"""The trie of all beginnings that conversations share, built from its deepest turns up.

A node is a distinct sequence of first turns.  The conversations that end at the
greatest depth are its first nodes.  Then, level by level, the last turn is
stripped from the nodes found so far, the conversations that end here join them,
and what has become equal is grouped into one node.  Sums over a node's subtree
grow on the way, so each level only groups the nodes below it, never again the
conversations.

Conversations can be very long, yet share little.  Whether a conversation shares
its first 16, 32, 64 ... turns with another is counted beforehand.  What lies
beyond is a chain of nodes of its own, which needs no grouping, so the number of
levels follows the longest shared beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewatch.llm.staging import Workspace

SHALLOW = 16  # turns that are always grouped
IDS_IN_TEXT = 1 << 16
_MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _key(path: str | Column) -> Column:
    """128 bits that stand for a sequence of turns."""
    return F.struct(F.xxhash64(path).alias("x"), F.xxhash64(F.lit(1), path).alias("y"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: every conversation as an array with two hashes and the length of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(text, F.lit(1), role).alias("y"),
        F.length(text).cast("long").alias("n"),
    )
    # One row holds one conversation's hashes, not its texts.
    in_order = F.transform(F.array_sort(F.collect_list("at")), lambda t: F.struct(t["x"], t["y"], t["n"]).alias("t"))
    turns = turns.where("conv_id IS NOT NULL")
    paths = turns.select("conv_id", turn.alias("at")).groupBy("conv_id").agg(in_order.alias("path"))
    if conversations is None:
        return paths
    none = F.array().cast(paths.schema["path"].dataType)
    known = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    return known.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", none).alias("path"))


def _with_shared_depth(paths: DataFrame) -> DataFrame:
    """Add ``cut``: a depth below which a conversation shares no turn with another, or its end."""
    length = F.size("path")
    depths = F.expr(f"filter(transform(sequence(0, 26), i -> shiftleft({SHALLOW}, i)), d -> d <= size(path))")
    tested = paths.where(length > SHALLOW).select("conv_id", "path", F.explode(depths).alias("depth"))
    tested = tested.select("conv_id", "depth", _key(F.expr("slice(path, 1, depth)")).alias("beginning"))
    shared = tested.groupBy("depth", "beginning").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    deepest = tested.join(shared, ["depth", "beginning"]).groupBy("conv_id").agg(F.max("depth").alias("shared"))
    cut = F.least(length, F.coalesce(2 * F.col("shared"), F.lit(SHALLOW)))
    return paths.join(deepest, "conv_id", "left").select("conv_id", "path", length.alias("depth"), cut.alias("cut"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: each distinct sequence of the first turns of one conversation or more.

    ``turns`` has ``conv_id, turn, role, text`` and is ordered by ``turn``, null
    first; equal numbers are ordered by what the turns say.  Null roles and texts
    are empty, turns without a ``conv_id`` are left out, repeated rows are turns
    of their own, and other columns are ignored.
    ``conversations`` may name conversations without turns.  Columns:

    * ``conv_id``, ``depth`` - the smallest conversation with these first turns,
      and their number; together they name the node, and that conversation's
      turn of this number holds its text
    * ``parent_conv_id`` - the same of the node one turn up; null for the root
    * ``n_convs``, ``n_children``, ``n_leaves`` - conversations that begin so,
      nodes one turn longer, and nodes without any such in the subtree
    * ``saved_tokens`` - code points that a cache of shared beginnings saves in
      the subtree: each node's last text, for all conversations but one
    * ``ends_sha256`` - SHA-256 of the ids of the conversations that end here, in
      ascending order, joined by commas

    Without conversations there are no nodes.
    """
    work = Workspace(turns.sparkSession, "conversation-trie")
    paths = work.save(_with_shared_depth(conversation_paths(turns, conversations)), "paths")
    beginning, one, none = F.expr("slice(path, 1, cut)"), F.lit(1).cast("long"), F.lit(0).cast("long")
    tail = F.when(F.col("depth") > F.col("cut"), one).otherwise(none)  # a node below, and the leaf it leads to
    entering = paths.select(
        "cut",
        beginning.alias("path"),
        "conv_id",
        one.alias("n_convs"),
        tail.alias("n_children"),
        tail.alias("n_leaves"),
        none.alias("saved_tokens"),
    )

    levels, below = [], None
    for depth in range(paths.agg(F.max("cut")).first()[0] or 0, -1, -1):
        alive = entering.where(F.col("cut") == depth).drop("cut")
        if below is not None:
            alive = alive.unionByName(below.withColumns({"path": F.slice("path", 1, depth), "n_children": one}))
        level = alive.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *(F.sum(m).alias(m) for m in _MEASURES))
        length = F.get("path", F.lit(depth - 1))["n"] if depth else none
        level = level.withColumns(
            {
                "n_leaves": F.greatest("n_leaves", one),
                "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * length,
            }
        )
        below = work.save(level, f"level-{depth}")
        levels.append(
            below.select(
                "conv_id",
                F.lit(depth).cast("long").alias("depth"),
                *_MEASURES,
                _key("path").alias("node"),
                F.when(F.lit(depth > 0), _key(F.slice("path", 1, max(depth - 1, 0)))).alias("parent"),
                F.lit(None).cast("long").alias("known"),
            )
        )

    # The chains below the cuts: each node has one conversation, which is also the parent's but for the first.
    chains = paths.where("depth > cut").select("*", F.explode(F.expr("sequence(cut + 1, depth)")).alias("at"))
    first, last = F.col("at") == F.col("cut") + 1, F.col("at") == F.col("depth")
    levels.append(
        chains.select(
            "conv_id",
            F.col("at").cast("long").alias("depth"),
            one.alias("n_convs"),
            F.when(last, none).otherwise(one).alias("n_children"),
            one.alias("n_leaves"),
            none.alias("saved_tokens"),
            F.when(last, _key("path")).alias("node"),
            F.when(first, _key(beginning)).alias("parent"),
            F.when(~first, F.col("conv_id")).alias("known"),
        )
    )
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    nodes = work.save(nodes, "nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    ends = digest_ids(paths.select(_key("path").alias("node"), "conv_id")).withColumnRenamed("digest", "ends_sha256")
    return (
        nodes.join(parents.where("parent IS NOT NULL"), "parent", "left")
        .join(ends, "node", "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("known", "above").alias("parent_conv_id"),
            *_MEASURES,
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def digest_ids(members: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256 of each node's distinct ``conv_id`` in ascending order, joined by commas.

    Ids are first joined into texts of a bounded range of ids each, by many
    tasks.  One task then reads a node's texts in order and keeps none of them.
    """
    span = F.floor(F.col("conv_id") / F.lit(IDS_IN_TEXT)).alias("span")
    ids = F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")
    texts = members.where("conv_id IS NOT NULL").groupBy("node", span).agg(ids)
    texts = texts.select("node.x", "node.y", "span", "ids").repartition("x", "y").sortWithinPartitions("x", "y", "span")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids")), strict=True):
                if node == (x, y):
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        found.append((*node, digest.hexdigest()))
                    node, digest = (x, y), hashlib.sha256(ids.encode())
            yield _digests(found)
        if node:
            yield _digests([(*node, digest.hexdigest())])

    found = texts.select("x", "y", "ids").mapInArrow(run, "x long, y long, digest string")
    return found.select(F.struct("x", "y").alias("node"), "digest")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digest, pa.string())], names=["x", "y", "digest"]
    )
