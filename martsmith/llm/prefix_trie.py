"""Which openings conversations share: a trie of their turns, with totals for each subtree.

A node stands for a distinct sequence of first turns. Nodes are found by hash, so a conversation
never has to be in one place. The totals of all subtrees come from parallel tree contraction:

1. Unary chains collapse at once. All nodes of such a chain have the same longest conversation
   below them, so the chain is found by grouping, in pieces of a fixed length.
2. Rounds of joins then alternate two steps until only the root is left. *Rake* adds the leaves to
   their parents and removes them. *Compress* takes nodes with a single child out of their
   chain, no two neighbours at once; a coin for each node decides.
3. The rounds are undone in reverse order, which gives each removed node its total.

The number of rounds grows with the logarithm of the trie's size, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.sources.tables import new_work_folder

# Turns of one conversation, or nodes of one chain, that a task handles together.
BLOCK_TURNS = 1024
# Conversations are joined to text in ranges of this many ids.
BLOCK_IDS = 1 << 16
VALUES = ("saved_tokens", "n_leaves")


def _stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so that it is computed once."""
    path = new_work_folder(df.sparkSession, "prefix-trie")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the node there, its parent, and the conversation's length.

    A turn's two hashes depend on its place. A node's key combines those of all turns up to it by
    exclusive or, first inside blocks of turns and then across them.
    """
    keys = ("a", "b")
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    over_blocks = Window.partitionBy("conv_id").orderBy("block")
    blocks = turns.groupBy("conv_id", "block").agg(F.max("depth").alias("last"), *[F.bit_xor(k).alias(f"{k}_block") for k in keys])
    blocks = blocks.select(
        "conv_id", "block", F.max("last").over(Window.partitionBy("conv_id")).alias("length"),
        *[(F.bit_xor(f"{k}_block").over(over_blocks).bitwiseXOR(F.col(f"{k}_block"))).alias(f"{k}_before") for k in keys],
    )
    running = turns.withColumns({f"{k}_inside": F.bit_xor(k).over(inside) for k in keys}).join(blocks, ["conv_id", "block"])
    node = {k: F.col(f"{k}_inside").bitwiseXOR(F.col(f"{k}_before")) for k in keys}
    prefixes = running.filter("depth > 0").select(
        F.struct(*[node[k].alias(k) for k in keys]).alias("node"),
        F.struct(*[node[k].bitwiseXOR(F.col(k)).alias(k) for k in keys]).alias("parent"),
        "depth", "chars", "conv_id", "length",
    )
    root = F.struct(*[F.lit(0).cast("long").alias(k) for k in keys])
    roots = blocks.filter("block = 0").select(
        root.alias("node"), F.lit(None).cast(prefixes.schema["node"].dataType).alias("parent"),
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), "conv_id", "length",
    )
    return prefixes.unionByName(roots)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversations, in ascending order and joined by commas: node, ends_sha256.

    Ranges of ids become text in parallel. The digest itself takes them in one after another, so
    a task holds a single range at a time, however many conversations end at a node.
    """
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / BLOCK_IDS).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )
    ordered = ranges.select("node.a", "node.b", "range", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "range")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids")), strict=True):
                if (a, b) == current:
                    sha.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, sha.hexdigest()))
                current, sha = (a, b), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if current:
            yield _digest_rows([(*current, sha.hexdigest())])

    found = ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types.values())], names=list(types)
    )


def _chains(nodes: DataFrame) -> DataFrame:
    """Add the node each unary chain ends in (``stop``) and what a node's total has beyond that of its stop.

    A chain also stops at the border of a block of depths, so no group exceeds a block.
    """
    upwards = Window.partitionBy("longest", F.floor(F.col("depth") / BLOCK_TURNS)).orderBy(F.desc("depth"))
    stops = (F.col("n_children") != 1) | (F.row_number().over(upwards) == 1) | (F.col("depth") == 0)
    summed = nodes.withColumns({"stops": stops, **{f"{v}_sum": F.sum(v).over(upwards) for v in VALUES}})

    def at_stop(column: str) -> Column:
        return F.last(F.when(F.col("stops"), F.col(column)), ignorenulls=True).over(upwards)

    beyond = {f"{v}_beyond": F.col(f"{v}_sum") - at_stop(f"{v}_sum") for v in VALUES}
    return summed.withColumns({"stop": at_stop("node"), **beyond}).drop("longest", *[f"{v}_sum" for v in VALUES])


def _contracted(chains: DataFrame) -> DataFrame:
    """The tree of stops. ``up`` is a node's parent in it; ``*_gap`` is what lies on the way there."""
    own = F.col("stops")
    return chains.groupBy(F.col("stop").alias("node")).agg(
        F.min_by("parent", "depth").alias("up"),
        F.bool_or(own & (F.col("n_children") == 0)).alias("leaf"),
        *[F.max(F.when(own, F.col(v))).alias(v) for v in VALUES],
        *[F.max(f"{v}_beyond").alias(f"{v}_gap") for v in VALUES],
    )


def _rake_and_compress(tree: DataFrame, turn: int) -> DataFrame:
    """One round: leaves go into their parents, then some nodes with a single child leave their chains.

    Rows are the nodes that are left. Where a node was taken out above one, ``cut`` names it and
    ``*_beyond`` is what its total has beyond that of the row's node.
    """

    def coin(node: str) -> Column:
        return F.xxhash64(F.col(node), F.lit(turn)) % 2 == 0

    arrived = tree.filter(F.col("up").isNotNull()).groupBy(F.col("up").alias("to")).agg(
        F.count_if(~F.col("leaf")).alias("children"),
        F.max(F.when(~F.col("leaf"), F.col("node"))).alias("child"),
        *[F.sum(F.when(F.col("leaf"), F.col(v) + F.col(f"{v}_gap")).otherwise(0)).alias(f"{v}_raked") for v in VALUES],
    )
    single = (F.col("children") == 1) & F.col("up").isNotNull()
    raked = tree.filter(~F.col("leaf")).join(arrived, F.col("node") == F.col("to")).select(
        "node", "up", "children", "child", F.coalesce(single & coin("node") & ~coin("child"), F.lit(False)).alias("taken"),
        *[(F.col(v) + F.col(f"{v}_raked")).alias(v) for v in VALUES], *[f"{v}_gap" for v in VALUES],
    )
    taken = raked.filter("taken").select(
        F.col("child").alias("below"), F.col("node").alias("cut"), F.col("up").alias("cut_up"),
        *[F.col(v).alias(f"{v}_own") for v in VALUES], *[F.col(f"{v}_gap").alias(f"{v}_above") for v in VALUES],
    )
    kept = raked.filter(~F.col("taken")).join(taken, F.col("node") == F.col("below"), "left")
    beyond = {v: F.col(f"{v}_gap") + F.col(f"{v}_own") for v in VALUES}
    return kept.select(
        "node", F.coalesce("cut_up", "up").alias("up"), (F.col("children") == 0).alias("leaf"), *VALUES, "cut",
        *[F.coalesce(beyond[v] + F.col(f"{v}_above"), F.col(f"{v}_gap")).alias(f"{v}_gap") for v in VALUES],
        *[beyond[v].alias(f"{v}_beyond") for v in VALUES],
    )


def _subtree_totals(tree: DataFrame) -> DataFrame:
    """The total of every node of the tree: contract it round by round, then undo the rounds."""
    rounds = [_stored(tree)]
    while rounds[-1].count() > 1:
        rounds.append(_stored(_rake_and_compress(rounds[-1], len(rounds))))
    totals = rounds[-1].select(F.col("node").alias("of"), *[F.col(v).alias(f"{v}_total") for v in VALUES])
    for before, after in zip(rounds[-2::-1], rounds[:0:-1], strict=True):
        node = F.struct(F.col("node").alias("of"), *[f"{v}_total" for v in VALUES])
        cut = F.when(
            F.col("cut").isNotNull(),
            F.struct(F.col("cut").alias("of"), *[(F.col(f"{v}_total") + F.col(f"{v}_beyond")).alias(f"{v}_total") for v in VALUES]),
        )
        found = after.join(totals, F.col("node") == F.col("of")).select(F.inline(F.array_compact(F.array(node, cut))))
        leaves = before.filter("leaf").select(F.col("node").alias("of"), *[F.col(v).alias(f"{v}_total") for v in VALUES])
        totals = found.unionByName(leaves)
    return totals


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of all conversations' openings, one row for each distinct sequence of first turns.

    ``turns`` has conv_id, depth, role and text. ``depth`` is a turn's place in its conversation,
    counted from 1 without gaps (:func:`martsmith.operators.sequence.sequence_number` gives it).
    A row of depth 0 stands for a conversation without turns. NULL roles and texts count as
    empty; rows without a conv_id are left out. Other columns are ignored.

    Result: conv_id (the smallest conversation that begins so), depth, parent_conv_id (that of the
    node above; NULL for the root), n_convs (conversations that begin so), n_children, n_leaves
    (nodes without children in the subtree, the node itself included), saved_tokens (characters
    that need not be processed again if each node of the subtree is processed once) and
    ends_sha256 (of the ids of conversations that end here, ascending and joined by commas).
    No turns give no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = {k: F.when(F.col("depth") > 0, F.xxhash64(F.lit(k), "depth", role, text)).otherwise(0) for k in ("a", "b")}
    numbered = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.length(text).cast("long").alias("chars"),
        F.floor(F.col("depth") / BLOCK_TURNS).alias("block"), *[column.alias(k) for k, column in hashes.items()],
    )
    prefixes = _stored(_prefixes(_stored(numbered)))
    nodes = _stored(prefixes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max(F.struct("length", "conv_id")).alias("longest"),
    ))
    children = nodes.groupBy(F.col("parent").alias("of")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    described = (
        nodes.join(children, F.col("node") == F.col("of"), "left")
        .join(above, F.col("parent") == F.col("above"), "left")
        .drop("of", "above")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars"))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    )
    chains = _stored(_chains(described))
    totals = _subtree_totals(_contracted(chains))
    digests = _digests(prefixes.filter("depth = length").select("node", "conv_id"))
    totalled = chains.join(totals, F.col("stop") == F.col("of"))
    return totalled.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        *[(F.col(f"{v}_total") + F.col(f"{v}_beyond")).alias(v) for v in reversed(VALUES)],
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
