"""The prefix trie of all conversations: what they share from their first turn on.

Chat logs repeat themselves: the same opening under thousands of conversations, the same
conversation stored twice. Every distinct sequence of first turns is a node of a trie. Its
numbers say how many conversations a training run could read once instead of many times.

1. Turns are numbered within their conversation, and every prefix gets a fingerprint: the
   exclusive or of 128-bit hashes of its turns and their places.
2. Conversations with equal turns collapse into one sequence with a weight and a list of ends.
3. Sequences that are a proper prefix of another one drop out by an anti-join; the others
   are the leaves.
4. The prefixes of what is left are added up by fingerprint, weights included.

Sums over subtrees need no walk through the trie. Each node belongs to one leaf, the one with
the smallest id below it, so a leaf owns the end of its own path and nodes are counted once.

A conversation of any length is cut into blocks of turns, and common prefixes are added up
before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from paymart.llm.tables import join_counted, stored

# Turns of one conversation that are handled together, at most.
BLOCK_TURNS = 1 << 16
NODE = ["depth", "print_a", "print_b"]


def number_turns(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every turn with its place in its conversation, from 0: conv_id, place, role, text.

    Turns are ordered by ``turn``, null first; equal numbers are ordered by role and text, and
    repeated rows stay. A null role or text becomes empty. Rows without a conversation are left
    out. The order is cut into ranges, so a long conversation is numbered by several tasks.
    """
    empty = F.lit("")
    order = ["conv_id", "turn", "role", "text"]
    ordered = (
        turns.where(F.col(key).isNotNull())
        .select(
            F.col(key).alias("conv_id"),
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), empty).alias("role"),
            F.coalesce(F.col(text), empty).alias("text"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text", F.spark_partition_id().alias("part"))
    )
    schema = to_arrow_schema(ordered.schema).append(pa.field("index", pa.int64()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column(0)
            changes = own.slice(1).to_numpy(zero_copy_only=False) != own.slice(0, len(own) - 1).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, changes))
            index = np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own))))
            if own[0].as_py() == last:
                index[: starts[1] if len(starts) > 1 else None] += seen
            last, seen = own[-1].as_py(), int(index[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index)], schema=schema)

    ordered = stored(ordered.mapInArrow(number, from_arrow_schema(schema)), "turns")
    # Only the first conversation of a range can have begun in an earlier one.
    parts = ordered.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = parts.withColumn("before", F.sum("n").over(earlier)).where("before IS NOT NULL").drop("n")
    return ordered.join(F.broadcast(begun), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("index") + F.coalesce("before", F.lit(0))).alias("place"), "role", "text"
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its node, its parent's, and code points of the last turn and of all."""
    own = turns.select(
        "conv_id",
        "place",
        F.floor(F.col("place") / BLOCK_TURNS).alias("block"),
        F.xxhash64("place", "role", "text").alias("hash_a"),
        F.xxhash64("text", "role", "place").alias("hash_b"),
        F.length("text").cast("long").alias("chars"),
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    totals = {"print_a": F.bit_xor("hash_a"), "print_b": F.bit_xor("hash_b"), "upto": F.sum("chars")}
    within = own.select("*", *[total.over(so_far).alias(name) for name, total in totals.items()])
    # What a block's turns build on: the totals of all full blocks before it.
    blocks = own.where(f"place >= {BLOCK_TURNS}").select("conv_id").distinct()
    full = own.join(blocks, "conv_id", "left_semi").groupBy("conv_id", "block")
    full = full.agg(*[total.alias(f"own_{name}") for name, total in totals.items()])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = full.select(
        "conv_id",
        "block",
        F.bit_xor("own_print_a").over(earlier).alias("carry_a"),
        F.bit_xor("own_print_b").over(earlier).alias("carry_b"),
        F.sum("own_upto").over(earlier).alias("carry_upto"),
    )
    joined = within.join(carried, ["conv_id", "block"], "left").fillna(0, ["carry_a", "carry_b", "carry_upto"])
    a, b = F.col("print_a").bitwiseXOR(F.col("carry_a")), F.col("print_b").bitwiseXOR(F.col("carry_b"))
    return joined.select(
        "conv_id",
        "block",
        (F.col("place") + 1).alias("depth"),
        a.alias("print_a"),
        b.alias("print_b"),
        a.bitwiseXOR(F.col("hash_a")).alias("parent_a"),
        b.bitwiseXOR(F.col("hash_b")).alias("parent_b"),
        "chars",
        (F.col("upto") + F.col("carry_upto")).alias("upto"),
    )


def _paths(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """The prefixes of each sequence, the empty one included, with the sequence's own columns."""
    own = [c for c in sequences.columns if c not in (*NODE, "conv_id")]
    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.col("depth") - 1) / BLOCK_TURNS)))
    long = sequences.where("depth > 0").select("conv_id", *own, blocks.alias("block"))
    none = F.lit(0).cast("long")
    root = sequences.select("conv_id", *own, *[none.alias(c) for c in (*NODE, "chars", "upto")])
    root = root.select("*", F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"))
    return prefixes.join(long, ["conv_id", "block"]).drop("block").unionByName(root)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the node where each conversation ends.

    Nodes have depth and print_a, print_b (together their key), conv_id (the smallest id of a
    conversation that starts so; its turn ``depth`` is the node's own), parent_conv_id (null for
    the root), n_convs, n_children, n_leaves (nodes without children in the subtree) and
    saved_chars: code points in the subtree that a reader of the trie doesn't read again. Ends
    have conv_id and a node's key.

    ``turns`` are read as ``number_turns`` says. A conversation without any turn ends at the
    root; as only its id can tell of it, ``conversations`` may list more ids. No conversations
    give no nodes. Other columns don't matter.
    """
    prefixes = stored(_prefixes(number_turns(turns, key, turn, role, text)), "prefixes")
    last = F.max(F.struct("depth", "print_a", "print_b", "upto")).alias("last")
    ends = prefixes.groupBy("conv_id").agg(last).select("conv_id", "last.*")
    if conversations is not None:
        ids = conversations.select(F.col(key).alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        none = F.lit(0).cast("long")
        ends = ends.unionByName(
            ids.join(ends, "conv_id", "left_anti").select("conv_id", *[none.alias(c) for c in (*NODE, "upto")])
        )
    ends = stored(ends, "ends")
    sequences = ends.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.min("upto").alias("total")
    )
    # A prefix that goes on is the parent of another.
    inner = prefixes.select(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("print_a"), F.col("parent_b").alias("print_b")
    ).distinct()
    sequences = stored(sequences, "sequences")
    leaves = stored(sequences.join(inner, NODE, "left_anti"), "leaves")
    flagged = sequences.join(leaves.select("conv_id", F.lit(True).alias("leaf")), "conv_id", "left")
    before = F.col("upto") - F.col("chars")
    nodes = _paths(prefixes, flagged).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent_a").alias("parent_a"),
        F.min("parent_b").alias("parent_b"),
        F.min(before).alias("before"),
        F.sum("weight").alias("n_convs"),
        F.sum(F.col("weight") * F.col("total")).alias("read"),
        F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"),
    )
    nodes = stored(nodes, "nodes")
    # Each leaf owns the end of its path: from where on, and how much that is.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("before").alias("from"))
    distinct = (
        _paths(prefixes, leaves.join(owned, "conv_id"))
        .groupBy(*NODE)
        .agg(
            F.sum(F.col("total") - F.col("from")).alias("distinct"),
            F.min(F.struct("conv_id", "from"))["from"].alias("owned_from"),
        )
    )
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("print_a"), F.col("parent_b").alias("print_b")
    ).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(distinct, NODE).join(children, NODE, "left").select(
        *NODE,
        "conv_id",
        (F.col("depth") - 1).alias("up_depth"),
        "parent_a",
        "parent_b",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (
            F.col("read") - F.col("n_convs") * F.col("before")
            - (F.col("distinct") - (F.col("before") - F.col("owned_from")))
        ).alias("saved_chars"),
    )
    nodes = stored(nodes, "trie")
    parents = nodes.where("n_children > 0").select(
        F.col("depth").alias("up_depth"), F.col("print_a").alias("parent_a"), F.col("print_b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"),
    )
    placed = join_counted(nodes, parents, ["up_depth", "parent_a", "parent_b"], "siblings", F.col("print_a"))
    columns = [*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    return placed.select(*columns), ends.select("conv_id", *NODE)


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end: ends_sha256, of their ids in ascending order, joined by commas.

    A node can be the end of most conversations. Its ids are sorted and joined in pieces by
    many tasks; one task then reads the pieces in order and keeps only the state of the hash.
    """
    order = [*NODE, "conv_id"]
    ids = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    keys = [pa.field(c, pa.int64()) for c in NODE]
    pieces = pa.schema([*keys, ("first", pa.int64()), ("ids", pa.string())])
    digests = pa.schema([*keys, ("ends_sha256", pa.string())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch]).set_column(3, "conv_id", batch.column(3).cast(pa.string()))
                table = table.append_column("first", batch.column(3))
                found = table.group_by(NODE, use_threads=False).aggregate([("conv_id", "list"), ("first", "min")])
                joined = pa.array([",".join(own) for own in found["conv_id_list"].to_pylist()], pa.string())
                columns = [found[c].combine_chunks() for c in (*NODE, "first_min")]
                yield pa.RecordBatch.from_arrays([*columns, joined], schema=pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for *own, _, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if own != node:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], schema=digests)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], schema=digests)

    return (
        ids.mapInArrow(join, from_arrow_schema(pieces))
        .repartition(*NODE)
        .sortWithinPartitions(*NODE, "first")
        .mapInArrow(digest, from_arrow_schema(digests))
    )
