"""The prefix tree of conversations: which of them start alike, and for how long.

Equal conversations first collapse into one weighted sequence of turns, whose
prefixes then stand for all of them.  A sequence that is no proper prefix of
another one is a leaf.  A prefix is known by two 64-bit sums (XOR) over the
hashes of its turns with their places, so that all prefixes of a conversation
come from one running sum, and no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


@dataclass
class Tree:
    """``nodes``: one row per distinct prefix; ``ends``: for every conversation (``conv_id``) the ``node`` at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars`` for every turn of every conversation."""
    said = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), F.length(said[1]).cast("long").alias("chars"),
        F.xxhash64(*said).alias("one"), F.xxhash64(F.lit(1), *said[::-1]).alias("two"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    placed = hashed.withColumn("depth", F.row_number().over(ordered))
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    sums = {name: F.xxhash64(F.col("depth"), F.col(name)) for name in ("one", "two")}
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = F.struct(*[F.bit_xor(f"{name}_here").over(upto).alias(name) for name in sums])
    return (placed.withColumns({f"{name}_here": value for name, value in sums.items()}).withColumn("node", node)
            .select("conv_id", "depth", "node", "chars",
                    F.struct(*[F.col(f"node.{name}").bitwiseXOR(F.col(f"{name}_here")).alias(name) for name in sums]).alias("parent")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> Tree:
    """The tree over ``turns`` (``conv_id, turn, role, text``), from the root without any turn down.

    ``nodes`` has ``node`` (its key), ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_chars``: the characters of last
    turns below and in this node that its members need not read again.

    Turns go by ``turn``, NULL first; those with equal numbers stay in a fixed
    order.  A NULL role or text counts as empty.  Conversations that only
    ``conversations`` (``conv_id``) names have no turns and end at the root.
    Rows without ``conv_id`` belong to no conversation and are left out; other
    columns are ignored.  Without any conversation there is no node.
    """
    checkpoint_root(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    root = F.struct(F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two"))
    ends = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("depth"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = (named.join(ends, "conv_id", "full")
                .select("conv_id", F.coalesce("node", root).alias("node"), F.coalesce("depth", F.lit(0)).alias("depth")))
    ends = ends.checkpoint()
    # equal conversations collapse into the smallest of them
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"),
                                         F.first("depth").alias("end"))
    roots = sequences.select("conv_id", F.lit(0).alias("depth"), root.alias("node"), F.lit(0).cast("long").alias("chars"),
                             F.lit(None).cast(prefixes.schema["parent"].dataType).alias("parent"), "weight", "end")
    weighted = (prefixes.join(sequences.drop("node"), "conv_id").select(*roots.columns).unionByName(roots)).checkpoint()
    inner = weighted.where("depth < end").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = (weighted.join(leaves, "conv_id", "left").groupBy("node")
             .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("weight").alias("n_convs"),
                  F.count("leaf").alias("n_leaves"), F.first("chars").alias("chars"), F.first("parent").alias("parent"))).checkpoint()
    # every node's own saving lies on the path of its smallest member; summed from the end of each path up,
    # it reaches all nodes above it exactly once
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = (weighted.select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left")
             .withColumn("path", F.sum(F.coalesce("own", F.lit(0))).over(below)).groupBy("node").agg(F.sum("path").alias("saved_chars")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(children, "node", "left").join(saved, "node").join(above, "parent", "left")
             .select("node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                     F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_chars"))
    return Tree(found, ends.select("conv_id", "node"))


def _groups(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of rows with one key starts; the keys lie in the first two columns."""
    one, two = (batch.column(k).to_numpy() for k in (0, 1))
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(one) != 0) | (np.diff(two) != 0)]))
    return starts, np.append(starts, batch.num_rows)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted members of each node, as one text for each stretch within a batch."""
    for batch in batches:
        if batch.num_rows:
            starts, cuts = _groups(batch)
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch.column(2).cast(pa.string())), ",")
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(starts)) for k in range(3)), texts],
                                             ["one", "two", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all texts of each node in order; only the hash in progress is held."""
    names = ["one", "two", "ends_sha256"]
    key, digest = None, None
    for batch in batches:
        done = []
        for one, two, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
            if key == (one, two):
                digest.update(b"," + ids.encode())
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (one, two), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, digest.hexdigest())], names)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the comma-joined ids of the conversations that end at each node, in ascending order.

    A node's members may fill many tasks: these first join them to texts, and one task then hashes the texts.
    """
    keyed = ends.select("node.one", "node.two", "conv_id")
    texts = (keyed.repartitionByRange("one", "two", "conv_id").sortWithinPartitions("one", "two", "conv_id")
             .mapInArrow(_joined, "one long, two long, first long, ids string"))
    return (texts.repartition("one", "two").sortWithinPartitions("one", "two", "first")
            .mapInArrow(_hashed, "one long, two long, ends_sha256 string")
            .select(F.struct("one", "two").alias("node"), "ends_sha256"))
