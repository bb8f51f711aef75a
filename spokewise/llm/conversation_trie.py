"""How much conversations share: the trie of their beginnings, with totals of every subtree.

Each distinct sequence of first turns is a node.  A training run or a prompt cache that keeps each
node once saves the text of all further conversations through it.

Totals go up the trie in bands of fixed height.  Every node first adds its own numbers to its
ancestors within its band, all bands at once.  Then, from the deepest band up, the finished totals
of a band's top nodes are added to their ancestors in the band above.  No row is thus copied more
often than a band is high, and the number of rounds is the greatest depth divided by that height.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spokewise.session import stored

BAND_HEIGHT = 32
NODE = ["depth", "a", "b"]      # a and b: a 128-bit hash of the turns
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def prefixes(turns: DataFrame, conversations: DataFrame | None, band_height: int) -> DataFrame:
    """One row for each conversation and number of first turns, from none to all.

    Returns conv_id, the node (depth, a, b), n_chars of its last turn, is_end (there are no
    further turns), and path: the hashes of up to ``band_height`` ancestors and the node.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("is_turn"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role, F.lit(1)).alias("b"), F.length(text).cast("long").alias("n_chars"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.where("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        zero.alias("a"), zero.alias("b"), zero.alias("n_chars"))

    order = W.partitionBy("conv_id").orderBy("is_turn", F.col("turn").asc_nulls_first(), "a", "b")
    depth = F.col("depth")
    placed = (hashed.union(roots).withColumn("depth", F.row_number().over(order) - 1)
              .withColumn("is_end", F.lead("is_turn").over(order).isNull()))
    so_far = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, 0)
    near = W.partitionBy("conv_id").orderBy("depth").rowsBetween(-band_height, 0)
    # The place is hashed with each turn, so the order of turns counts although XOR ignores order.
    return (placed.withColumn("x", F.when(depth == 0, zero).otherwise(F.xxhash64("a", "b", "depth")))
            .withColumn("y", F.when(depth == 0, zero).otherwise(F.xxhash64("b", "depth", "a")))
            .withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far))
            .withColumn("path", F.collect_list(F.struct("a", "b")).over(near))
            .select("conv_id", *NODE, "n_chars", "is_end", "path"))


def _band_totals(nodes: DataFrame, band_height: int) -> DataFrame:
    """Every node's totals over its subtree within its band, and what describes the node itself."""
    level = F.col("depth") % band_height
    within = nodes.select(
        "depth", "conv_id", "n_convs", F.try_element_at("path", F.lit(-2)).alias("parent"),
        (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
        F.posexplode(F.reverse(F.slice("path", -(level + 1), level + 1))).alias("up", "node"))
    own = F.col("up") == 0
    return within.groupBy((F.col("depth") - F.col("up")).alias("depth"), "node.a", "node.b").agg(
        F.min(F.when(own, F.col("conv_id"))).alias("conv_id"), F.max(F.when(own, F.col("n_convs"))).alias("n_convs"),
        F.max(F.when(own, F.col("parent.a"))).alias("parent_a"), F.max(F.when(own, F.col("parent.b"))).alias("parent_b"),
        F.sum((F.col("up") == 1).cast("long")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _from_bands_below(nodes: DataFrame, totals: DataFrame, band_height: int) -> DataFrame | None:
    """What each node gets from deeper bands; None if there is one band only."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    if deepest < band_height:
        return None
    tops = stored(nodes.where((F.col("depth") > 0) & (F.col("depth") % band_height == 0))
                  .select(*NODE, F.slice("path", 1, band_height).alias("above"))
                  .join(totals.select(*NODE, "n_leaves", "saved_tokens"), NODE), "trie-band-tops")
    received = None
    for depth in range(deepest - deepest % band_height, 0, -band_height):
        finished = tops.where(F.col("depth") == depth)
        if received is not None:
            more = latest.select(*NODE, F.col("n_leaves").alias("l"), F.col("saved_tokens").alias("s"))
            finished = (finished.join(more, NODE, "left")
                        .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("l", F.lit(0)))
                        .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("s", F.lit(0))))
        latest = stored(
            finished.select("n_leaves", "saved_tokens", F.posexplode("above").alias("place", "node"))
            .groupBy((F.col("place") + (depth - band_height)).alias("depth"), "node.a", "node.b")
            .agg(F.sum((F.col("place") == band_height - 1).cast("long")).alias("n_children"),
                 F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")), "trie-band")
        received = latest if received is None else received.union(latest)
    return received


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      band_height: int = BAND_HEIGHT) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns the node (depth, a, b), conv_id (its smallest conversation), parent_conv_id (its
    parent's; missing at the root), n_convs (conversations that begin so), n_children, n_leaves
    (childless nodes in its subtree, itself included) and saved_tokens (characters of last turns in its
    subtree, each counted once less than it occurs).

    Turns are ordered by ``turn``, missing ones first, and equal ones by a hash of their content.
    A missing role or text is an empty one.  A row repeated within a conversation is a turn of its
    own.  Rows without a conv_id belong to no conversation and are left out.  ``conversations``
    (conv_id) may name further ones that have no turns.  Without any conversation there are no nodes.
    """
    nodes = stored(prefixes(turns, conversations, band_height).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("is_end").alias("n_ends"),
        F.max("n_chars").alias("n_chars"), F.first("path").alias("path")), "trie-nodes")
    totals = stored(_band_totals(nodes, band_height), "trie-totals")
    below = _from_bands_below(nodes, totals, band_height)
    if below is not None:
        more = below.select(*NODE, *[F.col(c).alias(f"more_{c}") for c in TOTALS])
        totals = totals.join(more, NODE, "left").withColumns(
            {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in TOTALS}).drop(*more.columns[3:])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"),
                           F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (totals.join(parents, ["depth", "parent_a", "parent_b"], "left")
            .select(*NODE, "conv_id", "parent_conv_id", "n_convs", *TOTALS))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the conv_ids of each node, from rows in order; a node may go on over many batches."""
    node, digest = None, None
    schema = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in NODE]
        ids = pc.cast(batch.column("conv_id"), pa.string()).to_pylist()
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        done = []
        for start, stop in zip([0, *changes], [*changes, len(ids)]):
            if start == stop:
                continue
            here = tuple(int(c[start]) for c in columns)
            if here == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, sha256()
            digest.update(",".join(ids[start:stop]).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if node:
        yield pa.RecordBatch.from_arrays(
            [pa.array([c], f.type) for c, f in zip((*node, digest.hexdigest()), schema)], schema=schema)


def end_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """ends_sha256 of each node at which conversations end: their conv_ids in ascending order, joined by commas.

    The ids go through the digest as a stream, so their number doesn't matter to memory.
    """
    ends = prefixes(turns, conversations, 1).where("is_end").select(*NODE, "conv_id")
    return (ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digests, "depth int, a long, b long, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, band_height: int = BAND_HEIGHT) -> DataFrame:
    """The trie with a digest of the conversations that end at each node, without the node's hashes."""
    nothing = F.lit(sha256(b"").hexdigest())
    return (conversation_trie(turns, conversations, band_height)
            .join(end_digests(turns, conversations), NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    *TOTALS, F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
