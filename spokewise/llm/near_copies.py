"""Near copies of documents by min-max hashing: every permutation gives two signature values.

A document is the set of its five-word shingles without regard to the case of A to Z.  Two documents
are linked when at least 85% of their united shingles are in both sets.

1. Documents with the same set go on as one text.
2. Each permutation of all shingles gives a text its smallest and its largest one.  Two texts agree in
   each with a probability equal to their similarity, so half the hash functions do.  Five
   values form a band, and texts that agree in a band meet in a bucket.
3. Texts are compared in full with one text of their largest group so far, a few times.  This joins the
   many varied copies of one text at a cost that grows with their number, not its square.
4. In buckets that still hold several groups, all texts outside the largest group are compared with
   all others, in tiles of bounded size.  No link that a bucket offers is thus left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.components import components
from spokewise.llm.near_duplicates import shared_columns, shingle_sets, word_hashes
from spokewise.session import stored

PERCENT = 85
BANDS = 24                      # a link of 85% meets in none of them once in a million times
BAND_VALUES = 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
COLUMNS = 4096                  # shingles hashed at once
LEADER_ROUNDS = 3
TILE_SHINGLES = 1 << 18         # on each side of a comparison, about
ID_PLACES = 1 << 21             # bounds the table by which texts without a match are left out

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded_words(text: Column) -> Column:
    return word_hashes(F.translate(text, LETTERS, LETTERS.lower()))


def text_number(shingles: np.ndarray) -> int:
    """A number for the set; equal sets have equal ones."""
    x = shingles * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return int((x * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64).view(np.int64))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bands of a text's signature, each as one hash."""
    factors = np.random.default_rng(11).integers(0, 1 << 32, PERMUTATIONS, np.uint32) | np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    most = np.zeros(PERMUTATIONS, np.uint32)
    for k in range(0, len(values), COLUMNS):
        permuted = factors[:, None] * values[None, k:k + COLUMNS]
        np.minimum(least, permuted.min(1), out=least)
        np.maximum(most, permuted.max(1), out=most)
    bands = np.concatenate([least, most]).reshape(BANDS, BAND_VALUES).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_VALUES):
        key = (key ^ bands[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("words")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([text_number(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "text_no", "keys"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("words"))]
        yield pa.RecordBatch.from_arrays([batch.column("text_no"), pa.array(sets, pa.list_(pa.int64()))],
                                         ["text_no", "shingles"])


def _leaders(members: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """One text of another group for each text: one that it shares a bucket with, from the bucket's largest group."""
    grouped = members.join(groups, "text_no")
    order = F.struct(F.xxhash64("text_no", F.lit(turn)), "text_no")
    largest = (grouped.groupBy("key", "component").agg(F.count("*").alias("n"), F.min(order).alias("leader"))
               .groupBy("key").agg(F.max(F.struct("n", "component", "leader")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("key", "top"))
    return (grouped.join(largest, "key").where("component <> top.component")
            .groupBy("text_no").agg(F.max(F.struct("top.n", "top.leader.text_no")).alias("top"))
            .select(F.col("text_no").alias("a"), F.col("top.text_no").alias("b")))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that are similar enough, from their full sets."""
    one, other = (sets.select(F.col("text_no").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(one, "a").join(other, "b")
            .where(100 * shared >= PERCENT * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def _grouped(texts: DataFrame, links: DataFrame) -> DataFrame:
    """text_no and component (the smallest text that links lead to) of all ``texts``."""
    found = components(links).withColumnRenamed("node", "text_no")
    return stored(texts.join(found, "text_no", "left")
                  .select("text_no", F.coalesce("component", "text_no").alias("component")), "text-groups")


def _tiles(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Every text outside its bucket's largest group beside every text of the bucket, in tiles (key, i, j)."""
    sized = members.join(groups, "text_no").join(sets.select("text_no", F.size("shingles").cast("long").alias("size")), "text_no")
    buckets = (sized.groupBy("key", "component")
               .agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_no")).alias("who"))
               .groupBy("key").agg(F.max(F.struct("n", "component", "size")).alias("top"), F.count("*").alias("groups"),
                                   F.sum("size").alias("size"), F.bit_xor("who").alias("who"), F.sum("n").alias("n"))
               .where("groups > 1"))
    # The same texts often meet in several bands; one of these buckets is enough.
    buckets = buckets.groupBy("who", "n").agg(F.min(F.struct("key", "size", "top")).alias("bucket")).select("bucket.*")
    placed = (sized.drop("size").join(buckets, "key")
              .withColumn("rows", F.ceil((F.col("size") - F.col("top.size")) / TILE_SHINGLES))
              .withColumn("columns", F.ceil(F.col("size") / TILE_SHINGLES)))
    spread = F.xxhash64("text_no", "key")

    def side(own: str, other: str, names: list[str], is_row: bool) -> DataFrame:
        return (placed.where("component <> top.component" if is_row else "true")
                .withColumn(names[0], F.pmod(spread, F.col(own)))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("key", "i", "j", F.lit(is_row).alias("is_row"), "text_no", "component"))

    return (side("rows", "columns", ["i", "j"], True).unionByName(side("columns", "rows", ["j", "i"], False))
            .join(sets, "text_no"))


def joined_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group that the links from ``a`` to ``b`` join to a smaller one, and the smallest it is joined to."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = np.unique(ends.reshape(2, -1), axis=1)
    least = np.arange(len(names))
    while True:
        next_least = least.copy()
        np.minimum.at(next_least, one, least[other])
        np.minimum.at(next_least, other, least[one])
        if (next_least == least).all():
            moved = least != np.arange(len(names))
            return names[moved], names[least[moved]]
        least = next_least


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups that links join, from the rows of each tile; one row at most for each group of a tile."""
    def tiles() -> Iterator[list[dict]]:
        current, rows = None, []
        for batch in batches:
            for r in batch.to_pylist():
                tile = (r["key"], r["i"], r["j"])
                if tile != current:
                    yield rows
                    current, rows = tile, []
                rows.append(r | {"shingles": np.array(r["shingles"], np.int64)})
        yield rows

    for rows in tiles():
        if len(rows) < 2:
            continue
        size = np.array([len(r["shingles"]) for r in rows])
        group, is_row = (np.array([r[c] for r in rows]) for c in ("component", "is_row"))
        shared = shared_columns(np.repeat(np.arange(len(rows)), size), np.concatenate([r["shingles"] for r in rows]), len(rows))
        linked = 100 * shared.astype(np.float64) >= PERCENT * (size[:, None] + size[None, :] - shared.astype(np.float64))
        a, b = np.nonzero(linked & is_row[:, None] & ~is_row[None, :] & (group[:, None] != group[None, :]))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in joined_groups(group[a], group[b])], ["a", "b"])


def link_copies(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id that a chain of links leads to, and kept tells whether it is
    the document's own.  Words are separated by ASCII white space.  A text of fewer than five
    words is one shingle.  A missing text, or one without words, has none and is linked to
    nothing.  Repeated rows are copies of each other.  A row without a doc_id takes part like any other;
    it is kept only if no document of its component has one.
    """
    source = documents.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    kind = source.schema["doc_id"].dataType.simpleString()
    signed = stored(source.select("doc_id", "text_hash", folded_words(F.col("text")).alias("words")).mapInArrow(
        _sign, f"doc_id {kind}, text_hash long, n_shingles long, text_no long, keys array<long>"), "min-max-signatures")
    texts = stored(signed.where("text_no IS NOT NULL").groupBy("text_no").agg(
        F.min("doc_id").alias("first_doc"), F.min("text_hash").alias("text_hash"), F.first("keys").alias("keys")), "distinct-texts")
    bands = texts.select("text_no", F.explode("keys").alias("key"))
    members = stored(bands.join(bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")
                     .select("text_no", "key"), "band-members")

    met = members.select("text_no").distinct()
    wanted = stored(texts.join(met, "text_no").select("text_no", "text_hash"), "met-texts")
    # Most texts meet no other.  A part of their hash keeps them out of the shuffle.
    place = F.pmod("text_hash", F.lit(ID_PLACES))
    sets = stored(source.withColumn("place", place)
                  .join(F.broadcast(wanted.select(place.alias("place")).distinct()), "place", "left_semi")
                  .join(wanted, "text_hash").dropDuplicates(["text_no"])
                  .select("text_no", folded_words(F.col("text")).alias("words"))
                  .mapInArrow(_with_sets, "text_no long, shingles array<long>"), "shingle-sets")

    links = None
    groups = met.withColumn("component", F.col("text_no"))
    for turn in range(LEADER_ROUNDS):
        found = stored(_linked(_leaders(members, groups, turn), sets), "leader-links")
        links = found if links is None else links.union(found)
        groups = _grouped(met, links)
    tiles = _tiles(members, groups, sets)
    rest = (tiles.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_compare, "a long, b long"))
    groups = _grouped(met, links.union(stored(rest, "tile-links")))

    described = stored(texts.join(groups, "text_no", "left")
                       .select("text_no", "first_doc", F.coalesce("component", "text_no").alias("component")), "text-components")
    smallest = described.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    component_id = F.when(F.col("text_no").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (signed.select("doc_id", "n_shingles", "text_no")
            .join(described.join(smallest, "component").select("text_no", "component_id"), "text_no", "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component_id).alias("kept")))
