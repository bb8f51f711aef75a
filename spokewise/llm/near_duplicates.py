"""Near-duplicate documents: an LSH forest of MinHash signatures with exact verification.

A document is the set of its five-word shingles, and two documents are linked when their sets
have a Jaccard similarity of at least 0.8.

1. Documents with the same set are copies and go on as one text.
2. Each text gets a label of MinHash values in each of many trees.  Texts that share a prefix
   of their labels meet in a bucket, which is a node of the tree's sorted prefix trie.
3. All pairs in a bucket are compared exactly.  Large buckets are split into tiles, so no task
   holds a whole group, and a task returns counts per text, not pairs.
4. The similarities found tell how many links the prefix length is likely to have missed.
   Prefixes are shortened by one value at a time until the estimated recall is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.components import components
from spokewise.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
LABEL_VALUES = 6                # the longest prefix
TARGET_RECALL = 0.9995
TILE = 256                      # texts on each side of a comparison
COLUMNS = 4096                  # shingles compared at once
ID_PLACES = 1 << 21             # bounds the table by which texts without a match are left out

_FACTOR = 0x9E3779B97F4A7C15    # odd, so that multiplying loses nothing


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text, split at ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, r"[ \t-\r]+"), lambda w: F.xxhash64(w)))


def shingle_sets(hashes: pa.ListArray) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each document; a shorter text is one shingle."""
    values = hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)
    ends = hashes.offsets.to_numpy()
    for start, stop in zip(ends[:-1], ends[1:]):
        w = values[start:stop]
        n = min(SHINGLE_WORDS, len(w))
        if not n:
            yield w
            continue
        s = np.zeros(len(w) - n + 1, np.uint64)
        for k in range(n):
            s = s * np.uint64(_FACTOR) + w[k:len(w) - n + 1 + k]
        yield np.unique(_mixed(s))


def _sign(depth: int):
    """Adds to each document its text's number (a hash of the set) and its prefix in each tree."""
    factors = np.random.default_rng(7).integers(0, 1 << 32, TREES * LABEL_VALUES, np.uint32) | np.uint32(1)
    trees = np.arange(TREES, dtype=np.uint64)

    def prefixes(s: np.ndarray) -> np.ndarray:
        low = (s >> np.uint64(32)).astype(np.uint32)
        least = np.full(TREES * LABEL_VALUES, 0xFFFFFFFF, np.uint32)
        for k in range(0, len(low), COLUMNS):
            np.minimum(least, (factors[:, None] * low[None, k:k + COLUMNS]).min(1), out=least)
        labels = least.reshape(TREES, LABEL_VALUES).astype(np.uint64)
        key = _mixed(trees + np.uint64(1))
        for k in range(depth):
            key = _mixed(key * np.uint64(_FACTOR) + labels[:, k])
        return key.view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = [], []
            for s in shingle_sets(batch.column("words")):
                texts.append(int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None)
                keys.append(prefixes(s) if len(s) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(texts, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "text_no", "keys"])

    return sign


def shared_columns(owner: np.ndarray, value: np.ndarray, m: int) -> np.ndarray:
    """How many values each two of ``m`` owners have in common."""
    _, column, count = np.unique(value, return_inverse=True, return_counts=True)
    often = count > 1
    column, owner = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((m, m), np.float32)
    for first in range(0, int(often.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((m, min(COLUMNS, int(often.sum()) - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    return shared


def compare_tile(key: int, within: bool, rows: list[dict], depth: int) -> Iterator[tuple]:
    """Links among the texts of a tile as (text_no, linked, expected, joined).

    ``linked`` is the number of documents that the text is linked to here, ``expected`` the
    estimate of how many there are if some were missed, and ``joined`` the smallest text
    that a chain of links leads to.  A pair that meets in several buckets counts in the one with the
    smallest key only.
    """
    m = len(rows)
    numbers = np.arange(m)
    sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    size = np.array([len(s) for s in sets])
    shared = shared_columns(np.repeat(numbers, size), np.concatenate(sets), m).astype(np.float64)
    similarity = shared / (size[:, None] + size[None, :] - shared)
    earlier = [[k for k in r["keys"] if k < key] for r in rows]
    met = shared_columns(np.repeat(numbers, [len(k) for k in earlier]),
                         np.array([x for k in earlier for x in k], np.int64), m) > 0
    part = np.array([r["part"] for r in rows])
    here = ~met & ((part[:, None] != part[None, :]) | within)
    np.fill_diagonal(here, False)
    linked = here & (similarity >= SIMILARITY - 1e-9)
    copies = np.array([r["copies"] for r in rows], np.float64)
    found = linked @ copies
    chance = 1 - (1 - np.minimum(similarity, 1.0) ** depth) ** TREES
    expected = np.where(linked, 1 / np.maximum(chance, 1e-9), 0) @ copies
    texts = np.array([r["text_no"] for r in rows])
    joined = texts.copy()
    while True:                 # the smallest number spreads along the links
        least = np.minimum(joined, np.where(linked, joined[None, :], np.iinfo(np.int64).max).min(1))
        if (least == joined).all():
            break
        joined = least
    for i in np.flatnonzero(found):
        yield int(texts[i]), int(found[i]), float(expected[i]), int(joined[i])


def _compare(depth: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tiles() -> Iterator[tuple]:
            current, rows = None, []
            for batch in batches:
                for r in batch.to_pylist():
                    tile = (r["key"], r["i"], r["j"])
                    if tile != current:
                        if len(rows) > 1:
                            yield current, rows
                        current, rows = tile, []
                    rows.append(r)
            if len(rows) > 1:
                yield current, rows

        for (key, i, j), rows in tiles():
            if found := list(compare_tile(key, i == j, rows, depth)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    ["text_no", "linked", "expected", "joined"])

    return compare


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the words by the shingle set; drops rows whose text is not the one asked for."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("words")))
        same = pa.array([len(s) > 0 and int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) == t
                         for s, t in zip(sets, batch.column("text_no").to_pylist())], pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_no"), batch.column("copies"), batch.column("buckets"),
             pa.array([s.tobytes() for s in sets], pa.binary())],
            ["text_no", "copies", "buckets", "shingles"]).filter(same)


def find_links(documents: DataFrame, depth: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Matches texts on label prefixes of ``depth`` values and compares all that meet.

    Returns the documents (doc_id, text_hash, text_no), the texts (text_no, copies, first) and, for
    texts with links, text_no, linked, expected and joined, in one row per tile.  ``first`` names the
    row with the smallest doc_id; rows without one come last.
    """
    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes(F.col("text")).alias("words"))
    signed = stored(hashed.mapInArrow(_sign(depth), "doc_id long, text_hash long, text_no long, keys array<long>"), "signatures")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    texts = stored(signed.where("text_no IS NOT NULL").groupBy("text_no").agg(
        F.count("*").alias("copies"), F.min(row).alias("first"), F.first("keys").alias("keys")), "texts")

    members = texts.select("text_no", F.explode("keys").alias("key"))
    buckets = members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_no")).alias("who")).where("n > 1")
    # The same texts often meet in several trees; one of these buckets is enough.
    buckets = buckets.groupBy("who", "n").agg(F.min("key").alias("key"))
    met = members.join(buckets, "key").groupBy("text_no").agg(F.collect_list(F.struct("key", "n")).alias("buckets"))
    wanted = stored(met.join(texts.drop("keys"), "text_no")
                    .withColumn("row_id", F.coalesce("first.doc_id", "first.text_hash")).drop("first"), "candidates")

    # Most texts meet no other.  A hash of the id keeps them out of the shuffle.
    place = F.pmod(F.xxhash64("row_id"), F.lit(ID_PLACES)).alias("place")
    sets = (documents.select(F.coalesce("doc_id", F.xxhash64("text")).alias("row_id"), "text").select("*", place)
            .join(F.broadcast(wanted.select(place).distinct()), "place", "left_semi")
            .join(wanted, "row_id")
            .select("text_no", "copies", "buckets", word_hashes(F.col("text")).alias("words"))
            .mapInArrow(_with_shingles, "text_no long, copies long, buckets array<struct<key: long, n: long>>, shingles binary")
            .dropDuplicates(["text_no"]))
    parts = F.ceil(F.col("bucket.n") / TILE)
    tiles = (sets.withColumn("bucket", F.explode("buckets"))
             .withColumn("part", F.pmod(F.xxhash64("text_no", "bucket.key"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select(F.col("bucket.key").alias("key"), F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j"), "part", "text_no", "copies",
                     F.col("buckets.key").alias("keys"), "shingles"))
    links = (tiles.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
             .mapInArrow(_compare(depth), "text_no long, linked long, expected double, joined long"))
    return signed.drop("keys"), texts.drop("keys"), stored(links, "links")


def _classified(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and n_links of every document, and the first row of its class (NULL without words)."""
    for depth in range(LABEL_VALUES, 0, -1):
        rows, texts, links = find_links(documents, depth)
        found, expected = links.agg(F.sum("linked"), F.sum("expected")).first()
        if not found or found / expected >= TARGET_RECALL:
            break
    groups = components(links.select(F.col("text_no").alias("a"), F.col("joined").alias("b")))
    counts = links.groupBy("text_no").agg(F.sum("linked").alias("linked"))
    described = stored(texts.join(counts, "text_no", "left")
                       .join(groups.withColumnRenamed("node", "text_no"), "text_no", "left")
                       .select("text_no", "first", F.coalesce("component", "text_no").alias("component"),
                               (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")), "linked-texts")
    classes = described.groupBy("component").agg(F.min("first").alias("class_first"))
    return (rows.join(described.join(classes, "component"), "text_no", "left")
            .select("doc_id", "text_hash", "class_first", F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links of every document (doc_id, text; other columns are ignored).

    class_id is the smallest doc_id that a chain of links leads to, and n_links the number of
    other documents with a similarity of at least 0.8.  Words are separated by ASCII white
    space.  A text of fewer than five words is one shingle.  A text without words is linked
    to nothing.  Repeated rows are copies of each other.  Rows without a doc_id are linked like all
    others; a class of such rows only has no class_id.
    """
    return _classified(documents).select("doc_id", F.coalesce("class_first.doc_id", "doc_id").alias("class_id"), "n_links")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row of each class, the one with the smallest doc_id.

    Of repeated rows, one stays.  A row without a doc_id stays only if its whole class has none.
    Texts without words all stay.
    """
    first = F.col("class_first")
    marked = (_classified(documents).where(first.isNotNull())
              .select("doc_id", "text_hash", (first["doc_id"].eqNullSafe(F.col("doc_id"))
                                              & (first["text_hash"] == F.col("text_hash"))).alias("is_first"))
              .groupBy("doc_id", "text_hash").agg(F.count("*").alias("n"), F.min("is_first").alias("is_first")))
    others = stored(marked.where("NOT is_first OR n > 1"), "other-rows")
    same_row = F.expr("d.doc_id <=> o.doc_id AND xxhash64(d.text) = o.text_hash")
    rows = documents.alias("d")
    # Repeated first rows are rare, so they alone are grouped.
    repeated = rows.join(others.where("is_first").alias("o"), same_row, "left_semi").dropDuplicates(["doc_id", "text"])
    return rows.join(others.alias("o"), same_row, "left_anti").union(repeated)
