"""Vectors compressed to a few bytes: each quarter is replaced by the number of its nearest codebook entry.

Codebooks are learned by alternating two steps over all vectors: assign every part to its nearest
entry, then move each entry to the mean of its parts.  Components are whole numbers (1/1024), so
sums and distances are exact and every run gives the same codes.

Nearest entries are found by Orchard's search.  Every entry has a list of all others in order of
distance.  A part goes through the list of the best entry so far, and jumps to the list of a
better one as soon as it finds it.  Entries seen before are passed over.  No entry beyond twice
the distance to the best one can be nearer (triangle inequality), so there the search ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
STEPS_PER_UNIT = 1024
LARGEST = 1 << 24               # components beyond it, in steps, count as this; sums thus stay exact
POINTS = 2048                   # parts that search together
LOOKED_AT = 16                  # list places that a part looks at in one go


class Codebook:
    """The entries of one part, each with all entries in order of their distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.stack([((entries - e) ** 2).sum(1) for e in entries])
        # Behind the last place stand entries that are too far from everything.
        self.near = np.pad(np.argsort(gaps, axis=1, kind="stable"), ((0, 0), (0, LOOKED_AT)))
        self.gaps = np.pad(np.sort(gaps, axis=1), ((0, 0), (0, LOOKED_AT)), constant_values=np.iinfo(np.int64).max)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equally near ones, and its squared distance."""
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(points), np.int64)
        searching = np.arange(len(points))
        while len(searching):
            places = place[searching, None] + np.arange(LOOKED_AT)
            listed = self.near[best[searching, None], places]
            in_reach = self.gaps[best[searching, None], places] <= 4 * distance[searching, None]
            who, where = np.nonzero(in_reach & ~seen[searching[:, None], listed])
            point, entry = searching[who], listed[who, where]
            seen[point, entry] = True
            found = np.full(listed.shape, np.iinfo(np.int64).max)
            found[who, where] = ((points[point] - self.entries[entry]) ** 2).sum(1)
            least = found.min(1)
            candidate = np.where(found == least[:, None], listed, len(self.entries)).min(1)
            better = (least < distance[searching]) | ((least == distance[searching]) & (candidate < best[searching]))
            place[searching] += LOOKED_AT
            jumping = searching[better]
            best[jumping], distance[jumping], place[jumping] = candidate[better], least[better], 0
            searching = searching[better | in_reach[:, -1]]
        return best, distance


def _parts(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The vectors of a batch, some at a time, as an array (vector, part, component)."""
    values = batch.column("steps").flatten().to_numpy().astype(np.int64).reshape(-1, PARTS, width)
    for k in range(0, len(values), POINTS):
        yield values[k:k + POINTS]


def _sum_parts(codebooks: np.ndarray):
    """Number and sum of the parts that each task assigns to each entry."""
    width = codebooks.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks]
        count, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for vectors in _parts(batch, width):
                for p, book in enumerate(books):
                    code, _ = book.nearest(vectors[:, p])
                    order = np.argsort(code, kind="stable")
                    entries, starts = np.unique(code[order], return_index=True)
                    count[p, entries] += np.diff([*starts, len(code)])
                    total[p, entries] += np.add.reduceat(vectors[order, p], starts)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return sums


def _assign(codebooks: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks]
        for batch in batches:
            found = [[book.nearest(vectors[:, p]) for p, book in enumerate(books)]
                     for vectors in _parts(batch, codebooks.shape[2])]
            codes = np.concatenate([np.stack([code for code, _ in f], 1) for f in found] or [np.zeros((0, PARTS), int)])
            errors = np.concatenate([sum(distance for _, distance in f) for f in found] or [np.zeros(0, int)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(list(codes), pa.list_(pa.int32())), pa.array(errors)],
                ["vec_id", "label", "codes", "error"])

    return assign


def in_steps(vectors: DataFrame) -> DataFrame:
    """vec_id, label and whole-number components of the vectors that can be compressed."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * STEPS_PER_UNIT, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    kept = stored(vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", "label", steps.alias("steps")), "vectors")
    shortest, longest = kept.agg(F.min(F.size("steps")), F.max(F.size("steps"))).first()
    length = -(-(longest or 0) // PARTS) * PARTS
    if shortest == length or not longest:
        return kept
    return kept.withColumn("steps", F.concat("steps", F.array_repeat(F.lit(0), F.lit(length) - F.size("steps"))))


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label) and the codebooks (part, entry, component).

    The first table holds vec_id, label, codes (an entry number for each part) and error (the
    squared distance to these entries, in steps of 1/1024).  Vectors that are missing or hold a missing or
    infinite component are left out.  Shorter vectors count as filled up with zeros.  The codebooks begin with the
    vectors of the smallest vec_ids, rows without one last; an entry without parts stays as it is.
    Repeated rows are vectors of their own.
    """
    steps = in_steps(vectors)
    first = [r.steps for r in steps.orderBy(F.col("vec_id").asc_nulls_last(), "steps").limit(ENTRIES).collect()]
    if not first or not first[0]:
        return steps.select("vec_id", "label", F.array().cast("array<int>").alias("codes"),
                            F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    codebooks = np.array(first, np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        sums = steps.select("steps").mapInArrow(_sum_parts(codebooks), "part int, entry int, n long, total array<long>")
        totals = F.array(*[F.sum(F.col("total")[i]) for i in range(codebooks.shape[2])])
        # One row for each entry, however many vectors there are.
        for part, entry, n, total in sums.groupBy("part", "entry").agg(F.sum("n"), totals).collect():
            codebooks[part, entry] = [t // n for t in total]
    kinds = dict(steps.dtypes)
    coded = steps.mapInArrow(_assign(codebooks), f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes array<int>, error long")
    return stored(coded, "vector-codes"), codebooks


def code_report(vectors: DataFrame) -> DataFrame:
    """vec_id, code (two hex digits a part), error, label_error and codebooks_sha256 of every compressed vector.

    label_error is the sum over all vectors with the same label; missing labels count as equal.
    """
    coded, codebooks = compress_vectors(vectors)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (coded.join(by_label, coded["label"].eqNullSafe(by_label["label"]))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
