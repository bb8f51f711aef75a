"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in shuffled order, form one stream of words that is cut into equal
blocks.  The mix is a sequence of slots of one block each.  Slot i takes the i-th van der
Corput point, looks up which source's share of [0, 1) it falls in, and gets that source's next
block.  Any stretch of the schedule therefore holds the sources close to their shares.  A source
whose blocks are used up starts over.  It stops at its target, in the middle of a block if need be.
Very small sources may get too few slots, or none; what they lack follows at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spokewise.session import stored

WEIGHTS = (5, 2, 1)             # by source in code point order, over and over
MIX_SHARE = 1.5                 # words of the mix for each word of the corpus
MAX_REPEATS = 2.0
BLOCK_WORDS = 128
SPARE_SLOTS = 0.02              # on top, so that a source that lags behind still fills up
SHUFFLE_GROUPS = 4096           # running sums are taken within groups, then over them
SLOTS_PER_CHUNK = 1 << 16
CELLS = 1024                    # parts of [0, 1) by which points find their source


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source gives to the mix, from ``sizes`` (source, size).

    Returns source, source_no (1-based, in code point order, a missing source last),
    source_size and target.  Sources share the mix by weight.  None goes above ``MAX_REPEATS``
    times its size; what it can't take is shared by weight among the others.
    """
    everything = W.orderBy(F.lit(0))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    # The sources that hit their limit are the first in order of limit over weight.
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    since = by_limit.rowsBetween(0, W.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") - 1) % len(WEIGHTS)))
            .withColumn("limit", MAX_REPEATS * F.col("source_size"))
            .withColumn("total", MIX_SHARE * F.sum("source_size").over(everything.rowsBetween(
                W.unboundedPreceding, W.unboundedFollowing)))
            .withColumn("level", left / F.sum("weight").over(since))
            .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
            # The first source below its limit fixes the words per unit of weight for all behind it.
            .withColumn("level", F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(
                by_limit.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
            .select("source", "source_no", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def van_der_corput(i: Column) -> Column:
    """The i-th point of the base-2 sequence: the binary digits of i mirrored at the point."""
    return F.conv(F.reverse(F.bin(i)), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(F.bin(i)))


def running_total(rows: DataFrame, key: str, group: str, order: list, value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the earlier rows of the same ``key``.

    Rows are ordered by ``group``, then ``order``.  Sums are taken within each (key, group)
    and then over the groups, so that no task needs all rows of a frequent key.
    """
    within = W.partitionBy(key, group).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    groups = (rows.groupBy(key, group).agg(F.sum(value).alias("_sum"))
              .select(key, group, F.coalesce(F.sum("_sum").over(
                  W.partitionBy(key).orderBy(group).rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("_base")))
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(groups, [key, group]).withColumn(name, F.col(name) + F.col("_base")).drop("_base"))


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: slot, source_no and rank, the number of earlier slots of that source."""
    ends = W.orderBy("source_no")
    shares = (sources.where("target > 0")
              .withColumn("hi", F.sum("target").over(ends)).withColumn("lo", F.col("hi") - F.col("target"))
              .withColumn("all", F.max("hi").over(ends.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
              .select("source_no", (F.col("lo") / F.col("all")).alias("lo"), (F.col("hi") / F.col("all")).alias("hi")))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("lo") * CELLS), F.least(F.floor(F.col("hi") * CELLS), F.lit(CELLS - 1)))))
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    # A share may get a few slots too few; the fixed number on top makes up for it in a small mix.
    n_slots = int(total / BLOCK_WORDS * (1 + SPARE_SLOTS)) + 2 * CELLS if total else 0
    slots = (sources.sparkSession.range(n_slots).select(F.col("id").alias("slot"))
             .withColumn("point", van_der_corput(F.col("slot")))
             .withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(cells, "cell").where("point >= lo AND point < hi")
             .select("source_no", "slot", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk")))
    return running_total(slots, "source_no", "chunk", ["slot"], F.lit(1), "rank").select("slot", "source_no", "rank")


def with_missing_slots(slots: DataFrame, sources: DataFrame) -> DataFrame:
    """``slots`` and, after the last one, a slot for each further block that a source needs to reach its target."""
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.floor("target") - passes * F.col("source_size")
    needed = passes * F.ceil(F.col("source_size") / BLOCK_WORDS) + F.ceil(rest / BLOCK_WORDS)
    end = (slots.agg(F.max("slot")).first()[0] or 0) + 1
    earlier = W.orderBy("source_no").rowsBetween(W.unboundedPreceding, -1)
    missing = (sources.where("target > 0").withColumn("needed", needed)
               .join(slots.groupBy("source_no").agg(F.count("*").alias("got")), "source_no", "left")
               .withColumn("got", F.coalesce("got", F.lit(0))).where("needed > got")
               .withColumn("first", end + F.coalesce(F.sum(F.col("needed") - F.col("got")).over(earlier), F.lit(0)))
               .select("source_no", "first", "got", F.explode(F.sequence("got", F.col("needed") - 1)).alias("rank")))
    return slots.unionByName(missing.select((F.col("first") + F.col("rank") - F.col("got")).alias("slot"), "source_no", "rank"))


def mix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the pieces of them that the mix takes.

    The first table holds doc_id, row_hash (of all columns), size, source_size, target, start
    (of the document in its source's stream), and source_no, group and place, which name the
    row.  The second holds slot, source_no, group, start, place, pass (0 when the source runs
    for the first time), first_word (in the document) and n_words.

    A word is a run of characters other than ASCII white space.  A missing text has none, and
    such documents are never taken.  Rows without a source form one source.  Repeated rows
    are documents of their own.  The order depends on the rows alone, so reruns agree.
    """
    sizes = stored(documents.select(
        "doc_id", "source", F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns]).alias("row_hash"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sources = stored(source_targets(sizes), "mix-sources")
    numbered = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source")
    order = [F.xxhash64("doc_id"), "doc_id", "row_hash"]
    numbered = numbered.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(SHUFFLE_GROUPS)))
    numbered = numbered.withColumn("place", F.row_number().over(W.partitionBy("source_no", "group").orderBy(*order)))
    placed = stored(running_total(numbered, "source_no", "group", ["place"], F.col("size"), "start"), "mix-order")

    last = F.col("start") + F.col("size") - 1
    pieces = (placed.where("size > 0")
              .select("source_no", "group", "start", "place", "size", "source_size", "target",
                      F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))).alias("block")))
    slots = (with_missing_slots(stored(schedule(sources), "mix-schedule"), sources).join(sources.select("source_no", "source_size"), "source_no")
             .withColumn("n_blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
             .select("slot", "source_no", (F.col("rank") % F.col("n_blocks")).alias("block"),
                     F.floor(F.col("rank") / F.col("n_blocks")).alias("pass")))
    begin = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    # The source stops when its stream, repeats included, reaches the target.
    stop = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"),
                   F.floor("target") - F.col("pass") * F.col("source_size"))
    taken = (pieces.join(slots, ["source_no", "block"])
             .select("slot", "source_no", "group", "start", "place", "pass",
                     (begin - F.col("start")).alias("first_word"), (stop - begin).alias("n_words"))
             .where("n_words > 0"))
    return placed, taken


def words_taken(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words in the mix, repeats counted) per document."""
    placed, taken = mix(documents)
    key = ["source_no", "group", "start", "place"]
    counts = taken.groupBy(*key).agg(F.sum("n_words").alias("taken"))
    return (placed.join(counts, key, "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as whole documents: one row for each time a document is taken, with the columns of ``documents``.

    The document at which a source reaches its target is taken whole if the mix takes at least half of it,
    and left out otherwise.  Texts are never cut or changed.
    """
    placed, taken = mix(documents)
    key = ["source_no", "group", "start", "place"]
    uses = (taken.groupBy(*key, "pass").agg(F.sum("n_words").alias("n_words"))
            .join(placed.select(*key, "row_hash", "size"), key).where("2 * n_words >= size").select("row_hash"))
    rows = (documents.groupBy(F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns]).alias("row_hash"))
            .agg(F.first(F.struct(*[F.col(f"`{c}`") for c in documents.columns])).alias("row")))
    return rows.join(uses, "row_hash").select(*[F.col(f"row.`{c}`") for c in documents.columns])
