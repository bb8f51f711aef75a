"""Quality rules: counts of a text's own faults, and how much it reads like trusted text.

The second part compares two multinomials over hashed word n-grams (one word and two words),
one fitted on all trusted documents and one on the whole corpus.  A document's score is its
log-likelihood ratio per n-gram, so long texts are not favoured.  Documents below a threshold,
which all trusted documents set, go; nothing is drawn at random.

All steps are Spark column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.session import stored

WHITE_SPACE = " \t\n\x0b\f\r"
WINDOW = 5                      # words in a window that counts as repeated
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for a missing text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t-\r]+"))


def word_hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def repeated_words(tokens: Column) -> Column:
    """Words inside those windows of five that occur at least twice among ``tokens`` (hashed words)."""
    hashes = F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0))),
                         lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, WINDOW)]))

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; sorted by place again, each repeated
        # window adds the words up to the next one, five at most.
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = bind(by_hash, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True)), lambda x: x["i"])))
        return bind(places, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def ngram_buckets(tokens: Column, buckets: int) -> Column:
    """The bucket of every single one of ``tokens`` (hashed words) and of every pair of neighbours."""
    return F.concat(
        F.transform(tokens, lambda w: F.pmod(w, F.lit(buckets)).cast("int")),
        F.transform(tokens, lambda w, i: F.pmod(F.xxhash64(w, F.get(tokens, i + 1)), F.lit(buckets)).cast("int")))


def bucket_counts(documents: DataFrame, trusted: DataFrame, buckets: int) -> tuple[list[int], list[int]]:
    """N-grams in each bucket: of all ``documents``, and of those ``trusted`` (doc_id)."""
    grams = F.explode(bind(word_hashes(words(F.col("text"))), lambda w: ngram_buckets(w, buckets)))
    # The hint spares sorting the texts.
    rows = (documents.join(trusted.withColumn("trusted", F.lit(True)).hint("shuffle_hash"), "doc_id", "left")
            .select("trusted", grams.alias("b")).groupBy("b").agg(F.count("*"), F.count("trusted")).collect())
    raw, target = [0] * buckets, [0] * buckets
    for b, n_raw, n_target in rows:
        raw[b], target[b] = n_raw, n_target
    return raw, target


def constant(numbers: Iterable[float]) -> Column:
    """The numbers, to six decimals, as one array constant."""
    return F.split(F.lit(",".join(f"{x:.6f}" for x in numbers)), ",").cast("array<double>")


def mean(grams: Column, values: Column) -> Column:
    """Mean of the ``values`` at the buckets in ``grams``; NULL without any."""
    return F.when(F.size(grams) > 0, F.aggregate(grams, F.lit(0.0), lambda s, b: s + F.get(values, b)) / F.size(grams))


def judge(documents: DataFrame, labels: DataFrame, *, buckets: int = 1 << 16, trusted_loss: float = 0.005) -> DataFrame:
    """Base counts, trust score and verdict of every document.

    ``labels`` (doc_id, quality) marks trusted documents with quality 1.  The target
    frequencies come from all of them, the corpus frequencies from all documents; every bucket
    gets one n-gram on top in both, so that an unseen one is neutral.  For the threshold all
    trusted documents are scored again, each of their n-grams by the target frequency without
    that one occurrence, since new documents are not counted either.  The threshold is the
    score, in steps of 1/1000, that less than ``trusted_loss`` of them miss.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and score.  A missing text is an empty one: it has no words and fails.  Without
    trusted documents every document passes the second part.  Repeated rows are judged each.
    """
    documents = documents.select("doc_id", "text")
    trusted = stored(labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct(), "trusted-documents")
    raw, target = bucket_counts(documents, trusted, buckets)
    n_raw, n_target = sum(raw) + buckets, sum(target) + buckets
    ratios = [math.log((t + 1) / n_target) - math.log((r + 1) / n_raw) for t, r in zip(target, raw)]
    log_ratios = constant(ratios)
    ratios_if_new = constant(x + math.log(max(t, 1) / (t + 1)) for x, t in zip(ratios, target))

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    def from_hashes(hashes: Column) -> Column:
        return F.struct(
            repeated_words(hashes).cast("long").alias("n_repeat_words"),
            bind(ngram_buckets(hashes, buckets), lambda grams: F.struct(
                mean(grams, log_ratios).alias("score"), mean(grams, ratios_if_new).alias("score_if_new"))).alias("s"))

    measures = bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        bind(word_hashes(w), from_hashes).alias("h")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(
        documents
        .select("doc_id", measures.alias("m"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
        .select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.h.n_repeat_words", "m.h.s.*"),
        "quality-measures")
    threshold = (measured.join(trusted, "doc_id", "left_semi").select(F.floor(F.col("score_if_new") * 1000).alias("step"))
                 .agg(F.expr(f"percentile_disc({trusted_loss}) WITHIN GROUP (ORDER BY step)") / 1000).first()[0])
    return (measured
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= F.lit(threshold), F.lit(True)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "score"))
