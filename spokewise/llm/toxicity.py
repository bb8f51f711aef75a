"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters and digit substitutions replaced by the
letters that they stand for, punctuation by spaces.  The lexicon holds beginnings of words.  An
Aho-Corasick automaton finds them all in one pass over a text, and where several begin at the same
place the longest counts.  Exceptions are entries of weight 0: a longer harmless word or phrase
thereby cancels the shorter entry in it.  The sum of weights per word gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cyrillic and Greek letters that look like Latin ones, and digits and signs used as letters.
LOOKS_LIKE = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
# All other signs up to the Latin letters, typographic signs and spaces, and those of East Asian texts.
GAPS = "".join(c for c in map(chr, [*range(9, 192), *range(0x2000, 0x200B), *range(0x2010, 0x2060), *range(0x3000, 0x3040)])
               if not c.isalnum() and c != " " and c not in LOOKS_LIKE)

MIN_CHARS, MAX_CHARS = 3, 10    # of a lexicon entry
MIN_USES = 8                    # words of toxic training texts that begin with it
MIN_WEIGHT = 1.5                # log ratio of its frequency in toxic and other texts
MAX_ENTRIES = 5_000


def fold(text: Column) -> Column:
    """The folded text, with a space before the first word."""
    return F.concat(F.lit(" "), F.translate(
        F.lower(F.coalesce(text, F.lit(""))), "".join(LOOKS_LIKE) + GAPS, "".join(LOOKS_LIKE.values()) + " " * len(GAPS)))


def learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Weight by entry, from ``training`` (folded, toxic); exceptions have weight 0.

    Every different word of a text counts once for each of its beginnings.
    """
    words = F.array_distinct(F.filter(F.split("folded", " +"), lambda w: F.length(w) >= MIN_CHARS))
    beginnings = F.explode(F.transform(F.sequence(F.lit(MIN_CHARS), F.least(F.length("word"), F.lit(MAX_CHARS))),
                                       lambda n: F.left(F.col("word"), n)))
    counts = (training.select("toxic", F.explode(words).alias("word")).select("toxic", beginnings.alias("entry"))
              .groupBy("entry").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")))
    total = training.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    weight = F.log((F.col("bad") + 0.5) / (total[0] + 1)) - F.log((F.col("good") + 0.5) / (total[1] + 1))
    counts = counts.where((F.col("bad") >= MIN_USES) | (F.col("good") >= MIN_USES)).withColumn("weight", weight).persist()
    entries = (counts.where((F.col("bad") >= MIN_USES) & (F.col("weight") >= MIN_WEIGHT))
               .orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "entry").limit(MAX_ENTRIES))
    found = {r["entry"]: r for r in entries.collect()}
    # "tras" says nothing that "trash" doesn't when nearly all its uses are of that word.
    explained = {e[:-1] for e, r in found.items() if e[:-1] in found and r["bad"] >= 0.95 * found[e[:-1]]["bad"]}
    lexicon = {e: r["weight"] for e, r in found.items() if e not in explained}
    # Frequent harmless words that begin like an entry.
    shorter = F.explode(F.transform(F.sequence(F.lit(MIN_CHARS), F.length("entry") - 1), lambda n: F.left(F.col("entry"), n)))
    harmless = (counts.where((F.col("weight") <= 0) & (F.length("entry") > MIN_CHARS)).withColumn("begins", shorter)
                .join(F.broadcast(entries.select(F.col("entry").alias("begins"))), "begins", "left_semi")
                .groupBy("entry").agg(F.max("good").alias("good")).orderBy(F.desc("good"), "entry").limit(MAX_ENTRIES))
    lexicon |= {r["entry"]: 0.0 for r in harmless.collect()}
    counts.unpersist()
    return lexicon


def density(lexicon: dict[str, float]):
    """A pandas UDF: the summed weight of the entries in a folded text per word."""

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            found.add_word(" " + entry, (len(entry), weight))
        found.make_automaton()

        def of(text: str) -> float:
            # Matches come in order of their ends, so the longest at each place stays.
            weights = {end - n: weight for end, (n, weight) in found.iter(text)}
            return sum(weights.values()) / max(1, len(text.split())) if weights else 0.0

        for texts in batches:
            yield texts.map(of) if lexicon else pd.Series(0.0, index=texts.index)

    return weigh


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a slight pull to slope 0."""
    slope, base = 0.0, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    design = np.column_stack([x, np.ones(len(x))])
    for _ in range(50 if 0 < y.sum() < len(y) and x.any() else 0):
        p = 1 / (1 + np.exp(-np.clip(x * slope + base, -30, 30)))
        pull = np.diag([1e-3, 1e-3])
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + pull,
                               design.T @ (y - p) - pull @ [slope, base])
        slope, base = slope + np.clip(step[0], -20, 20), base + np.clip(step[1], -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(slope, 0.0)), float(base)


def score_toxicity(documents: DataFrame, labels: DataFrame, *, training_rows: int = 10_000,
                   exceptions: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every document.

    ``labels`` (doc_id, toxic) teaches the lexicon and the curve from weight per word to score.
    One in five documents is held out, by a checksum of its id.  Of the others at most
    ``training_rows`` are used, in the order of a hash of their id.  ``exceptions`` are
    harmless phrases, in lower case, to add to those learned.

    A missing or empty text gets the score of a text without findings.  Without toxic
    training rows all scores are alike.  Repeated rows are scored each.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    chosen = (labels.where(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    folded = documents.select("doc_id", fold(F.col("text")).alias("folded"))
    training = folded.join(F.broadcast(chosen), "doc_id").persist()
    lexicon = learn_lexicon(training) | {phrase: 0.0 for phrase in exceptions}
    weigh = density(lexicon)
    sample = np.array([tuple(r) for r in training.select(weigh("folded"), "toxic").collect()], float).reshape(-1, 2)
    training.unpersist()
    slope, base = fit_curve(sample[:, 0], sample[:, 1])
    return (folded.select("doc_id", held_out.alias("held_out"),
                          (1 / (1 + F.exp(-(weigh("folded") * slope + base)))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic.  Rows without a doc_id stay."""
    toxic = score_toxicity(documents, labels).where("predicted = 1").select("doc_id").distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
