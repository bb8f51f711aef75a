"""Small tables of odd documents, made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, start long, keys string"
WORDS = "river stone cloud maple harbor lantern velvet copper meadow thunder pepper window signal garden".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "ing", ","]) for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Missing, empty, blank, short, very long, repeated and near-equal texts; odd white space."""
    base = prose(1, 120)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one two"), (6, base), (7, base),
            (8, base.replace("river", "rivers", 1)), (9, base + " and a little more text at the end"),
            (10, prose(2, 30_000)), (11, "x" * 200_000), (12, prose(3, 40).replace(" ", "\n")),
            (13, "línea única con　espacios 😀\n\nfin"), (13, "línea única con　espacios 😀\n\nfin"),
            (None, prose(4, 20)), (14, "a b c d e " * 40), (15, prose(5, 90) + "\n" + base)]


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """The texts as a documents table with more columns, some named like the operators' own."""
    sources = ["b", "a", None, "c"]
    return spark.createDataFrame([(i, t, "en", sources[k % 4], len(t or ""), 7, "k") for k, (i, t) in enumerate(texts)],
                                 DOCUMENTS)
