"""Secrets in texts: known formats, and values that are too novel for their surroundings.

Passwords and keys of no known format give themselves away by not compressing.  Every value near a
sensitive word is a candidate.  Its novelty is the number of bytes that it adds to the compressed
text around it, when the compressor already knows that text and the words and parts of identifiers
that are common near sensitive words anywhere in the corpus.  A value that hardly compresses is
reported.  Secrets and other possible values are taken out of the text around it and of the common
words: a value would compress against its own copies.  Of an identifier such as readTokenFromHeader, the
dictionary gets the words that it is made of.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import stored

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key", "api-key", "credential",
             "private key", "bearer", "passphrase")
_SENSITIVE = re.compile("|".join(SENSITIVE), re.I | re.A)
MIN_VALUE = 12
VALUE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_VALUE},}}")
PART = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")             # a word within an identifier
REACH = 60                      # characters behind a sensitive word in which a value may begin
AROUND = 200                    # characters on each side that the compressor sees
DICTIONARY_WORDS = 4_000
MIN_NOVELTY = 0.7               # compressed bytes per character

CANDIDATE = "struct<start: int, stop: int, value: string, before: string, after: string>"


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the secrets of known format, in order."""
    low = text.lower()
    found = []
    if any(word in low for word in ("pass", "secret", "token", "key")):
        found += [(m, 0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m, 1) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m, 2) for m in HEX.finditer(text)]
    return sorted((m.start(), kind, m.end()) for m, kind in found)


def mixed(value: str) -> bool:
    return sum(bool(re.search(c, value[1:])) for c in ("[a-z]", "[A-Z]", "[0-9]")) > 1


def covered(known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that the known secrets cover, in order and without overlaps."""
    stretches: list[tuple[int, int]] = []
    for start, _, stop in known:
        if stretches and start <= stretches[-1][1]:
            stretches[-1] = (stretches[-1][0], max(stop, stretches[-1][1]))
        else:
            stretches.append((start, stop))
    return stretches


def without_values(text: str, secret: list[tuple[int, int]]) -> str:
    """The text with blanks for the known secrets and for all that would be a candidate near a sensitive word."""
    text = VALUE.sub(lambda m: " " * len(m[0]) if mixed(m[0]) else m[0], text)
    parts, at = [], 0
    for start, stop in secret:
        parts += [text[at:start], " " * (stop - start)]
        at = stop
    return "".join(parts) + text[at:]


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Values of mixed characters near sensitive words, outside the known secrets.

    A value is looked at once, however many sensitive words stand before it or in it, so
    the time grows with the length of the text.
    """
    low, found, plain, at = text.lower(), [], None, 0
    if not any(word in low for word in SENSITIVE):
        return []
    secret = covered(known)
    for word in _SENSITIVE.finditer(text):
        at = max(at, word.end())
        while m := VALUE.search(text, at, max(at, word.end() + REACH + MIN_VALUE)):
            m = VALUE.match(text, m.start())
            at = m.end()
            before = bisect_right(secret, (m.end() - 1, len(text))) - 1     # the last secret that starts within or before it
            if mixed(m[0]) and (before < 0 or secret[before][1] <= m.start()):
                plain = plain or without_values(text, secret)
                found.append({"start": m.start(), "stop": m.end(), "value": m[0],
                              "before": plain[max(0, m.start() - AROUND):m.start()],
                              "after": plain[m.end():m.end() + AROUND]})
    return found


def dictionary_words(found: list[dict]) -> list[str]:
    """The different words around a text's candidates, and those that the candidates are made of."""
    words = {w for c in found for w in (c["before"] + " " + c["after"]).split() if len(w) > 2}
    return sorted(words.union(*(PART.findall(c["value"]) for c in found)))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, text_hash in zip(batch["doc_id"], batch["text"], batch["text_hash"]):
            known = known_formats(text)
            found = candidates(text, known)
            rows.append((doc_id, text_hash, [f"{start}:{kind}:{stop}" for start, kind, stop in known], found, dictionary_words(found)))
        yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "known", "candidates", "words"]).astype({"doc_id": "Int64"})


def novelty(dictionary: bytes):
    """A function of a candidate: the compressed bytes that its value adds, per character."""
    import zstandard

    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)

    def measure(c: dict) -> float:
        size = [len(compressor.compress((c["before"] + value + c["after"]).encode())) for value in (c["value"], "")]
        return (size[0] - size[1]) / len(c["value"])

    return measure


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every text of ``documents`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of known format) and
    spans (all spans).  A span is kind:start:end in code points, the end exclusive.  Spans are ordered by
    start, then kind, and joined by commas.  A missing text is an empty one, without spans.  Repeated rows
    are scanned each.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    scanned = stored(texts.mapInPandas(_scan, "doc_id long, text_hash long, known array<string>, "
                                              f"candidates array<{CANDIDATE}>, words array<string>"), "secrets")
    # Copies of a text count once, or the words of a text that is copied often would pass for common ones.
    common = (scanned.where(F.size("words") > 0).select("text_hash", "words").dropDuplicates(["text_hash"])
              .select(F.explode("words").alias("word")).groupBy("word").count()
              .orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect())
    # The compressor reaches the end of a dictionary most cheaply, so the commonest words stand there.
    dictionary = " ".join(r["word"] for r in reversed(common)).encode()

    @F.pandas_udf("struct<n_assign: long, n_access: long, n_hex: long, base_sha256: string, spans: string>")
    def report(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        measure = novelty(dictionary)
        joined = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{stop}" for start, kind, stop in sorted(spans))
        for known, values in batches:
            rows = []
            for spans, found in zip(known, values):
                spans = [tuple(map(int, s.split(":"))) for s in spans]
                novel = [(c["start"], 3, c["stop"]) for c in found if measure(c) >= MIN_NOVELTY]
                counts = [sum(kind == k for _, kind, _ in spans) for k in range(3)]
                rows.append((*counts, sha256(joined(spans).encode()).hexdigest(), joined(spans + novel)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scanned.select("doc_id", report("known", "candidates").alias("r")).select("doc_id", "r.*")
