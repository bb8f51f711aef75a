"""Benchmark items that occur in documents, word for word or with a few edits.

An item may differ from its copy in a document by a budget of k edits.  Cut into k + 1 pieces, at
least one piece must then occur unchanged.  An Aho-Corasick automaton finds all pieces in one pass
over each text, and Myers' bit-parallel algorithm measures the distance around every hit.  The budget grows
with the item's length, so short items must occur unchanged.  An item that begins or ends within a longer
word of the document takes one edit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05               # edits per character of an item
BLOCK_CHARS = 4_000_000         # of items searched for in one pass over the documents

# Letters and digits, without those of scripts that put no spaces between words (Thai to Khmer, Chinese, Japanese).
SPACED = re.compile("[^\\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: Column) -> Column:
    """Lower case, with single spaces for any white space."""
    return F.trim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")))


def edit_distance_within(item: str, window: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``window``."""
    places, bits, high = _places(item), (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less = bits, 0        # rows of the column where the distance rises or falls by one
    distance = best = len(item)
    for char in window:
        equal = places.get(char, 0)
        vertical = equal | less
        horizontal = (((equal & more) + more) ^ more) | equal
        up, down = less | (bits & ~(horizontal | more)), more & horizontal
        if up & high:
            distance += 1
        elif down & high:
            distance -= 1
            best = min(best, distance)
        up, down = (up << 1) & bits, (down << 1) & bits
        more, less = down | (bits & ~(vertical | up)), up & vertical
    return best


def whole_words(text: str, start: int, stop: int) -> bool:
    """Whether ``text[start:stop]`` neither begins nor ends within a word."""
    return not any(0 < at < len(text) and SPACED.match(text[at - 1]) and SPACED.match(text[at]) for at in (start, stop))


@lru_cache(maxsize=10_000)
def _places(item: str) -> dict[str, int]:
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    return places


class ItemFinder:
    """Finds items in texts within their error budgets."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        pieces: dict[str, list[tuple[int, int]]] = {}
        self.items, self.budgets = items, [int(len(text) * error_rate) for _, text in items]
        for n, ((_, text), budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:stop], []).append((n, start))
        self.found = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.found.add_word(piece, (len(piece), uses))
        self.found.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Smallest distance by item, for the items that ``text`` holds."""
        distances: dict[int, int] = {}
        seen = set()
        for end, (length, uses) in self.found.iter(text):
            for n, offset in uses:
                item, budget = self.items[n][1], self.budgets[n]
                start = end + 1 - length - offset
                # Hits that lie within the budget of each other share one comparison.
                place = (n, start // (budget + 1))
                if place in seen or distances.get(n) == 0:
                    continue
                seen.add(place)
                if start >= 0 and text.startswith(item, start):
                    distance = 0 if whole_words(text, start, start + len(item)) else 1
                else:
                    distance = edit_distance_within(item, text[max(0, start - 2 * budget):start + len(item) + 2 * budget])
                if distance <= budget:
                    distances[n] = min(distance, distances.get(n, distance))
        return distances


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, *, error_rate: float = ERROR_RATE) -> DataFrame:
    """doc_id, item_id and distance for every item of ``benchmark`` (item_id, text) in a document.

    Case and the kind of white space don't matter.  An item may take ``error_rate`` edits per character,
    rounded down.  Missing and blank items are not searched for.  A missing text holds no items.  Repeated documents are
    reported each, repeated items once.  Items are searched for in blocks of bounded size, each in one
    pass over all documents.
    """
    items = (benchmark.select("item_id", plain(F.col("text")).alias("text"))
             .where(F.length("text") > 0).distinct())
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) or 1
    texts = documents.select("doc_id", plain(F.col("text")).alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        here = _search(texts, sorted((tuple(r) for r in rows), key=repr), error_rate)
        found = here if found is None else found.union(here)
    return found


def _search(texts: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(shared.value, error_rate) if shared.value else None
        for batch in batches if finder else ():
            rows = [(doc_id, finder.items[n][0], distance)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for n, distance in finder.search(text.as_py()).items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "item_id", "distance"])

    return texts.mapInArrow(search, "doc_id long, item_id long, distance long")


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found.  Rows without a doc_id stay.

    Items of any length count: if "yes" is one, all documents with the word "yes" go.
    """
    leaked = find_benchmark_items(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
