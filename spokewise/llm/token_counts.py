"""Token counts of whole texts under a byte-pair vocabulary, without making the tokens.

A text starts as one symbol per character.  The adjacent pair with the best rank is merged
again and again until no pair is a known piece.  The symbols form a linked list and the pairs
wait in a heap, so a text of n characters takes O(n log n) steps.  The count is the number of
initial symbols minus the number of merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"                # how the vocabulary writes a space
CACHED_WORDS = 400_000          # counts each Python worker remembers, about 60 MB
CACHED_WORD_CHARS = 40


def load_ranks(model_path: str) -> dict[str, float]:
    """Rank of each mergeable piece of a sentencepiece BPE model; the lowest merges first.

    Only models that take texts as they are can be counted this way.  Another normalisation,
    or a piece that continues past a space, raises ValueError.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    with open(model_path, "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{model_path} changes texts before it splits them")
    model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
        raise ValueError(f"{model_path} has pieces that span words")
    return ranks


def count_tokens(word: str, ranks: dict[str, float]) -> int:
    """Tokens of ``word``.  A character that is no piece counts as its UTF-8 bytes."""
    n = len(word)
    # Symbol i covers word[i:end[i]]; end[i] is also where the next symbol starts.
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, left, stop = heappop(heap)
        right = end[left]
        if right == 0 or right >= n or end[right] != stop:
            continue            # one of the two has been merged since
        merges += 1
        end[left], end[right] = stop, 0
        if stop < n:
            before[stop] = left
            if (rank := ranks.get(word[left:end[stop]])) is not None:
                heappush(heap, (rank, left, end[stop]))
        if (previous := before[left]) >= 0 and (rank := ranks.get(word[previous:stop])) is not None:
            heappush(heap, (rank, previous, stop))
    as_bytes = sum(len(word[i].encode()) - 1 for i in range(n)
                   if end[i] == i + 1 and word[i] not in ranks)
    return n - merges + as_bytes


class WordCounts(dict):
    """Token count by word, worked out at the first request."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        count = count_tokens(word, self.ranks)
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def with_token_counts(documents: DataFrame, model_path: str, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    The count is that of the library's encoder without begin or end tokens.  Special strings
    in a text are ordinary text.  A missing or empty text has no tokens.  Repeated rows are
    counted each; other columns are ignored.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(load_ranks(model_path))
    # No piece continues past a space, so every run of spaces with the word behind it stands alone.
    words_of = re.compile(f"{SPACE}+[^{SPACE}]*").findall

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = WordCounts(ranks.value).__getitem__
        for texts in batches:
            yield pd.Series([sum(map(count, words_of(SPACE + text.replace(" ", SPACE)))) if text else 0
                             for text in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                             n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
