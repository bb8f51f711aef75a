"""Near duplicates, source mix, token counts, token files, chat examples and revisits."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from spokewise.llm import mixing, near_duplicates, token_files
from spokewise.llm.chat import conversation_digests, reply_examples
from spokewise.llm.revisits import resolve_revisits
from spokewise.llm.token_counts import with_token_counts
from tests.llm.helpers import documents, odd_texts, prose, words_of


def brute_links(texts: list[tuple]) -> list[tuple]:
    """doc_id, smallest doc_id of the class and number of links, by comparing all pairs."""
    sets = []
    for _, text in texts:
        w = words_of(text)
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    parent, links = list(range(len(texts))), [0] * len(texts)

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                links[a], links[b], parent[top(a)] = links[a] + 1, links[b] + 1, top(b)
    classes = defaultdict(list)
    for i, (doc_id, _) in enumerate(texts):
        classes[top(i)].append(doc_id)
    return [(doc_id, min((d for d in classes[top(i)] if d is not None), default=None), links[i])
            for i, (doc_id, _) in enumerate(texts)]


def varied_copies(n: int) -> list[tuple]:
    """Copies of one text, each with up to ten words changed."""
    r, base = random.Random(8), prose(33, 150).split()
    copies = []
    for i in range(n):
        words = list(base)
        for _ in range(r.randint(0, 10)):
            words[r.randrange(150)] = f"new{r.randrange(50)}"
        copies.append((1000 + i, " ".join(words)))
    return copies


@pytest.mark.parametrize("tile", [256, 16])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    texts = [*odd_texts(), *varied_copies(70), *[(2000 + i, prose(44, 50)) for i in range(30)]]
    table = documents(spark, texts)
    rows = [tuple(r) for r in near_duplicates.near_duplicates(table).collect()]
    assert Counter(rows) == Counter(brute_links(texts))


def test_one_row_of_each_class_stays(spark):
    lost = [(None, prose(55, 80)), (None, prose(55, 80) + " end"), (None, prose(33, 150)), (3000, prose(34, 60)), (3000, prose(35, 60))]
    texts = [*odd_texts(), *varied_copies(20), *lost]
    table = documents(spark, texts)
    assert Counter(map(tuple, near_duplicates.near_duplicates(table).collect())) == Counter(brute_links(texts))
    kept = near_duplicates.without_near_duplicates(table)
    assert kept.columns == table.columns
    rows = Counter((r.doc_id, r.text) for r in kept.collect())
    # One of the two rows that lack a doc_id and resemble each other stays, whichever it is.
    assert sum(rows.pop(t, 0) for t in lost[:2]) == 1
    leaders = {row for row, (doc_id, class_id, _) in zip(texts, brute_links(texts)) if doc_id == class_id}
    assert rows == Counter(leaders - set(lost[:2]))


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0
    assert near_duplicates.without_near_duplicates(documents(spark, [])).count() == 0


def brute_targets(sizes: dict) -> dict:
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, free, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]]:
        target |= {s: 2 * sizes[s] for s in over}
        free -= set(over)
        left -= sum(2 * sizes[s] for s in over)
    return target | {s: left * weight[s] / sum(weight[x] for x in free) for s in free}


def test_mix_meets_targets(spark):
    texts = [*odd_texts(), *[(100 + i, prose(i, 40 + 7 * i)) for i in range(60)]]
    table = documents(spark, texts)
    sizes = defaultdict(int)
    for r in table.collect():
        sizes[r.source] += len(words_of(r.text))
    rows = mixing.words_taken(table).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((i, len(words_of(t))) for i, t in texts)
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source_size] += r.taken
    for source, target in brute_targets(sizes).items():
        assert abs(taken[sizes[source]] - target) <= 1
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.words_taken(table.repartition(5)).collect()))


def test_very_small_sources_reach_their_targets(spark):
    rows = [(0, "word " * 1_000_000, "large")] + [(i, prose(i, 20 if i % 2 else 150), f"site {i}") for i in range(1, 61)]
    taken = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(taken) == 61
    assert all(abs(r.taken - r.target) <= 1 for r in taken)
    assert all(r.taken == 2 * r["size"] for r in taken if r.doc_id)


def test_mixed_documents_are_whole(spark):
    texts = [*odd_texts(), *[(100 + i, prose(i, 300)) for i in range(20)]]
    table = documents(spark, texts)
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    rows = mixed.collect()
    assert {(r.doc_id, r.text) for r in rows} <= set(texts)
    mixed_words = sum(len(words_of(r.text)) for r in rows)
    taken = sum(r.taken for r in mixing.words_taken(table).collect())
    # Only the documents at which sources stop are rounded, to all or nothing.
    longest = defaultdict(int)
    for r in table.collect():
        longest[r.source] = max(longest[r.source], len(words_of(r.text)))
    assert abs(mixed_words - taken) <= sum(longest.values()) / 2
    assert mixing.words_taken(documents(spark, [])).count() == 0
    assert mixing.mixed_documents(documents(spark, [(1, None)])).count() == 0


def test_schedule_keeps_to_the_shares(spark):
    sources = spark.createDataFrame([(1, 6e6), (2, 3e6), (3, 1e6)], "source_no int, target double")
    slots = sorted(map(tuple, mixing.schedule(sources).collect()))
    seen = Counter()
    for slot, source, rank in slots:
        assert rank == seen[source]
        seen[source] += 1
        if slot % 997 == 0:
            assert all(abs(seen[s] - share * (slot + 1)) < 12 for s, share in ((1, .6), (2, .3), (3, .1)))


# Strings that mean something to tokenizers and chat formats, made up for the tests.
CONTROL_TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|> <\\\\/s> [\\INST]", "<|endoftext|>",
                 "\\", "<", "a\n", "\nb"]


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(4)
    texts = [*odd_texts(), *[(100 + i, t) for i, t in enumerate(CONTROL_TEXTS)],
             *[(200 + i, "".join(r.choice("ab  \n▁é漢😀the ing") for _ in range(50))) for i in range(100)]]
    rows = with_token_counts(documents(spark, texts), path, 4096).collect()
    expected = Counter()
    for i, t in texts:
        n = len(library.encode(t or ""))
        expected[(i, len((t or "").encode()), n, n > 4096)] += 1
    assert Counter(map(tuple, rows)) == expected


def test_token_files_round_trip(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BATCH_SEQUENCES", 4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*odd_texts(), *[(100 + i, t) for i, t in enumerate(CONTROL_TEXTS)],
             (200, "a  b   c \n d \t  e "), (201, "x" * 3000 + " y" * 3000)]
    files = token_files.write_token_files(documents(spark, texts), path, token_files.new_folder(spark))
    expected, start = [], 0
    for i, t in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")):
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        expected.append((i, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(files).collect()), key=lambda r: r[1]) == expected
    assert token_files.tokenized_documents(documents(spark, []), path).count() == 0

    stream = [library.encode(t or "", add_special_tokens=False).ids + [0]
              for _, t in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))]
    stream, place = np.concatenate(stream), 0
    for r in files.orderBy("part").collect():
        file, n = token_files.open_sequences(r.path.removeprefix("file://")), -(-r.n_ids // token_files.SEQUENCE_IDS)
        for i in reversed(range(n)):
            ids, mask = token_files.read_sequence(file, i)
            start = place + i * token_files.SEQUENCE_IDS
            here = stream[start:min(start + token_files.SEQUENCE_IDS, place + r.n_ids)]
            assert (ids[:len(here)] == here).all() and mask.true_count == len(here)
        with pytest.raises(IndexError):
            token_files.read_sequence(file, n)
        place += r.n_ids
    assert place == len(stream)


def test_conversations_round_trip(spark):
    r = random.Random(6)
    rows = [(7, 0, "user", "repeated", 1), (7, 0, "user", "repeated", 1), (8, None, None, None, 1), (None, 1, "assistant", "x", 1)]
    for conv in range(20, 50):
        rows += [(conv, t, r.choice(["user", "assistant", "system"]), r.choice(CONTROL_TEXTS + [None, "", prose(t, 9)]), 1)
                 for t in range(r.randint(1, 9))]
    table = spark.createDataFrame(r.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, n_turns int")
    examples = reply_examples(table)
    got = {d.conv_id: d for d in conversation_digests(examples).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")):
        turns[conv].append((role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, said in turns.items():
        replies = "".join(text for role, text in said if role == "assistant")
        assert got[conv][1:5] == (len(said), sha("".join(f"{a}\n{b}\n" for a, b in said)), len(replies), sha(replies))
    assert len(got) == len(turns)
    replies = sum(role == "assistant" for said in turns.values() for role, _ in said)
    assert examples.where("loss_length > 0 OR n_turns = 1").count() <= examples.count() <= replies + len(turns)
    assert conversation_digests(reply_examples(table.where("false"))).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    from datetime import datetime, timedelta

    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    url = "http://www.Ex.com:80/a/?utm_source=f&b=2&a=1#top"
    rows = [(1, "https://ex.com/a?a=1&b=2", day(0), 200, {"etag": '"1"', "content-length": "9", "x": "old"}, "first"),
            (2, url, day(1), 304, {"etag": 'W/"1"', "content-length": "0", "x": "new"}, None),
            (3, url, day(200), 304, {}, None),
            (4, url, day(201), 200, {"etag": '"2"'}, "second"),
            (5, url, day(202), 304, {"etag": '"1"'}, None),
            (6, url, day(203), 304, {"etag": '"2"'}, None),
            (7, "http://other.org", day(5), 304, {"etag": '"1"'}, None),
            (11, "https://code.org/f?ref=main", day(1), 200, {}, "main"), (12, "https://code.org/f?ref=old", day(2), 304, {}, None),
            (8, None, day(5), 304, None, None), (9, url, None, 304, None, None), (10, url, day(300), 404, None, "gone"),
            (6, url, day(203), 304, {"etag": '"2"'}, None)]
    table = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, "
                                        "headers map<string,string>, payload string")
    got = resolve_revisits(table).collect()
    assert sorted((r.record_id, r.outcome, r.response_id, r.payload) for r in got) == [
        (2, "resolved", 1, "first"), (3, "resolved", 1, "first"), (5, "changed", 4, None),
        (6, "resolved", 4, "second"), (6, "resolved", 4, "second"),
        (7, "no response", None, None), (8, "no response", None, None), (9, "no response", None, None), (12, "no response", None, None)]
    merged = next(r.headers for r in got if r.record_id == 2)
    assert merged == {"etag": 'W/"1"', "content-length": "9", "x": "new"}
    assert resolve_revisits(table.where("false")).count() == 0
