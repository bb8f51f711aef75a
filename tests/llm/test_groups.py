"""Conversation tries, vector codes and near copies against plain Python versions, on odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from spokewise.llm import near_copies, vector_codes
from spokewise.llm.conversation_trie import trie_report
from tests.llm.helpers import documents, odd_texts, prose, words_of

TURNS = "conv_id long, turn long, role string, text string, depth int, a string"


def brute_trie(rows: list[tuple], more_ids: list[int]) -> list[tuple]:
    turns = defaultdict(list, {c: [] for c in more_ids})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for conv_id in sorted(turns):
        turns[conv_id] = [t[1:] for t in sorted(turns[conv_id])]
        for d in range(len(turns[conv_id]) + 1):
            members[tuple(turns[conv_id][:d])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted(((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node],
                    saved[node], sha256(",".join(str(c) for c in ids if len(turns[c]) == len(node)).encode()).hexdigest())
                   for node, ids in members.items()), key=lambda r: r[:2])


@pytest.mark.parametrize("band_height", [1, 3, 32])
def test_trie_matches_all_prefixes(spark, band_height):
    # The chats are made up for the test.
    r = random.Random(5)
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", r.choice(["yes", "no", "why? 😀", None]), 1, "x")
            for c in range(60) for t in range(r.randint(1, 11))]
    rows += [(70, None, None, None, 1, "x"), (70, 0, "user", "yes", 1, "x"), (71, 0, "user", "yes", 1, "x"),
             (72, 3, "user", "no", 1, "x"), (72, 3, "user", "no", 1, "x"), (None, 0, "user", "lost", 1, "x"),
             *[(73, t, "user", "long " * 50, 1, "x") for t in range(40)], *[(74, t, "user", "long " * 50, 1, "x") for t in range(39)]]
    r.shuffle(rows)
    ids = spark.createDataFrame([(80,), (81,), (70,)], "conv_id long")
    got = trie_report(spark.createDataFrame(rows, TURNS), ids, band_height).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == brute_trie(rows, [80, 81, 70])


def test_trie_without_conversations_is_empty(spark):
    assert trie_report(spark.createDataFrame([], TURNS)).count() == 0


def brute_codes(rows: list[tuple]) -> list[tuple]:
    """vec_id, label, codes and error, with plain loops over whole numbers."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = -(-max(len(v) for _, v, *_ in kept) // 4)
    parts = [[[math.floor(1024 * x) for x in [*v, *[0.0] * 4 * width][p * width:(p + 1) * width]] for p in range(4)]
             for _, v, *_ in kept]
    books = [[v[p] for v in parts[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            found = defaultdict(list)
            for v in parts:
                found[nearest(v[p], book)[1]].append(v[p])
            for i, mine in found.items():
                book[i] = [sum(c) // len(mine) for c in zip(*mine)]
    return [(r[0], r[2], [nearest(v[p], books[p])[1] for p in range(4)], sum(nearest(v[p], books[p])[0] for p in range(4)))
            for r, v in zip(kept, parts)]


VECTORS = "vec_id long, embedding array<float>, label int, steps int, error string"


def test_vector_codes_match_plain_search(spark):
    r = random.Random(3)
    vectors = [[r.choice([-0.5, 0.0, 0.25]) + r.choice([0, 0, 0.001]) for _ in range(6)] for _ in range(300)]
    rows = [(i, v, r.choice([1, 2, None]), 1, "x") for i, v in enumerate(vectors)]
    rows += [(300, None, 1, 1, "x"), (301, [0.1, None], 1, 1, "x"), (302, [math.nan] * 6, 1, 1, "x"), (303, [math.inf] * 6, 1, 1, "x"),
             (304, [0.25, -0.5], None, 1, "x"), (5, vectors[5], 1, 1, "x"), (None, vectors[9], 2, 1, "x")]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, VECTORS)
    coded, _ = vector_codes.compress_vectors(table)
    want = brute_codes(rows)
    assert sorted(map(tuple, coded.collect()), key=repr) == sorted(want, key=repr)
    of_label = Counter()
    for _, label, _, error in want:
        of_label[label] += error
    report = vector_codes.code_report(table).drop("codebooks_sha256").collect()
    assert sorted(map(tuple, report), key=repr) == sorted(
        ((i, "".join(f"{c:02x}" for c in codes), error, of_label[label]) for i, label, codes, error in want), key=repr)


def test_vector_codes_of_few_or_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, 1, "x"), (2, [math.nan], 1, 1, "x")], VECTORS)
    assert vector_codes.code_report(none).count() == 0
    one = spark.createDataFrame([(7, [0.5, 3e38], None, 1, "x")], VECTORS)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.code_report(one).collect()] == [(7, "00000000", 0, 0)]


@pytest.mark.parametrize("width", [1, 5])
def test_orchard_search_finds_the_first_nearest_entry(width):
    r = np.random.default_rng(2)
    entries, points = r.integers(-9, 9, (200, width)), r.integers(-12, 12, (500, width))
    gaps = ((points[:, None] - entries[None]) ** 2).sum(2)
    code, distance = vector_codes.Codebook(entries).nearest(points)
    assert (code == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()


def brute_copies(texts: list[tuple]) -> Counter:
    sets = []
    for _, text in texts:
        w = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(texts, group) if g == h and d is not None), default=None) for g in group}
    return Counter((d, len(s), smallest[g], d == smallest[g]) for (d, _), s, g in zip(texts, sets, group))


@pytest.mark.parametrize("tile,rounds", [(1 << 18, 3), (400, 1)])
def test_near_copies_match_all_pairs(spark, monkeypatch, tile, rounds):
    monkeypatch.setattr(near_copies, "TILE_SHINGLES", tile)
    monkeypatch.setattr(near_copies, "LEADER_ROUNDS", rounds)
    r, base = random.Random(8), prose(33, 150).split()
    varied = []
    for i in range(80):
        words = list(base)
        for _ in range(r.randint(0, 7)):
            words[r.randrange(150)] = f"new{r.randrange(50)}"
        varied.append((1000 + i, " ".join(words)))
    texts = [*odd_texts(), *varied, (2000, prose(1, 120).upper()), *[(3000 + i, prose(44, 50)) for i in range(30)],
             (None, prose(9, 100)), (None, prose(9, 100) + " end")]
    got = Counter(map(tuple, near_copies.link_copies(documents(spark, texts)).collect()))
    assert got == brute_copies(texts)


def test_near_copies_of_no_documents(spark):
    assert near_copies.link_copies(documents(spark, [])).count() == 0
