"""Large groups of near copies: found whole, and without meeting again and again."""

from __future__ import annotations

import random

from chargewatch.llm import shingle_join


def _shingles(text: str) -> set[tuple[str, ...]]:
    found = text.split()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def test_copies_changed_in_different_places_are_one_group(spark):
    rng = random.Random(5)
    original = [f"w{i}" for i in range(200)]  # made-up words
    texts = [" ".join(original)] * 2
    for i in range(60):
        places = rng.sample(range(200), 3 + i % 3)
        texts.append(" ".join(f"c{i}" if place in places else word for place, word in enumerate(original)))
    sets = [_shingles(text) for text in texts]
    expected = list(range(len(texts)))
    for _ in texts:  # the smallest id over links, until nothing changes
        before = list(expected)
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if 100 * len(x & y) >= 80 * len(x | y):
                    expected[i] = expected[j] = min(expected[i], expected[j])
        if before == expected:
            break
    assert 1 < len(set(expected)) < len(texts) / 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.join_similar(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_members_that_share_many_tiles_are_paired_once(spark):
    first = list(range(10))
    rows = [
        (shingle, node, before, node, 20, 100, first, *[0] * shingle_join.SIGNATURE_WORDS)
        for node in (1, 2)
        for before, shingle in enumerate(first)
    ]
    columns = ", ".join(f"{b} long" for b in shingle_join.SIGNATURE)
    schema = f"shingle long, node long, before int, component long, band long, n_shingles long, first array<long>, {columns}"
    assert shingle_join._pairs_apart(spark.createDataFrame(rows, schema), 80).collect() == [(1, 2)]


def test_pairs_decided_with_a_leader_are_not_compared_again(spark, monkeypatch):
    # Made-up texts: each two share half of their words, too little to link.
    texts = [" ".join([f"p{i // 2}w{j}" for j in range(100)] + [f"t{i}w{j}" for j in range(100)]) for i in range(20)]
    left, compare = [], shingle_join._pairs_apart

    def counted(mixed, percent):
        left.append(mixed.count())
        return compare(mixed, percent)

    monkeypatch.setattr(shingle_join, "_pairs_apart", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.doc_id == r.component_id for r in shingle_join.join_similar(docs).collect())
    assert left == [0]
