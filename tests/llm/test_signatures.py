"""Signatures tell long texts apart that share much, but too little to link."""

from __future__ import annotations

import numpy as np

from chargewatch.llm import shingle_join


def test_few_pairs_of_long_texts_below_the_limit_are_compared(spark):
    random = np.random.default_rng(5)
    shared = random.integers(0, 2**63, 820, dtype=np.uint64)
    # Each two sets of 1000 have 820 shingles of 1180 in common: 69 %.
    sets = [np.concatenate([shared, random.integers(0, 2**63, 180, dtype=np.uint64)]) for _ in range(12)]
    bits = shingle_join._short_signatures(np.concatenate(sets), np.full(12, 1000)).view(np.int64)
    columns = ", ".join(f"{name} long" for name in shingle_join.SIGNATURE)
    texts = spark.createDataFrame([(i, 1000, *row) for i, row in enumerate(bits.tolist())], f"id long, n_shingles long, {columns}")
    pairs = texts.alias("x").crossJoin(texts.alias("y")).where("x.id < y.id")
    assert pairs.count() == 66
    assert pairs.where(shingle_join._may_overlap(80, "x", "y")).count() < 10
