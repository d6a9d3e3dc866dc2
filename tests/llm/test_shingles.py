"""Shingling whole blocks of texts, against plain sets of word tuples."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from chargewatch.llm.shingles import LONGEST, PIECE, shingle_sets


def plain(text: str | None, size: int) -> frozenset:
    found = (text or "").encode().lower().split()
    width = min(size, len(found))
    return frozenset(tuple(found[i : i + width]) for i in range(len(found) - width + 1)) if found else frozenset()


def test_equal_sets_have_equal_arrays():
    rng = random.Random(11)
    # Made-up texts: odd white space, words longer than a hashed margin, a text longer than a piece.
    long_word, body = "ab" * LONGEST, " ".join(rng.choices(["Un", "dos", "très", "四"], k=PIECE // 3))
    texts = [
        None, "", " \n\t ", "a", " A\x0b", "a b c", "A  b\tC ", "a b c a b c a b c", f"x {long_word} y z w v",
        f"X\n{long_word.upper()} y z w v", f"{long_word} y", body, "  " + body.replace(" ", "\r\n"), "a b c", "a\x1cb c",
    ]
    whole = pa.array([*texts, *reversed(texts)])
    for size in (1, 3, 5):
        for part in (whole, whole.slice(4, 9), whole.slice(0, 3), whole.slice(0, 0)):
            found, ends = shingle_sets(part, size)
            seen: dict[bytes, frozenset] = {}
            for text, begin, end in zip(part.to_pylist(), [0, *ends], ends):
                own, want = found[begin:end], plain(text, size)
                assert len(own) == len(want) and (own[1:] > own[:-1]).all()
                assert seen.setdefault(own.tobytes(), want) == want
            assert len(set(seen.values())) == len(seen)
            assert len(np.unique(found)) == len(frozenset().union(*seen.values()))
