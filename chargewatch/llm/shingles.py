"""Sets of word n-grams as sorted arrays of hashes, for many texts at once."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chargewatch.llm.blocks import mix

PIECE = 1 << 18  # bytes hashed together
LONGEST = 4096  # longer words are hashed one by one
_BASE = 0x9E3779B97F4A7C15
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

# A-Z count as a-z.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for one piece and its margin."""
    n = PIECE + LONGEST
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word, whatever stands around it and in whichever case."""
    (up, down), sizes = _powers(), end - begin
    hashes = np.empty(len(begin), dtype=np.uint64)
    places = range(0, len(raw) + PIECE, PIECE)
    for at, (i, j) in zip(places, pairwise(np.searchsorted(begin, places)), strict=False):
        part = raw[at : at + PIECE + LONGEST]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], dtype=np.uint64, out=sums[1:])
        a, b = begin[i:j] - at, np.minimum(end[i:j] - at, len(part))
        hashes[i:j] = (sums[b] - sums[a]) * down[a]
    for i in np.flatnonzero(sizes > LONGEST):
        hashes[i] = xxhash.xxh64_intdigest(raw[begin[i] : end[i]].tobytes().lower())
    return mix(hashes + sizes.astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and the edges between them; a null text has none."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many words end with each text."""
    raw, edges = text_bytes(texts)
    word, edge = np.zeros(len(raw) + 2, dtype=bool), np.zeros(len(raw) + 1, dtype=bool)
    # All but blanks and 9 to 13, with numbers below 9 wrapping around.
    word[1:-1], edge[edges] = (raw != 32) & (raw - np.uint8(9) > 4), True
    inner = word[1:-1]
    begin = np.flatnonzero(inner & (~word[:-2] | edge[:-1]))
    end = np.flatnonzero(inner & (~word[2:] | edge[1:])) + 1
    return word_hashes(raw, begin, end), np.searchsorted(begin, edges[1:])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text's word n-grams, sorted, one text after the other, and where each text's end.

    Words are what ASCII white space separates, with A-Z in lower case.  A text
    with fewer than ``size`` words has one shingle of all of them; one without
    words, or null, has none.
    """
    hashes, last = _words(texts)
    n_words = np.diff(last, prepend=0)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    ends = np.cumsum(n)
    first, begins = last - n_words, ends - n
    start = np.arange(n.sum()) + np.repeat(first - begins, n)  # the first word of each shingle
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    total = np.full(len(start), size, dtype=np.uint64)
    for i in range(size):
        total += padded[start + i] * _FACTORS[i]
    for width in range(1, size):
        short = np.flatnonzero(n_words == width)
        total[begins[short]] = width + sum(hashes[first[short] + i] * _FACTORS[i] for i in range(width))
    found = mix(total)
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        found[a:b].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    new[begins[n > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[ends]
