"""Remove every long string that occurs more than once in a corpus.

This is the part of a suffix array that deduplication needs: suffixes are
ordered only through their first ``length`` bytes, most significant digit
first, and groups that are still together then are exactly the repeated
strings.  Digits are large, and a suffix that is alone in its group leaves at
once, so most of the corpus leaves after the first pass:

1. Each string of ``length`` bytes is represented by its anchor, the 40-byte
   piece in it with the smallest hash.  Equal strings have equal anchors, and
   neighbouring strings mostly share one, so there is one row for every run of
   strings (80 on average).  Its first digit is the anchor's hash and its
   second the hash of all bytes that the run covers.  A run whose bytes occur
   twice is repeated throughout; one whose anchor is alone is not.
2. Only where equal anchors stand in different surroundings, at the ends of
   copied passages, a run is cut into blocks of up to 16 strings.  The bytes
   that all strings of a block share are its next digit.  Blocks that are
   alone leave; in the others the few remaining bytes of each string decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewatch.llm.blocks import mix, text_blocks
from chargewatch.llm.staging import Workspace

ANCHOR = 40
BLOCK_BYTES = 4 << 20
# Longer texts are scanned piece by piece.
PIECE = 1 << 19
STRINGS = 16  # in a block

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for one piece and its margin."""
    n = PIECE + 4096
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class _Hashed:
    """Hashes of any stretch of some bytes, equal for equal content wherever it stands."""

    def __init__(self, raw: np.ndarray):
        up, self.down = _powers()
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], dtype=np.uint64, out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position on."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])

    def stretches(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64))


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value in every window, the leftmost of equals."""
    place_bits = np.uint64(24)
    keys = (values >> place_bits << place_bits) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        keys = np.minimum(keys[:-step], keys[step:])
        done += step
    return (keys & np.uint64((1 << 24) - 1)).astype(np.int64)


def _runs(raw: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash and content hash of each run of strings with one anchor, and where it is.

    The place packs the first start, the starts after it and the distance to
    the anchor, which are both shorter than a string.
    """
    for at in range(0, len(raw) - length + 1, PIECE):
        hashed = _Hashed(raw[at : at + PIECE + length - 1])
        pieces = hashed.windows(ANCHOR)
        anchors = _leftmost_least(pieces, length - ANCHOR + 1)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        anchor = anchors[first]
        content = hashed.stretches(first, last + length) ^ mix((anchor - first).astype(np.uint64))
        yield pieces[anchor], content, (first + at) << 20 | (last - first) << 10 | anchor - first


def _scan(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            out, keys = [], []
            for key, text in zip(block.column("text_key").to_pylist(), block.column("text"), strict=True):
                if key in seen or not text.is_valid:
                    continue  # copies are found by their key
                seen.add(key)
                for found in _runs(np.frombuffer(text.as_buffer(), np.uint8), length):
                    out.append(found)
                    keys.append(np.full(len(found[0]), key, dtype=np.int64))
            if len(seen) > 1_000_000:
                seen.clear()
            if out:
                anchor, content, place = map(np.concatenate, zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), np.concatenate(keys), place)],
                    names=["anchor", "content", "text_key", "run"],
                )

    return run


def _blocks(raw: np.ndarray, place: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut a run into blocks of strings at fixed distances from its anchor.

    For each block: the hash of the bytes that all its strings share, its
    first start, the first and last string that belong to the run, and the
    bytes before and after the shared ones.
    """
    first, more, ahead = place >> 20, place >> 10 & 1023, place & 1023
    last, anchor = first + more, first + ahead
    highest = anchor - STRINGS * np.arange((anchor - last) // STRINGS, ahead // STRINGS + 1)
    lowest = highest - (STRINGS - 1)
    cores = _Hashed(raw[first : last + length]).stretches(highest - first, lowest + length - first)
    margin = np.arange(STRINGS - 1)
    around = np.concatenate([lowest[:, None] + margin, lowest[:, None] + length + margin], axis=1)
    # Places outside the text belong to no string of the run.
    around = raw[around.clip(0, len(raw) - 1)]
    return cores, lowest, np.maximum(first - lowest, 0), np.minimum(last - lowest, STRINGS - 1), around


def _cut_runs(length: int):
    """The blocks of the runs asked for; copies, which meet in one task, are read once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            out, keys = [], []
            for key, text, places in zip(block.column("text_key").to_pylist(), block.column("text"), block.column("runs"), strict=True):
                if key in seen:
                    continue
                seen.add(key)
                raw = np.frombuffer(text.as_buffer(), np.uint8)
                for place in places.values.to_pylist():
                    out.append(_blocks(raw, place, length))
                    keys.append(np.full(len(out[-1][0]), key, dtype=np.int64))
            if out:
                cores, lowest, low, high, around = map(np.concatenate, zip(*out, strict=True))
                width = around.shape[1]
                offsets = pa.py_buffer((np.arange(len(cores) + 1) * width).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(cores.view(np.int64)),
                        pa.array(np.concatenate(keys)),
                        pa.array(lowest),
                        pa.array((low * STRINGS + high).astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(cores), [None, offsets, pa.py_buffer(around.tobytes())]),
                    ],
                    names=["core", "text_key", "start", "members", "around"],
                )

    return run


def _repeated_in_blocks(blocks: DataFrame, length: int) -> DataFrame:
    """The stretches that repeated strings of these blocks cover."""
    shared = blocks.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("core"))).where("n > 1")
    strings = shared.withColumn(
        "nth", F.explode(F.sequence(F.floor(F.col("members") / STRINGS).cast("int"), F.col("members") % STRINGS))
    )
    # With the shared bytes equal, the bytes before and after them tell strings apart.
    strings = strings.withColumn("own", F.expr(f"substring(around, nth + 1, {STRINGS - 1})"))
    same = F.count(F.lit(1)).over(Window.partitionBy("core", "nth", "own"))
    repeated = strings.select("core", "text_key", "start", "nth", same.alias("n")).where("n > 1")
    # Strings of one block overlap, so the first and the last cover all between them.
    ends = repeated.groupBy("core", "text_key", "start").agg(F.min("nth").alias("low"), F.max("nth").alias("high"))
    return ends.select(
        "text_key", (F.col("start") + F.col("low")).alias("begin"), (F.col("start") + F.col("high") + length).alias("end")
    )


def repeated_spans(docs: DataFrame, length: int, work: Workspace) -> DataFrame:
    """``text_key, spans``: for each text the (begin, end) stretches that consist of repeated strings.

    ``docs`` has ``text`` and ``text_key``, one key for each distinct text.
    """
    runs = docs.select("text_key", "text").mapInArrow(_scan(length), "anchor long, content long, text_key long, run long")
    same, around = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    grouped = runs.withColumns(
        {
            "copies": F.count(F.lit(1)).over(same),
            "nth": F.row_number().over(same.orderBy("text_key", "run")),
            "low": F.min("content").over(around),
            "high": F.max("content").over(around),
        }
    )
    repeated = F.col("copies") > 1
    # Of equal runs, one is enough to compare with others.
    unclear = (F.col("low") != F.col("high")) & (F.col("nth") == 1)
    runs = work.save(
        grouped.where(repeated | unclear).select("text_key", "run", repeated.alias("repeated"), unclear.alias("unclear")),
        "runs",
    )
    wanted = runs.where("unclear").groupBy("text_key").agg(F.collect_set("run").alias("runs"))
    texts = docs.select("text_key", "text").join(wanted, "text_key").select("text_key", "text", "runs")
    blocks = texts.mapInArrow(_cut_runs(length), "core long, text_key long, start long, members int, around binary")
    first = F.shiftright("run", 20)
    spans = runs.where("repeated").select(
        "text_key", first.alias("begin"), (first + F.shiftright("run", 10).bitwiseAND(1023) + length).alias("end")
    )
    spans = spans.union(_repeated_in_blocks(blocks, length))
    # A text has no more spans than bytes.
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def _merge(spans: np.ndarray) -> np.ndarray:
    """Sorted, disjoint stretches that cover the same bytes; touching ones are joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.column_stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]])


def _widen(raw: bytes, spans: np.ndarray) -> np.ndarray:
    """The spans with every UTF-8 character that they cut taken in whole."""

    def inside(i: int) -> bool:
        return 0 < i < len(raw) and raw[i] & 0xC0 == 0x80

    out = []
    for begin, end in spans.tolist():
        while inside(begin):
            begin -= 1
        while inside(end):
            end += 1
        out.append((begin, end))
    return _merge(np.array(out))


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, text_column: str = "text", whole_characters: bool = False
) -> DataFrame:
    """Add ``kept``, ``n_bytes``, ``n_removed`` and ``removed_spans`` to every document.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts anywhere else, in the same text or another; all strings are judged
    on the texts as given.  ``kept`` holds the bytes left, in order; a cut may
    fall inside a character, unless ``whole_characters`` asks to remove such a
    character whole.  A null text counts as empty.  Of copies nothing
    is left, repeated rows included, if they are long enough.  The added
    columns replace ones of the same name.
    """
    if not ANCHOR < length <= ANCHOR + 1023:
        raise ValueError(f"length must be from {ANCHOR + 1} to {ANCHOR + 1023} bytes")
    work = Workspace(docs.sparkSession, "repeated-strings")
    docs = docs.drop("kept", "n_bytes", "n_removed", "removed_spans")
    names, inner = docs.columns, [f"c{i}" for i in range(len(docs.columns))]
    text = inner[names.index(text_column)]
    source = docs.toDF(*inner)
    keyed = source.withColumn("text_key", F.xxhash64(F.col(text), F.length(text)))
    spans = repeated_spans(keyed.select("text_key", F.col(text).alias("text")), length, work)
    copied = keyed.where(F.octet_length(text) >= length).groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = spans.join(copied.select("text_key", F.lit(True).alias("copied")), "text_key", "full")
    joined = keyed.join(found, "text_key", "left").select(*inner, "copied", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES):
            kept, sizes, removed, cut = [], [], [], []
            for value, whole, spans in zip(block.column(text), block.column("copied").to_pylist(), block.column("spans"), strict=True):
                raw = value.as_buffer().to_pybytes() if value.is_valid else b""
                merged = np.zeros((0, 2), np.int64)
                if whole:
                    merged = np.array([[0, len(raw)]])
                elif spans.is_valid and len(spans.values):
                    merged = _merge(np.column_stack([spans.values.field(i).to_numpy() for i in range(2)]))
                    merged = _widen(raw, merged) if whole_characters else merged
                edges = [0, *merged.ravel().tolist(), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                cut.append([{"begin": a, "end": b} for a, b in merged.tolist()])
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(name) for name in inner),
                    pa.array(kept, type=pa.binary()),
                    pa.array(sizes, type=pa.int64()),
                    pa.array(removed, type=pa.int64()),
                    pa.array(cut, type=pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                ],
                names=[*inner, "kept", "n_bytes", "n_removed", "removed_spans"],
            )

    added = StructType.fromDDL("kept binary, n_bytes long, n_removed long, removed_spans array<struct<begin:long,end:long>>")
    result = joined.mapInArrow(run, StructType([*source.schema.fields, *added.fields]))
    return result.toDF(*names, *added.names)
