"""Encode texts as SentencePiece ids and decode them, with very long texts spread over many tasks.

A text of up to two chunks is encoded at once.  A longer one is cut into
chunks of equal length, wherever the cuts fall, and solved as a parallel scan
over max-plus matrices:

1. A cut's state is the piece that holds the character before it.  For each
   chunk, a task finds which states at its left cut lead to which states at its
   right one.
2. Those transfers are combined associatively, from both ends of the text,
   which leaves one state for each cut.
3. Each chunk is then encoded on its own between its two states.

The vocabulary merges pairs, so a path has weight 0 if merging would leave it as
it is and minus infinity otherwise.  Transfers list the entries that are 0.
Exactly one path through a text has weight 0, because any part of an encoding
is itself the encoding of the text that it covers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.llm.blocks import text_blocks
from chargewatch.llm.staging import Workspace

BLOCK_BYTES = 1 << 20
CHUNK_CHARS = 1 << 14
DECODED_IDS = 1 << 16  # ids handed to the decoder at once
EDGE = (0, 0)  # the state at both ends of a text

# No piece has a blank after another character, so pieces always end here.
_PIECE_END = re.compile("(?<=[^ ▁])[ ▁]")

State = tuple[int, int]  # characters of a piece before and after the cut
Transfer = set[tuple[State, State]]


class PieceModel:
    """A SentencePiece vocabulary of merged pairs, also for text from the middle of a document."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        # The processor puts a blank before a text.  A line break is no part of
        # any piece, so with one in front the text itself is encoded as it is.
        self.lead = self.processor.encode("\n")

    @cached_property
    def vocabulary(self) -> set[str]:
        """All pieces that merging can give."""
        model = self.processor
        special = (model.is_unknown, model.is_control, model.is_unused, model.is_byte)
        ids = (i for i in range(model.get_piece_size()) if not any(is_kind(i) for is_kind in special))
        return {model.id_to_piece(i).replace("▁", " ") for i in ids}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.vocabulary))

    @cached_property
    def continuation_ids(self) -> set[int]:
        """Ids of single bytes that stand inside a character."""
        return {self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x80, 0xC0)}

    def encode_inner(self, text: str) -> list[int]:
        return self.processor.encode("\n" + text)[len(self.lead) :]

    def decode(self, ids: np.ndarray) -> str:
        parts, start = [], 0
        while start < len(ids):
            stop = min(start + DECODED_IDS, len(ids))
            while stop < len(ids) and int(ids[stop]) in self.continuation_ids:
                stop += 1
            part = ids[start:stop].tolist()
            parts.append(self.processor.decode(self.lead + part)[1:] if start else self.processor.decode(part))
            start = stop
        return "".join(parts)

    def states(self, text: str, cut: int) -> dict[State, list[int]]:
        """Pieces that hold the character before the cut, with their ids."""
        found = {}
        for start in range(max(0, cut - self.longest), cut):
            for stop in range(cut, min(len(text), start + self.longest) + 1):
                piece = text[start:stop]
                if len(piece) == 1 or piece.replace("▁", " ") in self.vocabulary:
                    found[cut - start, stop - cut] = self.encode_inner(piece)
        return found

    def transfer(self, before: str, chunk: str, after: str) -> Transfer:
        """The pairs of states at a chunk's two cuts that one encoding joins."""
        text, left, right = before + chunk + after, len(before), len(before) + len(chunk)
        entries = self.states(text, left) if before else {EDGE: []}
        exits = self.states(text, right) if after else {EDGE: []}

        def joined(start: int, stop: int, first: list[int], last: list[int]) -> bool:
            ids = self.encode_inner(text[start:stop])
            return ids[: len(first)] == first and ids[len(ids) - len(last) :] == last

        ends = _PIECE_END.search(text, left + self.longest, right - self.longest)
        if ends is None:
            return {
                (u, v)
                for u, first in entries.items()
                for v, last in exits.items()
                if joined(left - u[0], right + v[1], first, last)
            }
        # A certain end of a piece makes the two cuts independent of each other.
        near_left, near_right = ends.start(), self._last_end(text, ends.start(), right - self.longest)
        heads = [u for u, first in entries.items() if joined(left - u[0], near_left, first, [])]
        tails = [v for v, last in exits.items() if joined(near_right, right + v[1], [], last)]
        return {(u, v) for u in heads for v in tails}

    @staticmethod
    def _last_end(text: str, first: int, limit: int) -> int:
        """The last certain end of a piece from ``first`` on, looking back in growing steps."""
        width = 64
        while limit - width > first:
            found = [m.start() for m in _PIECE_END.finditer(text, limit - width, limit)]
            if found:
                return found[-1]
            width *= 4
        return [m.start() for m in _PIECE_END.finditer(text, first, limit)][-1]


def combine(first: Transfer, second: Transfer) -> Transfer:
    """The transfer of two neighbouring stretches of text: an associative product."""
    onward: dict[State, list[State]] = {}
    for u, v in second:
        onward.setdefault(u, []).append(v)
    return {(u, w) for u, v in first for w in onward.get(v, [])}


def cut_states(transfers: list[Transfer]) -> list[State]:
    """The states at all cuts of a text, its two ends included."""
    from_start = [{v for _, v in t} for t in accumulate(transfers, combine)]
    to_end = [{u for u, _ in t} for t in accumulate(reversed(transfers), lambda later, t: combine(t, later))]
    inner = [a & b for a, b in zip(from_start[:-1], to_end[-2::-1], strict=True)]
    if any(len(states) != 1 for states in inner):
        raise ValueError("the vocabulary does not give this text exactly one encoding")
    return [EDGE, *(states.pop() for states in inner), EDGE]


def _id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def _encode_whole(model_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            ids = [_id_bytes(model.processor.encode(text)) for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(ids, type=pa.binary())], names=["doc_id", "token_ids"]
            )

    return run


def _cut(
    model_file: str, chunk_chars: int, id_type: pa.DataType
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chunks of long texts, with as much text around them as one piece can hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around, part, nth = PieceModel(model_file).longest, TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            for doc_id, text in zip(block.column("doc_id"), block.column("text"), strict=True):
                text = " " + text.as_py()  # as the vocabulary wants it
                count = len(text) // chunk_chars
                for chunk in range(count):
                    start = chunk * chunk_chars
                    stop = start + chunk_chars if chunk < count - 1 else len(text)
                    row = {
                        "doc_id": [doc_id.as_py()],
                        "text_key": [(part << 33) + nth],
                        "chunk": [chunk],
                        "before": [text[max(0, start - around) : start]],
                        "text": [text[start:stop]],
                        "after": [text[stop : stop + around]],
                    }
                    types = [id_type, pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, type=t) for values, t in zip(row.values(), types, strict=True)],
                        names=list(row),
                    )
                nth += 1

    return run


def _transfers(model_file: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = PieceModel(model_file)
        for frame in frames:
            found = [model.transfer(*row) for row in zip(frame["before"], frame["text"], frame["after"], strict=True)]
            flat = [[[*u, *v] for u, v in sorted(transfer)] for transfer in found]
            yield pd.DataFrame({"text_key": frame["text_key"], "chunk": frame["chunk"], "transfer": flat})

    return run


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk of one text: characters that belong to the piece before it, and those it takes from the next."""
    rows = rows.sort_values("chunk")
    states = cut_states([{((a, b), (c, d)) for a, b, c, d in transfer} for transfer in rows["transfer"]])
    ahead = [state[1] for state in states]
    return pd.DataFrame({"text_key": rows["text_key"], "chunk": rows["chunk"], "skip": ahead[:-1], "extra": ahead[1:]})


def _encode_chunks(model_file: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = PieceModel(model_file)
        for frame in frames:
            texts = [
                (text + after[:extra])[skip:]
                for text, after, skip, extra in zip(
                    frame["text"], frame["after"], frame["skip"], frame["extra"], strict=True
                )
            ]
            ids = [_id_bytes(model.encode_inner(text)) for text in texts]
            yield frame[["doc_id", "text_key", "chunk"]].assign(ids=ids)

    return run


def encode(
    docs: DataFrame,
    model_file: str,
    chunk_chars: int = CHUNK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, token_ids``: each text's ids as little-endian unsigned 32-bit numbers.

    They equal what the SentencePiece library gives for the whole text.
    ``model_file`` is a vocabulary of merged pairs in which blanks only begin
    pieces.  A null or empty text has no ids.  Repeated rows and repeated or
    null document ids stay separate rows, an empty table gives no rows, and
    other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "pieces")
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    long = F.length("text") + 1 >= 2 * chunk_chars
    whole = source.where(~long).mapInArrow(_encode_whole(model_file), f"doc_id {id_type}, token_ids binary")

    arrow_id = source.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    chunks = source.where(long).mapInArrow(
        _cut(model_file, chunk_chars, arrow_id),
        f"doc_id {id_type}, text_key long, chunk int, before string, text string, after string",
    )
    # Stored, so that a text keeps its key and its chunks are read by many tasks.
    chunks = work.save(chunks.repartition("text_key", "chunk"), "chunks")
    transfers = chunks.select("text_key", "chunk", "before", "text", "after").mapInPandas(
        _transfers(model_file), "text_key long, chunk int, transfer array<array<int>>"
    )
    solved = transfers.groupBy("text_key").applyInPandas(_solve, "text_key long, chunk int, skip int, extra int")
    encoded = chunks.join(solved, ["text_key", "chunk"]).mapInPandas(
        _encode_chunks(model_file), f"doc_id {id_type}, text_key long, chunk int, ids binary"
    )
    # One text's ids: no more than fits in a row, as its text did.
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda before, part: F.concat(before, part["ids"]))
    gathered = encoded.groupBy("text_key").agg(F.first("doc_id").alias("doc_id"), joined.alias("token_ids"))
    return whole.unionByName(gathered.select("doc_id", "token_ids"))


def decode(tokens: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, token_ids, text``: the rows that :func:`encode` gives, with the text their ids stand for.

    Texts come back as they were, except that the character U+2581, which the
    vocabulary writes for a blank, becomes one.  Null ids give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for block in text_blocks(batches, "token_ids", 4 * BLOCK_BYTES):
            texts = [
                model.decode(np.frombuffer(ids.as_buffer(), dtype="<u4")) if ids.is_valid else ""
                for ids in block.column("token_ids")
            ]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("token_ids"), pa.array(texts, type=pa.string())],
                names=["doc_id", "token_ids", "text"],
            )

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {id_type}, token_ids binary, text string")
