"""Pack tokenised documents into fixed-length training sequences: concatenate and cut.

All documents form one long stream of token ids, in the order of the input's
partitions.  A first pass tokenises each document once, stores its ids and its
place within its partition, and totals the tokens of each partition.  Prefix
sums over those totals give every partition, and so every document, its place
in the whole stream.  A second pass cuts each document at the multiples of the
sequence length.  Nothing but one row per partition crosses the network, and
only the last sequence needs padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.llm.blocks import text_blocks
from chargewatch.llm.staging import Workspace

RANK_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4 << 20


def byte_pair_encoder(tokenizer_dir: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian unsigned 16-bit numbers."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )

    def encode(text: str) -> bytes:
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u2").tobytes()

    return encode


def tokenise(docs: DataFrame, tokenizer_dir: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Each document's ids, with its partition and the tokens before it in that partition."""
    end = np.array([end_id], dtype="<u2").tobytes()
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_dir)
        part, before = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            ids = [encode(text) + end for text in block.column("text").to_pylist()]
            sizes = np.array([len(x) // 2 for x in ids], dtype=np.int64)
            ends = np.cumsum(sizes) + before
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(np.full(len(ids), part, dtype=np.int32)),
                    pa.array(ends - sizes),
                    pa.array(sizes),
                    pa.array(ids, type=pa.binary()),
                ],
                names=["doc_id", "part", "before", "doc_tokens", "ids"],
            )
            before = int(ends[-1])

    schema = f"doc_id {id_type}, part int, before long, doc_tokens long, ids binary"
    return source.mapInArrow(run, schema)


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "ids", BLOCK_BYTES // 2):
            begins = block.column("begin").to_numpy()
            sizes = block.column("doc_tokens").to_numpy()
            first = begins // length
            counts = (begins + sizes - 1) // length - first + 1
            row = np.repeat(np.arange(len(sizes)), counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            sequence = first[row] + nth
            start = np.maximum(sequence * length, begins[row])
            stop = np.minimum((sequence + 1) * length, begins[row] + sizes[row])
            ids = [np.frombuffer(x.as_buffer(), dtype="<u2").astype("<u4") for x in block.column("ids")]
            inner = start - begins[row]
            pieces = [ids[r][a : a + n].tobytes() for r, a, n in zip(row, inner, stop - start, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(pa.array(row)),
                    pa.array(inner),
                    pa.array(stop - start),
                    pa.array(pieces, type=pa.binary()),
                    pa.array(sizes[row]),
                    pa.array(sequence),
                    pa.array(start - sequence * length),
                ],
                names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
            )

    return run


def pack(
    docs: DataFrame,
    tokenizer_dir: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The pieces that documents are cut into, each with its place in a sequence.

    Returns ``doc_id, start, length, token_ids, doc_tokens, sequence_id,
    offset``: ``length`` ids of a document from its ``start``-th on stand in
    sequence ``sequence_id`` from ``offset`` on.  ``token_ids`` holds them as
    little-endian unsigned 32-bit numbers.  Every document ends with
    ``end_id``, so a null or empty text gives one piece of one id.  Repeated
    rows and repeated or null ids are separate documents, an empty table gives
    no pieces, and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "packing")
    tokens = work.save(tokenise(docs, tokenizer_dir, end_id, id_column, text_column), "tokens")
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    stream = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(stream), F.lit(0)).alias("part_begin"))
    # One small row per input partition, whatever the partitions hold.
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_begin") + F.col("before")).alias("begin"), "doc_tokens", "ids"
    )
    schema = (
        f"doc_id {id_type}, start long, length long, token_ids binary, doc_tokens long, "
        "sequence_id long, offset long"
    )
    return placed.mapInArrow(_cut(sequence_length), schema)
