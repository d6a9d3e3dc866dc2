"""Encode texts as byte-level BPE ids and decode them, with recursive queries in DuckDB.

A task splits its texts into words by the vocabulary's pattern and encodes each
new word once.  Words become rows, one for each token position, at first with a
token for every byte.  A recursive query joins neighbouring positions with the
table of merges and contracts each word's pair of minimum rank, leftmost first,
until no pair of the word can merge.  Where that pair stands several times in a
word, one step contracts all its places that do not overlap: a merge only gives
pairs of higher rank, so the others would be next anyway.  Decoding joins ids
with the vocabulary and puts their bytes together by an ordered aggregation.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.llm.blocks import text_blocks

# The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_BYTES = 2 << 20
QUERY_BYTES = 1 << 19  # words encoded by one query; a longer word stands alone
KNOWN_WORDS = 500_000  # words that a worker process remembers
STEPS = 64  # of one query; words that need more go into the next one

# A token's bytes cut in two, wherever both parts are tokens.
_MERGES = """
CREATE TABLE merges AS
SELECT l.token AS first, r.token AS second, cut.token AS merged
FROM (SELECT token, bytes, unnest(range(2, length(bytes), 2)) AS place FROM vocabulary) AS cut
JOIN vocabulary AS l ON l.bytes = substr(cut.bytes, 1, place)
JOIN vocabulary AS r ON r.bytes = substr(cut.bytes, place + 1)
"""

# ``start`` has a row for each token position: word, pos (different for all rows), token.
_CONTRACT = f"""
WITH RECURSIVE parts AS (
  SELECT word, pos, token, false AS done, 0 AS step FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT word, pos, token, lead(pos) OVER stream AS next_pos,
            CASE WHEN lead(word) OVER stream = word THEN lead(token) OVER stream END AS following
     FROM parts WHERE NOT done WINDOW stream AS (ORDER BY pos)),
   possible AS MATERIALIZED (
     SELECT word, pos, next_pos, merged FROM pairs JOIN merges ON first = token AND second = following),
   best AS MATERIALIZED (SELECT word, min(merged) AS merged FROM possible GROUP BY word),
   places AS (
     SELECT pos, next_pos, merged, row_number() OVER stream AS nth, lag(next_pos) OVER stream IS DISTINCT FROM pos AS apart
     FROM possible JOIN best USING (word, merged) WINDOW stream AS (ORDER BY pos)),
   -- Of places that follow one another, every second one would overlap.
   runs AS (
     SELECT pos, next_pos, merged,
            nth - max(CASE WHEN apart THEN nth END) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS behind
     FROM places),
   chosen AS MATERIALIZED (SELECT pos, next_pos, merged FROM runs WHERE behind % 2 = 0)
   SELECT parts.word, parts.pos, coalesce(chosen.merged, token), best.merged IS NULL, step + 1
   FROM parts LEFT JOIN best ON best.word = parts.word
   LEFT JOIN (SELECT pos, merged FROM chosen UNION ALL SELECT next_pos, -1 FROM chosen) AS chosen ON chosen.pos = parts.pos
   WHERE NOT done AND step < {STEPS} AND chosen.merged IS DISTINCT FROM -1)
)
SELECT word, pos, token, done FROM parts WHERE done OR step = {STEPS} ORDER BY pos
"""

# With one thread, rows reach the aggregation in the order of the inner query.
_DECODE = """
SELECT text, unhex(string_agg(bytes, '')) AS bytes
FROM (SELECT text, bytes FROM ids JOIN vocabulary USING (token) ORDER BY pos)
GROUP BY text ORDER BY text
"""


class _Numbers(dict):
    """Words numbered in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Vocabulary:
    """A byte-level BPE vocabulary as DuckDB tables, with the words that it has encoded so far."""

    def __init__(self, rank_file: str):
        import duckdb
        import regex

        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.of_byte = np.array([self.ranks[bytes([byte])] for byte in range(256)], dtype=np.int32)
        self.database = duckdb.connect(config={"threads": 1})
        tokens = {"token": pa.array(self.ranks.values(), pa.int32()), "bytes": [token.hex() for token in self.ranks]}
        self._query("CREATE TABLE vocabulary AS SELECT * FROM tokens", tokens=pa.table(tokens))
        self.database.execute(_MERGES)
        self._forget()

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table | None:
        for name, rows in tables.items():
            self.database.register(name, rows)
        found = self.database.sql(sql)
        found = found.to_arrow_table() if found is not None else None
        for name in tables:
            self.database.unregister(name)
        return found

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _contract(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids one after the other."""
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        token = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        parts = pa.table({"word": word, "pos": np.arange(len(word), dtype=np.int32), "token": token, "done": np.zeros(len(word), bool)})
        finished = []
        while parts.num_rows:
            parts = self._query(_CONTRACT, start=parts)
            done = parts.column("done")
            finished.append(parts.filter(done))
            parts = parts.filter(pa.compute.invert(done))
        found = pa.concat_tables(finished)
        order = np.argsort(found.column("pos").to_numpy(), kind="stable")
        sizes = np.bincount(found.column("word").to_numpy(), minlength=len(words))
        return sizes, found.column("token").to_numpy()[order]

    def _learn(self, words: list[str]) -> None:
        """Encode new words.  A word that is a token is never taken apart."""
        raw = [word.encode() for word in words]
        whole = np.array([self.ranks.get(word, -1) for word in raw], dtype=np.int32)
        sizes, ids = [self.sizes], [self.ids]
        edges = np.cumsum([0, *map(len, raw)])
        start = 0
        while start < len(raw):
            stop = max(start + 1, int(np.searchsorted(edges, edges[start] + QUERY_BYTES, side="right")) - 1)
            known = whole[start:stop]
            size, part = np.ones(stop - start, np.int64), [known[known >= 0]]
            if (known < 0).any():
                size[known < 0], more = self._contract([w for w, k in zip(raw[start:stop], known, strict=True) if k < 0])
                part.append(more)
            # Tokens stand first in ``part``, so every word's ids are put in their place.
            order = np.concatenate([np.flatnonzero(known >= 0), np.repeat(np.flatnonzero(known < 0), size[known < 0])])
            sizes.append(size)
            ids.append(np.concatenate(part)[np.argsort(order, kind="stable")])
            start = stop
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        words = list(map(self.split, texts))
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        numbers, known = self.numbers, len(self.numbers)
        places = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        if len(numbers) > known:
            self._learn(list(numbers)[known:])
        sizes = self.sizes[places]
        ends = np.cumsum(sizes)
        first = (np.cumsum(self.sizes) - self.sizes)[places]
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(first - ends + sizes, sizes)].astype("<u4")
        edges = np.concatenate([[0], ends])[np.cumsum([0, *map(len, words)])]
        return [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        sizes = np.array([len(ids) // 4 for ids in encoded])
        token = np.frombuffer(b"".join(encoded), dtype="<u4")
        if len(token) and token.max() >= len(self.ranks):
            raise ValueError(f"id {token.max()} is not in the vocabulary")
        text = np.repeat(np.arange(len(encoded), dtype=np.int32), sizes)
        ids = {"text": text, "pos": np.arange(len(text), dtype=np.int32), "token": token.astype(np.int32)}
        found = self._query(_DECODE, ids=pa.table(ids))
        texts = [b""] * len(encoded)
        for row, value in zip(found.column("text").to_pylist(), found.column("bytes").to_pylist(), strict=True):
            texts[row] = value
        return texts


def _vocabulary(rank_file: str) -> Vocabulary:
    """One vocabulary for each worker process, so that tasks also find the words of earlier ones.

    Functions that travel with their tasks are new in every task, and so are
    their modules' variables; the interpreter's own module stays.
    """
    kept = vars(sys).setdefault("_byte_pair_vocabularies", {})
    if rank_file not in kept:
        kept[rank_file] = Vocabulary(rank_file)
    return kept[rank_file]


def encode(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids``: each text's ids as little-endian unsigned 32-bit numbers.

    They equal what the tiktoken library gives for the vocabulary in
    ``rank_file``, without special tokens: their names are ordinary text.  A
    null or empty text has no ids.  Repeated rows and repeated or null document
    ids stay separate rows, an empty table gives no rows, and other columns are
    ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            ids = _vocabulary(rank_file).encode(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(ids, type=pa.binary())], names=["doc_id", "token_ids"]
            )

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, token_ids binary")


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, token_ids, text``: the rows that :func:`encode` gives, with the UTF-8 bytes their ids stand for.

    Null ids give an empty text; an id outside the vocabulary fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "token_ids", BLOCK_BYTES):
            texts = _vocabulary(rank_file).decode([ids or b"" for ids in block.column("token_ids").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("token_ids"), pa.array(texts, type=pa.binary())],
                names=["doc_id", "token_ids", "text"],
            )

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {id_type}, token_ids binary, text binary")
