"""Find word sequences that occur together more often than their parts suggest.

Every word is counted once, at the head of the longest window: beside it stand,
as in lead columns, the words that follow in the same piece of text, or padding
where the piece ends.  Only these windows are counted.  A ROLLUP over their
columns then sums them to the counts of all shorter sequences, because each
occurrence of a sequence begins exactly one window.

A word that is too rare for any phrase counts as padding, so most of the windows
that occur only once become one.  Which words are rare is read from a bitmap of
fixed size that marks all others; a rare word that it marks too costs a row but
changes no count.  Common words go by short numbers, others by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.llm.blocks import mix, text_blocks
from chargewatch.llm.bloom import Bitmap
from chargewatch.llm.shingles import text_bytes, word_hashes
from chargewatch.llm.staging import Workspace

UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 8 << 20
PADDING = 0
# At most so many words have a share of one in so many, so at most as many get numbers.
NUMBERED = 1 << 20
BITMAP_BITS = 26
LANGUAGE_PARTS = 32

_WORD, _BLANK, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


class _Words(NamedTuple):
    """All words of a block of texts."""

    keys: np.ndarray  # a hash of each word and its text's language
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray  # which text it stands in
    piece: np.ndarray  # words of one piece have equal numbers
    raw: np.ndarray


def _words(block: pa.RecordBatch) -> _Words:
    raw, edges = text_bytes(block.column("text"))
    kinds, edge = _KINDS[raw], np.zeros(len(raw) + 1, dtype=bool)
    edge[edges] = True
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = kinds == _WORD
    begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    piece = np.cumsum((kinds == _BREAK) | edge[:-1], dtype=np.int64)[begin]
    text = np.searchsorted(edges, begin, side="right") - 1
    languages = block.column("language_key").to_numpy().view(np.uint64)
    return _Words(mix(word_hashes(raw, begin, end) + languages[text]), begin, end, text, piece, raw)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        words = _words(block)
        keys, first, n = np.unique(words.keys, return_index=True, return_counts=True)
        spelled = [words.raw[a:b].tobytes().lower() for a, b in zip(words.begin[first], words.end[first], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view(np.int64)),
                block.column("lang").take(pa.array(words.text[first])),
                pa.array(spelled, type=pa.binary()).cast(pa.string()),
                pa.array(n),
            ],
            names=["key", "lang", "word", "n"],
        )


class _Codes:
    """Short numbers for common words, hashes for others and padding for rare ones."""

    def __init__(self, numbered: np.ndarray, frequent: Bitmap):
        self.numbered, self.frequent = numbered, frequent

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        codes = (keys | np.uint64(1 << 63)).view(np.int64)  # below zero
        if len(self.numbered):
            place = np.minimum(np.searchsorted(self.numbered, keys), len(self.numbered) - 1)
            codes = np.where(self.numbered[place] == keys, place + 1, codes)
        return np.where(self.frequent.marked(keys), codes, PADDING)


def _codes(words: DataFrame, least: int) -> _Codes:
    """Codes for the words that occur ``least`` times or more; their size does not grow with the corpus."""
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") >= max(least, total / NUMBERED)).select("key").toArrow()
    frequent = Bitmap(words.where(F.col("n") >= least).select("key"), BITMAP_BITS)
    return _Codes(np.sort(common.column("key").to_numpy().view(np.uint64)), frequent)


def _count_windows(codes, longest: int):
    """Counts of the windows in each block of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            words = _words(block)
            code = codes.value(words.keys)
            head = np.flatnonzero(code != PADDING)
            columns, known = [code[head]], np.ones(len(head), dtype=bool)
            for lead in range(1, longest):
                following = np.minimum(head + lead, max(len(code) - 1, 0))
                known &= (head + lead < len(code)) & (words.piece[following] == words.piece[head])
                known &= code[following] != PADDING
                columns.append(np.where(known, code[following], PADDING))
            order = mix(sum((mix(c.view(np.uint64) + np.uint64(i)) for i, c in enumerate(columns)), np.uint64(0)))
            columns = [c[np.argsort(order, kind="stable")] for c in columns]
            new = np.ones(len(head), dtype=bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            first = np.flatnonzero(new)
            n = np.diff(first, append=len(head))
            names = [*(f"w{i}" for i in range(longest)), "n"]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in columns), pa.array(n)], names=names)

    return run


def _sequence_counts(docs: DataFrame, codes, longest: int, least: int, work: Workspace) -> DataFrame:
    """``phrase, n`` for all sequences of up to ``longest`` words that occur ``least`` times or more."""
    columns = [f"w{i}" for i in range(longest)]
    schema = ", ".join(f"{c} long" for c in [*columns, "n"])
    windows = docs.mapInArrow(_count_windows(codes, longest), schema)
    windows = work.save(windows.groupBy(*columns).agg(F.sum("n").alias("n")), "windows")
    shorter = docs.sparkSession.sql(
        f"SELECT {', '.join(columns[:-1])}, sum(n) AS n FROM {{windows}} "
        f"GROUP BY w0{''.join(f', ROLLUP({c})' for c in [', '.join(columns[1:-1])] if c)}",
        windows=windows,
    )
    counts = windows.unionByName(shorter, allowMissingColumns=True).where(F.col("n") >= least)
    phrase = F.array_compact(F.array(*columns)).alias("phrase")
    counts = work.save(counts.select(phrase, "n").where(~F.array_contains("phrase", PADDING)), "counts")
    work.drop("windows")
    return counts


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l, r, score`` of each candidate's weakest cut."""
    first, rest = (counts.select(F.col("phrase").alias(name), F.col("n").alias(n)) for name, n in (("first", "l"), ("rest", "r")))
    cuts = candidates.select("phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut"))
    cuts = cuts.withColumns(
        {"first": F.expr("slice(phrase, 1, cut)"), "rest": F.expr("slice(phrase, cut + 1, size(phrase) - cut)")}
    )
    # Decimals of 38 digits: exact for counts up to 10**16.
    score = F.expr("(1000000 * CAST(a AS DECIMAL(38,0)) * a) div (CAST(l AS DECIMAL(38,0)) * r)")
    cuts = cuts.join(first, "first").join(rest, "rest").select("phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("weakest"))
    return cuts.groupBy("phrase", "a").agg(F.min("weakest").alias("weakest")).select("phrase", "a", "weakest.*")


def find_phrases(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    top: int = 2000,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what blanks separate, with A-Z in lower case; phrases never reach
    over punctuation or a line's end.  A phrase found ``a`` times, ``least`` or
    more, is cut in two parts, found ``l`` and ``r`` times, where a * a / (l * r)
    is smallest; its ``score`` is that number in millionths, rounded down.
    ``n`` counts all words of the language.  A phrase is left out if at least
    half of its occurrences lie inside one longer phrase.  Ties go to the more
    frequent phrase, then by code point.  A null language is ``und``.  Null and
    empty texts have no words, repeated rows count each time, an empty table has
    no phrases, and other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "phrases")
    lang = F.coalesce(F.col(language_column), F.lit(UNKNOWN_LANGUAGE))
    docs = docs.select(F.col(text_column).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("language_key"))
    words = docs.mapInArrow(_count_words, "key long, lang string, word string, n long")
    words = work.save(words.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    codes = spark.sparkContext.broadcast(_codes(words, least))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = pa.array(codes.value(batch.column("key").to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([code, batch.column("lang"), batch.column("word")], names=["code", "lang", "word"])

    frequent = words.where(F.col("n") >= least).select("key", "lang", "word")
    names = work.save(frequent.mapInArrow(spell, "code long, lang string, word string"), "names")

    counts = _sequence_counts(docs, codes, longest, least, work)
    candidates = counts.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    # All sequences of two words or more inside longer candidates.
    inner = F.expr("""flatten(transform(sequence(2, size(phrase) - 1), width ->
        transform(sequence(1, size(phrase) - width + 1), start -> slice(phrase, start, width))))""")
    longer = candidates.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
    longer = longer.groupBy("phrase").agg(F.max("outer").alias("outer"))
    free = candidates.join(longer, "phrase", "left").where("outer IS NULL OR 100 * outer < 50 * a")
    scored = _scored(free.select("phrase", "a"), counts)

    # The best of each language, with all that tie for the last place, then in their final order.
    languages = names.select(F.col("code").alias("head"), "lang")
    scored = scored.withColumn("head", F.get("phrase", F.lit(0))).join(languages, "head").drop("head")
    # Parts of a language are cut first, as it may hold most phrases.
    order = (F.desc("score"), F.desc("a"))
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(LANGUAGE_PARTS))).orderBy(*order)
    leading = scored.withColumn("place", F.rank().over(parts)).where(F.col("place") <= top)
    leading = leading.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelled = leading.select("*", F.posexplode("phrase").alias("at", "code")).join(names.select("code", "word"), "code")
    in_order = F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ")
    spelled = spelled.groupBy("lang", "phrase", "a", "l", "r", "score").agg(in_order.alias("text"))
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = spelled.withColumn("rank", F.row_number().over(final).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
