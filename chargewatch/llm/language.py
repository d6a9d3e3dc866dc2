"""Language identification with bit-sliced Bloom filters of character n-grams.

There is one Bloom filter per language, all of the same size and hashes, stored
side by side: entry *i* of the table holds bit *i* of every filter as a bitmask
of languages.  Looking up an n-gram therefore means a few table reads, whose
bitwise AND names all languages that contain it.  A document's n-grams are
counted per language, the counts are corrected for the filters' false
positives, and the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewatch.llm.blocks import mix, text_blocks

UNDETERMINED = "und"
GRAM_BYTES = 4
HASHES = 3
BLOCK_BYTES = 1 << 19
WORD = 64  # languages in one table column

# Bytes an n-gram may hold: a blank, a-z and everything beyond ASCII.
_IN_GRAM = np.zeros(256, dtype=bool)
_IN_GRAM[[32, *range(97, 123), *range(128, 256)]] = True


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of lower-cased texts, packed into integers, and the end of each text in that list."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "", null_handling="replace", null_replacement="")
    padded = pa.chunked_array([padded]).combine_chunks() if isinstance(padded, pa.ChunkedArray) else padded
    _, offsets, data = padded.cast(pa.large_string()).buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[padded.offset : padded.offset + len(padded) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]]
    ends = ends[1:] - ends[0]
    n = max(len(raw) - GRAM_BYTES + 1, 0)
    packed, valid = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
    allowed = _IN_GRAM[raw]
    for i in range(GRAM_BYTES):
        packed |= raw[i : i + n].astype(np.uint64) << np.uint64(8 * i)
        valid &= allowed[i : i + n]
    for i in range(1, GRAM_BYTES):  # those that would reach into the next text
        crossing = ends[:-1] - i
        valid[crossing[(crossing >= 0) & (crossing < n)]] = False
    kept = np.concatenate([[0], np.cumsum(valid)])
    return packed[valid], kept[np.minimum(ends, n)]


@dataclass
class LanguageFilters:
    """The filters of ``languages``, the most frequent first: ``table[i]`` holds bit i of each."""

    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text the share of its n-grams in each language, corrected for false positives."""
        found, ends = grams(texts)
        masks = self._masks(found)
        counts = np.diff(ends, prepend=0)
        out = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            bits = (masks[:, i // WORD] >> np.uint64(i % WORD)) & np.uint64(1)
            hits = np.diff(np.concatenate([[0], np.cumsum(bits)])[ends].astype(np.int64), prepend=0)
            by_chance = self.false_positives[i]
            out[:, i] = (hits - counts * by_chance) / np.maximum(counts * (1 - by_chance), 1)
        return out.clip(0, 1)

    def _masks(self, found: np.ndarray) -> np.ndarray:
        masks = None
        for place in _places(found, len(self.table)):
            masks = self.table[place] if masks is None else masks & self.table[place]
        return masks


def _places(found: np.ndarray, size: int) -> Iterator[np.ndarray]:
    hashed = mix(found)
    step = (hashed >> np.uint64(32)) | np.uint64(1)
    for i in range(HASHES):
        yield (hashed + np.uint64(i) * step) & np.uint64(size - 1)


def build_filters(languages: list[str], contents: list[np.ndarray]) -> LanguageFilters:
    """Filters with about 16 bits for each n-gram of the language that has most."""
    size = 1 << max(10, int(16 * max(map(len, contents), default=0)).bit_length())
    table = np.zeros((size, max(1, -(-len(languages) // WORD))), dtype=np.uint64)
    rates = np.zeros(len(languages))
    for i, found in enumerate(contents):
        for place in _places(found, size):
            table[place, i // WORD] |= np.uint64(1 << (i % WORD))
        rates[i] = np.mean((table[:, i // WORD] >> np.uint64(i % WORD)) & np.uint64(1)) ** HASHES
    return LanguageFilters(languages, table, rates)


def learn_languages(
    labelled: DataFrame, max_texts: int = 20_000, min_share: float = 2e-5, min_lead: float = 0.3
) -> LanguageFilters:
    """Learn filters from ``text, lang``.

    Of every language about ``max_texts`` distinct texts at most are used, drawn
    evenly, so a rare language is learned from all it has, and a text that
    repeats counts once.
    A language contains an n-gram that makes up at least ``min_share`` of its
    text, which bounds the filters whatever the corpus holds, and at least
    ``min_lead`` times the share it has in any other language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n_texts"))
    place = F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30))
    # One row per language.
    drawn = usable.join(F.broadcast(sizes), "lang").where(place * F.col("n_texts") < float(max_texts << 30))
    drawn = drawn.select("text", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 4 * BLOCK_BYTES):
            langs = block.column("lang")
            for lang in pc.unique(langs).to_pylist():
                found, _ = grams(block.column("text").filter(pc.equal(langs, lang)))
                gram, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), type=pa.string()), pa.array(gram.view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    counts = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = {row.lang: row.n for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    if not languages:
        counts.unpersist()
        return build_filters([], [])
    least = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))])
    shares = counts.withColumn("share", F.col("n") / least[F.col("lang")])
    # No more than 1 / min_share rows for each language.
    frequent = shares.where(F.col("share") >= min_share).select("lang", "gram", "share").toPandas()
    counts.unpersist()
    best = frequent.groupby("gram")["share"].transform("max")
    frequent = frequent[frequent["share"] >= min_lead * best]
    contents = [frequent.loc[frequent["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64) for lang in languages]
    return build_filters(languages, contents)


def identify_languages(docs: DataFrame, filters: LanguageFilters, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``coverage`` to every document.

    ``score`` is the predicted language's part of all languages' shares,
    ``coverage`` the share of the text's n-grams that the language contains.
    A null text, or one without a letter, is ``und`` with score 0; so is every
    text when nothing was learned.  Letters that no language contains give the
    language learned from most text, with score 0.  The added columns replace
    ones of the same name.
    """
    docs = docs.drop("lang_pred", "score", "coverage")
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in text_blocks(batches, text_column, BLOCK_BYTES):
            texts = pc.fill_null(block.column(text_column), "")
            lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            if known.languages:
                shares = known.shares(texts)
                best = shares.argmax(axis=1)
                coverage = shares[np.arange(len(best)), best] * lettered
                score = coverage / np.maximum(shares.sum(axis=1), 1e-12)
                predicted = np.where(lettered, np.array(known.languages, dtype=object)[best], UNDETERMINED)
            else:
                coverage = score = np.zeros(len(texts))
                predicted = [UNDETERMINED] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(name) for name in names),
                    pa.array(predicted, type=pa.string()),
                    pa.array(score),
                    pa.array(coverage),
                ],
                names=[*names, "lang_pred", "score", "coverage"],
            )

    schema = StructType([*docs.schema.fields])
    schema.add("lang_pred", "string").add("score", "double").add("coverage", "double")
    return docs.mapInArrow(run, schema)
