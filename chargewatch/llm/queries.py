"""The corpus operators as jobs over a folder of Parquet tables.

Each function takes a session and a folder holding ``documents``, ``labels``,
``pages`` and ``embeddings`` and applies one operator to the whole table it is
meant for.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm import (
    byte_pairs,
    collocations,
    language,
    nearest,
    packing,
    pieces,
    quality_rules,
    repeated_strings,
    rule_ensemble,
    sharding,
    shingle_join,
    urls,
)
from chargewatch.llm.staging import Workspace

SHARDS = 24
# Sites and folders, the longest of which decides about a page.
SITE_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Documents that no classifier learns from: a fixed quarter, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    stats = Workspace(spark, "quality-rules").save(quality_rules.text_statistics(docs).drop("text"), "statistics")
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    return quality_rules.judge_documents(stats, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, the site rule that fits best and the verdict."""
    judged = urls.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), spark.sql(SITE_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, of about equal bytes each, and its place there."""
    work = Workspace(spark, "sharding")
    docs = table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = docs.select("doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    records = records.withColumn("virtual_slot", sharding.slot_of(F.col("doc_id"), F.col("text_crc32")))
    records = work.save(records, "records")
    root = f"{work.root}/slot-map"
    sharding.write_map(sharding.rebalance(sharding.slot_totals(records), SHARDS), root, version=1)
    placed = sharding.place(records, sharding.read_map(spark, root, version=1), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces that all documents are cut into to fill sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], sequence_length=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the checksum of the text that they decode to.

    The vocabulary writes a blank as U+2581, so that character comes back as one.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(table(spark, data_dir, "documents"), model_file)
    return pieces.decode(encoded, model_file).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"),
    )


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(table(spark, data_dir, "documents"), rank_file)
    return byte_pairs.decode(encoded, rank_file).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that hold together best."""
    return collocations.find_phrases(table(spark, data_dir, "documents"), longest=3, least=10, top=2000)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    filters = language.learn_languages(docs.where(~held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "coverage")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    model = rule_ensemble.learn_quality(docs, labels.where(~held_out()))
    statistics = rule_ensemble.text_statistics(docs)
    scored = statistics.select("doc_id", held_out().alias("held_out"), model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of 5-word shingles and its group of near copies (Jaccard 0.8 or more)."""
    return shingle_join.join_similar(table(spark, data_dir, "documents"), size=5, percent=80)


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice anywhere."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = repeated_strings.remove_repeated_strings(docs, length=200)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    # Rounding down gives whole numbers, also for NaN and infinity, so those go first.
    usable = table(spark, data_dir, "embeddings").where(nearest.all_finite(F.col("embedding")))
    vectors = usable.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector")
    )
    return nearest.top_k(vectors, "vec_id % 50 = 0", k=5)
