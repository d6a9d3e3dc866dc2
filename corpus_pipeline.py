"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns the
documents that it keeps, with the same columns; the last returns pieces of
token sequences.  Every stage's result is written as Parquet and read again,
so a lost executor or a restart costs one stage at most.

A stage that learns from labels keeps all documents when there is nothing to
learn from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.llm import language, packing, repeated_strings, rule_ensemble, shingle_join
from chargewatch.llm.staging import Workspace

GOOD_ENOUGH = 0.7  # chance of good quality
LEAST_COVERAGE = 0.2  # share of a text's n-grams that its language must contain


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rule ensemble, learned from ``labels``, finds good.

    All of them if no rule could be learned, as without labels or with labels
    of one kind only: nothing then tells good documents from bad ones.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = rule_ensemble.learn_quality(docs, labels)
    if not model.rules:
        return docs
    described = rule_ensemble.text_statistics(docs, keep=docs.columns, name="_statistics")
    return described.where(model.score(F.col("_statistics")) >= GOOD_ENOUGH).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that ``lang`` names; all if it names none."""
    filters = language.learn_languages(docs)
    if not filters.languages:
        return docs
    found = language.identify_languages(docs, filters)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("coverage") >= LEAST_COVERAGE)
    return found.where(known).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of repeated rows one stays.  Documents without an id stay only if no
    document with an id is in their group.
    """
    groups = shingle_join.join_similar(docs)
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = docs.alias("d").join(chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")), "left_semi")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return kept.withColumn("_nth", F.row_number().over(same)).where("_nth = 1").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur elsewhere; those with nothing left go."""
    cleaned = repeated_strings.remove_repeated_strings(docs, length=200, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    changed = cleaned.where("n_removed < n_bytes").withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], sequence_length=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
