"""Prepare raw documents for language-model training.

Five stages in order: keep documents in a known language, keep one of each
group of near-duplicates, drop those that hold benchmark passages, mix the
sources to target weights, and shuffle the result into shards.  Every stage
takes ``(spark, docs, root)``, works on all documents that the stage before it
kept, and is written to shared storage before the next begins.  All but the
last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.decontamination import drop_contaminated
from martsmith.llm.language import learn_profiles, predict_language
from martsmith.llm.mixing import take_mix
from martsmith.llm.sharding import shuffle_into_shards
from martsmith.llm.simhash import drop_near_duplicates
from martsmith.runtime import stored

SHARDS = 8
#: Even short texts full of codes score over 0.35 in their own language; random letters and other scripts stay below 0.2.
LEAST_LANGUAGE_SCORE = 0.25


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in none of the languages that other documents name, and those without letters.

    If no document names its language, none can be learned, and every text with a letter is kept.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predict_language(F.col("text"), profiles)["score"] >= LEAST_LANGUAGE_SCORE)


def unique_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat ten or more words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return take_mix(docs)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document a shard and a place in it, uniformly at random."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", unique_documents),
    ("benchmark_passages", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
