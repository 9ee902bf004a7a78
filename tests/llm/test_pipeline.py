"""The stages of the corpus pipeline on real and odd documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("size", F.lit("clash")).withColumn("row", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, docs, root), name)
        assert after.count() > 0.8 * docs.count()
        if name != "shards":
            assert after.columns == docs.columns
        docs = after
    assert {"shard", "slot"} <= set(docs.columns)


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0


def test_texts_are_kept_when_no_language_is_named(spark, sf0001):
    texts = ["the cat", "12 кот", "1 é", "猫", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.text for r in corpus_pipeline.known_language(spark, docs, sf0001).collect()} == set(texts[:4])


def test_documents_in_unknown_languages_go(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = ["Привет, как дела сегодня?", "これは日本語の文章です", "xkcd qzvw jjkk qqpp zzxx", "12 !", None]
    more = docs.limit(1).drop("text", "doc_id").crossJoin(spark.createDataFrame(enumerate(texts, 10**6), "doc_id long, text string"))
    kept = corpus_pipeline.known_language(spark, docs.unionByName(more), sf0001)
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())
