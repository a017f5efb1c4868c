"""What each stage of the corpus pipeline keeps and drops. All added texts are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def docs(spark, small):
    return spark.read.parquet(os.path.join(small, "documents.parquet"))


def with_texts(spark, docs, texts):
    """The documents and one more for each text, with ids from a million on."""
    extra = spark.createDataFrame([(1_000_000 + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    return docs.unionByName(extra, allowMissingColumns=True)


def added(kept, docs):
    assert kept.columns == docs.columns
    return {row.doc_id - 1_000_000 for row in kept.where("doc_id >= 1000000").collect()}


def test_unknown_languages_go_and_learned_ones_stay(spark, small, docs):
    texts = [None, "", "12 !?", "これは日本語の文章です。今日は天気がいいですね。", "xqz wvk jjp qqx zzk vbn xcv qwz plk mnb", docs.where("lang = 'en' and length(text) > 200").first().text]
    kept = pipeline.keep_languages(spark, with_texts(spark, docs, texts), small).cache()
    assert added(kept, docs) == {5}
    clean = docs.where("lang is not null and length(text) > 100")
    assert clean.join(kept, "doc_id", "left_anti").count() <= 0.01 * clean.count()


def test_one_of_each_group_of_near_copies_stays(spark, small, docs):
    words = [f"word{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words[:99], "other"]), " ".join(words[::-1]), None, ""]
    assert added(pipeline.drop_near_duplicates(spark, with_texts(spark, docs, texts), small), docs) == {0, 2, 3, 4}


def test_documents_with_benchmark_passages_go(spark, small, docs):
    passage = spark.read.parquet(os.path.join(small, "benchmark.parquet")).where("size(split(text, ' ')) > 12").first().text
    texts = [f"before {passage} after", "nothing of the kind stands in here", None]
    assert added(pipeline.drop_contaminated(spark, with_texts(spark, docs, texts), small), docs) == {1, 2}


def test_bad_documents_go_and_good_ones_stay(spark, small, docs):
    kept = pipeline.keep_good(spark, docs, small)
    assert kept.columns == docs.columns
    labels = spark.read.parquet(os.path.join(small, "labels.parquet")).join(docs.select("doc_id"), "doc_id")
    judged = labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0)))).collect()
    share = dict(tuple(row) for row in judged)
    assert share[1] >= 0.99 and share.get(0, 0) <= 0.2


def test_the_last_stage_packs_the_ids(spark, small, docs):
    rows = pipeline.encode(spark, with_texts(spark, docs.limit(0), [None, "a b"]), small).orderBy("doc_id").collect()
    assert [(row.n_tokens, len(row.tokens)) for row in rows] == [(0, 0), (2, 8)]
