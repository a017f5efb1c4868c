"""Jobs over stored tables: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import bpe, decontaminate, language, minhash, ppm, quality, repeats, token_counts, url_filter, vectors, warc, word_bpe
from eventmart.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int = 5) -> Column:
    """A fixed split of rows by their key; a null key is in no fold."""
    return F.crc32(F.col(key).cast("string")) % folds


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, vocabulary, decoded=True)
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("tokens.ids") / 4).alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def encode_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document in a lower-case word vocabulary and what they decode to, as digests."""
    vocabulary = word_bpe.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = word_bpe.encode(documents, vocabulary, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    vocabulary = bpe.read_json(tokenizer_file("byte_bpe_50k.json"))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, vocabulary).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Runs of each document, the longest of them, and digests of all runs and of the text without repetitions."""
    found = repeats.collapse_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document; one document of each group is kept."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and which items those are."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_passages(documents, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.words_in("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a byte model and by word frequencies; a fifth is held out of training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = ppm.fit(documents.where(fold("doc_id") != 1))
    return ppm.score(documents, model).select(
        "doc_id",
        F.coalesce(fold("doc_id") == 1, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


#: A document is good enough from this probability on.
GOOD_ENOUGH = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth is held out of training."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.fit(documents, labels.where(fold("doc_id") != 0))
    return quality.score(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth is held out of training."""
    documents = read_table(spark, tables_dir, "documents")
    model = language.fit(documents.where(fold("doc_id") != 0))
    return language.predict(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding; one vector of each group is kept."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: one row for each record found there."""
    pages = read_table(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(warc.write_archives(pages)).select(
        F.col("record").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


#: Sites whose pages are known to be wanted or not.
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
