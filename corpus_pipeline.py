"""Turn stored documents into a clean, tokenized training corpus.

Each stage gets what the one before it kept, as a table that was written and read again, so a
lost executor never costs more than the current stage. All stages but the last return the
documents they keep, unchanged. Null and empty texts pass through every stage that does not
name them; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import bpe, decontaminate, language, minhash, quality
from eventmart.llm.jobs import GOOD_ENOUGH, tokenizer_file
from eventmart.session import work_dir
from eventmart.sources.tables import read_table

#: A language is accepted from this score on; texts without letters have none. Of 10,000 texts in learned
#: languages none scored below 0.42; texts in other scripts and random letters score 0.31 to 0.34.
SURE_ENOUGH = 0.4
#: Name of the column that holds a stage's finding while it filters.
FINDING = "_finding"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted on the labelled ones, deems of bad quality."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, model, into=FINDING).where(F.col(FINDING) >= GOOD_ENOUGH).drop(FINDING)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language; null, empty and letterless texts have none."""
    found = language.predict(docs, language.fit(docs), into=FINDING)
    return found.where((F.col(f"{FINDING}.name") != language.UNKNOWN) & (F.col(f"{FINDING}.score") >= SURE_ENOUGH)).drop(FINDING)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id."""
    copies = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where(F.size("spans") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, packed as 32-bit integers: doc_id, n_tokens, tokens."""
    encoded = bpe.encode(docs.select("doc_id", "text"), bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return encoded.select("doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), "tokens")


STAGES = [
    ("quality", keep_good),
    ("language", keep_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the tokenized corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
