"""Benchmark passages inside documents, found by winnowing.

Every window of WINDOW words keeps its smallest hash among the runs of GRAM words in it. Equal
windows keep equal hashes, so joining the kept hashes of documents and benchmark items finds
every window that they share. Each hit is then extended word by word to both sides, which
confirms it or drops it. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import checkpointed

WINDOW = 10
GRAM = 5
#: Runs of GRAM words in a window.
GRAMS = WINDOW - GRAM + 1
#: What separates words: ASCII characters other than digits and a-z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark fingerprints go to all executors only up to this size; beyond it, Spark shuffles both sides.
BROADCAST_BYTES = 16_000_000


def words(text: str) -> Column:
    """The words of a text, A-Z as a-z; none for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _windows(df: DataFrame) -> DataFrame:
    """Explode `words` into the fingerprints kept by winnowing, after one row without any.

    hash: the smallest in a window, the leftmost if equal; at: its first word; near: the words
    from `lead` before it up to the end of the last window that holds it.
    """
    size = F.size("words")
    grams = F.transform(F.sequence(F.lit(0), size - GRAM), lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(GRAM))))
    df = df.withColumn("grams", F.when(size >= WINDOW, grams))
    df = df.withColumn("i", F.explode(F.sequence(F.lit(-1), F.greatest(size - WINDOW, F.lit(-1)))))
    gram = [F.get("grams", F.col("i") + j) for j in range(GRAMS)]
    df = df.withColumn("hash", F.when(F.col("i") >= 0, F.least(*gram)))
    first = reduce(lambda rest, j: F.when(gram[j] == F.col("hash"), j).otherwise(rest), reversed(range(GRAMS - 1)), F.lit(GRAMS - 1))
    df = df.withColumn("at", F.col("i") + first)
    new = (F.col("i") <= 0) | (F.col("at") == F.col("i") + GRAMS - 1) | (F.get("grams", F.col("i") - 1) <= F.col("hash"))
    begin = F.greatest(F.col("at") - (GRAMS - 1), F.lit(0))
    return df.where(new).withColumns(
        {"lead": F.col("at") - begin, "near": F.slice("words", begin + 1, F.col("at") - begin + WINDOW)}
    ).drop("grams", "words")


def _agreeing(same: Column) -> Column:
    """How many entries are true before the first false one."""
    first = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first == 0, F.size(same)).otherwise(first - 1)


def _small(df: DataFrame, text: str) -> DataFrame:
    """Mark a table for broadcast if its measured size allows it."""
    size = df.agg(F.sum(F.octet_length(F.concat_ws(" ", text)) + 8 * F.size("items") + 100)).first()[0]
    return F.broadcast(df) if (size or 0) <= BROADCAST_BYTES else df


def find_passages(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Per document: key, n_words, spans (start and end word of each shared passage, sorted), items.

    A passage is shared where WINDOW consecutive words of an item occur; an item of fewer words
    occurs as a whole. items holds the ids of the items found, each once, sorted as strings.
    Null, empty and wordless texts have no words and share nothing; so do such items. An item
    with a null id marks its words but is not listed. A repeated document row comes out as often
    as it came in. Other columns are not read.
    """
    named = benchmark.select(F.col(item).cast("string").alias("item"), words(item_text).alias("words")).where(F.size("words") > 0)
    docs = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), words(text).alias("words"))
    docs = docs.withColumn("n_words", F.size("words").cast("long"))

    known = checkpointed(
        _windows(named.where(F.size("words") >= WINDOW)).where("i >= 0")
        .groupBy("hash", F.col("near").alias("item_near"), F.col("lead").alias("item_lead"))
        .agg(F.collect_set("item").alias("items"))
    )
    found = _windows(docs).join(_small(known, "item_near"), "hash", "left")
    found = found.where("i = -1 or item_near is not null")
    beside = F.sequence(F.lit(1 - GRAMS), F.lit(WINDOW - 1))
    agree = F.transform(beside, lambda j: F.coalesce(F.get("near", F.col("lead") + j) == F.get("item_near", F.col("item_lead") + j), F.lit(False)))
    found = found.withColumn("same", F.when(F.col("i") >= 0, agree))
    before = _agreeing(F.reverse(F.slice("same", 1, GRAMS - 1)))
    after = _agreeing(F.slice("same", GRAMS, WINDOW))
    span = F.struct((F.col("at") - before).alias("start"), (F.col("at") + after - 1).alias("end"))
    rows = found.select(
        "key", "digest", "n_words", (F.col("i") == -1).cast("long").alias("copies"),
        F.when((after >= GRAM) & (before + after >= WINDOW), span).alias("span"), "items",
    ).where("copies = 1 or span is not null")

    short = checkpointed(
        named.where(F.size("words") < WINDOW).groupBy(F.col("words").alias("run")).agg(F.collect_set("item").alias("items"))
        .withColumn("hash", F.xxhash64("run"))
    )
    lengths = sorted(row[0] for row in short.select(F.size("run")).distinct().collect())
    if lengths:
        runs = (
            docs.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n_words").cast("int"))))
            .withColumn("length", F.explode(F.array(*map(F.lit, lengths)))).where("i + length <= n_words")
            .withColumn("own", F.slice("words", F.col("i") + 1, F.col("length"))).withColumn("hash", F.xxhash64("own"))
        )
        whole = runs.join(_small(short, "run"), "hash").where("own = run")
        span = F.struct(F.col("i").alias("start"), (F.col("i") + F.col("length") - 1).alias("end"))
        rows = rows.union(whole.select("key", "digest", "n_words", F.lit(0).cast("long"), span, "items"))

    documents_found = rows.groupBy("key", "digest").agg(
        F.max("n_words").alias("n_words"),
        F.sum("copies").cast("int").alias("copies"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("span").isNotNull(), F.col("items")))))).alias("items"),
    )
    return documents_found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        F.col("key").alias(key), "n_words", "spans", "items"
    )


def words_in(spans: str) -> Column:
    """How many words lie in any of the sorted spans."""
    start = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(total: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(total["end"], span["start"] - 1), F.lit(0))
        return F.struct(F.greatest(total["end"], span["end"]).alias("end"), (total["n"] + more).alias("n"))

    return F.aggregate(spans, start, add)["n"]
