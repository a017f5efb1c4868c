"""Tokens, near-duplicates, shared passages and scores of documents, against brute force.

All texts here are made up for the tests; some are deliberately odd.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmart.llm import bpe, decontaminate, language, minhash, ppm, quality, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " \n\t ", "a", "It's 1290 l'été!!", "漢字 🙂 \x1c\x85", "ab" * 30_000, "x<|endoftext|> y", "ab" * 30_000]


def documents(spark, texts, **extra):
    rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in extra)]))


def sentences(seed, count, words="ab cd ef the of to in is and 12 É".split()):
    pick = random.Random(seed)
    return [" ".join(pick.choice(words) for _ in range(pick.choice([0, 1, 4, 5, 9, 10, 11, 60]))) for _ in range(count)]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    vocabulary = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    pick = random.Random(1)
    texts = ODD + ["".join(pick.choice("aehtions  '\n190!?é漢\xa0") for _ in range(pick.randint(0, 80))) for _ in range(500)]
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in vocabulary.tokens.items()}, special_tokens={})
    encoded = bpe.encode(documents(spark, texts, tokens="clash"), vocabulary)
    for row in bpe.decode(encoded, vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text
    assert bpe.encode(documents(spark, []), vocabulary, decoded=True).count() == 0


def test_token_counts_equal_the_library(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), ODD + sentences(2, 200)
    for row in token_counts.count_tokens(documents(spark, texts), bpe.read_json(path)).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(3)
    base = [[f"w{pick.randint(0, 5000)}" for _ in range(120)] for _ in range(12)]
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for words in base:
        for _ in range(8):
            copy = list(words)
            for _ in range(pick.randint(0, 5)):
                copy[pick.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += texts[5:9]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = minhash.near_duplicates(documents(spark, texts, key="clash")).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


def test_no_pair_is_compared_again(spark, tmp_path):
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [1, 7, 8, 9])], "key long, shingles array<long>")
    for step, pairs, links in ((0, [(1, 2), (1, 3)], [(1, 2)]), (1, [(3, 1), (2, 3)], [])):
        found = minhash._links(spark.createDataFrame(pairs, "a long, b long"), sets, 75, str(tmp_path), step)
        assert [tuple(r) for r in found.collect()] == links
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "step=1")).collect()] == [(2, 3)]


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    confirmed, compared = minhash._confirmed, []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    texts = [" ".join(f"new{i}" if j == i % 150 else f"w{j}" for j in range(150)) for i in range(900)]
    assert {r.component_id for r in minhash.near_duplicates(documents(spark, texts)).collect()} == {0}
    assert sum(compared) <= 3 * len(texts)


def test_near_duplicates_are_found_among_many_pages_of_one_template(spark):
    template = " ".join(f"t{i}" for i in range(89))
    pages = [" ".join([template, f"p{i // 2 if i < 40 else i}", *(f"own{i}x{j}" for j in range(14))]) for i in range(1500)]
    found = minhash.near_duplicates(documents(spark, pages)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 if i < 40 else i for i in range(1500)}


def test_shared_passages_equal_brute_force(spark):
    texts, items = [None, None, "", *sentences(4, 200)], [None, "", "12", *sentences(5, 25)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    windows = {}
    for item, text in enumerate(items):
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    expected = []
    for doc_id, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for size in set(map(len, windows)):
            for i in range(len(own) - size + 1):
                if (window := tuple(own[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[window]
        expected.append((doc_id, len(own), len(hit), sorted(found)))
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    got = decontaminate.find_passages(documents(spark, texts, words="clash"), benchmark).orderBy("doc_id")
    assert [tuple(r) for r in got.select("doc_id", "n_words", decontaminate.words_in("spans"), "items").collect()] == expected
    assert decontaminate.find_passages(documents(spark, texts), benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_scores_follow_word_counts_and_the_byte_model_is_a_distribution(spark):
    texts = [None, "", *sentences(6, 100)]
    train = documents(spark, texts[:60])
    model = ppm.fit(train)
    words = lambda text: [*(text or "").encode().lower().split(), b"end"]
    counts = Counter(w for t in texts[:60] for w in words(t))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in ppm.score(documents(spark, texts, score="clash"), model).collect():
        tokens = words(texts[row.doc_id])
        counts_of = [counts[w] for w in tokens]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(c > 0 for c in counts_of))
        assert row.base_score == pytest.approx(sum(math.log10((c + 0.5) / total) for c in counts_of))
        assert row.score < 0
    codes = ppm.byte_codes([(t or "").encode() for t in texts[:60]])[0]
    trie = ppm.ByteModel(ppm.level_tables(*np.unique(codes, return_counts=True)))
    for context in (b" the ", b"qqqqq", ppm.EDGE * ppm.ORDER):
        codes = np.array([(int.from_bytes(context, "big") << 8) + b for b in range(256)], np.uint64)
        assert (10 ** trie.cost(codes)).sum() == pytest.approx(1)
    assert ppm.score(documents(spark, ["ab"]), ppm.fit(train.limit(0))).count() == 1


@pytest.mark.parametrize("common", [40, 1 << 21])
def test_contexts_seen_once_in_a_large_corpus_count(spark, monkeypatch, common):
    monkeypatch.setattr(ppm, "COMMON", common, raising=False)
    monkeypatch.setattr(ppm, "LOOKUP_ROWS", 100, raising=False)
    train = ["the end of the day " * 50_000] * 6 + sentences(7, 30) + ["quixotic zephyrs vex 漢字"]
    texts = [None, "quixotic zephyrs vex 漢字", "the day of zebras", "Ünseen ~ text", *sentences(8, 30)]
    counts = ppm.counted([np.unique(ppm.byte_codes([t.encode()])[0], return_counts=True) for t in train])
    trie = ppm.ByteModel(ppm.level_tables(*counts))
    for row in ppm.score(documents(spark, texts), ppm.fit(documents(spark, train))).collect():
        assert row.score == pytest.approx(trie.cost(ppm.byte_codes([(texts[row.doc_id] or "").encode()])[0]).sum())


def test_quality_is_learned_and_odd_texts_have_a_score(spark, small):
    docs, labels = (spark.read.parquet(os.path.join(small, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = quality.fit(docs, labels.where(~held))
    scored = quality.score(docs, model).join(labels.where(held & F.col("quality").isNotNull()), "doc_id").collect()
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in scored)
    majority = max(Counter(r.quality for r in scored).values())
    assert right > majority or right == len(scored)
    assert all(0 <= r.score <= 1 for r in quality.score(documents(spark, ODD, score="clash"), model).collect())
    assert quality.score(documents(spark, ODD), quality.fit(docs, labels.limit(0))).count() == len(ODD)


def test_languages_are_recognized(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = language.fit(docs.where(~held))
    found = language.predict(docs.where(held), model).collect()
    assert sum(r.language.name == r.lang for r in found) >= 0.95 * len(found)
    odd = language.predict(documents(spark, [None, "", "12 !?", "the"], language="clash"), model).orderBy("doc_id").collect()
    assert [r.language.name == "und" for r in odd] == [True, True, True, False]
    assert language.predict(documents(spark, ["a"]), language.fit(docs.limit(0))).first().language.name == "und"
