"""Word tokens, runs of repeated words and conversation beginnings, against the library or brute force.

All texts and chat turns here are made up for the tests; some are deliberately odd.
"""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from eventmart.llm import jobs, prefixes, repeats, word_bpe

ODD = [None, "", " \n ", "It's 1290 l'ÉTÉ!! ΣΑΣ İ", "漢字 🙂 a\x1cb", "ab" * 30_000, "x<|endoftext|> Y", "aaaa aaa", "é"]


def documents(spark, texts, **extra):
    rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in extra)]))


def test_word_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, vocabulary, pick = Tokenizer.from_file(path), word_bpe.read_vocabulary(path), random.Random(1)
    texts = ODD + ["".join(pick.choice("aehtionSrld  '\n190!?é漢\xa0") for _ in range(pick.randint(0, 80))) for _ in range(500)]
    encoded = word_bpe.encode(documents(spark, texts, tokens="clash"), vocabulary)
    for row in word_bpe.decode(encoded, vocabulary).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.tokens == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert word_bpe.encode(documents(spark, []), vocabulary, decoded=True).count() == 0


def runs_of(words):
    """Every stretch of at least 6 words and 4 periods that cannot be extended, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            begin = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > begin and i + period - begin >= max(6, 4 * period):
                found.setdefault((begin, i + period - begin), period)
            i += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def looped_texts(count, seed=2):
    pick = random.Random(seed)
    for _ in range(count):
        words = [str(pick.randint(0, pick.choice([1, 2, 40]))) for _ in range(pick.randint(0, 150))]
        begin = pick.randint(0, len(words))
        period = pick.randint(1, 1 + (len(words) - begin) // 3)
        yield " ".join(words[:begin] + [words[begin + i % period] for i in range(len(words) - begin)])


@pytest.mark.parametrize("tile", [8, repeats.TILE_WORDS])
def test_runs_equal_brute_force(tile, monkeypatch):
    monkeypatch.setattr(repeats, "TILE_WORDS", tile)
    texts = [None, "", "a", *looped_texts(400)]
    whole = [{run for run in runs_of((text or "").split())} for text in texts]
    for i, *tile_rows in repeats.tiles_of(texts):
        for period, begin, end in repeats.solve(*tile_rows):
            if end - begin >= max(6, 4 * period):
                assert any(p == period and s <= begin and end <= s + n for s, p, n in whole[i])


def test_texts_lose_their_repetitions(spark):
    texts = [None, "", "la " * 7 + "end", "la " * 5, *looped_texts(200), "x y z " * 20_000]
    texts += texts[-3:]
    rows = documents(spark, texts, runs="clash")
    found = repeats.collapse_runs(rows.unionByName(rows.limit(3)).withColumn("key", rows.doc_id)).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        words = (texts[row.doc_id] or "").split()
        expected = runs_of(words) if len(words) < 10_000 else [(0, 3, 60_000)]
        assert [tuple(run) for run in row.runs] == [(s, p, n) for s, p, n in expected]
        gone = {i for s, p, n in expected for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert repeats.collapse_runs(documents(spark, [])).count() == 0


def test_the_run_report_has_the_longest_run_and_digests(spark):
    texts = [None, "a b " * 4 + "c " * 8, "no run"]
    rows = jobs.repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(row) for row in rows] == [
        (0, 0, None, None, None, None, sha(""), sha("")),
        (1, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c")),
        (2, 0, None, None, None, None, sha(""), sha("no run")),
    ]


def tree_of(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        above = min(members[path[:-1]]) if path else None
        figures = (min(own), len(path), above, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
        rows.add(figures)
    return rows


@pytest.mark.parametrize("shards", [1, 7])
def test_conversation_beginnings_equal_brute_force(spark, shards, monkeypatch):
    monkeypatch.setattr(prefixes, "CHUNK", 5)
    pick, conversations = random.Random(3), {500: [], 501: [("user", "hi")] * 300}
    for conv_id in range(250):
        same = conv_id % 3 == 0
        conversations[conv_id] = [("user", "hi"), ("bot", "🙂")] if same else [(pick.choice(["user", ""]), pick.choice(["", "a", "bc"])) for _ in range(pick.randint(1, 5))]
    turns = [(c, i or None, role or None, text or None, "x") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    pick.shuffle(turns)
    table = spark.createDataFrame([*turns, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefixes.prefix_tree(table, ids, shards).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == tree_of(conversations)
    assert prefixes.prefix_tree(table.limit(0)).count() == 0
