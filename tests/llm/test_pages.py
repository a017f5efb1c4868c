"""Vectors, web archives and URLs, on small rows made up for the tests."""

import os
from hashlib import sha256

import numpy as np

from eventmart.llm import url_filter, vectors, warc


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(1)
    rows = []
    for group in range(6):
        centre = random.standard_normal(32)
        rows += [((centre + 0.02 * group * random.standard_normal(32)).tolist(), group % 2) for _ in range(12)]
    rows += [rows[0], rows[0], (rows[0][0], 1), ([2 * x for x in rows[0][0]], 0), (rows[0][0], None)]
    rows += [(None, 0), ([0.0] * 32, 0), ([None] * 32, 0), ([float("nan")] * 32, 0), ([float("inf")] * 32, 0), ([], 0), ([1.0], 0)]
    count, links = len(rows), {i: set() for i in range(len(rows))}
    for a in range(77):
        for b in range(a):
            u, v = np.array(rows[a][0]), np.array(rows[b][0])
            if rows[a][1] is not None and rows[a][1] == rows[b][1] and u @ v >= 0.98 * np.linalg.norm(u) * np.linalg.norm(v):
                links[a].add(b)
                links[b].add(a)
    group = list(range(count))
    for _ in range(count):
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(count)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = vectors.near_vectors(df).orderBy("vec_id").collect()
    assert sum(map(len, links.values())) > 100
    assert [tuple(r) for r in found] == [(i, len(links[i]), group[i], group[i] == i) for i in range(count)]
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_archives_give_every_payload_back(spark, scratch):
    long = "<p>é</p>" * 50
    pages = [(1, "http://a/ b\n", long), (2, None, long), (0, "", None), (5, "x", ""), (4, "y", "short"), (3, "z", "short"), (6, "w", "\r\n\r\n" * 90)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, size string")
    index = warc.write_archives(df, os.path.join(scratch, "archives"))
    found = {int(r.record): r for r in warc.read_archives(index).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, payload = found[page], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "1") if page == 2 else ("response", None))
        assert page == 2 or bytes(row.payload) == payload
    place = index.where("record = '6'").first()
    record = warc.read_frame(place.bundle, place.frame)[place.place : place.place + place.size]
    assert [payload for _, payload, _ in warc.parse_records(record)] == [pages[-1][2].encode()]
    assert warc.read_archives(warc.write_archives(df.limit(0), os.path.join(scratch, "none"))).count() == 0


def test_urls_are_judged_by_the_longest_rule_and_else_by_the_models(spark):
    rules = [url_filter.Rule("block", "bad.org", "/"), url_filter.Rule("allow", "bad.org", "/en/"), url_filter.Rule("allow", "good.org", "/")]
    urls = [None, "", "no scheme", "http://WWW.Bad.org/x?q=/en/", "https://bad.org/en/1#a", "http://notbad.org/", "ftp://good.org?x", "http://a.good.org/b://c"]
    urls += [f"http://good.org/news/article-{i}" for i in range(40)] + [f"http://bad.org/pills/casino-{i}" for i in range(40)]
    urls += ["http://other.com/news/article-7", "http://other.com/pills/casino-7", urls[3]]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(df, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found[:8]] == [
        ("", "", None), ("", "", None), ("", "", None), ("www.bad.org", "/x", "bad.org/"), ("bad.org", "/en/1", "bad.org/en/"),
        ("notbad.org", "/", None), ("good.org", "", None), ("a.good.org", "/b://c", "good.org/"),
    ]
    assert [r.verdict for r in found[3:5]] + [r.verdict for r in found[-3:]] == ["block", "allow", "allow", "block", "block"]
    assert {r.verdict for r in url_filter.judge_urls(df, []).collect()} == {"allow"}


def test_a_very_long_url_and_what_follows_the_path_are_judged(spark):
    rules = [url_filter.Rule("block", "bad.org", "/"), url_filter.Rule("allow", "good.org", "/")]
    urls = [f"http://{host}.org/{i}?topic={word}" for host, word in (("good", "news"), ("bad", "casino")) for i in range(30)]
    urls += ["http://x.de/1?topic=news", "http://x.de/1?topic=casino", "http://x.de/" + "casino-" * 140_000]
    found = url_filter.judge_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [row.verdict for row in found[-3:]] == ["allow", "block", "block"]
    assert len(found[-1].path) == 980_001
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
