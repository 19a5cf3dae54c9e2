"""Archives, URL verdicts and vector search over small rows made up for the tests."""

import hashlib
import re

import numpy as np

from cellstats.llm import url_filter, vector_search, warc
from cellstats.llm.queries import URL_RULES
from cellstats.session import Stages


def test_archives_give_back_every_payload(spark):
    big = "é<p>\r\n\r\n" * 300
    rows = [(1, "http://a/1", big, 0), (2, None, big, 0), (3, "http://a/ü x\n", "small", 0), (4, "u", "small", 0), (5, "u", None, 0), (6, "u", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, offset long")
    stages = Stages(spark, "warc_test")
    index = stages.save(warc.write_archives(warc.with_originals(pages, "page_id", "url", "html"), stages.path("archives")), "index")
    got = {int(r.page_id): r for r in warc.read_archives(index).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    for i, _, html, _ in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert got[i].payload == (None if i == 1 else html or "")
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if i < 4} == {1: ("revisit", "2"), 2: ("response", None), 3: ("response", None)}
    assert warc.read_archives(index.where("url = 'u'")).count() == 3


def test_verdicts_reach_aliases_and_allow_wins(spark):
    link = '<html><LINK href="{}" rel="canonical"></html>'
    rows = [(1, "http://bad.example/x", None), (2, "http://alias.example/1", link.format("https://bad.example/x#top")),
            (3, "https://far.example/2", '<meta http-equiv="refresh" content="0; url=//alias.example/1">'),
            (4, "http://good.example/", link.format("http://mixed.example/")), (5, "http://mixed.example/", link.format("http://bad.example/y")),
            (6, "no scheme", None), (7, None, None), (8, "http://SUB.Bad.example/x?q", ""), (9, "http://notbad.example/", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    rules = [("block", "bad.example/"), ("allow", "good.example/")]
    got = {r.page_id: r for r in url_filter.judged_pages(pages, "page_id", "url", "html", rules).collect()}
    assert {i: r.verdict for i, r in got.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "allow"}
    assert (got[8].host, got[8].path, got[8].rule) == ("sub.bad.example", "/x", "bad.example/") and (got[7].host, got[7].path) == ("", "")


def test_link_targets_are_resolved_against_the_page(spark):
    want = {"login.html": "h.example/d/login.html", "../a": "h.example/a", "?p=2": "h.example/d/p?p=2", "./x/../y/.": "h.example/d/y/",
            "login?next=http://other.example/": "h.example/d/login?next=http://other.example/", "//o.example/z": "o.example/z",
            "/../r?u": "h.example/r?u", "HTTPS://O.example/z#t": "o.example/z", "mailto:a@b?x=http://c/": None, "#top": "h.example/d/p?q=1"}
    for page, targets in (("http://h.example/d/p?q=1", want), ("http://h.example", {"x": "h.example/x", "?p": "h.example/?p", "/?a&amp;b&#61;2": "h.example/?a&b=2"})):
        for tag in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
            pages = spark.createDataFrame([(page, tag.format(to)) for to in targets], "url string, html string")
            got = sorted(r.b for r in url_filter.declared_links(pages, "url", "html").collect())
            assert got == sorted(filter(None, targets.values()))


def test_aliases_share_verdicts_however_their_links_are_written(spark):
    """The site lists in force over aliases, against following all links one by one; the pages are made up."""
    link = '<link rel="canonical" href="{}">'
    pages = [("http://a.test/x", "http://shop.example.org/es/?a=1&amp;b=2"), ("http://shop.example.org/es/?a=1&b=2", None), ("http://b.test", "http://c.test"),
             ("http://c.test/", "http://www.com/de/1"), ("http://d.test/", "http://www.com/fr/1"), ("http://e.test/", "http://d.test"), ("http://www.com/fr/2", "http://www.com/de/2"),
             ("http://example.org/en/12", None), ("http://example.org/en/2", None), ("http://example.org", "http://f.test/"), ("http://f.test/", "http://example.org/en/1"), ("http://g.test/", None)]
    rows = [(i, url, link.format(to) if to else "") for i, (url, to) in enumerate(pages)]
    got = url_filter.judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html", URL_RULES).collect()

    def address(url):
        at = url.split("://")[1].replace("&amp;", "&")
        return at if "/" in at else f"{at}/"

    def own(at):
        return next((v for v, r in sorted(URL_RULES, key=lambda r: -len(r[1])) if re.match(rf"([^/]*\.)?{re.escape(r)}", at)), None)

    groups = {address(u): {address(u)} for p in pages for u in p if u}
    for url, to in pages:
        if to:
            joined = groups[address(url)] | groups[address(to)]
            groups |= dict.fromkeys(joined, joined)
    for row, (url, _) in zip(sorted(got), pages):
        verdicts = {own(a) for a in groups[address(url)]} - {None}
        rule = own(url.split("://")[1])
        assert row.verdict == (rule or min(verdicts, default="allow")), url
    assert {r.page_id for r in got if r.verdict == "block"} == {0, 1, 2, 3, 7}


def test_factor_one_finds_the_nearest_vectors(spark):
    r = np.random.default_rng(2)
    vectors = np.round(r.normal(size=(900, 8)) * r.integers(1, 5, (900, 1)), 2)
    vectors[100:140] = np.pi * 9  # ties go to the smaller id, and no vector scores higher
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [1.0, None] * 4), (2080, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    stages = Stages(spark, "vector_test")
    index = stages.save(vector_search.build_index(df, "vec_id", "embedding", stages.path("trees")), "index")
    got = {}
    for q in vector_search.search(index, df.where("vec_id % 20 = 0"), "vec_id", "embedding", 5).orderBy("query_id", "rank").collect():
        got.setdefault(q.query_id, []).append(q.vec_id)
    for q in range(0, 900, 20):
        score = np.round(vectors @ vectors[q], 9)
        assert np.allclose(np.sort(score[got[q]]), np.sort(np.delete(score, q))[-5:])
    assert set(got) == set(range(0, 900, 20)) and got[100] == [101, 102, 103, 104, 105]


def test_repeated_vectors_in_many_trees_come_in_id_order(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    r = np.random.default_rng(4)
    vectors = r.normal(size=(12, 33))[r.integers(0, 12, 1500)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    stages = Stages(spark, "ties_test")
    index = stages.save(vector_search.build_index(df, "vec_id", "embedding", stages.path("trees")), "index")
    got = {}
    for f in vector_search.search(index, df.where("vec_id % 10 = 0"), "vec_id", "embedding", 20).orderBy("query_id", "rank").collect():
        got.setdefault(f.query_id, []).append((f.vec_id, f.score))
    for q in range(0, 1500, 10):
        score = (vectors * vectors[q]).sum(axis=1)
        assert got[q] == [(i, score[i]) for i in sorted(set(range(1500)) - {q}, key=lambda i: (-score[i], i))[:20]]


def test_a_lower_factor_keeps_its_recall_when_lengths_differ(spark):
    r = np.random.default_rng(5)
    vectors = r.normal(size=(60, 16))[r.integers(0, 60, 4000)] + r.normal(size=(4000, 16)) * 0.3
    vectors *= (np.exp(r.normal(size=4000)) / np.sqrt((vectors ** 2).sum(axis=1)))[:, None]
    vectors[7] *= 40
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    stages = Stages(spark, "recall_test")
    index = stages.save(vector_search.build_index(df, "vec_id", "embedding", stages.path("trees")), "index")
    for factor, least in ((0.25, 0.9), (1.0, 1.0)):
        found = vector_search.search(index, df.where("vec_id % 40 = 0"), "vec_id", "embedding", 10, factor).collect()
        score = vectors @ vectors[::40].T
        score[np.arange(0, 4000, 40), np.arange(100)] = -np.inf
        tenth = np.sort(score, axis=0)[-10]
        assert sum(f.score >= tenth[f.query_id // 40] - 1e-9 for f in found) >= least * 1000
