"""Link extraction against Python's HTML parser, URL resolution, and the mirror's
classification and laws. Listing pages and objects below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from statsync.functions.html import clean_href, href_values
from statsync.plans import links as L

BASE = "https://files.example.org/pub/ts/pr/"
LISTING = """<pre><A HREF="/pub/ts/">parent</A> <a href="../">up</a> <a href="sub/">sub</a> <a name="top">anchor</a>
<A HREF="/pub/ts/pr/pr.class">pr.class</A> <a class="f" href='pr.series'>pr.series</a>
<a href=pr.txt>pr.txt</a> <!-- <a href="hidden">x</a> --> <a href="pr.empty">pr.empty</a>
<a
 href="a&amp;b.txt">amp</a> <a href="old/pr.txt">old</a> <a href="mailto:x@example.org">mail</a></pre>"""
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PAGES = "page_id bigint, url string, fetched_at timestamp, status int, html string"
REMOTE = "url string, status int, content_type string, fetched_at timestamp, content binary"
STORED = "key string, size bigint, last_modified timestamp, etag string, content binary"


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value or "")
                    break


def python_hrefs(html: str) -> list[str]:
    p = _Anchors()
    p.feed(html)
    p.close()
    return p.hrefs


MARKUP = ['<a href="x&amp;y">', "<A HREF=z>", "<a class='q>' href='w'>", '<img alt="<a href=i>">', '<script>var a="<a href=s>";</script>', "<a href>", '<a href="">',
          "<!-- <a href=c> -->", "text > \" ' ", "<a name=t>", "</a>", '<p title="a>b">', '<a\nhref = "n\nl" id=1>', "<a/href=slash>", "<abbr href=no>", "< a href=no>",
          "<a data-href=no href=yes>", "<a href=one href=two>", "<style>a{}</style>", "<!doctype html>", "<a href=q\"r>"]


def test_links_stand_only_where_a_tag_can_start(spark):
    pick = random.Random(1)
    pages = MARKUP + ["".join(pick.choices(MARKUP, k=pick.randint(2, 9))) for _ in range(1500)] + ["<a " * 20_000, "<!--" * 20_000, "<a href=x " + "b='>' " * 20_000 + ">"]
    df = spark.createDataFrame(list(enumerate(pages)), "i int, html string")
    found = {r.i: r.links for r in df.select("i", F.transform(href_values("html"), clean_href).alias("links")).collect()}
    assert [found[i] for i in range(len(pages) - 3)] == [python_hrefs(page) for page in pages[:-3]]
    assert [found[i] for i in range(len(pages) - 3, len(pages))] == [[], [], ["x"]]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_links_match_python_parser(spark, data_root, folder):
    pages = spark.read.parquet(os.path.join(data_root, folder, "index_pages.parquet"))
    got = {}
    for r in L.links_of(L.successful_fetches(pages)).collect():
        got.setdefault(r.page_id, []).append((r.position, r.href))
    for r in L.successful_fetches(pages).collect():
        expected = python_hrefs(r.html)
        assert [h for _, h in sorted(got.get(r.page_id, []))] == expected, r.url


def test_listing_keys_and_urls(spark):
    pages = spark.createDataFrame([(1, BASE, T0, 200, LISTING)], PAGES)
    fl = L.current_file_links(pages).orderBy("position").collect()
    assert [r.key for r in fl] == ["pr/pr.class", "pr/pr.series", "pr/pr.txt", "pr/pr.empty", "pr/a&b.txt",
                                   "pr/pr.txt", "pr/mailto:x@example.org"]
    for r in fl:
        assert r.url == urljoin(BASE, r.href)


def test_references_decoded_in_one_pass(spark):
    from statsync.functions.html import decode_references

    df = spark.createDataFrame([("a&amp;lt;b&#39;&#x41;&lt;",)], "s string")
    assert df.select(decode_references("s")).first()[0] == "a&lt;b'A<"


def _store(spark, rows):
    return spark.createDataFrame([(k, len(v), T0, "e", v) for k, v in rows], STORED)


def _remote(spark, rows):
    return spark.createDataFrame([(BASE + k, 200, "text/plain", T0, v) for k, v in rows], REMOTE)


def _mirror_inputs(spark):
    html = ('<a href="pr.class">c</a> <a href="pr.series">s</a> <a href="pr.txt">t</a> <a href="pr.empty">e</a>'
            ' <a href="../">up</a>')
    pages = spark.createDataFrame([(1, BASE, T0, 200, html)], PAGES)
    remote = _remote(spark, [("pr.class", b"c1"), ("pr.series", b"s2"), ("pr.txt", b"t1"), ("pr.empty", b"")])
    stored = _store(spark, [("pr/pr.series", b"s1"), ("pr/pr.txt", b"t1"), ("pr/pr.empty", b""),
                            ("pr/pr.old", b"o1"), ("pr/.lock", b""), ("population.json", b"{}"),
                            ("other/x", b"x")])
    return pages, remote, stored
