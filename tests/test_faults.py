"""Inputs that once lost rows or stopped a job. All of them are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statsync.functions import html, jsonfields
from statsync.functions.urls import resolve_url
from statsync.plans.links import directory_tree
from statsync.plans.series import typed_lines


def test_anchor_attributes_are_read_one_at_a_time(spark):
    pages = [
        ('<a title="size > 1 MB" href="big.txt">', ["big.txt"]),
        ('<a title="see href=bad ok" href="x.txt">', ["x.txt"]),
        ("<A class=b\nHREF='y.txt'>", ["y.txt"]),
        ('<a name="top">', []),
        ("<a data-href=no href=z.txt>", ["z.txt"]),
        ('<abbr href="no"><a href="&#1114112;&#99999999999999999999;&#65;">', ["\ufffd\ufffdA"]),
    ]
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(pages)], "i int, html string")
    found = df.select("i", F.transform(html.href_values("html"), html.clean_href).alias("links")).orderBy("i").collect()
    assert [r.links for r in found] == [links for _, links in pages]


def test_malformed_reference_is_null(spark):
    df = spark.createDataFrame([("http://a.example/", "http://[oops"), ("http://a.example/", "b")], "base string, ref string")
    assert [r[0] for r in df.select(resolve_url("base", "ref")).collect()] == [None, "http://a.example/b"]


def test_body_is_one_json_value(spark):
    good = ['{"data":[]}', " [1, 2] ", '{"a":1,"a":2}', "3"]
    bad = ['{"data":[]} xyz', "1,2", '1,"a":2', "1],[2", '{"a":', "", "{} {}"]
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r[0] for r in df.select(jsonfields.parse("body").isNotNull()).collect()] == [True] * len(good) + [False] * len(bad)


def test_numbers_are_cut_not_rounded(spark):
    df = spark.createDataFrame([('["7.99999999999"]',), ('["7.9999999999999999999999"]',)], "body string")
    value = F.try_variant_get(jsonfields.parse("body"), "$[0]", "variant")
    assert [r[0] for r in df.select(jsonfields.numeric_value(value).cast("bigint")).collect()] == [7, 7]


@pytest.mark.parametrize("text,value", [("0.0000000000001234", 1.234e-13), ("1" * 30, float("1" * 30))])
def test_long_numbers_keep_their_value(spark, text, value):
    raw = spark.createDataFrame([("k", 2, "S", "2020", "Q01", text)], "file_key string, line_no long, series_id string, year string, period string, value string")
    row = typed_lines(raw.withColumn("published_at", F.current_timestamp()).withColumn("landed_at", F.current_timestamp())).first()
    assert row.value == value and row.reason is None


def test_deep_directories_are_all_reached(spark):
    top = "http://a.example/"
    pages = [(i, top + "d/" * i, '<a href="d/">', 200) for i in range(70)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, status int").withColumn("fetched_at", F.current_timestamp())
    assert directory_tree(df, top).agg(F.max("depth")).first()[0] == 70
