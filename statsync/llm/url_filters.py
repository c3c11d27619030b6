"""Judge web addresses by curated rules and, where none fits, by rules mined from the judged ones.

Curated rules name a host and the start of a path. The addresses they block are the labelled
examples. FP-growth mines which combinations of host and path words go with them;
combinations with enough support and confidence become rules that judge all other addresses.
An address that no curated rule decides counts as not blocked while rules are mined, so a
combination is only blocked if nearly every address that has it already is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.sources.tables import read_table

BLOCKED = "verdict=block"


@dataclass(frozen=True)
class HostRule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [
    HostRule("com", "/", "allow"), HostRule("example.com", "/en/", "block"), HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"), HostRule("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it has no ``://`` or is null."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def curated(rules: list[HostRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as (rule, verdict), else null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of host and path, each marked with its part; words with a digit are left out."""
    def words(part: Column, mark: str) -> Column:
        return F.transform(F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"^\p{L}+$")), lambda w: F.concat(F.lit(mark), w))

    return F.sort_array(F.array_distinct(F.concat(words(host, "host="), words(path, "path="))))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Word combinations that go with blocked addresses, as (words, confidence).

    ``labelled`` has ``words`` and ``blocked``. A combination that holds all words of another
    rule adds nothing and is pruned. No rows give no rules.
    """
    spark = labelled.sparkSession
    items = labelled.select(F.when(F.col("blocked"), F.array_append("words", F.lit(BLOCKED))).otherwise(F.col("words")).alias("items"))
    if items.isEmpty():
        return spark.createDataFrame([], "words array<string>, confidence double")
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    rules = rules.where(F.array_contains("consequent", BLOCKED)).select(F.sort_array("antecedent").alias("words"), "confidence")
    # A rule is dropped if one of its parts is a rule as well: parts of one word less suffice,
    # because support only grows as words go, and confidence is asked of each part by itself.
    part = F.explode(F.filter(F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.filter("words", lambda w, j: j != i - 1)), lambda p: F.size(p) > 0))
    wider = rules.select("words", part.alias("part")).join(rules.select(F.col("words").alias("part")), "part", "left_semi").select("words")
    return rules.join(wider, "words", "left_anti")


def match_rules(words: DataFrame, rules: DataFrame) -> DataFrame:
    """The word sets of ``words`` that hold every word of some rule, each once.

    The rules form an inverted index: each is listed under its first word, and a set only
    meets the rules listed under one of its words.
    """
    index = rules.select(F.element_at("words", 1).alias("word"), F.col("words").alias("asked"))
    return words.select("words", F.explode("words").alias("word")).join(index, "word").where(F.size(F.array_except("asked", "words")) == 0).select("words").distinct()


def filter_urls(pages: DataFrame, rules: list[HostRule], key: str = "page_id", url: str = "url", min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Judge every address: ``key``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rule`` is the curated rule that decided, null where the mined rules did. Addresses that no
    rule blocks are allowed, null and malformed ones among them.
    """
    host, path = host_and_path(F.col(url).cast("string"))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("fit", curated(rules, F.col("host"), F.col("path"))).withColumn("words", url_words(F.col("host"), F.col("path")))
    mined = mine_rules(judged.select("words", F.coalesce(F.col("fit.verdict") == "block", F.lit(False)).alias("blocked")), min_support, min_confidence)
    # Addresses share few word sets, so the sets are matched once and not once for each address.
    blocked = match_rules(judged.where("fit is null").select("words").distinct(), mined).withColumn("hit", F.lit(True))
    return judged.join(blocked, "words", "left").select(
        key, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.when(F.col("hit"), "block"), F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page of the crawl, by its address alone."""
    return filter_urls(read_table(spark, data_dir, "pages"), RULES)
