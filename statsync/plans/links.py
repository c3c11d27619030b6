"""Links of directory listing pages and the store keys they map to."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.html import clean_href, href_values
from statsync.functions.urls import last_segment, path_after, resolve_url
from statsync.operators.dedup import keep_last
from statsync.sources.tables import read_table

# Listing paths are taken relative to this root ('/pub/ts/qabc/' is prefix 'qabc/').
LISTING_ROOT = "/pub/ts/"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages")


def successful_fetches(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def links_of(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href, in document order, for each page given."""
    hrefs = pages.select("page_id", "url", F.posexplode(href_values("html")).alias("position", "raw"))
    return hrefs.select("page_id", "url", F.col("position").cast("bigint").alias("position"),
                        clean_href("raw").alias("href"))


def status_ok(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("status") == 200)


def current_listings(pages: DataFrame) -> DataFrame:
    """Per directory URL, its latest status-200 fetch (fetched_at, then page_id); a
    fetch without a body simply has no links."""
    ok = status_ok(pages).select("url", "page_id", "fetched_at")
    latest = keep_last(ok, ["url"], ["fetched_at", "page_id"], carry=["page_id"])
    return status_ok(pages).join(latest, ["url", "page_id"], "left_semi")


def file_links_of(links: DataFrame, root: str = LISTING_ROOT) -> DataFrame:
    """File links (hrefs not ending in '/') with their store key and absolute URL."""
    files = links.where(~F.col("href").endswith("/"))
    prefix = path_after("url", root)
    return files.select(
        F.col("url").alias("directory"), "page_id", "position", "href",
        F.concat(prefix, last_segment("href")).alias("key"),
        resolve_url("url", "href").alias("url"),
    )


def current_file_links(pages: DataFrame, root: str = LISTING_ROOT) -> DataFrame:
    return file_links_of(links_of(current_listings(pages)), root)


def listed_directories(pages: DataFrame, root: str = LISTING_ROOT) -> DataFrame:
    """Every directory URL with a current listing, with its key prefix."""
    return current_listings(pages).select(F.col("url").alias("directory"), path_after("url", root).alias("prefix"))


# -- jobs -------------------------------------------------------------------------

def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every href of every successfully fetched listing page, in document order."""
    return links_of(successful_fetches(_pages(spark, data_dir))).select("page_id", "position", "href")


def file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """File links of each directory's current listing with their key and URL."""
    return current_file_links(_pages(spark, data_dir))


def basename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that several different hrefs of one listing map to; the last link wins."""
    fl = current_file_links(_pages(spark, data_dir))
    agg = fl.groupBy("directory", "key").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct("href").alias("n_hrefs"),
        F.max_by("href", "position").alias("winning_href"),
    )
    return agg.where(F.col("n_hrefs") >= 2)


def listing_history_diff(spark: SparkSession, data_dir: str, root: str = LISTING_ROOT) -> DataFrame:
    """File keys that appeared or disappeared between consecutive successful fetches."""
    from pyspark.sql import Window

    ok = status_ok(_pages(spark, data_dir))
    # Fetches of one URL are few; the window runs over pages, not over links.
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    fetches = ok.select("url", "page_id", (F.row_number().over(w) - 1).alias("seq"))
    keys = file_links_of(links_of(ok), root).select(F.col("directory").alias("url"), "page_id", "key").distinct()
    keys = keys.join(fetches, ["url", "page_id"]).select("url", "seq", "key")
    prev = keys.select("url", (F.col("seq") + 1).alias("seq"), "key", F.lit(True).alias("in_prev"))
    cur = keys.select("url", "seq", "key", F.lit(True).alias("in_cur"))
    both = cur.join(prev, ["url", "seq", "key"], "full")
    later = fetches.where(F.col("seq") >= 1)
    both = both.join(later, ["url", "seq"])
    change = F.when(F.col("in_prev").isNull(), F.lit("added")).when(F.col("in_cur").isNull(), F.lit("removed"))
    return both.select("url", "page_id", "key", change.alias("change")).where(F.col("change").isNotNull())


def directory_tree(pages: DataFrame, start_url: str) -> DataFrame:
    """Breadth-first walk over sub-directory links from ``start_url``.

    Each level is one join of the frontier with the link edges, minus the URLs already
    reached, so every URL is visited once (no enumeration of paths). The loop runs
    once per depth level until nothing new is reached, never per row, and every level is written as a table in the
    shared work folder and read back, so no level recomputes the ones before it.
    """
    from statsync.session import new_work_dir

    spark = pages.sparkSession
    work = new_work_dir(spark, "crawl")
    cur = current_listings(pages)
    edges = links_of(cur).where(F.col("href").endswith("/"))
    edges = edges.select(F.col("url").alias("src"), resolve_url("url", "href").alias("dst"))
    edges = edges.where(F.col("dst").startswith(start_url) & (F.length("dst") > F.length("src"))).distinct()
    edges.write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    reached = spark.createDataFrame([(start_url, 0)], "url string, depth bigint")
    frontier = reached
    for depth in count(1):
        nxt = frontier.join(edges, frontier["url"] == edges["src"]).select(F.col("dst").alias("url")).distinct()
        nxt = nxt.join(reached, "url", "left_anti").select("url", F.lit(depth).cast("bigint").alias("depth"))
        nxt.write.parquet(f"{work}/level={depth}")
        nxt = spark.read.parquet(f"{work}/level={depth}")
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        frontier = nxt
    listed = status_ok(pages).select("url").distinct().withColumn("listed", F.lit(True))
    return reached.join(listed, "url", "left").select("url", "depth", F.coalesce("listed", F.lit(False)).alias("listed"))


def crawl_directory_tree(spark: SparkSession, data_dir: str,
                         start_url: str = "https://files.example.org/pub/ts/") -> DataFrame:
    """Directories reachable from the top listing with their link depth."""
    return directory_tree(_pages(spark, data_dir), start_url)
