"""Shuffle a corpus into shards of equal row counts with a two-pass external shuffle.

The first pass scatters the rows into buckets by a seeded hash. Buckets are small enough to
hold in memory. The second pass puts each bucket into random order with a Fisher-Yates
shuffle (Spark's ``shuffle``) and writes it. The buckets in a row form one random
permutation of the corpus; its rows are dealt to the shards in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statsync.session import new_work_dir
from statsync.sources.tables import read_table


def write_shards(docs: DataFrame, path: str, shards: int = 8, key: str = "doc_id", text: str = "text", seed: int = 7, bucket_bytes: int = 8 << 20) -> None:
    """Write ``docs`` to the new folder ``path`` as Parquet, one sub-folder for each shard.

    ``slot`` is added to the columns: the row's place in its shard, from 0 without gaps. Row
    counts of shards differ by at most one. Existing columns called shard or slot are replaced.
    Rows of one key and text share a bucket. An empty table gives an empty folder of
    Parquet files. ``bucket_bytes`` is the text that a bucket holds on average.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    bucket = F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(total // bucket_bytes + 1))
    placed = docs.select(bucket.alias("bucket"), F.struct(*columns).alias("row"))

    counts = placed.groupBy("bucket").agg(F.count("*").alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))

    buckets = placed.groupBy("bucket").agg(F.collect_list("row").alias("rows")).join(offsets, "bucket")
    shuffled = buckets.select("offset", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    place = F.col("offset") + F.col("place")
    shuffled.select("row.*", F.floor(place / shards).alias("slot"), (place % shards).cast("int").alias("shard")).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards and list where each one went.

    The texts are read back from the shards, so size and checksum are those of what was written.
    """
    path = new_work_dir(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    write_shards(docs.select("doc_id", "text"), path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
