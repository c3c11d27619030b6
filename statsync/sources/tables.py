"""Access to the raw tables, stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw tables of the job family and the columns each one carries.
TABLES = {
    "series_obs": ["series_id", "year", "period", "value", "footnote_codes", "file_key",
                   "published_at", "line_no", "landed_at"],
    "population_docs": ["landing_id", "key", "landed_at", "source_url", "http_status", "body"],
    "index_pages": ["page_id", "url", "fetched_at", "status", "html"],
    "remote_files": ["url", "status", "content_type", "fetched_at", "content"],
    "stored_objects": ["key", "size", "last_modified", "etag", "content"],
    "landings": ["event_id", "event_time", "received_at", "event_name", "bucket", "key", "size", "etag"],
    "http_exchanges": ["exchange_id", "url", "user_agent", "requested_at", "status", "headers", "content"],
}

#: Bytes of Parquet, or of shuffled rows, for one task of a :func:`small_task_session`.
TASK_BYTES = 16 << 20

#: Rows for one task of :func:`read_in_small_tasks`. Two row groups of a million short lines are about as many bytes.
TASK_ROWS = 2 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table. Projections and filters applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def small_task_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, which stay as they are, but smaller splits and smaller merged partitions."""
    fine = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if fine.conf.isModifiable(key):
            fine.conf.set(key, value)
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        fine.conf.set(key, str(TASK_BYTES))
    return fine


def read_in_small_tasks(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table of many short rows, dealt over tasks that can each sort what they get in little memory.

    Parquet packs short lines about twenty times as tight as a task holds them, so splits of the usual size are too large.
    A row group can't be split. If one has too many rows, all rows are dealt out anew.
    """
    fine = small_task_session(spark)
    table = read_table(fine, data_dir, name)
    # Only the footers are read for these counts.
    counts = table.groupBy(F.spark_partition_id()).count().agg(F.sum("count").alias("total"), F.max("count").alias("largest")).first()
    if (counts.largest or 0) > TASK_ROWS:
        tasks = max(math.ceil(counts.total / TASK_ROWS), fine.sparkContext.defaultParallelism)
        # A row's place in its file, unlike its fields, is not shared by copies.
        table = table.withColumn("_place", F.col("_metadata.row_index")).repartition(tasks, "_place").drop("_place")
    # Tables with more splits also need more partitions behind a shuffle. Small ones are merged when it has run.
    partitions = max(table.rdd.getNumPartitions(), int(fine.conf.get("spark.sql.shuffle.partitions")))
    fine.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return table


def table_schema(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name)).schema
