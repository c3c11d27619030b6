"""Folders of JSON payloads, one document per file, read as rows of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_documents(spark: SparkSession, path: str, glob: str = "*.json", recursive: bool = True) -> DataFrame:
    """One row per file: (landing_id, key, landed_at, http_status, body), shaped like
    fetched payloads so the population jobs apply unchanged. A document is one task,
    so the scale comes from many documents."""
    raw = (spark.read.format("text").option("wholetext", True).option("pathGlobFilter", glob)
           .option("recursiveFileLookup", recursive).load(path))
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(file_path).alias("landing_id"),
        file_path.alias("key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
