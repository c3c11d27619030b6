"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a narrow input over at least ``min_partitions`` tasks.

    A table stored as a few large row groups scans in a few tasks, and the per-line
    parsing after it would run on as few cores. Inputs already split into at least
    ``min_partitions`` (the default parallelism) are returned unchanged, so large
    tables add no shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
