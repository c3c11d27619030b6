"""Monitoring of the raw series lines: file versions, repeats, lateness and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.columns import micros_between, whole_seconds_between
from statsync.functions.text import clean_text, utrim
from statsync.plans.series import _series, clean_series

VERSION = ["file_key", "published_at"]


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file version: rows, distinct line numbers and line numbers read more than once."""
    raw = _series(spark, data_dir).select(*VERSION, "line_no")
    per_line = raw.groupBy(*VERSION, "line_no").agg(F.count(F.lit(1)).alias("c"))
    return per_line.groupBy(*VERSION).agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("c") > 1).alias("n_repeated"),
    )


def late_series_lines(spark: SparkSession, data_dir: str, lag_hours: float = 24.0) -> DataFrame:
    """Per file version with late rows: late rows, all rows and the largest delay."""
    raw = _series(spark, data_dir).select(*VERSION, "landed_at")
    delay = micros_between("landed_at", "published_at")
    agg = raw.groupBy(*VERSION).agg(
        F.count_if(delay > F.lit(int(lag_hours * 3600 * 1_000_000))).alias("n_late"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(whole_seconds_between("landed_at", "published_at")).alias("max_delay_seconds"),
    )
    return agg.where(F.col("n_late") > 0)


def file_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file version: distinct lines, last line number, landing window, distinct series."""
    raw = _series(spark, data_dir).select(*VERSION, "line_no", "landed_at", utrim("series_id").alias("sid"))
    # Copies of a line share every field, so one row per line is enough below.
    lines = raw.groupBy(*VERSION, "line_no").agg(
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"), F.first("sid").alias("sid"))
    return lines.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("max_line_no"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
        F.count_distinct("sid").alias("n_series"),
    )


def approx_distinct_series_per_file(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per file: HyperLogLog++ estimate of distinct series and the exact row count."""
    raw = _series(spark, data_dir).select("file_key", clean_text("series_id").alias("sid"))
    return raw.groupBy("file_key").agg(
        F.approx_count_distinct("sid", rsd).alias("n_series_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per period code: row count and approximate median and 90th percentile of values."""
    clean = clean_series(_series(spark, data_dir))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    agg = clean.groupBy("period").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("period", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_frequent_series(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Series holding at least ``min_share`` of the keyed raw lines (hot keys).

    Counting is one hash aggregate with map-side combining: each task keeps one
    counter per key it sees and the shuffle carries partial counts, never lines. The
    total comes from the same counts, so the shares are exact.
    """
    keyed = _series(spark, data_dir).select(clean_text("series_id").alias("series_id")).where(F.col("series_id").isNotNull())
    counts = keyed.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows_approx"))
    # The total is one number; it reaches the plan as a literal.
    total = keyed.agg(F.count(F.lit(1))).first()[0] or 0
    share = F.col("n_rows_approx") / F.lit(max(total, 1))
    return counts.where(share >= min_share).select("series_id", "n_rows_approx", share.alias("share"))
