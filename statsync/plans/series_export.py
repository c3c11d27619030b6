"""The cleaned series published as one tab-separated file, in the format of the files they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.text import utrim
from statsync.plans.series import SERIES_KEY, TEXT_FIELDS, _series, clean_series_exact
from statsync.session import new_work_dir, written_once
from statsync.sinks.objects import join_parts
from statsync.sources.delimited import number_lines


def write_series_file(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned series as the one text file in ``<out_dir>/file``, ordered by key, and return its numbered lines as read back.

    Values and footnotes are written as they were published, without white space around them. Rows with a tab or a line
    break inside a field can't be written; they go to ``<out_dir>/quarantine``. Many tasks sort a range of keys each, into
    ``<out_dir>/parts``. One file has one writer, which only copies these parts one after another.
    """
    spark = raw.sparkSession
    kept = clean_series_exact(raw, carry=["footnote_codes"]).select(
        *SERIES_KEY, F.col("value_exact").alias("value"), F.coalesce(utrim("footnote_codes"), F.lit("")).alias("footnote_codes"))
    line = F.concat_ws("\t", *TEXT_FIELDS)
    broken = line.rlike("[\r\n]") | (F.size(F.split(line, "\t")) != len(TEXT_FIELDS))
    rows = written_once(kept.withColumn("line", line).withColumn("broken", broken), "series-file")
    rows.where("broken").select(*TEXT_FIELDS).write.parquet(f"{out_dir}/quarantine")
    header = spark.range(1).select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in SERIES_KEY], F.lit("\t".join(TEXT_FIELDS)).alias("line"))
    # The header has no key, and nulls come first.
    lines = rows.where("not broken").select(*SERIES_KEY, "line").unionByName(header)
    lines.orderBy(*SERIES_KEY).select("line").write.option("lineSep", "\n").option("compression", "none").text(f"{out_dir}/parts")
    join_parts(spark, f"{out_dir}/parts", f"{out_dir}/file")
    return read_lines(spark, f"{out_dir}/file")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file with their 1-based numbers."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("_ordinal"))
    # Numbers of data lines begin at 2, behind a header that was taken off; here it is still there.
    return number_lines(lines).select((F.col("line_no") - 1).alias("line_no"), "line")


def series_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned series as one file that readers of the original files can load, line by line."""
    return write_series_file(_series(spark, data_dir), new_work_dir(spark, "series_file_export"))
