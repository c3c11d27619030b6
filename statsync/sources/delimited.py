"""Delimited text files (tab-separated series files with a header) read as lines.

Every field is read as text so one bad token never changes a column's type; cleaning
and typing happen later. Spark's CSV reader has no row index, so each line gets an
ordinal from its split's byte offset and its position inside the split. Line numbers come from
the number of lines in the splits before, so a huge file is numbered by as many tasks as read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsync.operators.cleaning import normalise_columns


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", glob: str | None = None,
                   recursive: bool = False) -> DataFrame:
    """Every data line of the delimited files under ``path`` as text columns named by
    the normalised header, plus ``_file`` (path), ``_modified`` (file time) and
    ``_ordinal`` (a struct that orders lines within their file)."""
    reader = (spark.read.option("sep", sep).option("header", True).option("inferSchema", False)
              .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    raw = reader.csv(path)
    raw = normalise_columns(raw)
    return raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("_ordinal"),
    )


def number_lines(lines: DataFrame, file_col: str = "_file", ordinal_col: str = "_ordinal") -> DataFrame:
    """1-based line numbers per file counting the header as line 1, so the first data
    line is 2."""
    split, row = F.col(f"{ordinal_col}.block").alias("_split"), F.col(f"{ordinal_col}.row")
    splits = lines.groupBy(file_col, split).agg(F.min(row).alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy(file_col).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(file_col, "_split", (F.col("_first") - F.coalesce(F.sum("_lines").over(before), F.lit(0))).alias("_start"))
    numbered = lines.withColumn("_split", split).join(starts, [file_col, "_split"])
    return numbered.withColumn("line_no", row - F.col("_start") + 2).select(*lines.columns, "line_no")
