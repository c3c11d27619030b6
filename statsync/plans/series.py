"""Series lines: trimming, the two preparation profiles, quarantine and line audits.

Raw series lines arrive as text exactly as the tab-separated file reader yields them.
Two preparation profiles exist:

* ``clean``: trim Unicode white space, empty text to NULL, strict numbers, drop lines
  with a missing field, keep the last line per (series_id, year, period) in
  (published_at, file_key, line_no) order.
* ``coerce``: raw ids and periods, lenient numeric year and value, nothing dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.text import blank_to_null, decimal_text, parse_integral, utrim
from statsync.operators.partitioning import spread
from statsync.session import new_work_dir, written_once
from statsync.sources.tables import read_in_small_tasks

SERIES_KEY = ["series_id", "year", "period"]
LINE_ID = ["file_key", "published_at", "line_no"]
# Later versions win; within a version, the later line.
LINE_ORDER = ["published_at", "file_key", "line_no"]
TEXT_FIELDS = ["series_id", "year", "period", "value", "footnote_codes"]


def _trimmed(raw: DataFrame, fields) -> DataFrame:
    """Trim in its own projection; the NULL-for-empty step then reads the trimmed
    column instead of repeating the trim (Spark does not merge projections that would
    duplicate an expensive expression)."""
    return raw.select(*LINE_ID, *[utrim(c).alias(c) for c in fields], *[c for c in raw.columns if c not in LINE_ID and c not in fields])


def trim_lines(raw: DataFrame) -> DataFrame:
    """One row per raw line; every text field trimmed, empty text NULL."""
    t = _trimmed(raw.select(*LINE_ID, *TEXT_FIELDS), TEXT_FIELDS)
    return t.select(*LINE_ID, *[blank_to_null(c).alias(c) for c in TEXT_FIELDS])


def typed_lines(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Raw lines under the clean rules, before any row is dropped; ``carry`` names columns passed on as they are.

    Adds ``value_exact`` (the number's text), ``value`` (double) and ``reason``: the first
    field in (series_id, year, period, value) that is missing after the rules, or NULL.
    """
    src = raw.select(*LINE_ID, "series_id", "year", "period", "value", F.col("value").alias("raw_value"), *carry)
    t = _trimmed(src, ["series_id", "year", "period", "value"])
    t = t.select(
        *LINE_ID, "raw_value", *carry,
        blank_to_null("series_id").alias("series_id"),
        blank_to_null("period").alias("period"),
        parse_integral("year", trimmed=True).alias("year"),
        decimal_text("value", trimmed=True).alias("value_exact"),
    ).withColumn("value", F.col("value_exact").try_cast("double"))
    reason = (
        F.when(F.col("series_id").isNull(), F.lit("series_id"))
        .when(F.col("year").isNull(), F.lit("year"))
        .when(F.col("period").isNull(), F.lit("period"))
        .when(F.col("value").isNull(), F.lit("value"))
    )
    return t.withColumn("reason", reason)


def valid_lines(raw: DataFrame) -> DataFrame:
    """Lines that pass the clean rules, before keep-last (repeats still present)."""
    return typed_lines(raw).where(F.col("reason").isNull()).drop("reason", "raw_value")


def _grouped_lines(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per (series_id, year, period): the last valid line's value, and how many lines were read and dropped.

    Lines failing the rules get a NULL ordering, which ``max_by`` ignores, so no filter
    sits below the aggregate: every trim and parse runs once per line, and groups made
    only of failing lines are dropped on the aggregate's (small) output.
    """
    t = typed_lines(spread(raw), carry)
    ok = F.col("reason").isNull()
    order = F.when(ok, F.struct(*[F.col(c) for c in LINE_ORDER]))
    last = F.max_by(F.struct("value_exact", "value", *carry), order).alias("_last")
    return t.groupBy(*SERIES_KEY).agg(last, F.count("*").alias("_read"), F.count_if(~ok).alias("_dropped"))


def _kept(grouped: DataFrame) -> DataFrame:
    return grouped.where(F.col("_last").isNotNull()).select(*SERIES_KEY, "_last.*")


def clean_series_exact(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean-profile table with the text of each value kept as ``value_exact``, for exact sums, and the raw fields ``carry``."""
    return _kept(_grouped_lines(raw, carry))


def clean_series(raw: DataFrame) -> DataFrame:
    """One row per (series_id, year, period): the last valid line's value."""
    return clean_series_exact(raw).select(*SERIES_KEY, "value")


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines the clean rules reject, with the first failing field."""
    bad = typed_lines(raw).where(F.col("reason").isNotNull())
    return bad.groupBy(*LINE_ID).agg(F.first("reason").alias("reason"), F.first("raw_value").alias("raw_value"))


def coerce_lines_exact(raw: DataFrame) -> DataFrame:
    """The lenient profile with the text of each value: raw ids and periods, numeric
    year and value where the text (ignoring white space at both ends) is a plain
    decimal, nothing dropped."""
    src = raw.select(*LINE_ID, "series_id", "period", F.col("year").alias("_year"), F.col("value").alias("_value"))
    t = _trimmed(src, ["_year", "_value"])
    return t.select(
        *LINE_ID, "series_id", "period",
        parse_integral("_year", trimmed=True).alias("year"),
        decimal_text("_value", trimmed=True).alias("value_exact"),
    ).withColumn("value", F.col("value_exact").try_cast("double"))


def coerce_lines(raw: DataFrame) -> DataFrame:
    """The lenient profile: raw ids and periods, numeric year and value, nothing dropped."""
    c = coerce_lines_exact(raw)
    return c.select(*LINE_ID, "series_id", "year", "period", "value")


def lines_possibly_matching(raw: DataFrame, **equal_after_trim: str) -> DataFrame:
    """Raw lines that can still equal the given values once trimmed.

    A trimmed field equal to ``v`` means the raw text contains ``v``; this cheap,
    exact pre-filter reaches the Parquet scan and spares the trimming and parsing of
    lines that can never match.
    """
    cond = None
    for col, value in equal_after_trim.items():
        c = F.col(col).contains(value)
        cond = c if cond is None else cond & c
    return raw if cond is None else raw.where(cond)


def _load_counts(grouped: DataFrame) -> DataFrame:
    return grouped.agg(
        F.coalesce(F.sum("_read"), F.lit(0)).alias("lines_read"),
        F.coalesce(F.sum("_dropped"), F.lit(0)).alias("lines_dropped"),
        F.count_if(F.col("_last").isNotNull()).alias("rows_kept"),
    )


def load_report(raw: DataFrame) -> DataFrame:
    """Counts of lines read, dropped and kept by the clean profile (one row). Each line is parsed once."""
    return _load_counts(_grouped_lines(raw))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_in_small_tasks(spark, data_dir, "series_obs")


def series_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its text fields trimmed and empty text as NULL."""
    return trim_lines(_series(spark, data_dir))


def series_load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned series table, one row per (series_id, year, period), as loaded: written beside its quarantine and counts."""
    out_dir = new_work_dir(spark, "series")
    write_clean_series(spark, _series(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/series")


def series_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the clean profile rejects, with the first failing field and the raw value."""
    return quarantined_lines(_series(spark, data_dir))


def series_load_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line prepared the lenient way."""
    return coerce_lines(_series(spark, data_dir))


def series_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines read, lines the clean rules drop, and rows the cleaned table keeps."""
    return load_report(_series(spark, data_dir))


def write_clean_series(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict:
    """Write the cleaned table (``series``), the quarantine and the line counts under ``out_dir``
    (a folder that does not exist yet).

    Returns the counts (read, dropped, kept), also written as ``counts``.
    """
    grouped = written_once(_grouped_lines(raw), "series-lines")
    _kept(grouped).select(*SERIES_KEY, "value").write.parquet(f"{out_dir}/series")
    quarantined_lines(raw).write.parquet(f"{out_dir}/quarantine")
    _load_counts(grouped).write.parquet(f"{out_dir}/counts")
    return spark.read.parquet(f"{out_dir}/counts").first().asDict()


def series_revision_history(raw: DataFrame) -> DataFrame:
    """Per observation: distinct lines, distinct values, first and kept value."""
    t = typed_lines(spread(raw))
    # Exact repeats of a line collapse to one row; the validity test is applied to the
    # collapsed rows so the parse is not repeated below the aggregate.
    collapsed = t.groupBy(*SERIES_KEY, *LINE_ID).agg(F.max(F.when(F.col("reason").isNull(), F.col("value"))).alias("value"))
    distinct_lines = collapsed.where(F.col("value").isNotNull())
    order = F.struct(*[F.col(c) for c in LINE_ORDER])
    agg = distinct_lines.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("value").alias("n_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
    )
    return agg.withColumn("changed", F.col("first_value") != F.col("last_value"))


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each observation was published and how its value moved."""
    return series_revision_history(_series(spark, data_dir))


def coverage(clean: DataFrame) -> DataFrame:
    """Per series: year span, row count, distinct years and the missing inner years."""
    agg = clean.groupBy("series_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set("year").alias("_years"),
    )
    inner = F.when(
        F.col("last_year") - F.col("first_year") >= 2,
        F.sequence(F.col("first_year") + 1, F.col("last_year") - 1),
    ).otherwise(F.array().cast("array<bigint>"))
    return agg.select(
        "series_id", "first_year", "last_year", "n_rows",
        F.size("_years").cast("bigint").alias("n_years"),
        F.array_sort(F.array_except(inner, F.col("_years"))).alias("missing_years"),
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage(clean_series(_series(spark, data_dir)))
