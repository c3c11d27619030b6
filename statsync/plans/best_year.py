"""Yearly totals and the best year of each series.

Sums are taken over the digits of the value texts, so equal totals are
really equal and the earliest-year tie-break is stable across runs and partitionings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.exact import decimal_order, exact_sums
from statsync.operators.partitioning import spread
from statsync.operators.ranking import arg_max
from statsync.plans.series import _series, clean_series_exact, coerce_lines_exact

QUARTERS = ("Q01", "Q02", "Q03", "Q04")


def yearly_totals(clean_exact: DataFrame) -> DataFrame:
    """Per (series_id, year): exact total over all period codes and the number of codes."""
    # The cleaned table has one row for each period code.
    return exact_sums(clean_exact, ["series_id", "year"], "value_exact", count="n_periods")


def largest(totals: DataFrame, group: Sequence[str] = ("series_id",)) -> DataFrame:
    """Per series, or other group, the year with the largest total, the earliest on ties."""
    ordered = totals.withColumn("order", decimal_order("total_exact"))
    carry = [c for c in totals.columns if c not in group]
    return arg_max(ordered, group, "order", "year", carry=carry).withColumn("value", F.col("total_exact").cast("double"))


def best_year(clean_exact: DataFrame, periods: Sequence[str] | None = None) -> DataFrame:
    """Per series, the year with the largest total (earliest year on ties).

    ``periods`` optionally restricts the period codes that count.
    """
    rows = clean_exact if periods is None else clean_exact.where(F.col("period").isin(list(periods)))
    return largest(yearly_totals(rows)).select("series_id", "year", "value", "n_periods")


def best_year_coerce(raw: DataFrame) -> DataFrame:
    """The lenient profile's best year: raw ids, every line summed, an all-missing
    year sums to 0, lines without id or year are discarded."""
    lines = coerce_lines_exact(spread(raw)).where(F.col("series_id").isNotNull() & F.col("year").isNotNull())
    return largest(exact_sums(lines, ["series_id", "year"], "value_exact")).select("series_id", "year", "value")


def yearly_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed value and number of period codes per series and year (clean profile)."""
    t = yearly_totals(clean_series_exact(_series(spark, data_dir)))
    return t.select("series_id", "year", F.col("total_exact").cast("double").alias("total_value"), "n_periods")


def best_year_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the year with the largest summed value and that sum (clean profile)."""
    return best_year(clean_series_exact(_series(spark, data_dir))).select("series_id", "year", "value")


def best_year_per_series_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best year per series the way the lenient profile computes it."""
    return best_year_coerce(_series(spark, data_dir))


def best_year_quarters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best year counting only the quarterly codes Q01-Q04."""
    best = best_year(clean_series_exact(_series(spark, data_dir)), periods=QUARTERS)
    return best.select("series_id", "year", "value", F.col("n_periods").alias("n_quarters"))


def best_year_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the best-year report by series id (a top-n report)."""
    return best_year_per_series(spark, data_dir).orderBy("series_id").limit(n)
