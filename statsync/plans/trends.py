"""Trend fits, forecasts, outliers and seasonal adjustment of the cleaned series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statsync.plans.best_year import QUARTERS, yearly_totals
from statsync.plans.series import _series, clean_series, clean_series_exact
from statsync.session import written_once


def _yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = yearly_totals(clean_series_exact(_series(spark, data_dir)))
    return t.select("series_id", F.col("year").cast("double").alias("x"), F.col("total_exact").cast("double").alias("y"),
                    "year", F.col("total_exact").cast("double").alias("total_value"))


def trend_fit(points: DataFrame) -> DataFrame:
    """Ordinary least squares of y on x per series from Spark's regression aggregates.

    ``regr_*`` use numerically stable running co-moments, and all of them are
    decomposable, so partial aggregation runs before the shuffle.
    """
    agg = points.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        # Unlike a squared ``corr``, this doesn't divide by zero where all totals are equal.
        F.regr_r2("y", "x").alias("_r2"),
        F.var_samp("y").alias("_vy"),
        F.max_by("total_value", "year").alias("last_total"),
        F.max("year").alias("last_year"),
    )
    enough = F.col("n_years") >= 2
    return agg.select(
        "series_id", "n_years",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
        "last_total", "last_year",
    )


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope, intercept and R^2 of a straight line through each series' yearly totals."""
    return trend_fit(_yearly(spark, data_dir)).select("series_id", "n_years", "slope", "intercept", "r2")


def series_next_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' total forecast for the year after its last year, from its trend."""
    fit = trend_fit(_yearly(spark, data_dir)).where(F.col("n_years") >= 2)
    year = (F.col("last_year") + 1).cast("bigint")
    return fit.select(
        "series_id", year.alias("year"),
        (F.col("intercept") + F.col("slope") * year).alias("forecast"),
        "last_total",
    )


def value_outliers(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose standard score within (series_id, period) exceeds ``threshold``.

    Group statistics come from a partial/final aggregate and are joined back on the
    group key; a hot series is never gathered into one window partition.
    """
    stats = clean.groupBy("series_id", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("m"),
        F.stddev_samp("value").alias("s"),
    ).where((F.col("n") >= 3) & (F.col("s") > 0))
    j = clean.join(stats, ["series_id", "period"], "inner")
    z = (F.col("value") - F.col("m")) / F.col("s")
    return j.select("series_id", "year", "period", "value", z.alias("z")).where(F.abs(F.col("z")) > threshold)


def series_value_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Observations far from their series' usual level for the same period code."""
    return value_outliers(written_once(clean_series(_series(spark, data_dir)), "clean-series"), threshold)


def year_over_year(clean: DataFrame) -> DataFrame:
    """Change of each observation against the same period one year earlier.

    A missing year is not bridged by an older one. ``pct_change`` has the sign of ``change`` and is
    null where the earlier value is 0.
    """
    earlier = Window.partitionBy("series_id", "period").orderBy("year")
    previous = F.when(F.lag("year").over(earlier) == F.col("year") - 1, F.lag("value").over(earlier))
    change = F.col("value") - F.col("previous_value")
    return clean.withColumn("previous_value", previous).select(
        "series_id", "year", "period", "value", "previous_value", change.alias("change"),
        (100 * change / F.nullif(F.abs("previous_value"), F.lit(0.0))).alias("pct_change"))


def series_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned observation with its change against the same period of the year before."""
    return year_over_year(clean_series(_series(spark, data_dir)))


def seasonal_adjustment(clean: DataFrame) -> DataFrame:
    """Quarterly values with their trend, the recurring share of their quarter, and what is left without it.

    ``trend`` is the centred moving average over a year, null where one of the five quarters around is missing.
    ``seasonal`` is the quarter's mean distance from the trend, less the mean of all four; it is null
    in series where a quarter never has a trend. A series is sorted once, and has at most four rows a year.
    """
    quarter = F.col("year").cast("decimal(20,0)") * 4 + F.substring("period", 3, 1).cast("int")
    rows = clean.where(F.col("period").isin(*QUARTERS)).withColumn("quarter", quarter)
    series = Window.partitionBy("series_id")
    in_order = series.orderBy("quarter")

    def value(k: int) -> Column:
        return F.lag("value", k).over(in_order)

    # Quarters don't repeat, so these five are neighbours if the outer two lie four apart.
    whole = F.lag("quarter", -2).over(in_order) - F.lag("quarter", 2).over(in_order) == 4
    rows = rows.withColumn("trend", F.when(whole, (value(2) + 2 * value(1) + 2 * F.col("value") + 2 * value(-1) + value(-2)) / 8))
    factors = [F.avg(F.when(F.col("period") == q, F.col("value") - F.col("trend"))).over(series).alias(q) for q in QUARTERS]
    rows = rows.select("series_id", "year", "period", "value", "trend", *factors)
    own = F.coalesce(*[F.when(F.col("period") == q, F.col(q)) for q in QUARTERS])
    rows = rows.withColumn("seasonal", own - sum(F.col(q) for q in QUARTERS) / 4)
    return rows.select("series_id", "year", "period", "value", "trend", "seasonal", (F.col("value") - F.col("seasonal")).alias("adjusted"))


def series_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly series without their seasonal pattern, so that neighbouring quarters can be compared."""
    return seasonal_adjustment(clean_series(_series(spark, data_dir)))
