"""What the best-year report said at any past moment.

Every published file version can change observations, their yearly totals and with them the best year. Both steps
repeat a row for each moment at which it still stood while others of its group changed, so sums
and comparisons are plain aggregates and no task walks through a series' lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsync.functions.exact import decimal_order, exact_sums
from statsync.operators.partitioning import spread
from statsync.plans.best_year import largest
from statsync.plans.series import SERIES_KEY, _series, typed_lines
from statsync.session import written_once

AT = "published_at"


def _standing(rows: DataFrame, group: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Each row at every moment of its group from its own on, until the next row of the same key replaces it."""
    numbered = rows.select(*group, AT).distinct().select(
        *group, AT, F.row_number().over(Window.partitionBy(*group).orderBy(AT)).alias("turn"), F.count("*").over(Window.partitionBy(*group)).alias("last_turn"))
    following = F.lead("turn").over(Window.partitionBy(*group, *key).orderBy("turn")) - 1
    spans = rows.join(numbered, [*group, AT]).withColumn("until", F.coalesce(following, F.col("last_turn"))).drop(AT, "last_turn")
    turns = spans.withColumn("turn", F.explode(F.sequence("turn", "until"))).drop("until")
    return turns.join(numbered.drop("last_turn"), [*group, "turn"]).drop("turn")


def report_history(raw: DataFrame) -> DataFrame:
    """Per series, the spans of time in which its best year and that year's exact total stayed the same.

    ``valid_to`` is null for the answer that still stands. Lines count from the moment their file version was published.
    """
    lines = typed_lines(spread(raw))
    order = F.when(F.col("reason").isNull(), F.struct("file_key", "line_no"))
    versions = lines.groupBy(*SERIES_KEY, AT).agg(F.max_by("value_exact", order).alias("value_exact")).where("value_exact is not null")
    values = _standing(written_once(versions, "versions"), ["series_id", "year"], ["period"])
    totals = written_once(exact_sums(values, ["series_id", "year", AT], "value_exact").drop("n_rows"), "totals")
    best = largest(_standing(totals, ["series_id"], ["year"]), ["series_id", AT])
    in_order = Window.partitionBy("series_id").orderBy(AT)
    # Equal totals can differ in how many zeros they end with.
    answer = F.struct("year", decimal_order("total_exact"))
    changed = best.withColumn("before", F.lag(answer).over(in_order)).where(~answer.eqNullSafe(F.col("before")))
    return changed.select("series_id", F.col(AT).alias("valid_from"), F.lead(AT).over(in_order).alias("valid_to"), "year", "value")


def best_year_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' best year over time, as newly published file versions changed it."""
    return report_history(_series(spark, data_dir))
