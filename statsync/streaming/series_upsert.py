"""Keep the cleaned series table current as raw lines stream in.

Each line passes the clean rules; the state store keeps, per (series_id, year, period),
the line latest in (published_at, file_key, line_no) order, so a late line never
overwrites a newer version whatever the arrival order. Rejected lines go to a
quarantine file sink, which is exactly-once through its own commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.plans.series import LINE_ID, LINE_ORDER, SERIES_KEY, typed_lines
from statsync.session import new_work_dir
from statsync.sources.tables import small_task_session
from statsync.streaming.changelog import latest_by_key, run_updates
from statsync.streaming.sources import table_stream


def series_updates(lines: DataFrame) -> DataFrame:
    """Per observation key, the latest valid line seen so far (a streaming aggregate).

    Rejected lines have a NULL ordering, which ``max_by`` ignores. A filter on them would be moved below the parsing and repeat it.
    """
    order = F.when(F.col("reason").isNull(), F.struct(*[F.col(c) for c in LINE_ORDER]))
    latest = typed_lines(lines).groupBy(*SERIES_KEY).agg(F.max_by(F.struct("value"), order).alias("_last"))
    return latest.where(F.col("_last").isNotNull()).select(*SERIES_KEY, F.col("_last.value").alias("value"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    # Unlike a filter, this isn't moved below the parsing, which would repeat it.
    rejected = F.when(F.col("reason").isNotNull(), F.array(F.struct(*LINE_ID, "reason", "raw_value")))
    return typed_lines(lines).select(F.inline(rejected))


def run_series_upsert(lines: DataFrame, target: str, checkpoint: str, quarantine: str) -> None:
    """Merge every available batch of ``lines`` into ``target`` and stop."""
    q = (rejected_lines(lines).writeStream.format("parquet").option("path", quarantine)
         .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    run_updates(series_updates(lines), target, f"{checkpoint}/upsert")
    q.awaitTermination()


def read_series_table(spark: SparkSession, target: str, schema) -> DataFrame:
    return latest_by_key(spark, target, schema, SERIES_KEY)


def series_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned series table as maintained by the streaming upsert."""
    work = new_work_dir(spark, "series_stream_upsert")
    lines = table_stream(small_task_session(spark), data_dir, "series_obs")
    run_series_upsert(lines, f"{work}/table", f"{work}/checkpoint", f"{work}/quarantine")
    return read_series_table(spark, f"{work}/table", series_updates(lines).schema).select(*SERIES_KEY, "value")
