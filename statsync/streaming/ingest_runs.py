"""The log of ingest runs, told from the store's notifications.

A run ends when its population payload lands. Every event belongs to the first such landing at or after
it, by the time at which things happened, so events that are received late correct runs already told.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsync.session import new_work_dir
from statsync.streaming.landings import CREATED_PREFIX, is_population_arrival, run_keyed
from statsync.streaming.sources import table_stream

REMOVED_PREFIX = "ObjectRemoved:"


def first_deliveries(notifications: DataFrame) -> DataFrame:
    """Each event once, as it was first received."""
    fields = F.struct("bucket", "event_time", "event_name", "key", "size")
    return notifications.groupBy("event_id").agg(F.min_by(fields, "received_at").alias("first")).select("event_id", "first.*")


def with_markers(events: DataFrame) -> DataFrame:
    """Events with ``marker``, the (event_time, event_id) of the landing that completes their run; null while there is none.

    The next landing is looked up within the event's hour first and then in the hours behind, so no task sorts a whole bucket.
    """
    marker = F.when(is_population_arrival(), F.struct("event_time", "event_id"))
    events = events.withColumn("hour", F.date_trunc("hour", "event_time")).withColumn("marker", marker)
    backwards = Window.partitionBy("bucket", "hour").orderBy(F.desc("event_time"), F.desc("event_id")).rowsBetween(Window.unboundedPreceding, 0)
    hours = events.groupBy("bucket", "hour").agg(F.min("marker").alias("first"))
    behind = Window.partitionBy("bucket").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = hours.select("bucket", "hour", F.last("first", ignorenulls=True).over(behind).alias("later"))
    within = events.withColumn("marker", F.last("marker", ignorenulls=True).over(backwards))
    return within.join(later, ["bucket", "hour"]).withColumn("marker", F.coalesce("marker", "later")).drop("hour", "later")


def runs_of(events: DataFrame) -> DataFrame:
    """One row per ingest run: its span, and what it created and removed. Events behind the last landing form an unfinished run."""
    created, removed = F.col("event_name").startswith(CREATED_PREFIX), F.col("event_name").startswith(REMOVED_PREFIX)
    runs = with_markers(events).groupBy("bucket", "marker").agg(
        F.min("event_time").alias("started_at"), F.count_if(created).alias("n_created"), F.count_if(removed).alias("n_removed"),
        F.count_distinct("key").alias("n_keys"), F.coalesce(F.sum(F.when(created, F.col("size"))), F.lit(0)).cast("bigint").alias("bytes_created"))
    return runs.select("bucket", F.col("marker.event_id").alias("marker_event_id"), "started_at", F.col("marker.event_time").alias("finished_at"),
                       "n_created", "n_removed", "n_keys", "bytes_created")


def run_log(notifications: DataFrame, work: str) -> DataFrame:
    """Take in all available notifications and return the runs of all events so far.

    ``work`` holds the events and the checkpoint; a restart counts no event twice and loses none.
    """
    return runs_of(run_keyed(notifications.sparkSession, first_deliveries(notifications), work, ["event_id"]))


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each ingest run wrote and removed until its population landing marked it complete."""
    return run_log(table_stream(spark, data_dir, "landings"), new_work_dir(spark, "ingest_run_log"))
