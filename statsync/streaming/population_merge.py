"""One complete population table, kept current as documents arrive.

Each document covers only some nations, so the table takes every nation-year from the newest accepted
document that holds it. The state store keeps one row per nation-year. A document that
arrives late never replaces a newer figure, whatever the order and size of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.plans.population import clean_records, parsed_documents, rejected_documents
from statsync.session import new_work_dir
from statsync.streaming.changelog import latest_by_key, run_updates
from statsync.streaming.sources import table_stream

NATION_YEAR = ["nation_id", "year"]


def population_updates(docs: DataFrame) -> DataFrame:
    """Per nation and year, the figure of the newest document so far; within a document the last record counts.

    Records without a nation share one key per year.
    """
    records = clean_records(parsed_documents(docs)).where("year is not null and population is not null")
    newest = F.max_by(F.struct("population", "landing_id"), F.struct("landed_at", "landing_id", "position")).alias("newest")
    return records.groupBy(*NATION_YEAR).agg(newest).select(*NATION_YEAR, "newest.*")


def run_population_merge(docs: DataFrame, work: str) -> DataFrame:
    """Merge every available document into the table under ``work``, quarantine the rejected ones, and return the table.

    Another run with the same ``work`` goes on behind the last finished batch.
    """
    rejected = (rejected_documents(parsed_documents(docs)).writeStream.format("parquet").option("path", f"{work}/quarantine")
                .option("checkpointLocation", f"{work}/checkpoint/quarantine").trigger(availableNow=True).start())
    updates = population_updates(docs)
    run_updates(updates, f"{work}/table", f"{work}/checkpoint/merge")
    rejected.awaitTermination()
    return latest_by_key(docs.sparkSession, f"{work}/table", updates.schema, NATION_YEAR)


def population_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population of every nation and year that any accepted document holds."""
    return run_population_merge(table_stream(spark, data_dir, "population_docs"), new_work_dir(spark, "population_merge"))
