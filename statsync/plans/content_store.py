"""An object store that keeps each distinct body once, and mirror runs into it.

The store is a folder. ``bodies`` has each body under its SHA-256 digest, and ``manifests`` has for each
run which key names which body. A run writes only the bodies that the store lacks, then its manifest, so
earlier states stay readable. Both are stages: a rerun after a stop keeps what was finished.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.plans.ingest import read_stage, stage
from statsync.plans.mirror import actions_against, untouched, written_keys
from statsync.session import new_work_dir
from statsync.sources.tables import read_table

#: Name of the manifest that a store begins with.
START = "start"


def _digested(objects: DataFrame, name: str) -> DataFrame:
    return objects.select(name, F.sha2("content", 256).alias("sha256"), F.length("content").cast("bigint").alias("size"))


def _bodies(objects: DataFrame, digested: DataFrame, name: str) -> DataFrame:
    """One body for each digest. It is picked by its name, so bodies aren't compared or sorted."""
    picked = digested.where("sha256 is not null").groupBy("sha256").agg(F.min(name).alias(name))
    return objects.select(name, "content").join(picked, name).select("sha256", F.length("content").cast("bigint").alias("size"), "content")


def start_store(spark: SparkSession, objects: DataFrame, store_dir: str) -> DataFrame:
    """Fill the new store ``store_dir`` with ``objects`` (key, last_modified, content); return its manifest.

    A manifest has key, sha256 and size (null without content), last_modified, and body_run, the run that wrote the body.
    """
    digested = _digested(objects, "key")
    stage(spark, _bodies(objects, digested, "key"), f"{store_dir}/bodies/{START}")
    times = objects.select("key", "last_modified")
    return stage(spark, digested.join(times, "key").withColumn("body_run", F.lit(START)), f"{store_dir}/manifests/{START}")


def mirror_into_store(spark: SparkSession, pages: DataFrame, fetched: DataFrame, store_dir: str, run: str, before: str = START) -> DataFrame:
    """Mirror the directories of ``pages`` on top of the state ``before``; return the manifest of ``run``.

    ``fetched`` has url, status and content. The change rows are written to ``changes``. A body counts as
    missing unless the manifest ``before`` names it.
    """
    old = read_stage(spark, f"{store_dir}/manifests/{before}")
    known = old.select("key", F.col("size").alias("length"), F.col("sha256").alias("digest"))
    actions = stage(spark, actions_against(known, pages, fetched), f"{store_dir}/changes/{run}")

    answers = fetched.where("status = 200").select("url", "content")
    writes = actions.where(F.col("action").isin("new", "updated")).select("url").distinct()
    digested = stage(spark, _digested(answers.join(writes, "url", "left_semi"), "url"), f"{store_dir}/answers/{run}")
    held = old.where("sha256 is not null").groupBy("sha256").agg(F.min("body_run").alias("body_run"))
    missing = digested.join(held, "sha256", "left_anti")
    stage(spark, _bodies(answers, missing, "url"), f"{store_dir}/bodies/{run}")

    named = written_keys(actions, digested).join(held, "sha256", "left").withColumn("body_run", F.coalesce("body_run", F.lit(run)))
    named = named.withColumn("last_modified", F.lit(dt.datetime.now(dt.timezone.utc)))
    return stage(spark, untouched(actions, old).unionByName(named), f"{store_dir}/manifests/{run}")


def read_objects(spark: SparkSession, store_dir: str, run: str = START) -> DataFrame:
    """The store's state after a run: (key, size, last_modified, content)."""
    manifest = read_stage(spark, f"{store_dir}/manifests/{run}")
    runs = [row.body_run for row in manifest.select("body_run").distinct().collect()]
    objects = manifest.select("key", "size", "last_modified", "sha256", "body_run")
    if not runs:
        return objects.select("key", "size", "last_modified", F.lit(None).cast("binary").alias("content"))
    pools = [read_stage(spark, f"{store_dir}/bodies/{name}").select("sha256", "content", F.lit(name).alias("body_run")) for name in runs]
    return objects.join(reduce(DataFrame.unionByName, pools), ["sha256", "body_run"], "left").select("key", "size", "last_modified", "content")


def _mirrored(spark: SparkSession, data_dir: str) -> str:
    """A new store filled with the stored objects, after a mirror run named "mirror"."""
    store_dir = new_work_dir(spark, "content-store")
    start_store(spark, read_table(spark, data_dir, "stored_objects"), store_dir)
    mirror_into_store(spark, read_table(spark, data_dir, "index_pages"), read_table(spark, data_dir, "remote_files"), store_dir, "mirror")
    return store_dir


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object store's state after a mirror run, read back from the store."""
    return read_objects(spark, _mirrored(spark, data_dir), "mirror").select("key", "size", "content")


def body_usage(spark: SparkSession, store_dir: str, run: str, before: str = START) -> DataFrame:
    """Each body named before or after a run: how many keys name it, and whether the run wrote it."""
    def keys(name: str, column: str) -> DataFrame:
        return read_stage(spark, f"{store_dir}/manifests/{name}").where("sha256 is not null").groupBy("sha256", "size").agg(F.count("*").alias(column))

    written = read_stage(spark, f"{store_dir}/bodies/{run}").select("sha256", F.lit(True).alias("written"))
    both = keys(before, "n_keys_before").join(keys(run, "n_keys_after"), ["sha256", "size"], "full").join(written, "sha256", "left")
    return both.select("sha256", "size", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_keys_before", "n_keys_after")],
                       F.coalesce("written", F.lit(False)).alias("written"))


def content_store_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mirror run did to the bodies of a store that keeps each of them once."""
    return body_usage(spark, _mirrored(spark, data_dir), "mirror")
