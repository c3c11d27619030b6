"""Record lists of JSON payloads as table fields, whatever fields they have.

Objects inside a record are opened one level at a time. Each level is written before the next, so a
payload is parsed once, and the number of levels is that of the deepest record.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions import jsonfields as J
from statsync.operators.dedup import keep_last
from statsync.plans.population import landing_verdicts
from statsync.session import new_work_dir, written_once
from statsync.sources.tables import read_table

RECORD = ["landing_id", "record_path", "position"]


def record_fields(docs: DataFrame) -> DataFrame:
    """One row per field of each record: (landing_id, record_path, position, field, text, number, json).

    Every top-level array of an accepted payload is a record list, named by its key. A nested object's fields
    belong to the record under names joined by dots, and replace flat fields of such a name. Of text, number and
    json (arrays and booleans) the one that applies is filled; none is for a JSON null.
    """
    valid = docs.join(landing_verdicts(docs).where("valid").select("landing_id"), "landing_id", "left_semi")
    lists = valid.select("landing_id", F.explode(J.as_object(J.parse("body"))).alias("record_path", "list"))
    records = lists.select("landing_id", "record_path", F.posexplode(F.try_variant_get("list", "$", "array<variant>")).alias("position", "record"))
    level = records.select("landing_id", "record_path", F.col("position").cast("bigint").alias("position"), F.explode(J.as_object("record")).alias("field", "value"))
    levels = []
    for depth in count():
        level = written_once(level.withColumn("depth", F.lit(depth)), "fields")
        levels.append(level.where(J.as_object("value").isNull()))
        nested = level.where(J.as_object("value").isNotNull())
        if nested.isEmpty():
            break
        opened = nested.select(*RECORD, F.col("field").alias("outer"), F.explode(J.as_object("value")).alias("inner", "value"))
        level = opened.select(*RECORD, F.concat_ws(".", "outer", "inner").alias("field"), "value")
    fields = keep_last(reduce(DataFrame.unionByName, levels).select(
        *RECORD, "field", "depth",
        F.when(J.is_json_string("value"), J.as_text("value")).alias("text"),
        F.when(J.is_json_number("value"), F.try_variant_get("value", "$", "double")).alias("number"),
        F.when(~(J.is_json_string("value") | J.is_json_number("value") | J.is_json_null("value")), J.compact_json("value")).alias("json"),
    ), [*RECORD, "field"], ["depth"], carry=["text", "number", "json"])
    return fields


def _column_names(fields: list[str]) -> dict[str, str]:
    """Fields whose names differ only by case get a number, since Spark takes such columns for one."""
    names: dict[str, str] = {}
    for field in sorted(fields):
        taken = {name.lower() for name in names.values()}
        names[field] = next(name for name in (field if k == 1 else f"{field} ({k})" for k in count(1)) if name.lower() not in taken)
    return names


def write_record_tables(spark: SparkSession, docs: DataFrame, out_dir: str) -> DataFrame:
    """Write one table per record list, with a text column for each field found, under the new folder ``out_dir``.

    ``lists`` says which table (``table=0`` and so on) holds which record list. Payloads without a record list under "data" are
    written to ``quarantine`` with the reason. Returns the rows of :func:`record_fields`, also written as ``fields``.
    """
    record_fields(docs).write.parquet(f"{out_dir}/fields")
    landing_verdicts(docs).where(~F.col("valid")).select("landing_id", "key", "reason").write.parquet(f"{out_dir}/quarantine")
    fields = spark.read.parquet(f"{out_dir}/fields")
    found = {r.record_path: r.fields for r in fields.groupBy("record_path").agg(F.collect_set("field").alias("fields")).collect()}
    text = F.coalesce("text", F.col("number").cast("string"), "json")
    for number, path in enumerate(sorted(found)):
        names = _column_names(found[path])
        columns = [F.max(F.when(F.col("field") == field, text)).alias(f"field: {name}") for field, name in names.items()]
        fields.where(F.col("record_path") == path).groupBy("landing_id", "position").agg(*columns).write.parquet(f"{out_dir}/table={number}")
    spark.createDataFrame(list(enumerate(sorted(found))), "table int, record_path string").write.parquet(f"{out_dir}/lists")
    return fields


def population_docs_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every record in the population payloads, read back from the tables written."""
    return write_record_tables(spark, read_table(spark, data_dir, "population_docs"), new_work_dir(spark, "records"))
