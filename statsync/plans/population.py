"""Population payloads: validation, record flattening, the current table and statistics.

A payload is a JSON document holding an array of records under ``data``. Two readings
exist: ``clean`` rejects a whole document when any record carries a junk year or
population and truncates fractions toward zero; ``coerce`` reads numbers leniently and
turns junk into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions import jsonfields as J
from statsync.functions.text import utrim
from statsync.operators.dedup import keep_last
from statsync.session import new_work_dir
from statsync.sources.tables import read_table

REPORT_FIRST_YEAR = 2013
REPORT_LAST_YEAR = 2018


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "population_docs")


RECORD_FIELDS = ["nation_id", "nation", "year", "population"]


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Each payload with its parse and flags.

    ``data`` holds one struct per record with the raw (VARIANT) value of each
    normalised field; ``usable`` is true for status 200 with an array under ``data``;
    ``clean_ok`` also requires every record's year and population to be a number or a
    plain decimal text. ``is_json`` tells whether the body could be parsed. Everything is
    computed inside the document's own row.
    """
    p = docs.select("landing_id", "key", "landed_at", "http_status", J.parse("body").alias("doc"))
    p = p.select("landing_id", "key", "landed_at", "http_status", F.col("doc").isNotNull().alias("is_json"),
                 F.transform(J.data_array("doc"), lambda r: J.fields_of(J.as_object(r), RECORD_FIELDS)).alias("data"))
    junk = F.exists("data", lambda r: J.is_junk_number(r["year"]) | J.is_junk_number(r["population"]))
    usable = (F.col("http_status") == 200) & F.col("data").isNotNull()
    return p.withColumn("usable", usable).withColumn("clean_ok", usable & ~junk)


def landing_verdicts(docs: DataFrame) -> DataFrame:
    """Per landing: valid and the first failed check ('status', 'not_json', 'no_data')."""
    p = docs.select("landing_id", "key", "http_status", J.parse("body").alias("doc"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(J.data_array("doc").isNull(), F.lit("no_data"))
    )
    return p.select("landing_id", "key", reason.isNull().alias("valid"), reason.alias("reason"))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Documents without accepted records, with the first failed check: 'status', 'not_json', 'no_data' or 'junk_value'."""
    reason = (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(~F.col("is_json"), F.lit("not_json"))
        .when(F.col("data").isNull(), F.lit("no_data"))
        .when(~F.col("clean_ok"), F.lit("junk_value"))
    )
    return parsed.select("landing_id", "key", reason.alias("reason")).where(F.col("reason").isNotNull())


def _records(parsed: DataFrame) -> DataFrame:
    """One row per record: (landing_id, landed_at, position, f) with ``f`` the struct of
    raw field values."""
    r = parsed.select("landing_id", "landed_at", F.posexplode("data").alias("position", "f"))
    return r.withColumn("position", F.col("position").cast("bigint"))


def clean_records(parsed: DataFrame) -> DataFrame:
    """Records of accepted documents under the clean reading."""
    r = _records(parsed.where("clean_ok"))
    return r.select(
        "landing_id", "landed_at", "position",
        utrim(J.as_text(F.col("f.nation_id"))).alias("nation_id"),
        utrim(J.as_text(F.col("f.nation"))).alias("nation"),
        J.numeric_value(F.col("f.year")).cast("bigint").alias("year"),
        J.numeric_value(F.col("f.population")).cast("bigint").alias("population"),
    )


def coerce_records(parsed: DataFrame) -> DataFrame:
    """Records of usable documents under the lenient reading."""
    r = _records(parsed.where("usable")).select(
        "landing_id", "landed_at", "position", "f", J.numeric_value(F.col("f.year")).alias("_year"))
    return r.select(
        "landing_id", "landed_at", "position",
        J.as_text(F.col("f.nation_id")).alias("nation_id"),
        F.when(F.col("_year") == F.floor("_year"), F.col("_year").cast("bigint")).alias("year"),
        J.numeric_value(F.col("f.population")).cast("double").alias("population"),
    )


def latest_landing(parsed: DataFrame, flag: str = "clean_ok") -> DataFrame:
    """One row (``landing_id``) naming the latest document with ``flag``: greatest
    landed_at, then greatest landing_id. No row when there is none."""
    return (
        parsed.where(flag)
        .agg(F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("landing_id"))
        .where(F.col("landing_id").isNotNull())
    )


def _in_latest(records: DataFrame, latest: DataFrame) -> DataFrame:
    # A one-row side: broadcasting it is bounded by construction.
    return records.join(F.broadcast(latest), "landing_id", "left_semi")


def latest_table(parsed: DataFrame) -> DataFrame:
    """One population per (nation_id, year) from the latest accepted document; among
    repeated records the one with the greatest position."""
    recs = _in_latest(clean_records(parsed), latest_landing(parsed))
    recs = recs.where(F.col("year").isNotNull() & F.col("population").isNotNull())
    return keep_last(recs, ["nation_id", "year"], ["position"], carry=["population", "landing_id"])


def range_stats(records: DataFrame, by, value: str, lo: int, hi: int) -> DataFrame:
    """Count, mean and sample deviation of ``value`` for years in [lo, hi] per ``by``."""
    kept = records.where(F.col("year").between(lo, hi) & F.col(value).isNotNull())
    return kept.groupBy(*by).agg(
        F.count(F.col(value)).alias("n_values"),
        F.avg(F.col(value).cast("double")).alias("mean_population"),
        F.stddev_samp(F.col(value).cast("double")).alias("std_population"),
    )


def write_population_records(spark: SparkSession, docs: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed records of accepted payloads and quarantine every rejected one
    with its landing_id and reason ('status', 'not_json', 'no_data' or 'junk_value'),
    under ``out_dir`` (a folder that does not exist yet). Returns the records read back.
    """
    parsed = parsed_documents(docs)
    clean_records(parsed).select("landing_id", "position", "nation_id", "nation", "year", "population") \
        .write.parquet(f"{out_dir}/records")
    rejected_documents(parsed).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/records")


# -- jobs -------------------------------------------------------------------------

def population_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every accepted payload, as loaded: written beside the quarantine of the others."""
    return write_population_records(spark, _docs(spark, data_dir), new_work_dir(spark, "population"))


def population_records_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every usable payload with lenient numbers."""
    recs = coerce_records(parsed_documents(_docs(spark, data_dir)))
    return recs.select("landing_id", "position", "nation_id", "year", "population")


def latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current population table from the latest accepted document."""
    return latest_table(parsed_documents(_docs(spark, data_dir))).select("nation_id", "year", "population", "landing_id")


def population_stats(spark: SparkSession, data_dir: str, lo: int = REPORT_FIRST_YEAR,
                     hi: int = REPORT_LAST_YEAR) -> DataFrame:
    """Mean and sample deviation per nation over [lo, hi] from the latest accepted document."""
    parsed = parsed_documents(_docs(spark, data_dir))
    recs = _in_latest(clean_records(parsed), latest_landing(parsed)).where(F.col("year").isNotNull())
    stats = range_stats(recs, ["landing_id", "nation_id"], "population", lo, hi)
    return stats.select("landing_id", "nation_id", "n_values", "mean_population", "std_population")


def population_stats_coerce(spark: SparkSession, data_dir: str, lo: int = REPORT_FIRST_YEAR,
                            hi: int = REPORT_LAST_YEAR) -> DataFrame:
    """The same statistics under the lenient reading; no document rejected for junk."""
    parsed = parsed_documents(_docs(spark, data_dir))
    recs = _in_latest(coerce_records(parsed), latest_landing(parsed, "usable"))
    recs = recs.withColumn("nation_id", utrim("nation_id"))
    kept = recs.where(F.col("year").between(lo, hi))
    stats = kept.groupBy("landing_id", "nation_id").agg(
        F.count("population").alias("n_values"),
        F.avg("population").alias("mean_population"),
        F.stddev_samp("population").alias("std_population"),
    )
    return stats.select("landing_id", "nation_id", "n_values", "mean_population", "std_population")


def population_stats_by_landing(spark: SparkSession, data_dir: str, lo: int = REPORT_FIRST_YEAR,
                                hi: int = REPORT_LAST_YEAR) -> DataFrame:
    """Statistics for every accepted landing and nation."""
    recs = clean_records(parsed_documents(_docs(spark, data_dir)))
    stats = range_stats(recs, ["landing_id", "landed_at", "nation_id"], "population", lo, hi)
    return stats.select("landing_id", "landed_at", "nation_id", "n_values", "mean_population", "std_population")


def population_year_gaps(spark: SparkSession, data_dir: str, lo: int = REPORT_FIRST_YEAR,
                         hi: int = REPORT_LAST_YEAR) -> DataFrame:
    """Nation-years in [lo, hi] without a usable population in the latest accepted document."""
    parsed = parsed_documents(_docs(spark, data_dir))
    recs = _in_latest(clean_records(parsed), latest_landing(parsed))
    nations = recs.where(F.col("nation_id").isNotNull()).select("nation_id").distinct()
    years = nations.select("nation_id", F.explode(F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))).alias("year"))
    have = recs.where(F.col("population").isNotNull() & F.col("year").isNotNull()).select("nation_id", "year")
    return years.join(have, ["nation_id", "year"], "left_anti")


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a nation-year's population between consecutive accepted landings."""
    from pyspark.sql import Window

    recs = clean_records(parsed_documents(_docs(spark, data_dir)))
    recs = recs.where(F.col("nation_id").isNotNull() & F.col("year").isNotNull() & F.col("population").isNotNull())
    per_doc = keep_last(recs, ["landing_id", "nation_id", "year"], ["position"], carry=["landed_at", "population"])
    # The window is partitioned by nation-year: one partition per (nation, year) holds
    # one row per document, which is bounded by the number of landings of that key.
    w = Window.partitionBy("nation_id", "year").orderBy("landed_at", "landing_id")
    prev = per_doc.select(
        "landing_id", "nation_id", "year", "population",
        F.lag("landing_id").over(w).alias("previous_landing_id"),
        F.lag("population").over(w).alias("previous_population"),
    )
    changed = prev.where(F.col("previous_landing_id").isNotNull() & (F.col("population") != F.col("previous_population")))
    return changed.select("landing_id", "nation_id", "year", "previous_landing_id", "previous_population", "population")


def population_doc_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable document, the (record, field) pairs whose value is junk."""
    recs = _records(parsed_documents(_docs(spark, data_dir)).where("usable"))
    fields = recs.select(
        "landing_id", "position",
        F.explode(F.array(
            F.struct(F.lit("year").alias("field"), F.col("f.year").alias("v")),
            F.struct(F.lit("population").alias("field"), F.col("f.population").alias("v")),
        )).alias("x"),
    )
    bad = fields.where(J.is_junk_number(F.col("x.v")))
    return bad.select("landing_id", "position", F.col("x.field").alias("field"), J.compact_json(F.col("x.v")).alias("raw"))


def raw_records(docs: DataFrame) -> DataFrame:
    """(landing_id, position, obj) for every record of usable documents, ``obj`` the
    record as ``map<string, variant>`` with its raw field names."""
    p = docs.where(F.col("http_status") == 200).select("landing_id", J.data_array(J.parse("body")).alias("data"))
    r = p.select("landing_id", F.posexplode("data").alias("position", "rec"))
    return r.select("landing_id", F.col("position").cast("bigint").alias("position"), J.as_object("rec").alias("obj"))


def population_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record field name, its normalised form, usage counts and collisions."""
    recs = raw_records(_docs(spark, data_dir))
    names = recs.select("landing_id", "position", F.explode(F.map_keys("obj")).alias("raw_name"))
    per_name = names.groupBy("raw_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("landing_id").alias("n_documents"),
    ).withColumn("normalised", J.normalise_name("raw_name"))
    spellings = per_name.groupBy("normalised").agg(F.count(F.lit(1)).alias("_n"))
    out = per_name.join(spellings, "normalised")
    return out.select("raw_name", "normalised", "n_records", "n_documents", (F.col("_n") > 1).alias("collides"))


def population_key_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys written by more than one landing."""
    docs = _docs(spark, data_dir)
    agg = docs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("last_landing_id"),
    )
    return agg.where(F.col("n_landings") >= 2)
