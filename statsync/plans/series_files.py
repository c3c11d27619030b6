"""Mirrored series files to series lines: the step between the mirror and the reports.

A mirrored observation file is tab-separated with a padded header
(``series_id        \\tyear\\tperiod\\t       value\\tfootnote_codes``). Its lines become
rows shaped like the series line table, keyed by the file's store key, its version
(the file's modification time) and the line number, so the cleaning profiles and
reports apply unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.text import clean_text, utrim
from statsync.operators.dedup import keep_last
from statsync.plans.best_year import best_year, yearly_totals
from statsync.plans.ingest import mirror_recorded, store_of_run
from statsync.plans.mirror import parent_prefix
from statsync.plans.series import clean_series_exact, quarantined_lines
from statsync.session import new_work_dir, written_once
from statsync.sources.tables import read_table
from statsync.sources.delimited import number_lines, read_delimited

SERIES_FIELDS = ["series_id", "year", "period", "value", "footnote_codes"]
#: End of the store keys of current observation files, and the columns that they must have.
OBSERVATIONS = (".obs.0.current", ["series_id", "year", "period", "value"])
#: The same for the files that name what a series measures.
CATALOG = (".catalog", ["series_id", "sector_code", "measure_code"])
SECTORS = (".codes.sector", ["sector_code", "sector_name"])
MEASURES = (".codes.measure", ["measure_code", "measure_text"])


def series_lines_from_files(spark: SparkSession, root: str, glob: str = "*.obs.*", recursive: bool = True) -> DataFrame:
    """Every data line of the series files under ``root`` as a series line row."""
    lines = number_lines(read_delimited(spark, root, glob=glob, recursive=recursive))
    for c in SERIES_FIELDS:
        if c not in lines.columns:
            lines = lines.withColumn(c, F.lit(None).cast("string"))
    base = root.rstrip("/")
    key = F.regexp_replace(F.col("_file"), r"^(file:)?/*" + _escape(base.lstrip("/")) + "/", "")
    return lines.select(
        *SERIES_FIELDS,
        key.alias("file_key"),
        F.col("_modified").alias("published_at"),
        "line_no",
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("landed_at"),
    )


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def stored_lines(store: DataFrame, suffix: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The tab-separated files of a store whose key ends in ``suffix``, as (lines, rejected).

    ``store`` has ``key`` and ``content``. Lines are (file_key, line_no, *columns), all text as it
    stands in the file and null where a line ends early. The first line that isn't blank
    is the header; its names may be padded, in any case and any order. A file without one, or without
    one of ``columns``, is rejected whole, as (file_key, reason).
    """
    text = F.split(F.make_valid_utf8(F.col("content").cast("string")), "\n")
    numbered = F.transform(text, lambda line, i: F.struct((i + 1).cast("bigint").alias("line_no"), line.alias("line")))
    files = store.where(F.col("key").endswith(suffix)).select(
        F.col("key").alias("file_key"), F.filter(numbered, lambda l: l["line"].rlike(r"\S")).alias("lines"))
    names = F.transform(F.split(F.get("lines", F.lit(0))["line"], "\t"), lambda name: F.lower(utrim(name)))
    files = files.withColumn("header", names)
    missing = F.array_except(F.array(*[F.lit(c) for c in columns]), "header")
    reason = F.when(F.size("lines") == 0, "empty file").when(F.size(missing) > 0, F.concat(F.lit("no column "), F.array_join(missing, ", ")))
    judged = files.withColumn("reason", reason)
    fields = F.split("line", "\t")
    lines = judged.where("reason is null").select("file_key", "header", F.inline(F.slice("lines", 2, F.size("lines")))).select(
        "file_key", "line_no", *[F.get(fields, (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in columns])
    return lines, judged.where("reason is not null").select("file_key", "reason")


def report_best_years(spark: SparkSession, store: DataFrame, out_dir: str) -> DataFrame:
    """Best year of each series in the observation files of a store.

    Writes ``rejected_files``, ``quarantine`` (unusable lines with the field that failed), the cleaned
    ``series`` and the report ``best_year`` under ``out_dir``, a folder that does not exist
    yet. Of equal observations the last by file key and line number counts.
    """
    lines, rejected = stored_lines(store, *OBSERVATIONS)
    rejected.write.parquet(f"{out_dir}/rejected_files")
    # A store holds one version of each file, so versions play no part in the order of lines.
    lines = lines.withColumn("published_at", F.lit(None).cast("timestamp"))
    quarantined_lines(lines).write.parquet(f"{out_dir}/quarantine")
    clean_series_exact(lines).write.parquet(f"{out_dir}/series")
    best_year(spark.read.parquet(f"{out_dir}/series")).select("series_id", "year", "value").write.parquet(f"{out_dir}/best_year")
    return spark.read.parquet(f"{out_dir}/best_year")


def label_series(spark: SparkSession, report: DataFrame, store: DataFrame, out_dir: str) -> DataFrame:
    """Add ``sector_name`` and ``measure_text`` to a report by series, from the catalogs and code files of a store.

    A series has the codes of its last catalog line, which only the code files beside that
    catalog explain. Labels that can't be found are null. Writes ``rejected_label_files`` and
    ``labelled`` under ``out_dir``.
    """
    def last_lines(kind, keys):
        suffix, columns = kind
        lines, rejected = stored_lines(store, suffix, columns)
        lines = lines.select("line_no", "file_key", parent_prefix("file_key").alias("directory"), *[clean_text(c).alias(c) for c in columns])
        return keep_last(lines, keys, ["file_key", "line_no"], carry=[c for c in ["directory", *columns] if c not in keys]), rejected

    catalog, bad_catalogs = last_lines(CATALOG, ["series_id"])
    sectors, bad_sectors = last_lines(SECTORS, ["directory", "sector_code"])
    measures, bad_measures = last_lines(MEASURES, ["directory", "measure_code"])
    bad_catalogs.unionByName(bad_sectors).unionByName(bad_measures).write.parquet(f"{out_dir}/rejected_label_files")
    labelled = report.join(catalog, "series_id", "left").join(sectors, ["directory", "sector_code"], "left").join(measures, ["directory", "measure_code"], "left")
    labelled.select("series_id", "sector_name", "measure_text", *[c for c in report.columns if c != "series_id"]).write.parquet(f"{out_dir}/labelled")
    return spark.read.parquet(f"{out_dir}/labelled")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which a missing key matches a missing key; the keys are those of ``left``."""
    renamed = right.select(*[F.col(k).alias(f"right {k}") if k in keys else F.col(k) for k in right.columns])
    return left.join(renamed, [F.col(k).eqNullSafe(F.col(f"right {k}")) for k in keys], "left").drop(*[f"right {k}" for k in keys])


def growth_by_label(totals: DataFrame) -> DataFrame:
    """Mean yearly total of the series of each sector and measure, and its change against the year before.

    ``totals`` has series_id, sector_name, measure_text, year and total. Series without a label form groups of
    their own. ``pct_change`` has the sign of the change and is null where the earlier mean is missing or 0.
    """
    labels = ["sector_name", "measure_text", "year"]
    means = written_once(totals.groupBy(*labels).agg(F.count("*").alias("n_series"), F.avg("total").alias("mean_total")), "means")
    earlier = means.select("sector_name", "measure_text", (F.col("year") + 1).alias("year"), F.col("mean_total").alias("previous_mean"))
    change = 100 * (F.col("mean_total") - F.col("previous_mean")) / F.nullif(F.abs("previous_mean"), F.lit(0.0))
    return join_null_safe(means, earlier, labels).select(*labels, "n_series", "mean_total", "previous_mean", change.alias("pct_change"))


def report_growth(spark: SparkSession, store: DataFrame, out_dir: str) -> DataFrame:
    """Yearly growth by sector and measure of the series in a store; writes ``growth`` beside what the other reports write."""
    report_best_years(spark, store, out_dir)
    totals = yearly_totals(spark.read.parquet(f"{out_dir}/series"))
    totals = totals.select("series_id", "year", F.col("total_exact").cast("double").alias("total"))
    growth_by_label(label_series(spark, totals, store, out_dir)).write.parquet(f"{out_dir}/growth")
    return spark.read.parquet(f"{out_dir}/growth")


def sector_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the listed directories, then report how the series of each sector and measure grow from year to year."""
    work = new_work_dir(spark, "sector_growth_report")
    mirror_recorded(spark, data_dir, f"{work}/mirror")
    return report_growth(spark, store_of_run(spark, f"{work}/mirror", read_table(spark, data_dir, "stored_objects")), f"{work}/reports")


def mirror_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the listed directories, then report the best year of each series in the files that the store now holds."""
    work = new_work_dir(spark, "mirror_then_report")
    mirror_recorded(spark, data_dir, f"{work}/mirror")
    store = store_of_run(spark, f"{work}/mirror", read_table(spark, data_dir, "stored_objects"))
    return report_best_years(spark, store, f"{work}/reports")


def best_year_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-year report of the mirrored files with the names of each series' sector and measure."""
    work = new_work_dir(spark, "best_year_labelled")
    mirror_recorded(spark, data_dir, f"{work}/mirror")
    store = store_of_run(spark, f"{work}/mirror", read_table(spark, data_dir, "stored_objects"))
    return label_series(spark, report_best_years(spark, store, f"{work}/reports"), store, f"{work}/reports")
