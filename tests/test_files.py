"""Reading mirrored files: delimited series files and JSON payload folders. The file
contents below are made up for the tests."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from statsync.operators.cleaning import drop_columns, normalise_columns, trim_strings
from statsync.plans import population as P
from statsync.plans.best_year import best_year
from statsync.plans.series import clean_series_exact
from statsync.plans.series_files import series_lines_from_files
from statsync.sources import tables
from statsync.sources.json_docs import read_json_documents

HEADER = "series_id        \tyear\tperiod\t       value\tfootnote_codes\n"
LINES = [
    "PRS30006032      \t2013\tQ01\t         0.5\t\n",
    "PRS30006032      \t2013\tQ02\t         2.0\t\n",
    "PRS30006032      \t2014\tQ01\t         9.0\t\n",
    "PRS30006032      \t2014\tQ01\t         1.0\tR\n",
    "PRS30006032      \t2015\tQ01\t          NA\t\n",
]


def test_series_file_lines_keep_order(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "pr")
    os.makedirs(folder)
    with open(os.path.join(folder, "pr.obs.0.current"), "w") as f:
        f.write(HEADER + "".join(LINES))
    lines = series_lines_from_files(spark, tmp_dir)
    rows = sorted(lines.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [2, 3, 4, 5, 6]
    assert rows[0].series_id == "PRS30006032      " and rows[0].value == "         0.5"
    assert rows[0].file_key == "pr/pr.obs.0.current"
    best = best_year(clean_series_exact(lines)).collect()
    # Keep-last in file order: 2014 Q01 is 1.0, so 2013 (2.5) is the best year.
    assert [(r.series_id, r.year, r.value) for r in best] == [("PRS30006032", 2013, 2.5)]


def test_lines_of_a_file_in_many_splits(spark, tmp_dir):
    for name, n in (("a.obs.0.current", 5000), ("b.obs.0.current", 700)):
        with open(os.path.join(tmp_dir, name), "w") as f:
            f.write(HEADER + "".join(f"S\t2013\tQ01\t{k}\t\n" for k in range(2, n + 2)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = series_lines_from_files(spark, tmp_dir)
        assert lines.rdd.getNumPartitions() > 1
        rows = lines.select("file_key", "line_no", "value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 5700 and all(str(r.line_no) == r.value for r in rows)


def test_json_payload_folder(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "v1"))
    with open(os.path.join(tmp_dir, "v1", "population.json"), "w") as f:
        f.write('{"data": [{"Nation ID": "X1", "Year": 2013, "Population": 10}], "source": []}')
    docs = read_json_documents(spark, tmp_dir)
    recs = P.clean_records(P.parsed_documents(docs)).collect()
    assert [(r.nation_id, r.year, r.population) for r in recs] == [("X1", 2013, 10)]


def test_column_names_and_strict_drop(spark):
    df = spark.createDataFrame([(" a ", 1)], ["Series_ID  ", " Value"])
    n = normalise_columns(df)
    assert n.columns == ["series_id", "value"]
    assert trim_strings(n).first().series_id == "a"
    with pytest.raises(ValueError):
        drop_columns(n, ["footnote_codes"])
    with pytest.raises(ValueError):
        normalise_columns(spark.createDataFrame([(1, 2)], ["A", "a "]))


def test_large_tables_are_read_in_small_tasks(spark, tmp_dir, monkeypatch):
    spark.range(0, 40_000, numPartitions=20).write.parquet(f"{tmp_dir}/lines.parquet")
    before = spark.conf.getAll
    monkeypatch.setattr(tables, "TASK_BYTES", 20_000)
    lines = tables.read_in_small_tasks(spark, tmp_dir, "lines")
    assert lines.rdd.getNumPartitions() >= 20 > tables.read_table(spark, tmp_dir, "lines").rdd.getNumPartitions()
    # The reader's smaller splits stay its own, and its rows can be joined with those of other tables.
    assert spark.conf.getAll == before
    assert lines.join(spark.range(39_990, 50_000), "id").count() == 10


def test_rows_of_a_large_row_group_are_dealt_over_many_tasks(spark, tmp_dir, monkeypatch):
    rows = spark.range(0, 40_000, numPartitions=1).selectExpr("id", "'copy' as text")
    rows.unionAll(rows.where("id = 7").crossJoin(spark.range(20_000).select())).coalesce(1).write.parquet(f"{tmp_dir}/lines.parquet")
    monkeypatch.setattr(tables, "TASK_ROWS", 5_000)
    lines = tables.read_in_small_tasks(spark, tmp_dir, "lines")
    assert lines.columns == ["id", "text"]
    assert lines.where("id = 7").count() == 20_001 and lines.count() == 60_000
    # Copies of one row are dealt out as well.
    assert max(r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()) < 7_500
