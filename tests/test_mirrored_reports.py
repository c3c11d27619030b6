"""Reports on the files that a mirror run leaves in the store, against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from statsync.plans import series_files

SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def python_lines(store: dict, suffix: str, columns: list[str]):
    """(key, line number, fields) of every line of the accepted files, in that order."""
    for key in sorted(k for k in store if k.endswith(suffix)):
        lines = [(n, line) for n, line in enumerate(store[key].decode("utf-8", "replace").split("\n"), 1) if line.strip()]
        header = [name.strip(SPACE).lower() for name in lines[0][1].split("\t")] if lines else []
        if all(c in header for c in columns):
            for n, line in lines[1:]:
                fields = dict(zip(reversed(header), reversed((line.split("\t") + [""] * len(header))[:len(header)])))
                yield key, n, [fields[c].strip(SPACE) or None for c in columns]


def python_totals(store: dict) -> dict:
    last = {}
    for _, _, (series, year, period, value) in python_lines(store, *series_files.OBSERVATIONS):
        if series and period and re.fullmatch(r"[+-]?[0-9]+(\.0+)?", year or "") and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value or ""):
            last[series, int(Decimal(year)), period] = Decimal(value)
    totals = defaultdict(Decimal)
    for (series, year, _), value in last.items():
        totals[series, year] += value
    return totals


def python_best_years(store: dict) -> dict:
    best: dict = {}
    for (series, year), total in sorted(python_totals(store).items()):
        if series not in best or total > best[series][1]:
            best[series] = (year, total)
    return {series: (year, float(total)) for series, (year, total) in best.items()}


def python_labels(store: dict, series: str) -> tuple:
    codes = [(key.rpartition("/")[0], line) for key, _, line in python_lines(store, *series_files.CATALOG) if line[0] == series]
    if not codes:
        return None, None
    folder, (_, *wanted) = codes[-1]
    found = []
    for kind, code in zip((series_files.SECTORS, series_files.MEASURES), wanted):
        names = [line[1] for key, _, line in python_lines(store, *kind) if code is not None and line[0] == code and key.rpartition("/")[0] == folder]
        found.append(names[-1] if names else None)
    return tuple(found)


def test_file_forms(spark, tmp_dir):
    # Made-up files: padded upper-case header, CRLF, blank lines, short lines, a revision further down.
    files = {
        "b/b.obs.0.current": b" VALUE \tSeries_ID\tyear\tperiod\r\n\r\n5\tS1 \t2014\tQ01\r\n7\tS1\t2015\tQ01\r\n9\tS1\t2014\tQ01\r\n8\tS1\r\n",
        "a/a.obs.0.current": b"series_id\tyear\tperiod\tvalue\nS1\t2014\tQ01\t100\nS2\t2010\tQ01\t1\nS2\t2009\tQ01\t1\nS2\t2011\tQ01\t(P)",
        "c/c.obs.0.current": b"series_id\tyear\tperiod\tamount\nS3\t2014\tQ01\t100\n",
        "d/d.obs.0.current": b"",
        "a/a.obs.0.old": b"series_id\tyear\tperiod\tvalue\nS4\t2014\tQ01\t100\n",
        "a/a.catalog": b"series_id\tsector_code\tmeasure_code\nS1\t01\tM\nS1\t1\tM\n",
        "a/a.codes.sector": b"sector_code\tsector_name\n01\tFarms\n1\tMines\n1\t Mills \n",
        "b/b.codes.measure": b"measure_code\tmeasure_text\nM\tHours\n",
    }
    store = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "key string, content binary")
    report = series_files.report_best_years(spark, store, tmp_dir)
    labelled = series_files.label_series(spark, report, store, tmp_dir)
    assert sorted(map(tuple, labelled.collect())) == [("S1", "Mills", None, 2014, 9.0), ("S2", None, None, 2009, 1.0)]
    rejected = {r.file_key: r.reason for r in spark.read.parquet(f"{tmp_dir}/rejected_files").collect()}
    assert rejected == {"c/c.obs.0.current": "no column value", "d/d.obs.0.current": "empty file"}
    assert sorted((r.line_no, r.reason) for r in spark.read.parquet(f"{tmp_dir}/quarantine").collect()) == [(5, "value"), (6, "year")]
