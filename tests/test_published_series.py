"""The exported series file and the history of the best-year report, on made-up rows."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from statsync.plans.best_year_history import report_history
from statsync.plans.series import clean_series
from statsync.plans.series_export import write_series_file
from statsync.plans.trends import seasonal_adjustment
from tests.rows import SERIES_COLUMNS, V1, series_rows


def _lines(spark, *rows):
    """Rows of (series, year, period, value, footnote, day of publication)."""
    days = [V1 + dt.timedelta(days=row[5]) for row in rows]
    return spark.createDataFrame([(*row[:5], "f", day, k, day) for k, (row, day) in enumerate(zip(rows, days), 2)], SERIES_COLUMNS)


def test_exported_file_can_be_loaded_again(spark, tmp_dir):
    extra = _lines(spark, ("Z\tZ", "2013", "Q01", "1", None, 0), ("Z\rZ", "2013", "Q01", "1", None, 0), ("é", "999", "Q01", " 7.50 ", " R,P ", 0), ("é", "2013", "Q01", "+1", None, 0))
    raw = spark.createDataFrame(series_rows(), SERIES_COLUMNS).unionByName(extra)
    lines = write_series_file(raw, f"{tmp_dir}/out").orderBy("line_no").collect()
    files = glob.glob(f"{tmp_dir}/out/file/part-*")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8", newline="").read()
    assert text == "".join(f"{r.line}\n" for r in lines) and [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert lines[0].line == "series_id\tyear\tperiod\tvalue\tfootnote_codes"
    assert [r.line for r in lines[-2:]] == ["é\t999\tQ01\t7.50\tR,P", "é\t2013\tQ01\t+1\t"]
    assert {r.series_id for r in spark.read.parquet(f"{tmp_dir}/out/quarantine").collect()} == {"Z\tZ", "Z\rZ"}

    fields = [r.line.split("\t") for r in lines[1:]]
    again = clean_series(_lines(spark, *[(*f, 0) for f in fields]))
    expected = clean_series(raw).where("series_id not like 'Z%Z'")
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    assert fields == sorted(fields, key=lambda f: (f[0].encode(), int(f[1]), f[2]))

    empty = write_series_file(raw.where("false"), f"{tmp_dir}/empty").collect()
    assert [tuple(r) for r in empty] == [(1, lines[0].line)]


def test_history_keeps_what_the_report_said(spark):
    raw = _lines(spark,
                 ("A", "2001", "Q01", "5", None, 0), ("A", "2002", "Q01", "4", None, 0), ("A", "2002", "Q02", "0.5", None, 1),
                 ("A", "2002", "Q01", "5.0", None, 2), ("A", "2002", "Q01", "4.50", None, 3), ("A", "2001", "Q01", "5.000", None, 4), ("A", "2001", "Q01", "junk", None, 5),
                 ("B", "2001", "Q01", "9" * 30, None, 1), ("B", "2001", "Q01", "9" * 29 + "8", None, 2))
    rows = sorted(((r.series_id, (r.valid_from - V1.replace(tzinfo=None)).days, r.valid_to and (r.valid_to - V1.replace(tzinfo=None)).days, r.year, r.value) for r in report_history(raw).collect()))
    # On day 3 both years have the total 5, and the earlier one wins.
    assert rows == [("A", 0, 2, 2001, 5.0), ("A", 2, 3, 2002, 5.5), ("A", 3, None, 2001, 5.0), ("B", 1, 2, 2001, 1e30), ("B", 2, None, 2001, 1e30)]
    assert report_history(raw.where("false")).count() == 0


def test_seasonal_pattern_is_found_and_removed(spark):
    pattern = [3.0, -1.0, -4.0, 2.0]
    rows = [("S", 2000 + k // 4, f"Q0{k % 4 + 1}", 100 + 2.0 * k + pattern[k % 4]) for k in range(16)] + [("S", 2001, "Q05", 7.0), ("GAP", 2000, "Q01", 1.0), ("GAP", 10**18, "Q02", 1.0)]
    clean = spark.createDataFrame(rows, "series_id string, year bigint, period string, value double")
    found = {(r.series_id, r.year, r.period): r for r in seasonal_adjustment(clean).collect()}
    assert len(found) == 18
    for k in range(16):
        row = found["S", 2000 + k // 4, f"Q0{k % 4 + 1}"]
        assert (row.seasonal, row.adjusted) == pytest.approx((pattern[k % 4], 100 + 2.0 * k))
        assert row.trend == (pytest.approx(100 + 2.0 * k) if 2 <= k < 14 else None)
    assert {(r.trend, r.seasonal, r.adjusted) for key, r in found.items() if key[0] == "GAP"} == {(None, None, None)}
