"""Series cleaning, both profiles and the best-year report on small made-up lines."""

from __future__ import annotations

import pytest

from statsync.functions.text import clean_text, decimal_text, parse_integral
from statsync.plans import series as S
from statsync.plans.best_year import best_year, best_year_coerce, yearly_totals
from tests.rows import SERIES_COLUMNS, series_rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(series_rows(), SERIES_COLUMNS)


def by_id(df, key="series_id"):
    return {r[key]: r for r in df.collect()}


def test_utrim_removes_unicode_space_and_keeps_inner(spark):
    df = spark.createDataFrame([("  a b\t　",), (" ",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["a b", None, None]


def test_trimming_twice_equals_once(spark, raw):
    once = S.trim_lines(raw)
    twice = once.select(*S.LINE_ID, *[clean_text(c).alias(c) for c in S.TEXT_FIELDS])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_strict_numbers(spark):
    df = spark.createDataFrame([(t,) for t in ["12", "-29.4", "+3.0", "1,204.5", "1.5e1", "NaN", "-", "",
                                               " 7 ", "0x1p3", "1d", "2014.0", "2014.5", None]], "t string")
    rows = df.select("t", decimal_text("t").cast("double").alias("d"), parse_integral("t").alias("i")).collect()
    got = {r.t: (r.d, r.i) for r in rows}
    assert got["12"] == (12.0, 12)
    assert got["-29.4"] == (-29.4, None)
    assert got["+3.0"] == (3.0, 3)
    assert got[" 7 "] == (7.0, 7)
    assert got["2014.0"] == (2014.0, 2014)
    assert got["2014.5"] == (2014.5, None)
    for junk in ["1,204.5", "1.5e1", "NaN", "-", "", "0x1p3", "1d", None]:
        assert got[junk] == (None, None), junk


def test_clean_keeps_last_line_per_observation(raw):
    clean = {(r.series_id, r.year, r.period): r.value for r in S.clean_series(raw).collect()}
    # The later version revises TIE 2014 Q01; repeats of a line count once.
    assert clean[("TIE", 2014, "Q01")] == 0.5
    # Gaps are dropped before keep-last, so the earlier valid DUP line survives.
    assert clean[("DUP", 2013, "Q01")] == 4.0
    # Keep-last in line order within one version.
    assert clean[("PRS30006032", 2014, "Q01")] == 1.0
    # Period codes compare case-sensitively after trimming.
    assert clean[("ODD", 2016, "q01")] == 7.0
    assert ("NOYEAR", None, "Q01") not in clean


def test_quarantine_reasons(raw):
    q = S.quarantined_lines(raw)
    reasons = {r.line_no: r.reason for r in q.collect()}
    assert reasons[12] == "value"          # NEG 2014 empty value
    assert reasons[14] == "value"          # DUP 'NA'
    assert reasons[18] == "year"           # NOYEAR
    assert reasons[19] == "value"          # '1,204.5'
    assert reasons[22] == "year"           # '2016.5'
    raw_value = {r.line_no: r.raw_value for r in q.collect()}
    assert raw_value[19] == "1,204.5"
    # Every line is either kept-eligible or quarantined once.
    typed = S.typed_lines(raw).select(*S.LINE_ID).distinct().count()
    valid = S.valid_lines(raw).select(*S.LINE_ID).distinct().count()
    assert typed == valid + q.count()


def test_best_year_clean(raw):
    best = by_id(best_year(S.clean_series_exact(raw)))
    assert (best["DUP"].year, best["DUP"].value) == (2013, 4.0)
    assert (best["EXTRA"].year, best["EXTRA"].value) == (2013, 4.0)
    assert (best["NEG"].year, best["NEG"].value) == (2013, -2.0)
    assert (best["PRS30006032"].year, best["PRS30006032"].value) == (2013, 2.5)
    # TIE: 2013 sums to 3.0, 2014 was revised to 0.5.
    assert (best["TIE"].year, best["TIE"].value) == (2013, 3.0)
    assert "NOYEAR" not in best


def test_best_year_tie_goes_to_earliest_year(spark):
    rows = [("T", "2015", "Q01", "1.1", None, "f", None, 2, None), ("T", "2014", "Q01", "0.6", None, "f", None, 3, None),
            ("T", "2014", "Q02", "0.5", None, "f", None, 4, None)]
    raw = spark.createDataFrame(rows, SERIES_COLUMNS)
    best = best_year(S.clean_series_exact(raw)).collect()[0]
    # 0.6 + 0.5 equals 1.1 exactly in decimal, though not in binary floating point.
    assert (best.year, best.value) == (2014, 1.1)


def test_best_year_coerce(raw):
    best = by_id(best_year_coerce(raw))
    # Raw ids keep their padding; every line is summed, repeats included.
    assert (best["PRS30006032      "].year, best["PRS30006032      "].value) == (2014, 10.0)
    assert (best["NEG"].year, best["NEG"].value) == (2014, 0.0)
    # The revision and its repeat are summed too: 3.0 + 0.5 + 0.5.
    assert (best["TIE"].year, best["TIE"].value) == (2014, 4.0)
    assert "NOYEAR" not in best


def test_yearly_totals_count_distinct_periods(raw):
    t = {(r.series_id, r.year): r for r in yearly_totals(S.clean_series_exact(raw)).collect()}
    assert t[("EXTRA", 2013)].n_periods == 2
    assert float(t[("EXTRA", 2013)].total_exact) == 4.0


def test_coverage_missing_years(spark):
    rows = [("C", y, "Q01", "1", None, "f", None, i, None) for i, y in enumerate(["2010", "2013", "2014", "2011"])]
    rows.append(("D", "2010", "Q01", "1", None, "f", None, 9, None))
    cov = by_id(S.coverage(S.clean_series(spark.createDataFrame(rows, SERIES_COLUMNS))))
    assert cov["C"].missing_years == [2012]
    assert (cov["C"].first_year, cov["C"].last_year, cov["C"].n_rows, cov["C"].n_years) == (2010, 2014, 4, 4)
    assert cov["D"].missing_years == []


def test_revisions(raw):
    rev = {(r.series_id, r.year, r.period): r for r in S.series_revision_history(raw).collect()}
    tie = rev[("TIE", 2014, "Q01")]
    assert (tie.n_lines, tie.n_values, tie.first_value, tie.last_value, tie.changed) == (2, 2, 3.0, 0.5, True)


def test_keep_last_independent_of_partitioning(spark, raw):
    a = S.clean_series(raw)
    b = S.clean_series(raw.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_clean_series_records_counts(spark, raw, tmp_dir):
    counts = S.write_clean_series(spark, raw, tmp_dir)
    assert counts["lines_read"] == raw.count()
    assert counts["lines_dropped"] == spark.read.parquet(f"{tmp_dir}/quarantine").count()
    assert counts["rows_kept"] == spark.read.parquet(f"{tmp_dir}/series").count()


def test_load_counts_add_up(spark, raw):
    counts = S.load_report(raw).first()
    lines = raw.count()
    assert counts.lines_read == lines
    dropped = sum(1 for r in S.typed_lines(raw).collect() if r.reason is not None)
    assert counts.lines_dropped == dropped
    assert counts.rows_kept == S.clean_series(raw).count()
