"""Properties over many generated inputs, checked in one Spark job each."""

from __future__ import annotations

import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from statsync.functions.text import WHITESPACE_CHARS, clean_text, decimal_text, parse_integral
from statsync.plans import best_year, trends

PIECES = ["", " ", "\t", " ", "　", "\n", "0", "7", "12", "2014", "-", "+", ".", ".0", ".5", "e1",
          "NaN", ",", "x", "Q01", "1,204.5", "(P)"]


def python_trim(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE_CHARS)
    return t or None


def python_decimal(text):
    t = python_trim(text)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    return Decimal(t)


def python_integral(text):
    d = python_decimal(text)
    if d is None or d != d.to_integral_value():
        return None
    return int(d)


def test_trim_and_parse_agree_with_plain_python(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 4))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", clean_text("t").alias("c"), decimal_text("t").alias("d"),
                     parse_integral("t").alias("i")).collect()
    for r in rows:
        assert r.c == python_trim(r.t), repr(r.t)
        want = python_decimal(r.t)
        assert (r.d is None) == (want is None), repr(r.t)
        if want is not None:
            assert Decimal(r.d) == want, repr(r.t)
        assert r.i == python_integral(r.t), repr(r.t)


def test_best_year_has_one_row_per_series(spark, sf_mid):
    best = best_year.best_year_per_series(spark, sf_mid)
    assert best.count() == best.select("series_id").distinct().count()
    clean = best_year.best_year(best_year.clean_series_exact(best_year._series(spark, sf_mid)))
    assert clean.where(F.col("value").isNull()).count() == 0


def test_trend_of_equal_totals_is_flat(spark):
    points = spark.createDataFrame([("A", x, 5.0, x, 5.0) for x in (2013, 2014, 2015)] + [("B", x, 2.0 * x, x, 2.0 * x) for x in (2013, 2014)],
                                   "series_id string, x bigint, y double, year bigint, total_value double")
    fits = {r.series_id: (r.slope, r.intercept, r.r2) for r in trends.trend_fit(points).collect()}
    assert fits["A"] == (0.0, 5.0, None)
    assert fits["B"][0] == 2.0 and abs(fits["B"][2] - 1) < 1e-12
