"""Sums of decimal texts against Python's decimals."""

from __future__ import annotations

import random
from decimal import Context, Decimal

from pyspark.sql import functions as F

from statsync.functions.exact import decimal_order, exact_sums
from statsync.plans.best_year import best_year, best_year_coerce
from statsync.plans.series import clean_series_exact
from tests.rows import SERIES_COLUMNS, V1


def _number(pick: random.Random) -> str:
    whole, fraction = pick.choice([1, 3, 14, 15, 28, 43, 90]), pick.choice([0, 0, 2, 14, 15, 60])
    digits = "".join(pick.choice("0019") for _ in range(whole + fraction))
    return pick.choice(["", "-", "+"]) + digits[:whole] + ("." + digits[whole:] if fraction else "")


def test_sums_keep_every_digit(spark):
    pick, exact = random.Random(3), Context(prec=400)
    rows = [(g, _number(pick)) for g in range(150) for _ in range(pick.randint(1, 5))]
    rows += [(g, "-" + t.lstrip("+-")) for g, t in rows[::9]] + [(200, None), (201, "-0.0"), (202, "9" * 20), (202, "9" * 20)]
    sums: dict = {}
    for g, t in rows:
        sums[g] = exact.add(sums.get(g, Decimal(0)), Decimal(t or 0))
    found = exact_sums(spark.createDataFrame(rows, "g int, t string"), ["g"], "t").withColumn("order", decimal_order("total_exact")).collect()
    assert {r.g: Decimal(r.total_exact) for r in found} == sums
    assert {r.g: r.n_rows for r in found} == {g: sum(g == h for h, _ in rows) for g in sums}
    ordered = [sums[r.g] for r in sorted(found, key=lambda r: r.order)]
    assert ordered == sorted(ordered) and len({r.order for r in found}) == len(set(ordered))


def test_best_year_of_long_values(spark):
    lines = [("LONG", "2000", "Q01", "5"), ("LONG", "2001", "Q01", "1" + "0" * 24), ("SUM", "2005", "Q01", "9" * 20), ("SUM", "2005", "Q02", "9" * 20),
             ("SUM", "2004", "Q01", "1"), ("FINE", "2000", "Q01", "0.1"), ("FINE", "2001", "Q01", "0.1" + "0" * 20 + "1")]
    raw = spark.createDataFrame([(*line, None, "f", V1, i, V1) for i, line in enumerate(lines, 2)], SERIES_COLUMNS)
    expected = {("LONG", 2001, 1e24), ("SUM", 2005, 2e20), ("FINE", 2001, 0.1)}
    assert {tuple(r) for r in best_year(clean_series_exact(raw)).select("series_id", "year", "value").collect()} == expected
    assert {tuple(r) for r in best_year_coerce(raw).select("series_id", "year", F.col("value")).collect()} == expected
