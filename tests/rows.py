"""Small made-up inputs shaped like the raw tables. All values are invented for tests."""

from __future__ import annotations

import datetime as dt

SERIES_COLUMNS = ("series_id string, year string, period string, value string, footnote_codes string, "
                  "file_key string, published_at timestamp, line_no bigint, landed_at timestamp")

V1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
V2 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def series_rows():
    """Lines of one file version in file order, plus a later version revising a value."""
    lines = [
        ("PRS30006032      ", "2012", "Q01", "         1.5", None),
        ("PRS30006032      ", "2013", "Q01", "         0.5", None),
        ("PRS30006032      ", "2013", "Q02", "         2.0", None),
        ("PRS30006032      ", "2014", "Q01", "         9.0", None),
        ("PRS30006032      ", "2014", "Q01", "         1.0", "R"),
        ("PRS30006032      ", "2020", "Q01", "        -1.0", None),
        ("TIE", "2014", "Q01", "3.0", None),
        ("TIE", "2013", "Q01", "1.0", None),
        ("TIE", "2013", "Q02", "2.0", None),
        ("NEG", "2013", "Q01", "-2.0", None),
        ("NEG", "2014", "Q01", "", None),
        ("DUP", "2013", "Q01", "4.0", None),
        ("DUP", "2013", "Q01", "NA", None),
        ("EXTRA", "2013", "Q01", "2.0", None),
        ("EXTRA", "2013", "Q05", "2.0", None),
        ("EXTRA", "2014", "Q01", "3.0", None),
        ("NOYEAR", "", "Q01", "7.0", None),
        (" ODD\t", " 2015.0", "Q01 ", "1,204.5", None),
        ("ODD", "2015", "Q01", "1.5e1", None),
        ("ODD", "2016", "q01", " 7 ", None),
        ("ODD", "2016.5", "Q01", "1", None),
    ]
    out = []
    for i, (sid, year, period, value, foot) in enumerate(lines, start=2):
        out.append((sid, year, period, value, foot, "pr/pr.obs.0.current", V1, i, V1))
    # The same file published again: one value revised, one line read twice.
    out.append(("TIE", "2014", "Q01", "0.5", None, "pr/pr.obs.0.current", V2, 8, V2))
    out.append(("TIE", "2014", "Q01", "0.5", None, "pr/pr.obs.0.current", V2, 8, V2))
    return out


def population_body(records, extra='"source": []'):
    import json

    return "{" + '"data": ' + json.dumps(records) + (", " + extra if extra else "") + "}"
