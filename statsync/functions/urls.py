"""URL helpers.

Relative references are resolved with the standard library's ``urljoin`` inside an
Arrow-batched pandas UDF: Spark has no built-in for RFC 3986 resolution, and the
inputs are link rows of listing pages, a small table next to the series data.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statsync.functions.columns import col_of


def _joined(base: str | None, ref: str | None) -> str | None:
    try:
        return None if base is None or ref is None else urljoin(base, ref)
    except ValueError:
        return None


@F.pandas_udf(StringType())
def _resolve(base: pd.Series, ref: pd.Series) -> pd.Series:
    return pd.Series([_joined(b, r) for b, r in zip(base, ref)], dtype=object)


def resolve_url(base, ref) -> Column:
    """``ref`` resolved against ``base`` (fragment kept); NULL for a malformed reference."""
    return _resolve(col_of(base), col_of(ref))


def url_path(url) -> Column:
    """The path component of an absolute URL."""
    return F.regexp_extract(col_of(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def path_after(url, root: str) -> Column:
    """The URL path after ``root`` ('/pub/ts/qabc/' -> 'qabc/' for root '/pub/ts/')."""
    p = url_path(url)
    return F.when(p.startswith(root), F.substr(p, F.lit(len(root) + 1)))


def last_segment(href) -> Column:
    """Text after the last '/' (all of it when there is none)."""
    return F.substring_index(col_of(href), "/", -1)
