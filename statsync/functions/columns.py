"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later`` (timestamps)."""
    return F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))


def whole_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    d = micros_between(later, earlier)
    return F.when(d >= 0, F.floor(d / 1_000_000)).otherwise(-F.floor(-d / 1_000_000)).cast("bigint")
