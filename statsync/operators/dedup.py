"""Keep one row per key, chosen by an explicit order.

Both operators are aggregates with ``max_by``/``min_by`` over a struct of the ordering
columns, not windows. Spark sorts by key to compute them, before and after the shuffle. Each map task sends at most one partial row per key
to the shuffle, so a hot key (a series holding a large share of all lines) is reduced
before it crosses the network and never lands whole in one task. ``dropDuplicates``
is not used because it keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] | None, last: bool) -> DataFrame:
    keys = list(keys)
    order = list(order)
    if carry is None:
        carry = [c for c in df.columns if c not in keys]
    carry = list(carry)
    pick = F.max_by if last else F.min_by
    picked = pick(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carry])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (a total order, or ties equal rows)."""
    return _pick(df, keys, order, carry, last=True)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row least in ``order``."""
    return _pick(df, keys, order, carry, last=False)
