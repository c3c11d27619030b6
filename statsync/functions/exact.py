"""Exact sums of decimal texts of any length.

A decimal column has 38 digits, which a single long value or a large sum can exceed. So a number is
summed in parts of 28 digits. Nearly all numbers are one part; longer ones have more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statsync.functions.columns import col_of

#: Digits on each side of a part's point. Sums of parts have room for ten more, that is, for ten billion rows.
HALF = 14
PART = 2 * HALF


def _parts(text: Column) -> Column:
    """A plain decimal text as parts (place, part): it is the sum of part * 10 ** (PART * place)."""
    whole, fraction = F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1), F.regexp_extract(text, r"\.([0-9]*)", 1)
    above = F.ceil(F.greatest(F.length(whole) - HALF, F.lit(0)) / PART).cast("int")
    below = F.ceil(F.greatest(F.length(fraction) - HALF, F.lit(0)) / PART).cast("int")
    digits = F.concat(F.lpad(whole, above * PART + HALF, F.lit("0")), F.rpad(fraction, below * PART + HALF, F.lit("0")))
    sign = F.when(text.startswith("-"), "-").otherwise("")

    def part(i: Column) -> Column:
        value = F.concat(sign, F.substr(digits, i * PART + 1, F.lit(HALF)), F.lit("."), F.substr(digits, i * PART + HALF + 1, F.lit(HALF)))
        return F.struct((above - i).alias("place"), value.cast(f"decimal({PART},{HALF})").alias("part"))

    short = F.array(F.struct(F.lit(0).alias("place"), text.cast(f"decimal({PART},{HALF})").alias("part")))
    return F.when(text.isNull() | (F.length(text) <= HALF), short).otherwise(F.transform(F.sequence(F.lit(0), above + below), part))


def _digits(sums: Column, sign: int) -> Column:
    """What is carried out of the highest part, and the digits of all parts behind it."""
    base = F.lit("1" + "0" * PART).cast("decimal(38,0)")
    start = F.struct(F.lit(0).cast("decimal(38,0)").alias("carry"), F.lit("").alias("digits"))

    def add(state: Column, place: Column) -> Column:
        units = F.replace(F.coalesce(F.try_element_at(sums, place), F.lit(0)).cast(f"decimal(38,{HALF})").cast("string"), F.lit("."), F.lit(""))
        total = (units.cast("decimal(38,0)") * sign + state["carry"]).cast("decimal(38,0)")
        rest = F.pmod(total, base).cast("decimal(38,0)")
        return F.struct(((total - rest) / base).cast("decimal(38,0)").alias("carry"),
                        F.concat(F.lpad(rest.cast("string"), PART, "0"), state["digits"]).alias("digits"))

    places = F.map_keys(sums)
    return F.aggregate(F.sequence(F.array_min(places), F.array_max(places)), start, add)


def _total_text(sums: Column) -> Column:
    """The decimal text of a map from place to sum of parts."""
    plus, minus = _digits(sums, 1), _digits(sums, -1)
    found = F.when(plus["carry"] < 0, F.struct(F.lit("-").alias("sign"), minus.alias("of"))).otherwise(F.struct(F.lit("").alias("sign"), plus.alias("of")))
    digits = F.concat(found["of"]["carry"].cast("string"), found["of"]["digits"])
    behind = HALF - F.array_min(F.map_keys(sums)) * PART
    long = F.concat(found["sign"], F.substr(digits, F.lit(1), F.length(digits) - behind), F.lit("."), F.substr(digits, F.length(digits) - behind + 1))
    only = F.try_element_at(sums, F.lit(0))
    return F.when((F.size(sums) == 1) & only.isNotNull(), only.cast("string")).otherwise(long)


def exact_sums(rows: DataFrame, keys: Sequence[str], text: str, total: str = "total_exact", count: str = "n_rows") -> DataFrame:
    """Per ``keys``, the exact sum of plain decimal texts as a decimal text, and the number of rows.

    Null texts add nothing; a group of them sums to 0.
    """
    parts = rows.select(*keys, F.inline(_parts(F.col(text))))
    placed = parts.groupBy(*keys, "place").agg(F.coalesce(F.sum("part"), F.lit(0).cast(f"decimal(38,{HALF})")).alias("part"), F.count("*").alias("n"))
    # Every number has a part at place 0, so that place counts the rows.
    sums = placed.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("place", "part"))).alias("sums"), F.max(F.when(F.col("place") == 0, F.col("n"))).alias(count))
    return sums.select(*keys, _total_text(F.col("sums")).alias(total), count)


def decimal_order(text) -> Column:
    """A key that puts plain decimal texts in the order of their values; equal values have equal keys."""
    text = col_of(text)
    whole, fraction = F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1), F.regexp_extract(text, r"\.([0-9]*?)0*$", 1)
    size = F.concat(F.lpad(F.length(whole).cast("string"), 10, "0"), whole, fraction)
    below = text.startswith("-") & (F.concat(whole, fraction) != "")
    return F.when(below, F.concat(F.lit("0"), F.translate(size, "0123456789", "9876543210"), F.lit("~"))).otherwise(F.concat(F.lit("1"), size))
