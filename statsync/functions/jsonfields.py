"""JSON payload handling on Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json``; records are reached with
``try_variant_get`` and inspected with higher-order functions, so a document is
accepted or rejected inside its own row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsync.functions.columns import col_of
from statsync.functions.text import PLAIN_DECIMAL, utrim

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Scale used to read JSON numbers before truncating or converting them. Digits past it are
# cut off, never rounded into the digits before them.
NUMBER_DECIMAL = "decimal(38,18)"
_PAST_SCALE = r"(\.[0-9]{18})[0-9]+$"


def parse(body) -> Column:
    """VARIANT of a JSON text; NULL when the text is not exactly one valid JSON value.

    The parser stops after the first value. Text after it shows when the body stands
    in an array and in an object: only one whole value is valid in both.
    """
    body = col_of(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def data_array(doc) -> Column:
    """The array under the top-level key ``data``; NULL if absent, null or not an array."""
    return F.try_variant_get(col_of(doc), "$.data", "array<variant>")


def normalise_name(name) -> Column:
    """Field name normalisation: trim, lower-case, each space to '_'."""
    return F.replace(F.lower(utrim(name)), F.lit(" "), F.lit("_"))


def as_object(rec) -> Column:
    """A record as ``map<string, variant>``; NULL when it is not a JSON object."""
    return F.try_variant_get(col_of(rec), "$", "map<string,variant>")


def field(obj, name: str) -> Column:
    """The value of the field whose normalised name is ``name`` (the last one when
    several spellings collide); SQL NULL when absent, a variant null for JSON null."""
    entries = F.filter(F.map_entries(col_of(obj)), lambda e: normalise_name(e["key"]) == F.lit(name))
    return F.try_element_at(entries, F.lit(-1))["value"]


def fields_of(obj, names) -> Column:
    """A struct with the value of each normalised field name in ``names``, found in one
    pass over the record's keys (the last spelling wins when several collide)."""
    names = list(names)
    empty = F.struct(*[F.lit(None).cast("variant").alias(n) for n in names])

    def step(acc, e):
        norm = normalise_name(e["key"])
        return F.struct(*[F.when(norm == F.lit(n), e["value"]).otherwise(acc[n]).alias(n) for n in names])

    return F.aggregate(F.map_entries(col_of(obj)), empty, step)


def is_json_number(v) -> Column:
    return F.schema_of_variant(col_of(v)).rlike(_NUMBER_TYPES)


def is_json_string(v) -> Column:
    return F.schema_of_variant(col_of(v)) == F.lit("STRING")


def is_json_null(v) -> Column:
    return F.is_variant_null(col_of(v))


def as_text(v) -> Column:
    """Text of a scalar value (numbers in their JSON spelling)."""
    return F.try_variant_get(col_of(v), "$", "string")


def numeric_value(v) -> Column:
    """Decimal of a JSON number or of a string holding a plain decimal number."""
    v = col_of(v)
    text = utrim(as_text(v))
    return (
        F.when(is_json_number(v), F.try_variant_get(v, "$", NUMBER_DECIMAL))
        .when(is_json_string(v) & text.rlike(PLAIN_DECIMAL), F.regexp_replace(text, _PAST_SCALE, "$1").try_cast(NUMBER_DECIMAL))
    )


def is_junk_number(v) -> Column:
    """Present, not JSON null, and neither a number nor a plain decimal string."""
    v = col_of(v)
    return v.isNotNull() & ~is_json_null(v) & numeric_value(v).isNull()


def compact_json(v) -> Column:
    return F.to_json(col_of(v))
