"""Text cleaning and strict number parsing as Spark column expressions.

``F.trim`` only removes spaces, while series files carry tabs, no-break spaces and
other Unicode white space. Numbers are accepted only in plain decimal form, so that
tokens such as ``1,204.5``, ``1.5e1``, ``NaN`` or ``0x1p3`` never turn into values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsync.functions.columns import col_of

# Characters trimmed from both ends of text fields: the Unicode White_Space set
# (tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic
# space) plus the ASCII separators 0x1c-0x1f, which text readers also treat as space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Optional sign, digits, optional '.' and fraction digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# The same, with a fraction made only of zeros (or none): an integral number.
PLAIN_INTEGRAL = r"^[+-]?[0-9]+(\.0+)?$"

# The same set without the plain space, which ``F.trim`` already removes.
_OTHER_WHITESPACE = WHITESPACE_CHARS.replace(" ", "")


def utrim(c) -> Column:
    """Remove Unicode white space from both ends of a string column.

    Plain spaces go with ``F.trim``, which is cheap; the full character-set trim runs
    only on the rare values whose first or last character is other white space.
    """
    t = F.trim(col_of(c))
    other = F.lit(_OTHER_WHITESPACE)
    edge = (F.instr(other, F.substr(t, F.lit(1), F.lit(1))) > 0) | (F.instr(other, F.substr(t, F.lit(-1), F.lit(1))) > 0)
    return F.when(edge, F.btrim(t, F.lit(WHITESPACE_CHARS))).otherwise(t)


def blank_to_null(c) -> Column:
    """Empty text becomes NULL."""
    c = col_of(c)
    return F.when(c != "", c)


def clean_text(c) -> Column:
    """Trim Unicode white space; text that becomes empty is NULL."""
    return blank_to_null(utrim(c))


def decimal_text(c, trimmed: bool = False) -> Column:
    """A plain decimal text as it stands, NULL for anything else. No digit is lost."""
    c = col_of(c) if trimmed else utrim(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c)


def parse_integral(c, trimmed: bool = False) -> Column:
    """Integer of a plain decimal text whose fraction is zero ('2014.0' is 2014)."""
    c = col_of(c) if trimmed else utrim(c)
    return F.when(c.rlike(PLAIN_INTEGRAL), c.try_cast("decimal(38,0)").try_cast("bigint"))
