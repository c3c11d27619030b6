"""Hyperlink extraction from directory listing pages, as column expressions.

Listings are hand-written HTML: upper- or lower-case tags, attributes before ``href``,
double, single or no quotes, line breaks inside tags, links inside comments or scripts. One pattern
consumes comments, scripts and whole tags in turn, so an anchor counts only where a tag can
start. Extraction runs inside the JVM over whole pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsync.functions.columns import col_of

# An attribute with its value, if any. Quoted values are units, so a '>' inside one is text.
_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
_ATTRIBUTE = rf"[\s/]*+[^\s>/][^\s=>/]*+{_VALUE}"
_OTHER_ATTRIBUTE = rf"[\s/]*+(?!href[\s=>/])[^\s>/][^\s=>/]*+{_VALUE}"
_TAG_END = rf"(?:{_ATTRIBUTE})*+[\s/]*+>"
# What a page is read in: a comment; an element that holds text only, up to its end tag; an anchor, whose
# first href attribute is group 1; any other tag; the rest of the page, if a tag never ends.
_TEXT_ONLY = "script|style|textarea|title|xmp|iframe|noembed|noframes"
MARKUP = "(?is)" + "|".join([
    r"<!--(?:-?>|.*?(?:--!?>|\z))",
    rf"<a(?=[\s/])(?:{_OTHER_ATTRIBUTE})*+[\s/]*+(href{_VALUE}){_TAG_END}",
    rf"<({_TEXT_ONLY})(?=[\s/>]){_TAG_END}.*?(?:</\2(?=[\s/>])|\z)",
    rf"<[a-z][^\s/>]*+{_TAG_END}",
    r"<[/!?][^>]*+>",
    r"<[a-z/!?].*+",
])
# Tokens of an attribute value: character references or runs of other text.
_TOKENS = r"(&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[a-zA-Z][a-zA-Z0-9]*;|[^&]+|&)"
# Named character references decoded in attribute values.
NAMED_REFERENCES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " "}


def _code_point_text(cp: Column) -> Column:
    """The character of a Unicode code point (as UTF-32 bytes decoded).

    Numbers that no character has (0, surrogates, past U+10FFFF) give U+FFFD.
    """
    valid = F.coalesce(cp.between(1, 0xD7FF) | cp.between(0xE000, 0x10FFFF), F.lit(False))
    return F.decode(F.unhex(F.lpad(F.hex(F.when(valid, cp).otherwise(0xFFFD)), 8, "0")), "UTF-32")


def _decode_token(t: Column) -> Column:
    named = None
    for name, text in NAMED_REFERENCES.items():
        cond = t == F.lit(f"&{name};")
        named = F.when(cond, F.lit(text)) if named is None else named.when(cond, F.lit(text))
    dec = F.regexp_extract(t, r"^&#([0-9]+);$", 1)
    hexa = F.regexp_extract(t, r"^&#[xX]([0-9a-fA-F]+);$", 1)
    return (
        named.when(dec != "", _code_point_text(dec.try_cast("bigint")))
        .when(hexa != "", _code_point_text(F.conv(hexa, 16, 10).try_cast("bigint")))
        .otherwise(t)
    )


def decode_references(c) -> Column:
    """Decode character references in one left-to-right pass ('&amp;lt;' is '&lt;')."""
    c = col_of(c)
    tokens = F.regexp_extract_all(c, F.lit(_TOKENS), 1)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(c.contains("&"), decoded).otherwise(c)


def strip_quotes(c) -> Column:
    """An attribute value without the quotes around it."""
    c = col_of(c)
    return F.when(c.rlike("""^["']"""), F.substr(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def href_values(html) -> Column:
    """Array of raw href attribute values of a page's anchors, in order; empty text for an href without a value."""
    found = F.filter(F.regexp_extract_all(col_of(html), F.lit(MARKUP), 1), lambda attribute: attribute != "")
    return F.transform(found, lambda attribute: F.regexp_replace(attribute, r"^....\s*=?\s*", ""))


def clean_href(raw) -> Column:
    """An href attribute value without its quotes and with references decoded."""
    return decode_references(strip_quotes(raw))
