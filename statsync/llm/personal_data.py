"""Personal data in texts, found and masked with Spark's own functions only.

Regular expressions propose spans and checks confirm them: Luhn for card numbers, mod-97 for
bank account numbers (IBAN), value ranges and digit counts for addresses and phone numbers.
A span's score starts from what its check is worth and rises when a word nearby names the
kind of data; spans from a score of 0.5 are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.sources.tables import read_table

#: Code points before and after a span in which context words count.
CONTEXT = 40
LEAST_SCORE = 0.5


def _luhn(found: Column) -> Column:
    """Whether the digits of a string pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(found, "[^0-9]", "")), "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _mod97(found: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 when divided by 97."""
    plain = F.replace(found, F.lit(" "))
    codes = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    number = F.array_join(F.transform(codes, lambda c: F.when(c.rlike("[A-Z]"), (F.ascii(c) - 55).cast("string")).otherwise(c)), "")
    return F.aggregate(F.split(number, ""), F.lit(0), lambda a, d: (a * 10 + F.coalesce(d.cast("int"), F.lit(0))) % 97) == 1


def _digits(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", ""))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` proposes spans, from left to right without overlap; ``may`` is a cheaper test that
    every text with a match passes. ``confirmed`` and ``unconfirmed`` are the scores with and
    without a passed check, ``context`` is what a nearby word adds.
    """

    name: str
    pattern: str
    may: str
    check: object
    context_words: str
    confirmed: float = 0.6
    unconfirmed: float = 0.0
    context: float = 0.3


# The patterns are possessive (++) and start only where a longer match can't have started
# (?<!), so that long runs of one character class take linear time.
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda s: F.lit(True), "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", lambda s: s.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"), "address|host|server"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", lambda s: _digits(s).between(16, 19) & _luhn(s), "card|credit|visa"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda s: _digits(s).between(8, 15), "phone|call|tel"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", _mod97, "iban|account|konto|bank"),
    # Local numbers carry no check of their own: only a word nearby makes them personal data.
    Kind("local_phone", r"(?<![+0-9().-])\(?0[0-9]{1,4}[)/\x20-]{1,2}[0-9][0-9\x20-]{4,9}[0-9](?![0-9])", r"0[0-9]{1,4}[)/\x20-]", lambda s: F.lit(False), r"phone|call|tel\b|mobile|telefon", unconfirmed=0.3),
]
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind) -> Column:
    """Matches of a kind with their place, from the lengths of the matches and of the gaps between them."""
    matches, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<found:string,start:int,end:int>>").alias("spans"))

    def add(done, pair):
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(pair["found"].alias("found"), begin.alias("start"), end.alias("end")))).alias("spans"))

    pairs = F.filter(F.arrays_zip(matches.alias("found"), gaps.alias("gap")), lambda p: p["found"].isNotNull())
    spans = F.aggregate(pairs, start, add, lambda done: done["spans"])

    def scored(span):
        near = F.lower(text.substr(F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), span["end"] - span["start"] + 2 * CONTEXT))
        score = F.when(kind.check(span["found"]), kind.confirmed).otherwise(kind.unconfirmed)
        context = F.when((score > 0) & near.rlike(kind.context_words), kind.context).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), (score + context).alias("score"))

    kept = F.filter(F.transform(spans, scored), lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.may), kept).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add an array of (kind, start, end, score), by kind in the order of KINDS and then by start.

    Places count code points from 0; the end is exclusive. Spans of one kind don't overlap,
    those of different kinds can. Null and empty texts have none. A column named like
    ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.withColumn(into, F.concat(*[_spans(whole, kind) for kind in KINDS]))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put the kind in brackets, such as ``[EMAIL]``, in place of every span found in ``text``.

    Overlapping spans are masked as one, named by the first. Rows and columns stay as they are.
    """
    names = docs.columns
    found = find_personal_data(docs.select(F.struct(*names).alias("row"), F.col(text).alias("body")), "body")
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def merge(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when(span["start"] < last["end"], F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    apart = found.select("row", "body", F.aggregate(ordered, F.array().cast("array<struct<start:int,end:int,kind:string>>"), merge).alias("spans"))

    def piece(span, i):
        before = F.coalesce(F.get("spans", i - 1)["end"], F.lit(0))
        return F.concat(F.col("body").substr(before + 1, span["start"] - before), F.lit("["), F.upper(span["kind"]), F.lit("]"))

    pieces = F.transform("spans", piece)
    rest = F.col("body").substr(F.try_element_at("spans", F.lit(-1))["end"] + 1, F.length("body"))
    masked = F.when(F.size("spans") > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(F.col("body"))
    return apart.select(*[masked.alias(c) if c == text else F.col("row")[c].alias(c) for c in names])


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
