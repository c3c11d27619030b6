"""Rule-based text quality: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.sources.tables import read_table

GAPS = " \t\n\x0b\x0c\r"
GAP_RUN = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Common short words of English, German, French and Spanish prose.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "it", "with", "as", "on", "be", "at", "by", "this", "are", "from", "or", "an", "not",
    "der", "die", "das", "und", "ist", "zu", "den", "mit", "von", "ein", "eine", "nicht", "sich", "auf", "für", "im", "dem", "auch", "als",
    "le", "la", "les", "des", "et", "est", "dans", "pour", "que", "qui", "sur", "une", "un", "du", "au", "par", "en", "de",
    "el", "los", "las", "y", "con", "se", "una", "su", "para", "es", "por", "lo", "del",
]
#: Measure, lowest and highest value that a kept text may have (None: no bound).
RULES = [
    ("chars_per_word", 2.0, 15.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_share", 0.04, None),
    ("repeated_line_share", None, 0.5),
    ("words_per_line", 1.5, None),
]
#: Words in a window that counts as repeated.
WINDOW = 5


def _repeated(positions: Column, seed: int) -> Column:
    """The window positions, of those given, whose words also stand at another one of them.

    A window's hash gives its upper bits to a number and its position the lower ones, so
    sorting plain numbers brings equal windows together.
    """
    bits = F.col("place_bits")

    def pack(p):
        window = F.xxhash64(F.lit(seed), *[F.get("word_hashes", (p + k).cast("int")) for k in range(WINDOW)])
        return F.call_function("shiftleft", F.call_function("shiftright", window, bits), bits).bitwiseOR(p)

    return F.sort_array(F.transform(positions, pack))


def _twice(packed: str) -> Column:
    """Positions of the entries of a sorted packed column whose hash equals a neighbour's."""
    values, bits = F.col(packed), F.col("place_bits")

    def high(x):
        return F.call_function("shiftright", x, bits)

    same = F.filter(values, lambda x, i: ((i > 0) & (high(x) == high(F.get(values, i - 1)))) | F.coalesce(high(x) == high(F.get(values, i + 1)), F.lit(False)))
    return F.transform(same, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules judge; null texts count as empty.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are counts, the names in RULES
    are ratios (null where a text has no words). One more stop word than found is counted, so
    that a text of a few words isn't judged by their absence. Existing columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *(r[0] for r in RULES)}]
    row = F.struct(*kept).alias("row")
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(GAPS))
    step = docs.select(row, whole.alias("body"), F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP_RUN)).alias("words"),
                       F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"))
    windows = F.size("words") - (WINDOW - 1)
    step = step.select(
        "row", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"),
        F.ceil(F.log2(F.greatest(windows, F.lit(1)) + 1)).cast("int").alias("place_bits"),
        F.when(windows > 0, F.sequence(F.lit(0).cast("long"), windows.cast("long") - 1)).otherwise(F.array().cast("array<bigint>")).alias("places"))
    # The second hash settles the rare chance that two different windows share the upper bits of the first.
    step = step.withColumn("packed", _repeated(F.col("places"), 1))
    step = step.withColumn("places", _twice("packed")).withColumn("packed", _repeated(F.col("places"), 2))
    step = step.withColumn("places", F.sort_array(_twice("packed")))
    covered = F.aggregate(F.transform("places", lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW).cast("long")))), F.lit(0).cast("long"), lambda a, x: a + x)
    per_word = F.nullif(F.col("n_words"), F.lit(0))
    return step.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"),
        (F.col("word_chars") / per_word).alias("chars_per_word"), (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        ((F.col("n_stop_words") + 1) / per_word).alias("stop_word_share"), (F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))).alias("repeated_line_share"),
        (F.col("n_words") / F.nullif(F.col("n_lines"), F.lit(0))).alias("words_per_line"))


def passes(rules=RULES) -> Column:
    """One condition that holds where every measure lies within its bounds; null measures fail."""
    verdict = F.lit(True)
    for name, low, high in rules:
        if low is not None:
            verdict = verdict & F.coalesce(F.col(name) >= low, F.lit(False))
        if high is not None:
            verdict = verdict & F.coalesce(F.col(name) <= high, F.lit(False))
    return verdict


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document.

    Texts of under 10 words, or with over a fifth of their words in repeated windows, fail
    before the other rules are asked.
    """
    measured = measure_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & passes()).alias("kept"), *[r[0] for r in RULES])
