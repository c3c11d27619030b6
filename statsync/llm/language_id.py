"""Identify the language of texts with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds (multiplies) those of
its letters, each permuted by its place. A text's vector bundles (adds) those of its trigrams, and a
language's prototype bundles its labelled texts. A text gets the language whose prototype has the
largest cosine with its vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from statsync.llm.words import text_chunks
from statsync.sources.tables import read_table

DIMENSIONS = 1024
#: Letters are told apart by their code point modulo this prime; 0 stands for all that isn't a letter.
LETTERS = 251
#: Code points of text that are turned into trigrams at once; one longer text is worked on alone.
CHUNK = 1 << 19
#: Trigrams that are bound at once, which takes 4 kB for each.
BOUND = 1 << 12
UNKNOWN = "und"


@dataclass
class Profiles:
    """Unit vectors of the languages, in the order of their names."""

    names: list[str]
    prototypes: np.ndarray


def letter_vectors(seed: int = 1) -> np.ndarray:
    """The vectors of all letters for each of the three places of a trigram."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (LETTERS + 1, DIMENSIONS))
    return np.stack([np.roll(letters, place, axis=1) for place in range(3)])


def letter_codes() -> np.ndarray:
    """The letter number of every code point, upper and lower case alike."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = 1 + ord(letter.lower()[0]) % LETTERS
    return codes


def _trigrams(texts: list[str], codes: np.ndarray):
    """Number of the text, trigram and count of each distinct trigram of each text.

    A run of other characters counts as one, so every word has a begin and an end.
    """
    joined = " ".join(f" {text} " for text in texts)
    letters = codes[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    lengths = np.array([len(text) + 3 for text in texts])
    lengths[-1] -= 1
    text = np.repeat(np.arange(len(texts)), lengths)
    keep = np.r_[True, (letters[1:] > 0) | (letters[:-1] > 0)]
    letters, text = letters[keep], text[keep]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    # The middle letter decides whose trigram it is; gaps in the middle tell nothing.
    grams = ((text[1:-1] << 24) | grams)[letters[1:-1] > 0]
    grams.sort()
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, np.int64)
    return grams[first] >> 24, grams[first] & 0xFFFFFF, np.diff(np.r_[first, len(grams)])


def _bind(grams: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors[0][grams >> 16] * vectors[1][(grams >> 8) & 255] * vectors[2][grams & 255]


def _bundles(texts: list[str], codes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The vector of every text; zeros where a text has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    text, grams, counts = _trigrams(texts, codes)
    known, place = np.unique(grams, return_inverse=True)
    starts = np.searchsorted(text, np.arange(len(texts) + 1))
    for at in range(0, len(known), BOUND):
        bound = _bind(known[at:at + BOUND], vectors)
        for i in range(len(texts)):
            a, b = starts[i], starts[i + 1]
            inside = slice(a + np.searchsorted(place[a:b], at), a + np.searchsorted(place[a:b], at + BOUND))
            out[i] += counts[inside].astype(np.float32) @ bound[place[inside] - at]
    return out


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Bundle all labelled texts into one prototype for each language; rows without a label are left out.

    Tasks send one vector for each language, whatever they read. The mean of the prototypes is
    taken off in :func:`identify`, since it only holds what all languages share.
    """
    codes, vectors = letter_codes(), letter_vectors()

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, at = batch.column(1).to_pylist(), 0
            for texts in text_chunks(batch.column(0), CHUNK):
                labels, at = np.array(names[at:at + len(texts)]), at + len(texts)
                row, grams, counts = _trigrams(texts, codes)
                for name in np.unique(labels):
                    mine = (labels == name)[row]
                    total = np.bincount(np.unique(grams[mine], return_inverse=True)[1], counts[mine]) if mine.any() else np.zeros(0)
                    known = np.unique(grams[mine])
                    for k in range(0, len(known), BOUND):
                        sums[name] = sums.get(name, 0) + total[k:k + BOUND].astype(np.float32) @ _bind(known[k:k + BOUND], vectors)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([str(name)]), pa.array([vector.tolist()])], ["lang", "vector"])

    parts = labelled.select(F.col(text).cast("string"), F.col(lang).cast("string")).where(F.col(lang).isNotNull()).mapInArrow(run, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("vector")).orderBy("lang").collect()
    prototypes = np.array([[v["value"] for v in row["vector"]] for row in rows], np.float32).reshape(len(rows), DIMENSIONS)
    return Profiles([row["lang"] for row in rows], prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``; existing columns of these names are replaced.

    The score is the cosine with the language's prototype, from 0 to 1. A text that is null or has no
    letter gets ``und`` and 0, as does every text if there are no profiles. Of equal
    languages the first in the alphabet counts.
    """
    codes, vectors = letter_codes(), letter_vectors()
    kept = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")])
    place = kept.columns.index(text)
    names = np.array([*profiles.names, UNKNOWN], dtype=object)
    shared = profiles.prototypes.mean(axis=0) if len(profiles.names) > 1 else np.zeros(DIMENSIONS, np.float32)

    def run(batches):
        for batch in batches:
            languages, scores = [], []
            for texts in text_chunks(batch.column(place), CHUNK):
                found = _bundles(texts, codes, vectors)
                length = np.linalg.norm(found, axis=1)
                if not len(profiles.names):
                    length[:] = 0
                unit = found / np.maximum(length, 1e-9)[:, None]
                cosine = unit @ profiles.prototypes.T if len(profiles.names) else np.zeros((len(texts), 1))
                contrast = unit @ (profiles.prototypes - shared).T if len(profiles.names) else cosine
                best = contrast.argmax(axis=1)
                languages.extend(names[np.where(length > 0, best, len(names) - 1)])
                scores.extend(np.where(length > 0, cosine[np.arange(len(texts)), best], 0).clip(0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def is_held_out(key: Column) -> Column:
    """A fixed third of all keys, never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
