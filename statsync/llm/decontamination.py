"""Find test items of benchmarks in training texts, also where they were edited or paraphrased.

The rarer pairs of neighbouring words of an item seed the search; pairs that the texts hold most often,
such as "of the", are left out. A copy that reaches the least score keeps a known number of pairs, so
where enough seeds lie close together, the item is aligned with the words around them
(Smith-Waterman). The share of the item that the alignment covers is its score. Passages that
hold too few of the item's words to reach the least score aren't aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from statsync.llm.words import WordReader, Words, ngrams
from statsync.sources.tables import read_table

SEED_WORDS = 2
#: Copies are found as long as other words were put into at most this share of the gaps between the item's words.
FILLED = 0.5
#: An alignment counts from this many equal words on, so that everyday phrases aren't taken for short items.
LEAST_WORDS = 3
#: Seeds found in a chunk of texts that are looked at together; those of one text always are.
HITS = 1 << 20
#: What an edited word and a missing or added word cost, where an equal word counts 1.
MISMATCH, GAP = 0.5, 0.5


@dataclass
class Items:
    """Word hashes of some test items, and where their seeds, which are sorted, stand in them.

    ``least`` is the score that a copy of each item must reach, in words, and ``hits`` the number of seeds that it then holds.
    """

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    least: np.ndarray
    hits: np.ndarray


def kept_pairs(words: np.ndarray, least: np.ndarray) -> np.ndarray:
    """How many pairs of neighbouring words a copy keeps at least, for items of so many words and copies that score ``least`` words.

    Let x words of the item be changed or left out, and i gaps be filled. The m words that stay score at most m - (x + i) / 2 and lie
    in at most 1 + x + i runs, so they keep m - 1 - x - i pairs. With m <= words - x that is at least (4 least - words - i) / 3 - 1.
    """
    return np.maximum(np.ceil((4 * least - words - FILLED * words) / 3 - 1 - 1e-9), 1).astype(int)


def _blocks(benchmark: DataFrame, key: str, text: str, least_score: float, block_bytes: int) -> Iterator[Items]:
    """The items in blocks of bounded size, so that any number of them can be searched for."""
    reader = WordReader(lower=True)

    def block(rows) -> Items:
        words, grams, item, place = [], [], [], []
        for chunk in reader.chunks(pa.array([r[1] for r in rows], pa.string())):
            found, first = ngrams(chunk, SEED_WORDS)
            row = np.searchsorted(chunk.offsets, first, "right") - 1
            grams.append(found)
            item.append(row + len(words))
            place.append(first - chunk.offsets[row])
            words.extend(np.split(chunk.hashes, chunk.offsets[1:-1]))
        seeds = np.concatenate(grams)
        order = np.argsort(seeds, kind="stable")
        lengths = np.array([len(w) for w in words])
        least = np.maximum(least_score * lengths, LEAST_WORDS)
        return Items([r[0] for r in rows], words, seeds[order], np.concatenate(item)[order], np.concatenate(place)[order], least, kept_pairs(lengths, least))

    rows, size = [], 0
    for r in benchmark.select(key, F.col(text).cast("string")).where(F.col(text).isNotNull()).toLocalIterator():
        rows.append(r)
        size += len(r[1])
        if size >= block_bytes:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def _times(docs: DataFrame, text: str, seeds: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``seeds`` stands in all texts. Only counts of seeds leave the tasks."""
    known = np.unique(seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, times = WordReader(lower=True), np.zeros(len(known), np.int64)
        for batch in batches:
            for words in reader.chunks(batch.column(0)):
                grams, _ = ngrams(words, SEED_WORDS)
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                found, n = np.unique(at[known[at] == grams], return_counts=True)
                times[found] += n
        held = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(times[held])], ["seed", "times"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(len(known), np.int64)
    times[found["seed"].to_numpy()] = found["times"].to_numpy()
    return times[np.searchsorted(known, seeds)]


def _rare(items: Items, times: np.ndarray) -> Items:
    """The items without their commonest seeds: half as many as a copy keeps, so that it always holds some of the others."""
    out = items.hits // 2
    order = np.lexsort((items.seeds, -times, items.item))
    owner = items.item[order]
    rank = np.arange(len(order)) - np.searchsorted(owner, owner)
    kept = np.sort(order[rank >= out[owner]])
    return replace(items, seeds=items.seeds[kept], item=items.item[kept], place=items.place[kept], hits=items.hits - out)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Score of the best local alignment of two word sequences, and the word of the passage that it ends at."""
    steps = GAP * np.arange(1, len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        fresh = np.maximum(row[:-1] + np.where(passage == word, 1.0, -MISMATCH), row[1:] - GAP)
        # Words that only the passage has: the best earlier cell of this row, less a gap for each.
        fresh = np.maximum(np.maximum.accumulate(fresh + steps) - steps, 0)
        row = np.concatenate([[0.0], fresh])
        top = int(fresh.argmax())
        if fresh[top] > best:
            best, end = float(fresh[top]), top
    return best, end


def _passages(words: Words, items: Items, slack: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, item, first word and end of every passage around enough seeds that lie close together.

    ``slack`` has the words that each item's copy may have more than the item.
    """
    grams, first = ngrams(words, SEED_WORDS)
    low, high = np.searchsorted(items.seeds, grams, "left"), np.searchsorted(items.seeds, grams, "right")
    hit = np.flatnonzero(high > low)
    rows = np.searchsorted(words.offsets, first[hit], "right") - 1
    sums = np.r_[0, np.cumsum(high[hit] - low[hit])]
    lengths = np.array([len(w) for w in items.words])
    k = 0
    while k < len(hit):
        # As many whole rows as have HITS seeds together, at least one.
        last = np.searchsorted(sums, sums[k] + HITS, "right") - 1
        last = len(hit) if last >= len(hit) else max(np.searchsorted(rows, rows[last]), np.searchsorted(rows, rows[k], "right"))
        part, times = hit[k:last], np.diff(sums[k:last + 1])
        seed = np.repeat(low[part] - (sums[k:last] - sums[k]), times) + np.arange(times.sum())
        row, item, begin = np.repeat(rows[k:last], times), items.item[seed], np.repeat(first[part], times) - items.place[seed]
        order = np.lexsort((begin, item, row))
        row, item, begin = row[order], item[order], begin[order]
        new = np.r_[True, (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(begin) > lengths[item[1:]])]
        head, tail = np.flatnonzero(new), np.flatnonzero(np.r_[new[1:], True])
        enough = tail - head + 1 >= items.hits[item[head]]
        head, tail = head[enough], tail[enough]
        row, item = row[head], item[head]
        yield (row, item, np.maximum(words.offsets[row], begin[head] - slack[item]),
               np.minimum(words.offsets[row + 1], begin[tail] + lengths[item] + slack[item]))
        k = last


def _search(items: Items, kind: pa.DataType):
    """A function from a text column to the leaks in each text."""
    keys = pa.array(items.ids)
    known = np.unique(np.concatenate(items.words))
    codes = [np.searchsorted(known, words) for words in items.words]
    least = items.least.tolist()
    slack = np.array([int(max(len(words) - need, 0) / GAP) for words, need in zip(items.words, least)])

    def run(texts: pa.Array) -> pa.Array:
        reader, leaks = WordReader(lower=True), []
        held = np.zeros(len(known) + 1, bool)
        for words in reader.chunks(texts):
            code = np.searchsorted(known, words.hashes)
            code[known[np.minimum(code, len(known) - 1)] != words.hashes] = len(known)
            found: list[dict] = [{} for _ in range(words.n_rows)]
            for passages in _passages(words, items, slack):
                for r, i, a, b in zip(*(column.tolist() for column in passages)):
                    held[code[a:b]] = True
                    equal = np.count_nonzero(held[codes[i]])
                    held[code[a:b]] = False
                    if equal < least[i]:
                        continue
                    score, end = align(items.words[i], words.hashes[a:b])
                    if score >= least[i] and score / len(codes[i]) > found[r].get(i, (0, 0))[0]:
                        found[r][i] = (score / len(codes[i]), int(a + end - words.offsets[r]))
            leaks.extend([[{"item": keys[i].as_py(), "score": s, "last_word": e} for i, (s, e) in sorted(f.items())] for f in found])
        return pa.array(leaks, kind)

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
               least_score: float = 0.5, into: str = "leaks", block_bytes: int = 4 << 20) -> DataFrame:
    """Add an array of (item, score, last_word), one entry for each test item found in the text.

    ``score`` is 1 for an exact copy. ``last_word`` is the place of the passage's last word in the text,
    from 0. A-Z are lower-cased. Null and empty texts hold no items. Null items and those of fewer
    than three words are never found. A column named like ``into`` is replaced. For each ``block_bytes`` of
    test items the texts are read twice: at once, to count the items' word pairs, and to search for them.
    """
    leak = StructType([StructField("item", benchmark.schema[item_key].dataType), StructField("score", DoubleType()), StructField("last_word", LongType())])
    kind = to_arrow_type(ArrayType(leak))
    found = []
    for items in _blocks(benchmark, item_key, item_text, least_score, block_bytes):
        if len(items.seeds):
            search = F.arrow_udf(_search(_rare(items, _times(docs, text, items.seeds)), kind), ArrayType(leak))
            found.append(search(F.col(text).cast("string")))
    return docs.withColumn(into, F.concat(*found) if found else F.array().cast(ArrayType(leak)))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test item found in a document, with its score; documents without one have no row."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.inline("leaks"))
    return found.withColumnRenamed("item", "item_id")
