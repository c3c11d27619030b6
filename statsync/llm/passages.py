"""Remove passages that stood in an earlier document already, word for word.

A window of 13 words is a repeat if some document with a smaller key has it too. Windows are
far too many to compare one by one, so the work goes in three steps:

1. Each window is marked by the smallest hash among its short word runs. Equal windows have
   equal marks, and neighbours mostly share one. Marks that stand in several documents may
   belong to a recurring passage; all others are done with.
2. The text around recurring marks is brought together by mark. There recurring windows are
   confirmed word by word and compiled into Aho-Corasick automata, one for each shard of
   marks, and the gathered text is streamed through them to locate every occurrence.
3. The places found are taken out of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.llm.words import WordReader, Words, mix, rolling, whole_runs
from statsync.sources.tables import read_table

WINDOW = 13
#: Words in the runs that mark a window. Longer runs recur less by chance, but then fewer
#: neighbouring windows share a mark, and more text is gathered around the marks.
RUN = 4
#: Stretches of text in one automaton, save that those of one mark stay together.
SHARD = 20_000


def _marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark, first window and last window of each stretch of neighbouring windows with one mark."""
    first = whole_runs(words, WINDOW)
    if not len(first):
        return np.zeros(0, np.uint64), first, first
    low, covered = rolling(words.hashes, RUN), 1
    while covered < WINDOW - RUN + 1:
        step = min(covered, WINDOW - RUN + 1 - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    low = low[first]
    new = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (np.diff(first) != 1)])
    return low[new], first[new], first[np.r_[new[1:], len(first)] - 1]


def _mark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (group, mark, key, again) for the marks of each document.

    Of several documents in a batch with one mark, only the first is grouped by the mark. The
    others are known to repeat it and are grouped by a number of their own, so that a
    passage in very many documents doesn't gather in one task.
    """
    reader = WordReader()
    for batch in batches:
        keys, marks, owners = batch.column(0).to_numpy(), [], []
        for words in reader.chunks(batch.column(1)):
            mark, first, _ = _marks(words)
            marks.append(mark)
            owners.append(keys[words.first_row + np.searchsorted(words.offsets, first, "right") - 1])
        if not marks:
            continue
        mark, owner = np.concatenate(marks), np.concatenate(owners)
        order = np.lexsort((owner, mark))
        mark, owner = mark[order], owner[order]
        same = mark[1:] == mark[:-1]
        keep = np.r_[True, ~same | (owner[1:] != owner[:-1])] if len(mark) else np.zeros(0, bool)
        mark, owner = mark[keep], owner[keep]
        later = np.r_[False, mark[1:] == mark[:-1]] if len(mark) else keep
        again = later | np.r_[later[1:], False] if len(mark) else keep
        group = np.where(later, mix(mark ^ mix(owner.astype(np.uint64))), mark)
        for a in range(0, len(mark), 100_000):
            part = slice(a, a + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(group[part].view(np.int64)), pa.array(mark[part].view(np.int64)), pa.array(owner[part]), pa.array(again[part])], ["group", "mark", "key", "again"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each recurring mark, once for each batch, with the documents and places that have it."""
    reader = WordReader()
    for batch in batches:
        keys = batch.column("key").to_numpy()
        recurring = np.unique(batch.column("marks").flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)
        recurring.sort()
        found: dict[tuple[int, bytes], tuple[list, list]] = {}
        for words in reader.chunks(batch.column("text")):
            mark, first, last = _marks(words)
            at = np.minimum(np.searchsorted(recurring, mark), len(recurring) - 1)
            hit = np.flatnonzero(recurring[at] == mark)
            row = np.searchsorted(words.offsets, first[hit], "right") - 1
            begin, end, data = words.begin[first[hit]], words.end[last[hit] + WINDOW - 1], words.data.tobytes()
            places = first[hit] - words.offsets[row]
            for m, a, b, key, place in zip(mark[hit].view(np.int64).tolist(), begin.tolist(), end.tolist(), keys[words.first_row + row].tolist(), places.tolist()):
                owners, starts = found.setdefault((m, data[a:b]), ([], []))
                owners.append(key)
                starts.append(place)
        rows = list(found.items())
        for a in range(0, len(rows), 20_000):
            part = rows[a:a + 20_000]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0][0] for r in part], pa.int64()), pa.array([r[0][1] for r in part], pa.binary()),
                pa.array([r[1][0] for r in part], pa.list_(pa.int64())), pa.array([r[1][1] for r in part], pa.list_(pa.int32()))], ["mark", "words", "keys", "places"])


def locate_repeats(stretches: list[tuple[bytes, list[int], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Key, first word and end of every repeated place in stretches of (text, keys, places).

    Windows that stand in two documents or more are compiled into an automaton over word
    numbers. Every stretch is streamed through it, and each window found is a repeat in all
    documents but the first that has it.
    """
    import ahocorasick

    numbers: dict[bytes, int] = {}
    lines, earliest = [], {}
    for text, keys, _ in stretches:
        line = tuple([numbers.setdefault(word, len(numbers)) for word in text.split()])
        lines.append(line)
        low, high = min(keys), max(keys)
        for k in range(len(line) - WINDOW + 1):
            window = line[k:k + WINDOW]
            a, b = earliest.get(window, (low, high))
            earliest[window] = (min(a, low), max(b, high))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, (low, high) in earliest.items():
        if low < high:
            automaton.add_word(window, low)
    if not len(automaton):
        return
    automaton.make_automaton()
    for line, (_, keys, places) in zip(lines, stretches):
        found = list(automaton.iter(line))
        if not found:
            continue
        for key, place in zip(keys, places):
            begin = end = -1
            for last, first_key in found:
                if first_key < key:
                    if last - WINDOW + 1 > end:
                        if end >= 0:
                            yield key, place + begin, place + end
                        begin = last - WINDOW + 1
                    end = last + 1
            if end >= 0:
                yield key, place + begin, place + end


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work on rows sorted by mark in shards of bounded size."""
    def solved(rows):
        found = list(locate_repeats(rows))
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "begin", "end"])

    rows, mark = [], None
    for batch in batches:
        for m, *row in zip(*[column.to_pylist() for column in batch.columns]):
            if m != mark and len(rows) >= SHARD:
                yield solved(rows)
                rows = []
            mark = m
            rows.append(row)
    if rows:
        yield solved(rows)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, places in zip(batch.column("text"), batch.column("places").to_pylist()):
            words = (text.as_py() or "").encode("utf-8").split()
            counts.append(len(words))
            if places:
                stays, at = [], 0
                for place in sorted(places, key=lambda p: p["begin"]):
                    stays.extend(words[at:place["begin"]])
                    at = max(at, place["end"])
                words = stays + words[at:]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["key", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take every repeated 13-word window out of all documents but the first that has it.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one
    space. Null and empty texts have no words. Keys are integers without repeats; rows without
    a key are left out. Windows are judged on the texts as they come.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).where("key is not null")
    marks = source.mapInArrow(_mark_rows, "group long, mark long, key long, again boolean")
    recurring = marks.selectExpr("key", "mark", "again or count(*) over (partition by group) > 1 as again").where("again")
    by_document = recurring.groupBy("key").agg(F.collect_list("mark").alias("marks"))
    around = source.join(by_document.hint("shuffle_hash"), "key").mapInArrow(_stretches, "mark long, words binary, keys array<long>, places array<int>")
    places = around.repartition("mark").sortWithinPartitions("mark").mapInArrow(_locate, "key long, begin long, end long")
    places = places.groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("places"))
    out = source.join(places.hint("shuffle_hash"), "key", "left").mapInArrow(_remove, "key long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words that stay."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
