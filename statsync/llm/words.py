"""Words, their hashes and word n-grams of Arrow text columns, computed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. All six are single bytes in UTF-8, so the work is done on the bytes
of a whole column chunk at once and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
#: Bytes of text that are hashed at once; one longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20


@dataclass
class Words:
    """The words of rows ``first_row`` up to ``first_row + n_rows`` of a column.

    ``begin`` and ``end`` are byte positions in ``data``. The words of row ``r`` of the chunk
    are those from ``offsets[r]`` up to ``offsets[r + 1]``.
    """

    first_row: int
    n_rows: int
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordReader:
    """Splits text columns into hashed words; keeps its tables between chunks."""

    def __init__(self, lower: bool = False):
        codes = np.arange(256, dtype=np.uint8)
        if lower:
            codes[65:91] += 32
        self.fold = codes if lower else None
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.is_gap = np.isin(np.arange(256), list(SEPARATORS))
        self.base = 0xD6E8FEB86659FD93
        self.inverse = pow(self.base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def chunks(self, texts: pa.Array) -> Iterator[Words]:
        """The words of every row, in chunks of whole rows; a null text has no words."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
            yield self._words(data[ends[row]:ends[last]], ends[row:last + 1] - ends[row], row)
            row = last

    def _words(self, data: np.ndarray, rows: np.ndarray, first_row: int) -> Words:
        n = len(data)
        if self.fold is not None:
            data = self.fold[data]
        if n + 1 > len(self.up):
            self.up, self.down = _powers(n + 1, self.base), _powers(n + 1, self.inverse)
        word = ~self.is_gap[data]
        # A word begins where a gap or another row ends, and ends where one of them begins.
        edge = np.zeros(n + 1, bool)
        edge[rows] = True
        before = np.ones(n, bool)
        before[1:] = ~word[:-1]
        begin = np.flatnonzero(word & (before | edge[:n]))
        after = np.ones(n, bool)
        after[:-1] = ~word[1:]
        end = np.flatnonzero(word & (after | edge[1:])) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * self.down[begin])
        return Words(first_row, len(rows) - 1, data, begin, end, np.searchsorted(begin, rows), hashes)


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, whether or not they lie inside one row."""
    total = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k in range(n if len(total) else 0):
        total = total * np.uint64(0x9FB21C651E98DF25) + hashes[k:k + len(total)]
    return mix(total)


def whole_runs(words: Words, n: int) -> np.ndarray:
    """Index of the first word of every run of ``n`` words that lies inside one row."""
    row = np.repeat(np.arange(words.n_rows), np.diff(words.offsets))
    return np.flatnonzero(row[:max(len(row) - n + 1, 0)] == row[n - 1:])


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one row, and the index of each run's first word."""
    first = whole_runs(words, n)
    return rolling(words.hashes, n)[first], first


def text_chunks(column: pa.Array, size: int) -> Iterator[list[str]]:
    """Lists of texts of about ``size`` code points together; null texts as empty ones."""
    part, held = [], 0
    for value in column:
        text = value.as_py() or ""
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part
