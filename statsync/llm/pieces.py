"""Split texts into the pieces of a SentencePiece vocabulary, and join pieces to texts again.

All pieces that fit a text form a lattice. A forward Viterbi pass gives the best score of every
prefix. These scores are an exact estimate of what is still missing for an A* search from
the end of the text, so it meets the segmentations in order of their score, best first.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.llm.words import text_chunks
from statsync.sources.tables import read_table

SPACE = "▁"
#: Pieces that remember their segmentation in a task.
CACHE = 1 << 19
#: Code points of text whose ids are held at once; one longer text is encoded alone.
CHUNK = 1 << 20


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; ``byte_ids`` spell what no piece covers.

    The sum of scores judges a segmentation; a byte costs ``byte_score``.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    byte_score: float


def read_vocabulary(model_file: str, ranked: bool = True) -> Vocabulary:
    """Read a SentencePiece model that has a piece for each byte.

    The scores of a ``ranked`` (BPE) model only order its pieces. Zipf's law turns the rank
    into a log probability. Those of a unigram model are log probabilities already.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids = {}, {}
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            byte_ids[int(piece[1:-1], 16)] = number
        elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
            score = model.get_score(number)
            pieces[piece] = (number, -math.log(2 - score) if ranked else score)
    if len(byte_ids) < 256:
        raise ValueError(f"{model_file} has no piece for some bytes")
    return Vocabulary(pieces, [byte_ids[b] for b in range(256)], min(s for _, s in pieces.values()) - 1)


class Joiner:
    """Decodes ids of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        size = 1 + max([*vocabulary.byte_ids, *(number for number, _ in vocabulary.pieces.values())])
        self.values = [b""] * size
        for piece, (number, _) in vocabulary.pieces.items():
            self.values[number] = piece.replace(SPACE, " ").encode("utf-8", "surrogatepass")
        for byte, number in enumerate(vocabulary.byte_ids):
            self.values[number] = bytes([byte])

    def spell(self, ids: Iterable[int]) -> bytes:
        """The bytes that some ids stand for, wherever they stand in a text."""
        return b"".join(map(self.values.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded as ``ids``. Bytes that form no character are replaced."""
        return self.spell(ids)[1:].decode("utf-8", "replace")


class _Solved(dict):
    """What was found for each part; solves what it hasn't met and forgets all when full."""

    def __init__(self, solve):
        super().__init__()
        self.solve = solve

    def __missing__(self, part):
        if len(self) >= CACHE:
            self.clear()
        found = self[part] = self.solve(part)
        return found


class Segmenter:
    """Encodes texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.joiner = Joiner(vocabulary)
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), number, score))
        self.automaton.make_automaton()
        self.single = {piece for piece in vocabulary.pieces if len(piece) == 1}
        # No piece reaches over a cut between another character and a space, or over a line
        # feed, if the vocabulary has none that does. Parts between cuts are solved by themselves.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in vocabulary.pieces)
        # The same goes for a letter and a punctuation mark that never follow each other in a piece.
        letters = "A-Za-zÀ-ÖØ-öø-ÿ"
        tied = {mark for piece in vocabulary.pieces for mark in re.findall(f"[{letters}]([^{letters}])", piece)}
        marks = re.escape("".join(mark for mark in punctuation if mark not in tied)) or "\n"
        self.parts = re.compile("(?s).+" if crossing else f"{SPACE}*[{letters}]++(?=[{marks}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        # Ids of parts are held as the bytes of 32-bit numbers, so those of a text are joined without touching each.
        self.solved = _Solved(lambda part: self._packed(self._best(part)))
        self.margins = _Solved(lambda part: (*(found := self._margin(part))[:2], *self._packed(found[2])))
        self.ranked = _Solved(lambda key: [(score, *self._packed(ids)) for score, ids in self.lattice_best(*key)])
        self.mark = self._packed(self._spelled(SPACE)[1])

    def _packed(self, ids: Iterable[int]) -> tuple[bytes, bytes]:
        """The bytes of some ids, and what they decode to."""
        return array("i", ids).tobytes(), self.joiner.spell(ids)

    def _lattice(self, part: str) -> tuple[list[float], list[list[tuple]]]:
        """The best score of every prefix, and the pieces (length, id, score) that end at its end."""
        ending: list[list] = [[] for _ in range(len(part) + 1)]
        for last, arc in self.automaton.iter(part):
            ending[last + 1].append(arc)
        best = [0.0] * len(ending)
        for end in range(1, len(ending)):
            if part[end - 1] not in self.single:
                ending[end].append(self._spelled(part[end - 1]))
            best[end] = max([best[end - length] + score for length, _, score in ending[end]])
        return best, ending

    def _spelled(self, letter: str) -> tuple[int, tuple[int, ...], float]:
        spelled = letter.encode("utf-8", "surrogatepass")
        return 1, tuple(self.vocabulary.byte_ids[b] for b in spelled), self.vocabulary.byte_score * len(spelled)

    def _best(self, part: str) -> Iterable[int]:
        """The best segmentation alone: the search then never leaves the path that the forward pass found."""
        if not self.single.issuperset(part):
            return self.lattice_best(part, 1)[0][1]
        # Scores are held by last character; that of nothing stands at the end, where -1 finds it.
        best, into = [-math.inf] * len(part) + [0.0], [None] * len(part)
        for last, arc in self.automaton.iter(part):
            score = best[last - arc[0]] + arc[2]
            if score > best[last]:
                best[last], into[last] = score, arc
        return self._back(into)

    def _back(self, into: list[tuple]) -> list[int]:
        """The ids of the pieces that lead to the end of a part."""
        ids, last = [], len(into) - 1
        while last >= 0:
            length, number, _ = into[last]
            ids.append(number)
            last -= length
        ids.reverse()
        return ids

    def _margin(self, part: str) -> tuple[float, float, Iterable[int]]:
        """Score of the best segmentation, what the second best loses to it (infinite if there is none), and the best one's ids."""
        if not self.single.issuperset(part):
            (score, ids), *others = self.lattice_best(part, 2)
            return score, score - others[0][0] if others else math.inf, ids
        size = len(part)
        best, second, into = [-math.inf] * size + [0.0], [-math.inf] * (size + 1), [None] * size
        for last, arc in self.automaton.iter(part):
            length, _, gain = arc
            score, top = best[last - length] + gain, best[last]
            if score > top:
                other = second[last - length] + gain
                second[last] = other if other > top else top
                best[last], into[last] = score, arc
            elif score > second[last]:
                second[last] = score
        return best[size - 1], best[size - 1] - second[size - 1], self._back(into)

    def lattice_best(self, part: str, count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``count`` best segmentations of a part as (score, ids), best first."""
        best, ending = self._lattice(part)
        found, order = [], 0
        # No segmentation needs more than ``count`` ways to the end of the part from any place. Of equally
        # good ones, that nearest to the start goes on first. So ties, as in a run of one letter, cost no more.
        visits = [0] * len(ending)
        queue = [(-best[-1], len(part), 0, 0.0, None)]
        while queue and len(found) < count:
            total, end, _, behind, path = heapq.heappop(queue)
            if not end:
                ids: list[int] = []
                while path:
                    ids.extend(path[0] if isinstance(path[0], tuple) else (path[0],))
                    path = path[1]
                found.append((-total, tuple(ids)))
                continue
            if visits[end] == count:
                continue
            visits[end] += 1
            for length, number, score in ending[end]:
                order += 1
                heapq.heappush(queue, (-(best[end - length] + score + behind), end - length, order, score + behind, (number, path)))
        return found

    def _stretches(self, text: str):
        """The parts of a text, None for a space mark that is part of the text itself.

        Such a mark is spelled in bytes, so it isn't taken for a space.
        """
        if text:
            first, *more = f" {text}".split(SPACE)
            yield self.parts.findall(first.replace(" ", SPACE))
            for stretch in more:
                yield None
                yield self.parts.findall(stretch.replace(" ", SPACE))

    def packed(self, text: str) -> tuple[bytes, bytes]:
        """The best segmentation of a text as the bytes of its ids, and what these decode to."""
        found: list[tuple[bytes, bytes]] = []
        for parts in self._stretches(text):
            found.extend((self.mark,) if parts is None else map(self.solved.__getitem__, parts))
        ids, spelled = zip(*found) if found else ((), ())
        return b"".join(ids), b"".join(spelled)[1:]

    def encode(self, text: str) -> list[int]:
        """The ids of the best segmentation of a text."""
        return unpacked(self.packed(text)[0])

    def packed_best(self, text: str, count: int) -> list[tuple[float, bytes, bytes]]:
        """The ``count`` best segmentations as (score, bytes of the ids, what they decode to), best first."""
        parts, found = [], []
        for stretch in self._stretches(text):
            if stretch is None:
                parts.append(SPACE)
                found.append((self._spelled(SPACE)[2], math.inf, *self.mark))
            else:
                parts.extend(stretch)
                found.extend(map(self.margins.__getitem__, stretch))
        scores, losses, ids, spelled = zip(*found) if found else ((), (), (), ())
        # A segmentation of rank r leaves the best one in fewer than r parts, and only in those
        # whose second best costs least.
        least = np.argsort(np.array(losses), kind="stable")[:count - 1].tolist()
        loose = [k for k in least if losses[k] < math.inf]
        options = {k: self.ranked[parts[k], count] for k in loose}
        ranked = [(0.0, ())]
        for k in loose:
            # What joins rank i so far with rank j of the part has (i + 1) * (j + 1) - 1 others before it.
            ranked = heapq.nsmallest(count, [
                (loss + options[k][0][0] - options[k][j][0], (*changes, (k, j)) if j else changes)
                for i, (loss, changes) in enumerate(ranked) for j in range(min(len(options[k]), count // (i + 1)))])
        top, whole, out = math.fsum(scores), b"".join(spelled)[1:], []
        changed, reads = list(ids), list(spelled)
        for loss, changes in ranked:
            for k, j in changes:
                changed[k], reads[k] = options[k][j][1:]
            same = all(reads[k] == spelled[k] for k, _ in changes)
            out.append((top - loss, b"".join(changed), whole if same else b"".join(reads)[1:]))
            for k, _ in changes:
                changed[k], reads[k] = ids[k], spelled[k]
        return out

    def n_best(self, text: str, count: int) -> list[tuple[float, list[int]]]:
        """The ``count`` best segmentations of a text as (score, ids), best first; fewer if it has no more."""
        return [(score, unpacked(ids)) for score, ids, _ in self.packed_best(text, count)]


def unpacked(ids: bytes) -> list[int]:
    return array("i", ids).tolist()


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the ids of the best segmentation of each text, an empty array for null and empty texts.

    ``restored`` is added too: whether the ids decode to exactly the text. It is found where the
    text is encoded, so the ids needn't travel to another Python worker. Columns named
    ``restored`` or like ``into`` are replaced.
    """
    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        for column in batches:
            for texts in text_chunks(column, CHUNK):
                found = [segmenter.packed(text) for text in texts]
                restored = [spelled == text.encode("utf-8", "surrogatepass") for (_, spelled), text in zip(found, texts)]
                yield pa.StructArray.from_arrays([_lists([ids for ids, _ in found]), pa.array(restored, pa.bool_())], ["ids", "restored"])

    names = [c for c in docs.columns if c not in (into, "restored")]
    found = docs.select(F.struct(*docs.columns).alias("row"), encode(F.col(text).cast("string")).alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in names], F.col("found.ids").alias(into), "found.restored")


def segment_texts(docs: DataFrame, vocabulary: Vocabulary, count: int, text: str = "text", into: str = "segmentations") -> DataFrame:
    """Add the ``count`` best segmentations of each text as an array of (score, ids), best first.

    Made for subword regularisation, where training draws from several segmentations. Null and
    empty texts have one, without ids. ``restored`` is added too: whether the ids of every
    segmentation decode to exactly the text. Columns named ``restored`` or like ``into`` are replaced.
    """
    @F.arrow_udf("struct<found:array<struct<score:double,ids:array<int>>>,restored:boolean>")
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        for column in batches:
            for texts in text_chunks(column, max(CHUNK // count, 1)):
                found = [segmenter.packed_best(value, count) for value in texts]
                restored = [{spelled for _, _, spelled in ranked} == {value.encode("utf-8", "surrogatepass")} for ranked, value in zip(found, texts)]
                every = [one for ranked in found for one in ranked]
                pairs = pa.StructArray.from_arrays([pa.array([score for score, _, _ in every], pa.float64()), _lists([ids for _, ids, _ in every])], ["score", "ids"])
                ends = pa.array(accumulate(map(len, found), initial=0), pa.int32())
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pairs), pa.array(restored, pa.bool_())], ["found", "restored"])

    names = [c for c in docs.columns if c not in (into, "restored")]
    found = docs.select(F.struct(*docs.columns).alias("row"), segment(F.col(text).cast("string")).alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in names], F.col("found.found").alias(into), F.col("found.restored").alias("restored"))


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text that each array of ids stands for; null arrays give an empty text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        joiner = Joiner(vocabulary)
        for arrays in batches:
            yield pa.array([joiner.decode(value.values.to_pylist() if value.is_valid else []) for value in arrays], pa.string())

    return docs.withColumn(into, decode(ids))


def _lists(rows: list[bytes]) -> pa.Array:
    """Arrays of ids from their bytes."""
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))]))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None, count: int = 4) -> DataFrame:
    """The ``count`` best segmentations of every document, and whether they decode to exactly its text.

    ``ids`` are those of the best one, ``n_pieces`` is their number. The model is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless another file is given.
    """
    vocabulary = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = segment_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary, count)
    best = F.col("segmentations")[0]["ids"]
    return found.select("doc_id", F.size(best).alias("n_pieces"), best.alias("ids"), "restored", "segmentations")
