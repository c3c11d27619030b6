"""Operators on documents against plain Python versions that compare everything with everything."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from statsync.llm import decontamination, jaccard_join, language_id, licenses, passages, personal_data, pieces, quality_rules, sharding
from tests.llm.rows import WORD, documents, edited, prose

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "src") for row in documents()], SCHEMA + ", source string").repartition(3).cache()


@pytest.mark.parametrize("words,percent,tile", [(3, 90, 1 << 20), (5, 80, 300)])
def test_similarity_join_finds_every_link(docs, words, percent, tile):
    sets = {}
    for key, text in documents():
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)} if len(found) >= words else {tuple(found)} - {()}
    links = {a: {b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])} for a in sets}

    def reached(key):
        seen, todo = {key}, [key]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    rows = jaccard_join.jaccard_join(docs, like=jaccard_join.Similarity(words, percent), tile_grams=tile).collect()
    assert {tuple(r) for r in rows} == {(k, len(sets[k]), reached(k), len(links[k])) for k in sets}


def test_repeated_windows_are_removed(docs):
    texts = {key: WORD.findall(text or "") for key, text in documents()}
    first: dict = {}
    for key in sorted(texts):
        for i in range(len(texts[key]) - 12):
            first.setdefault(tuple(texts[key][i:i + 13]), key)
    expected = set()
    for key, words in texts.items():
        gone = {k for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < key for k in range(i, i + 13)}
        expected.add((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert {tuple(r) for r in passages.remove_repeats(docs).collect()} == expected


def test_quality_counts(docs):
    for row in quality_rules.measure_text(docs).collect():
        text = dict(documents())[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        times = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {k for i in range(len(words) - 4) if times[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))


def test_shards_hold_every_row_once(spark, docs, tmp_dir):
    sharding.write_shards(docs, f"{tmp_dir}/shards", shards=4, bucket_bytes=2000)
    rows = spark.read.parquet(f"{tmp_dir}/shards").collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted(documents(), key=lambda r: r[0])
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_personal_data_is_found_and_masked(spark):
    # Addresses and numbers made up for this test.
    texts = ["a@b.co%x@y.zz c@d", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111 +49 (30) 123-4567 .", "4111 1111 1111 1112", "é😀 x@y.z", "9" * 30_000, "GB82 WEST 1234 5698 7654 32", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert found == {0: [("email", 0, 6), ("email", 6, 13)], 1: [("ip", 0, 7), ("ip", 8, 15)], 2: [("card", 0, 19), ("phone", 20, 37)], 3: [], 4: [("email", 3, 8)], 5: [], 6: [("iban", 0, 27)], 7: [], 8: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[0] == "[EMAIL][EMAIL] c@d" and masked[2] == "[CARD] [PHONE] ." and masked[4] == "é😀 [EMAIL]" and masked[7] is None and masked[5] == texts[5]


def test_licences_are_known_by_their_whole_text(spark):
    text = licenses.TEXTS[0][1]
    texts = [f"MIT Licence\n\nCopyright (c) 2020 A. Body\n{text.upper()}", f"{text} more", "x\nReleased under the MIT licence\n(c) 2021 me", None, ""]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA), licenses.known_licenses()).orderBy("doc_id").collect()
    assert [(r.license_id, r.notice_ids) for r in rows] == [("MIT", []), (None, []), (None, ["MIT"]), (None, []), (None, [])]


def test_long_licences_are_known_by_their_whole_text(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    names = ["Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
    texts = [open(os.path.join(folder, f"{name}.txt"), encoding="utf-8").read() for name in names]
    terms = texts[0][:texts[0].index("END OF TERMS AND CONDITIONS") + 27]
    # One paragraph a line, as web pages have it.
    flowing = "\n\n".join(" ".join(part.split()) for part in terms.split("\n\n"))
    rows = [*texts, terms, flowing, texts[0].upper().replace("\n", "\r\n"), texts[0].replace("perpetual", "yearly")]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(rows)), SCHEMA), licenses.known_licenses()).orderBy("doc_id").collect()
    assert [r.license_id for r in found] == [*names, "Apache-2.0", "Apache-2.0", "Apache-2.0", None]


def test_languages_of_held_out_texts(spark):
    english, german = "the thing that they think with this other weather ", "ich nicht auch schon durch eine schöne sache zwischen "
    rows = [(i, (english if i % 2 else german) + prose(i, 3), "en" if i % 2 else "de") for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA + ", lang string")
    profiles = language_id.learn_profiles(df.where("doc_id < 20"))
    assert language_id.identify(df.where("doc_id >= 20"), profiles).where("lang <> lang_pred").count() == 0
    odd = language_id.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], SCHEMA), profiles)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    assert language_id.identify(df, language_id.learn_profiles(df.where("false"))).where("lang_pred <> 'und'").count() == 0


def test_vectors_do_not_depend_on_block_size(monkeypatch):
    texts, codes, vectors = [prose(i, 30) for i in range(5)] + ["", "!"], language_id.letter_codes(), language_id.letter_vectors()
    whole = language_id._bundles(texts, codes, vectors)
    monkeypatch.setattr(language_id, "BOUND", 7)
    assert (language_id._bundles(texts, codes, vectors) == whole).all() and whole[:5].any(axis=1).all()


def test_copied_and_edited_test_items_are_found(spark, docs):
    items = [(i, prose(100 + i, 40)) for i in range(6)] + [(None, "short"), (7, None), (8, "")]
    texts = [(i, f"{prose(200 + i, 50)} {edited(items[i % 6][1], i, i % 5)} {prose(300 + i, 50)}") for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, SCHEMA), benchmark, block_bytes=300)
    assert {(r.doc_id, leak.item) for r in found.collect() for leak in r.leaks} == {(i, i % 6) for i in range(12)}
    assert decontamination.find_leaks(docs, benchmark).where("size(leaks) > 0").count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("false")).where("size(leaks) > 0").count() == 0


@pytest.mark.parametrize("every", [3, 5])
def test_evenly_edited_test_items_are_found(spark, every):
    # Items made up for this test, each with every third or fifth word changed in its copy.
    items = [(i, prose(400 + i, 40)) for i in range(20)]
    copies = [(i, " ".join(f"edit{k}" if k % every == every - 1 else word for k, word in enumerate(text.split(" ")))) for i, text in items]
    texts = [(i, f"{prose(500 + i, 50)} {copy} {prose(600 + i, 50)}") for i, copy in copies]
    found = decontamination.find_leaks(spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, leak.item) for r in found.collect() for leak in r.leaks} == {(i, i) for i, _ in items}


def _alignment(item: list[str], text: list[str]) -> float:
    """Smith-Waterman score: 1 for an equal word, -0.5 for a changed, missing or added one."""
    above, best = [0.0] * (len(text) + 1), 0.0
    for word in item:
        row = [0.0]
        for k, other in enumerate(text):
            row.append(max(0.0, above[k] + (1 if word == other else -0.5), above[k + 1] - 0.5, row[k] - 0.5))
        above, best = row, max(best, *row)
    return best


def test_leaks_are_those_of_a_full_alignment(spark):
    # Items made up for this test. Every item holds the same common words; copies have words changed, left out or added.
    items = [(i, " ".join(f"of the {word}" if k % 4 == 0 else word for k, word in enumerate(prose(700 + i, 8 + 3 * i).split(" ")))) for i in range(12)]
    texts = []
    for i in range(60):
        pick, words = random.Random(i), items[i % 12][1].split(" ")
        for _ in range(i // 4):
            k = pick.randrange(len(words))
            words[k:k + 1] = pick.choice([[f"new{i}"], [], [words[k], f"more{i}"]])
            words = words or ["of"]
        texts.append((i, f"{'of the ' * 20}{prose(800 + i, 30)} {' '.join(words)} {prose(900 + i, 30)}"))
    expected = {}
    for key, text in texts:
        for item, asked in items:
            score = _alignment(asked.split(" "), text.split(" "))
            if score >= max(0.5 * len(asked.split(" ")), 3):
                expected[key, item] = score / len(asked.split(" "))
    found = decontamination.find_leaks(spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, leak.item): leak.score for r in found.collect() for leak in r.leaks} == pytest.approx(expected)
    assert 30 < len(expected) < 100


def test_pieces_restore_the_text_and_come_best_first(docs):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_texts(docs, vocabulary)
    assert pieces.decode_ids(encoded, vocabulary, into="again").where("again <> coalesce(text, '')").count() == 0

    segmenter = pieces.Segmenter(vocabulary)

    def every(text):
        if not text:
            return [(0.0, ())]
        return [(score + more, (number, *ids)) for k in range(1, len(text) + 1) if text[:k] in vocabulary.pieces
                for number, score in [vocabulary.pieces[text[:k]]] for more, ids in every(text[k:])]

    for text in ("the stone", "weather", "a  b", "rivers, no"):
        best = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:9]
        assert [round(s, 9) for s, _ in segmenter.n_best(text, 9)] == [round(s, 9) for s, _ in best]
        assert segmenter.n_best(text, 1)[0][1] == segmenter.encode(text)


def test_every_document_has_its_best_segmentations(spark, sf_small):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    segmenter = pieces.Segmenter(vocabulary)
    rows = pieces.document_pieces(spark, sf_small, count=3).join(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text"), "doc_id").collect()
    assert rows
    for row in rows:
        assert [(s.score, s.ids) for s in row.segmentations] == segmenter.n_best(row.text or "", 3)
        assert row.ids == row.segmentations[0].ids == segmenter.encode(row.text or "") and row.n_pieces == len(row.ids) and row.restored
        assert len({tuple(s.ids) for s in row.segmentations}) == (3 if row.text else 1)


@pytest.mark.parametrize("text", ["x" * 40_000, "-" * 40_000, "a b " * 20_000, "the" * 20_000])
def test_long_runs_have_their_segmentations(text):
    segmenter = pieces.Segmenter(pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    found = segmenter.n_best(text, 4)
    assert len({tuple(ids) for _, ids in found}) == 4 and [score for score, _ in found] == sorted((score for score, _ in found), reverse=True)
    assert {segmenter.joiner.decode(ids) for _, ids in found} == {text}
