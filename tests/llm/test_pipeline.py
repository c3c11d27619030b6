"""Each stage of the corpus pipeline on small made-up documents with columns that operators use too."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.rows import edited, prose

CLASHING = {"score": 0.5, "lang_pred": "xx", "leaks": "none", "component_id": 7, "spans": "s", "path": None}
ITEM = "which seven bridges cross the copper river between the old ledger house and the quiet green paper mill under the hill"
GERMAN = "der fluss und die brücke über das stille wasser mit einem grünen boot unter dem hohen haus "


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    base = prose(1, 150)
    # The address is made up for this test.
    texts = {1: base, 2: edited(base, 3, 2), 3: base, 4: prose(4, 80), 5: f"{prose(5, 40)} {ITEM} {prose(6, 40)}", 6: "Mail me at a.b@example.org today.", 7: None,
             8: "", 9: "12 34", 10: GERMAN * 3, 11: GERMAN * 4 + "und", 12: prose(8, 90)}
    rows = [(k, text, None if k in (4, 10) else "de" if k == 11 else "en", "s", len(text or ""), *CLASHING.values()) for k, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, leaks string, component_id int, spans string, path string"
    docs = spark.createDataFrame(rows, columns).repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, docs


def kept(spark, given, stage):
    folder, docs = given
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = {row.doc_id: row for row in found.collect()}
    assert all([row[name] for name in CLASHING] == list(CLASHING.values()) for row in rows.values())
    return rows


def test_language_stage(spark, given):
    rows = kept(spark, given, corpus_pipeline.identified)
    assert set(rows) == {1, 2, 3, 4, 5, 6, 10, 11, 12}
    assert (rows[4].lang, rows[10].lang, rows[11].lang) == ("en", "de", "de")


def test_near_copies_stage(spark, given):
    assert set(kept(spark, given, corpus_pipeline.without_near_copies)) == {1, 4, 5, 6, 7, 8, 9, 10, 12}


def test_benchmark_stage(spark, given):
    assert set(kept(spark, given, corpus_pipeline.without_test_items)) == set(range(1, 13)) - {5}


def test_personal_data_stage(spark, given):
    rows = kept(spark, given, corpus_pipeline.without_personal_data)
    assert len(rows) == 12 and rows[6].text == "Mail me at [EMAIL] today." and rows[6].n_chars == len(rows[6].text) and rows[7].text is None


def test_whole_pipeline(spark, given):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, given[0]).collect()}
    assert set(rows) == {1, 4, 6, 10, 12}
    assert all(row.restored and len(row.ids) > 3 and row.score == 0.5 and row.leaks == "none" for row in rows.values())
