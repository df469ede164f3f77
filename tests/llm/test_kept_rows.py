"""Steps that keep or drop whole rows, also where ids are null or repeated."""

import os

from canvass.llm import decontamination, jaccard_join, language_id

ITEM = "The quick brown fox jumps over the lazy dog while the band plays on in the town square."


def _kept(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_rows_in_a_language_stay_once(documents):
    model = language_id.fit_languages(documents([(1, "plain words")]).selectExpr("doc_id", "text", "'en' as lang"))
    docs = documents([(1, "some words"), (1, "some words"), (None, "more words"), (2, None), (3, "12 34"), (4, "")])
    kept = language_id.keep_known_languages(docs, model)
    assert kept.columns == docs.columns and {r.lang for r in kept.collect()} == {"en"}
    assert _kept(kept) == [(0, "more words"), (1, "some words"), (1, "some words")]
    assert language_id.keep_known_languages(docs.limit(0), model).isEmpty()


def test_long_texts_in_no_learned_language_go(spark, documents):
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.fit_languages(stored)
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. "
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. "
    english = "All human beings are born free and equal in dignity and rights. "
    french = "Tous les êtres humains naissent libres et égaux en dignité et en droits. "
    docs = documents([(1, polish * 9), (2, russian * 9), (3, "人人生而自由,在尊严和权利上一律平等。" * 9), (4, english * 9), (5, french * 9), (6, polish)])
    kept = language_id.keep_known_languages(docs, model)
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6}
    assert language_id.keep_known_languages(stored, model).count() == stored.count()


def test_only_rows_with_a_benchmark_item_go(spark, documents):
    items = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    docs = documents([(1, "clean"), (1, ITEM), (None, f"x {ITEM}"), (None, "also clean"), (2, None)])
    assert _kept(decontamination.drop_contaminated(docs, items)) == [(0, "also clean"), (1, "clean"), (2, "")]


def test_near_duplicates_without_an_id(documents):
    docs = documents([(None, ITEM), (5, ITEM), (7, ITEM), (None, "alone"), (6, ""), (None, None)])
    assert _kept(jaccard_join.keep_one_of_each(docs)) == [(0, ""), (0, ITEM), (0, "alone"), (5, ITEM), (6, "")]
