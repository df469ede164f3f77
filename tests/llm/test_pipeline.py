"""The whole pipeline over a small table. Texts and credentials are made up."""

import os

import numpy as np

import corpus_pipeline

ITEM = "The quick brown fox jumps over the lazy dog while the band plays on in the town square."
LONG = "Every morning the baker opens the door and {} the street with the smell of fresh bread and coffee for all who pass by"


def test_every_stage_takes_effect(spark, tmp_path):
    rows = [
        (1, LONG.format("fills")), (2, LONG.format("fills") + " today"), (3, f"They wrote: {ITEM}"), (4, "12 34 !"), (5, None),
        (6, "my password = abcdefghijklmn and more words"), (7, "a short note about the weather"),
    ]
    table = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 6, 7}
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in found.values())
    masked = spark.createDataFrame([(6, "my [secret] and more words")], "doc_id long, text string")
    assert corpus_pipeline.tokens(spark, masked, "").first().ids_sha256 == found[6].ids_sha256
