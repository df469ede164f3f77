"""Language recommendations: quality on held-out respondents, and no leaks."""

from __future__ import annotations

from pyspark.sql import functions as F

from canvass.operators.current import current_rows
from canvass.plans import recommendations
from canvass.sources import tables
from tests.conftest import data_dir


def _responses(spark):
    return tables.responses(spark, data_dir("sf0.01"))


def _answers(spark, cells):
    """Made-up respondents, numbered from 1, with (used, wanted) language cells."""
    names = _responses(spark).columns
    rows = spark.createDataFrame([(i + 1, *cell) for i, cell in enumerate(cells)], "response_id long, u string, w string")
    other = {recommendations.USED: F.col("u"), recommendations.WANTED: F.col("w"), "response_id": F.col("response_id")}
    times = {c: F.lit("2026-06-01").cast("timestamp") for c in ("submitted_at", "loaded_at")}
    return rows.select(*[{**other, **times}.get(c, F.lit(None).cast("string")).alias(c) for c in names])


def test_recommendations_beat_the_most_wanted_languages(spark):
    responses = _responses(spark)
    found, _, quality = recommendations.recommend_languages(responses)
    assert quality["held_out"] >= 1.03 * quality["most_wanted"] > 0
    rows = found.groupBy("response_id").agg(
        F.count("*").alias("n"), F.count_distinct("language").alias("different"), F.sum("rank").alias("ranks"),
        F.collect_list("language").alias("languages"),
    )
    assert rows.count() == current_rows(responses).count()
    assert rows.filter("n <> 5 or different <> 5 or ranks <> 15").isEmpty()
    used = recommendations.language_taste(responses).join(rows, "response_id")
    assert used.filter(F.arrays_overlap("used", "languages")).isEmpty()


def test_held_out_wishes_change_nothing(spark):
    responses = _responses(spark)
    hidden = responses
    for c in (recommendations.WANTED, "language_admired"):
        hidden = hidden.withColumn(c, F.when(F.col("response_id") % 5 == 0, "Nonsense").otherwise(F.col(c)))
    before, after = (recommendations.recommend_languages(r)[0] for r in (responses, hidden))
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_respondents_who_use_nearly_everything_get_fewer(spark):
    cells = [("A;B", "C"), ("A", "C; D;"), (None, "B"), ("A;B;C", "NA"), ("A;B;C;D", "A"), ("NA", "E")]
    found, model, quality = recommendations.recommend_languages(_answers(spark, cells))
    assert model.signs == ["everyone", *(f"{recommendations.USED}={x}" for x in "ABC")]
    assert model.languages == ["B", "C", "D", "E"] and quality["held_out"] is None
    lists = {}
    for r in found.orderBy("response_id", "rank").collect():
        lists.setdefault(r.response_id, []).append(r.language)
    assert {i: sorted(x) for i, x in lists.items()} == {1: ["C", "D", "E"], 2: ["B", "C", "D", "E"], 3: ["B", "C", "D", "E"], 4: ["D", "E"], 5: ["E"], 6: ["B", "C", "D", "E"]}


def test_nobody_wants_a_language(spark):
    found, model, quality = recommendations.recommend_languages(_answers(spark, [("A", None), ("B", "NA")]))
    assert found.isEmpty() and model.languages == [] and set(quality.values()) == {None}
