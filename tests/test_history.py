"""The history repeats the current rows of any time, and tells what changed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from canvass.operators.current import current_rows
from canvass.operators.history import as_of, respondent_history
from canvass.sources import tables
from canvass.sources.schema import ANSWER_COLUMNS
from tests.conftest import data_dir, data_root


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_repeats_the_current_rows_of_any_time(spark):
    folders = [data_dir("sf0.01"), os.path.join(data_root(), "odd")]
    for folder in filter(os.path.isdir, folders):
        responses = tables.responses(spark, folder)
        history = respondent_history(responses).checkpoint()
        again = responses.groupBy("response_id").agg(F.count_distinct("loaded_at").alias("n"), F.max("loaded_at").alias("last")).filter("n > 1")
        times = [r.last for r in again.orderBy("response_id").limit(2).collect()]
        times += responses.agg(F.min("loaded_at"), F.percentile_approx("loaded_at", 0.5), F.max("loaded_at")).first()
        for time in times:
            assert _same(as_of(history, F.lit(time)), current_rows(responses.filter(F.col("loaded_at") <= F.lit(time))))


def test_changes_between_valid_rows(spark):
    """Respondent 1 resubmits twice; the row loaded on day 3 was submitted before day 2's."""
    empty = {c: None for c in ANSWER_COLUMNS}
    rows = [(1, 1, 1, {"age": "a"}), (1, 1, 1, {"age": "a"}), (1, 3, 2, {"age": "a", "country": "x"}), (1, 2, 3, {"age": "late"}),
            (1, 3, 4, {"age": "b"}), (2, 1, 1, {}), (2, 1, 1, {"job_sat": "5"}), (None, 1, 1, {})]
    names = ", ".join(f"{c} string" for c in ANSWER_COLUMNS)
    made = spark.createDataFrame(
        [(i, *(empty | answers).values(), submitted, loaded) for i, submitted, loaded, answers in rows],
        f"response_id long, {names}, submitted_at long, loaded_at long",
    ).withColumns({c: F.timestamp_seconds(F.col(c) * 86400) for c in ("submitted_at", "loaded_at")})
    day = F.unix_micros("valid_to") / 86400e6
    found = respondent_history(made).select("response_id", "age", "country", day.alias("to"), "changed").orderBy("response_id", "loaded_at")
    assert [tuple(r) for r in found.collect()] == [
        (1, "a", None, 2.0, []), (1, "a", "x", 4.0, ["country"]), (1, "b", None, None, ["age", "country"]), (2, None, None, None, []),
    ]


def test_respondents_who_answered_once_are_not_sorted(spark):
    """Only the repeated ids go through the windows."""
    responses = tables.responses(spark, data_dir("sf0.001"))
    plan = respondent_history(responses)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union")
