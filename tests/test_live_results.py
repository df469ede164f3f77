"""Live results equal a batch count of the current rows, also after a stop."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from canvass.functions import answered, distinct_tokens
from canvass.operators.current import current_rows
from canvass.sources import tables
from canvass.sources.schema import ANSWER_COLUMNS, RESPONSE_COLUMNS
from canvass.streaming import live, results
from tests.conftest import data_dir


def _expected(responses):
    questions = [c for c in ANSWER_COLUMNS if c not in results.UNCOUNTED]
    cells = current_rows(responses).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("q"), F.when(answered(c), distinct_tokens(c)).alias("labels")) for c in questions])).alias("x")
    ).select("x.*").filter("size(labels) > 0")
    totals = {r.q: r["count"] for r in cells.groupBy("q").count().collect()}
    counts = cells.select("q", F.explode("labels").alias("label")).groupBy("q", "label").count().collect()
    return sorted((r.q, r.label, r["count"], totals[r.q]) for r in counts)


def test_results_follow_resubmissions_and_stops(spark):
    responses = tables.responses(spark, data_dir("sf0.001")).select(*RESPONSE_COLUMNS)
    # Every tenth respondent answers again with the answers of another one, half of them
    # with an earlier submission that arrives late and must change nothing.
    other = F.col("response_id") + 10
    late = F.when(F.col("response_id") % 20 == 0, F.expr("interval 400 days")).otherwise(F.expr("interval -1 day"))
    again = responses.filter("response_id % 10 = 0").withColumns(
        {"response_id": other, "submitted_at": F.col("submitted_at") - late, "loaded_at": F.col("loaded_at") + F.expr("interval 90 days")}
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = [responses.filter("response_id % 2 = 0"), responses.filter("response_id is null or response_id % 2 = 1"), again]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, "in", f"part_{i}"))
    stream = live.read_response_stream(spark, os.path.join(folder, "in", "part_*"))
    out, checkpoint = os.path.join(folder, "out"), os.path.join(folder, "checkpoint")
    for trigger in ({"once": True}, None):
        results.respondent_results_stream(stream, out, checkpoint, trigger).awaitTermination()
    found = results.respondent_results(spark, out)
    assert sorted(tuple(r)[:4] for r in found.collect()) == _expected(responses.union(again))


def test_only_answers_given_again_are_kept_to_be_taken_back(spark):
    responses = tables.responses(spark, data_dir("sf0.001")).select(*RESPONSE_COLUMNS).filter("response_id is not null")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = responses.filter("response_id % 2 = 0"), responses.filter("response_id % 2 = 1 or response_id = 4")
    for i, part in enumerate((first, second)):
        part.coalesce(1).write.parquet(os.path.join(folder, "in", f"part_{i}"))
    stream = live.read_response_stream(spark, os.path.join(folder, "in", "part_*"))
    results.respondent_results_stream(stream, os.path.join(folder, "out"), os.path.join(folder, "checkpoint")).awaitTermination()
    before = spark.read.parquet(os.path.join(folder, "checkpoint", "before")).select("response_id").collect()
    assert (4,) in before and len(before) < 10
