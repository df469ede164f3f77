"""Current rows per respondent and the batch merge."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from canvass.operators.current import by_repetition, current_rows, dedupe_counts, merge_current
from canvass.sources import tables
from canvass.sources.schema import RESPONSES_SCHEMA
from canvass.sources.tables import write_table
from tests.conftest import data_dir


def _row(rid, branch, sub_day, load_day, **answers):
    values = {f.name: None for f in RESPONSES_SCHEMA.fields}
    values.update(response_id=rid, main_branch=branch, **answers)
    values["submitted_at"] = dt.datetime(2026, 5, sub_day, 12)
    values["loaded_at"] = dt.datetime(2026, 5, load_day, 12)
    return tuple(values[f.name] for f in RESPONSES_SCHEMA.fields)


@pytest.fixture()
def small(spark):
    rows = [
        _row(1, "a", 6, 6),
        _row(1, "a", 6, 6),          # exact repeat
        _row(1, "b", 8, 8),          # resubmission, later
        _row(2, "z", 7, 9),
        _row(2, "y", 7, 9),          # tie on times: smaller answers win
        _row(2, None, 7, 9),         # NULL sorts first
        _row(3, "c", 7, 7),
        _row(3, "d", 7, 8),          # same submission, later load wins
        _row(None, "n", 7, 7),
    ]
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def test_current_rows_pick_the_preferred_version(small):
    got = {r.response_id: r.main_branch for r in current_rows(small).collect()}
    assert got == {1: "b", 2: None, 3: "d"}


def test_only_repeated_ids_are_compared(spark):
    rows = [_row(i, "a", 6, 6) for i in range(1, 500)] + [_row(7, "b", 8, 8), _row(9, "a", 6, 6), _row(None, "n", 7, 7)]
    responses = spark.createDataFrame(rows, RESPONSES_SCHEMA)
    single, repeated = ([r.response_id for r in part.select("response_id").collect()] for part in by_repetition(responses))
    assert {7, 9} <= set(repeated) and len(repeated) < 10 and sorted(single + repeated) == sorted(r[0] for r in rows if r[0])
    assert {r.response_id: r.main_branch for r in current_rows(responses).collect()} == {i: "b" if i == 7 else "a" for i in range(1, 500)}


def test_dedupe_counts(small):
    c = dedupe_counts(small).first().asDict()
    assert c == {"rows": 9, "null_ids": 1, "repeats": 1, "superseded": 4, "current": 3}


@pytest.mark.parametrize("cut_day", [10, 25])
def test_merge_equals_dedupe_for_any_cutoff(spark, cut_day):
    df = tables.responses(spark, data_dir("sf0.01"))
    cut = F.lit(dt.datetime(2026, 5, cut_day))
    merged = merge_current(current_rows(df.filter(F.col("loaded_at") < cut)), df.filter(F.col("loaded_at") >= cut))
    a = merged.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")).groupBy().agg(F.sum("h"), F.count("h")).first()
    b = current_rows(df).select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")).groupBy().agg(F.sum("h"), F.count("h")).first()
    assert tuple(a) == tuple(b)
