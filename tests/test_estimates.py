"""Filled-in experience and pay ranges: held-out quality, coverage and no leaks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canvass.operators.current import current_rows
from canvass.plans import experience, pay_ranges
from canvass.sources import tables
from tests.conftest import data_dir


def _responses(spark, scale="sf0.01"):
    return tables.responses(spark, data_dir(scale))


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_experience_beats_age_medians(spark):
    responses = _responses(spark)
    filled, quality = experience.fill_in_experience(responses)
    error = quality.first()
    assert error.held_out_error <= 0.4 * error.age_median_error
    assert filled.count() == current_rows(responses).count() == filled.select("response_id").distinct().count()
    assert filled.filter("estimate is null or estimate < 0 or estimate > 51 or years is null").isEmpty()
    assert filled.filter("filled and years <> estimate").isEmpty()


@pytest.mark.parametrize("column", ["years_code_pro", "converted_comp_yearly"])
def test_held_out_answers_change_no_estimate(spark, column):
    responses = _responses(spark)
    hidden = responses.withColumn(column, F.when(F.col("response_id") % 5 == 0, "3").otherwise(F.col(column)))
    if column == "years_code_pro":
        before, after = (experience.fill_in_experience(r)[0].select("response_id", "estimate") for r in (responses, hidden))
    else:
        before, after = (pay_ranges.pay_ranges(r)[0].drop("respondents") for r in (responses, hidden))
    assert _same(before, after)


def test_experience_is_taken_from_the_closest_donors(spark):
    rows = [(i, 4.0, 5.0, 9.0, "a", "pro") for i in range(1, 5)] + [(6, 4.0, 5.0, 9.0, "a", "pro"), (7, 30.0, None, None, "b", None)]
    rows += [(5, None, 25.0, 29.0, "a", "pro"), (10, 1.0, None, None, None, None)]
    table = spark.createDataFrame(rows, "response_id long, known double, work double, coding double, age string, main_branch string")
    found = {r.response_id: r.estimate for r in experience.estimate_experience(table).collect()}
    assert found[5] == 24.0 and found[1] == 4.0  # donors have worked a year less than they say
    assert found[10] == 4.0  # the median of everyone
    nobody = experience.estimate_experience(table.withColumn("known", F.lit(None).cast("double"))).collect()
    assert {r.estimate for r in nobody} == {0.0}


def test_pay_ranges_cover_every_combination(spark):
    responses = _responses(spark, "sf0.1")
    ranges, quality = pay_ranges.pay_ranges(responses)
    held = quality.first()
    assert 0.4 <= held.share_in_range <= 0.6 and held.relative_loss <= 0.85
    assert ranges.filter("not (low > 0 and low <= middle and middle <= high)").isEmpty()
    rows = current_rows(responses)
    sizes = [rows.filter(f"{c} <> 'NA'").select(c).distinct().count() for c in pay_ranges.KEYS]
    assert ranges.count() == ranges.select(*pay_ranges.KEYS).distinct().count() == sizes[0] * sizes[1] * sizes[2]


def test_no_pay_to_learn_from(spark):
    responses = _responses(spark, "sf0.001").withColumn("converted_comp_yearly", F.lit("NA"))
    ranges, quality = pay_ranges.pay_ranges(responses)
    assert not ranges.isEmpty() and ranges.filter("respondents > 0 or low is not null").isEmpty()
    assert quality.first().relative_loss is None
