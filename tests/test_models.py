"""Model jobs: held-out quality, one output row per current respondent."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from canvass.operators.current import current_rows
from canvass.plans import models
from canvass.sources import tables
from tests.conftest import data_dir


def _responses(spark):
    return tables.responses(spark, data_dir("sf0.01"))


def test_jobsat_classifier_quality_and_coverage(spark):
    df = _responses(spark)
    seen = Observation()  # an observed query earlier in the session must not matter
    df.observe(seen, F.count(F.lit(1)).alias("rows")).count()
    assert seen.get["rows"] > 0
    scores, auc, _ = models.train_jobsat_classifier(df)
    assert auc >= 0.62
    assert scores.count() == current_rows(df).count()
    bounds = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_pay_model_quality_and_coverage(spark):
    df = _responses(spark)
    pred, r2, _ = models.train_pay_model(df)
    assert r2 >= 0.40
    assert pred.count() == current_rows(df).count()
    assert pred.filter(~(F.col("predicted_usd") > 0)).count() == 0


def test_every_fifth_id_is_held_out(spark):
    ids = spark.range(1, 21).withColumnRenamed("id", "response_id").filter(models.held_out())
    assert sorted(r.response_id for r in ids.collect()) == [5, 10, 15, 20]


def test_segments_cover_every_current_respondent(spark):
    df = _responses(spark)
    members, profile, _ = models.segment_respondents(df, k=4)
    assert members.count() == current_rows(df).count()
    assert profile.agg(F.sum("respondents")).first()[0] == members.count()
    assert profile.count() == 4


def test_segment_mix_by_country_matches_member_counts(spark):
    df = _responses(spark)
    members, _, _ = models.segment_respondents(df, k=4, keep=("country",))
    mix = models.segment_mix_by_country(members).toPandas()
    rows = members.toPandas()
    rows = rows[rows["country"].notna() & (rows["country"] != "NA")]
    expected = rows.groupby(["country", "segment"]).size()
    got = mix.set_index(["country", "segment"])["respondents"]
    assert got.sort_index().to_dict() == expected.sort_index().to_dict()
    per_country = rows.groupby("country").size()
    assert (mix["country_respondents"] == mix["country"].map(per_country)).all()
    sums = mix.groupby("country")["percent"].sum()
    assert ((sums - 100).abs() <= 0.01 * mix.groupby("country").size()).all()


def test_segment_mix_by_country_on_made_up_members(spark):
    # Made-up memberships: a missing country, the NA text and one country
    # holding most rows.
    members = spark.createDataFrame(
        [(1, "A", 0), (2, "A", 0), (3, "A", 1), (4, "B", 1), (5, None, 0), (6, "NA", 1), (7, "A", 0)],
        "response_id long, country string, segment int",
    )
    got = [tuple(r) for r in models.segment_mix_by_country(members).collect()]
    assert got == [("A", 0, 3, 4, 75.0), ("A", 1, 1, 4, 25.0), ("B", 1, 1, 1, 100.0)]
