"""Reports over waves, associations, the release and job points, each against a
plain computation over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from canvass import jobs
from canvass.operators.current import current_rows
from canvass.plans import associations, job_points, release, waves
from canvass.sources.schema import ANSWERS_SCHEMA, EXPORT_SCHEMA, JOB_POINT_COLUMNS
from tests.conftest import data_dir, data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _table(folder, name):
    frame = pd.read_parquet(os.path.join(folder, f"{name}.parquet"), dtype_backend="pyarrow").astype(object)
    return frame.where(frame.notna(), None)


def _waves(folder, *columns):
    current = _table(folder, "responses").assign(wave=2026)
    return pd.concat([_table(folder, "past_responses")[["wave", *columns]], current[["wave", *columns]]])


def _labels(cell):
    return [t.strip(" ") for t in cell.removesuffix(";").split(";") if t.strip(" ")] if cell not in (None, "NA") else None


def _combined(folder):
    """Wave, id and the technology lists of every row."""
    names = {(r.family, r.old_label): r.new_label for r in _table(folder, "label_changes").itertuples()}
    for r in _waves(folder, "response_id", *waves.TECHNOLOGY_COLUMNS).itertuples(index=False):
        lists = []
        for column, cell in zip(waves.TECHNOLOGY_COLUMNS, r[2:]):
            family, found = column.rsplit("_have_", 1)[0].rsplit("_want_", 1)[0], _labels(cell)
            lists.append(found if found is None else sorted({names.get((family, t), t) for t in found}))
        yield r.wave, r.response_id, *lists


def test_waves_are_combined_under_todays_names(spark, folder):
    got = jobs.combine_waves(spark, folder).select("wave", "response_id", *waves.TECHNOLOGY_COLUMNS).collect()
    assert Counter(map(repr, map(tuple, got))) == Counter(map(repr, _combined(folder)))


def test_trends_count_users_and_wanters(spark, folder):
    users, asked, labels = Counter(), Counter(), set()
    for wave, _, *lists in _combined(folder):
        for place, found in enumerate(lists):
            family, side = waves.FAMILIES[place // 2], place % 2
            asked[family, wave, side] += found is not None
            for label in found or ():
                users[family, label, wave, side] += 1
                labels.add((family, label))
    got = {(r.family, r.label, r.wave): r for r in jobs.technology_trends(spark, folder).collect()}
    assert set(got) == {(f, t, w) for f, t in labels for g, w, side in asked if f == g and side == 0 and asked[g, w, 0]}
    for (family, label, wave), r in got.items():
        assert (r.users, r.wanters) == tuple(users[family, label, wave, side] for side in (0, 1))
        assert math.isclose(r.used_percent, 100 * r.users / asked[family, wave, 0], abs_tol=0.0051)
        before = got.get((family, label, wave - 1))
        assert r.used_change == (round(r.used_percent - before.used_percent, 2) if before else None)


def test_copies_equal_a_comparison_of_all_pairs(spark, folder):
    people = defaultdict(set)
    for wave, person, *lists in _combined(folder):
        if person is not None:
            people[wave, person].update((c, t) for c, found in enumerate(lists) for t in found or ())
    large = {k: v for k, v in people.items() if len(v) >= 10}
    expected = {
        (a[0], a[1], b[1]): len(large[a] & large[b])
        for a, b in combinations(sorted(large), 2)
        if a[0] == b[0] and 10 * len(large[a] & large[b]) >= 9 * len(large[a] | large[b])
    }
    got = {(r.wave, r.id_a, r.id_b): r.common for r in jobs.copied_questionnaires(spark, folder).collect()}
    assert got.items() <= expected.items() and len(got) >= 0.95 * len(expected)


def test_equal_questionnaires_are_paired_with_each_other(spark):
    """The answers are made up: 30 equal sets, one that differs in a label, one that differs in many."""
    labels = [f"t{k}" for k in range(20)]
    rows = [(2024, i, labels) for i in range(30)] + [(2024, 30, labels[1:]), (2024, 31, labels[:12]), (2023, 0, labels)]
    table = spark.createDataFrame(rows, f"wave long, response_id long, {waves.TECHNOLOGY_COLUMNS[0]} array<string>")
    for column in waves.TECHNOLOGY_COLUMNS[1:]:
        table = table.withColumn(column, F.lit(None).cast("array<string>"))
    got = {(r.id_a, r.id_b): r.common for r in waves.copied_questionnaires(table).collect()}
    equal = {(a, b): 20 for a, b in combinations(range(30), 2)}
    assert got in (equal, equal | {(a, 30): 19 for a in range(30)})


def test_no_pair_of_near_copies_is_lost(spark):
    """The answers are made up: 4,000 pairs of respondents who share 18 of 20 answers, the least that counts."""
    rows = [(2024, 2 * i + j, [f"{i}-{k}" for k in range(18)] + [f"{i}-own-{j}"]) for i in range(4000) for j in range(2)]
    table = spark.createDataFrame(rows, f"wave long, response_id long, {waves.TECHNOLOGY_COLUMNS[0]} array<string>")
    for column in waves.TECHNOLOGY_COLUMNS[1:]:
        table = table.withColumn(column, F.lit(None).cast("array<string>"))
    got = {(r.id_a, r.id_b, r.common, r.similarity) for r in waves.copied_questionnaires(table).collect()}
    assert got == {(2 * i, 2 * i + 1, 18, 0.9) for i in range(4000)}


def test_weights_equal_a_row_by_row_fit(spark, folder):
    target = _table(folder, "responses")
    past = _table(folder, "past_responses")
    for q in waves.WEIGHTED_QUESTIONS:
        past, target = past.assign(**{q: past[q].fillna("-")}), target.assign(**{q: target[q].fillna("-")})
        past = past[past[q].isin(target[q])]
    expected = {}
    for wave, rows in past.groupby("wave"):
        weight = pd.Series(1.0, rows.index)
        for _ in range(waves.WEIGHTING_ROUNDS):
            for q in waves.WEIGHTED_QUESTIONS:
                wanted = target[q][target[q].isin(rows[q])].value_counts(normalize=True)
                weight *= rows[q].map(wanted).astype(float) * weight.sum() / weight.groupby(rows[q]).transform("sum")
        weight /= weight.mean()
        for key, own in weight.groupby([rows[q] for q in waves.WEIGHTED_QUESTIONS]):
            expected[wave, *key] = len(own), own.iloc[0]
    weights = jobs.wave_weights(spark, folder)
    got = {(r.wave, *(r[q] or "-" for q in waves.WEIGHTED_QUESTIONS)): (r.rows, r.weight) for r in weights.collect()}
    assert got.keys() == expected.keys()
    for key, (rows, weight) in got.items():
        assert rows == expected[key][0] and math.isclose(weight, expected[key][1], abs_tol=2e-6)
    weighted = waves.weighted_rows(spark.read.parquet(f"{folder}/past_responses.parquet"), weights)
    assert weighted.count() == len(past)


def test_like_for_like_pay_of_made_up_rows(spark):
    schema = "wave long, country string, dev_type string, converted_comp_yearly string"
    # Made-up pay: role x doubles, role y is new, z stays, and rows without pay count nowhere.
    past = spark.createDataFrame([
        (2025, "A", "x", "100"), (2025, "A", "z", "50"), (2025, "A", "x", "NA"), (2023, "B", "x", "9"), (2025, "C", "x", "1e999"),
    ], schema)
    now = spark.createDataFrame([
        (2026, "A", "x", "200"), (2026, "A", "x", " 200"), (2026, "A", "z", "50"), (2026, "A", "y", "1000"),
        (2026, "A", "NA", "5"), (2026, "B", "x", "9"), (2026, "C", "x", "7"),
    ], schema).drop("wave")
    (row,) = waves.like_for_like_pay(past, now).collect()
    assert (row.country, row.wave, row.respondents) == ("A", 2026, 4)
    assert math.isclose(row.pay_ratio, (200 * 200 * 50 * 1000) ** 0.25 / (100 * 50) ** 0.5)
    assert math.isclose(row.like_for_like_ratio, 4 ** (1 / 3))


def test_associations_equal_full_contingency_tables(spark, folder):
    rows = _table(folder, "responses")
    got = {(r.question_a, r.question_b): r for r in jobs.question_associations(spark, folder).collect()}
    assert list(got) == list(combinations(associations.QUESTIONS, 2))
    for (a, b), r in got.items():
        both = rows[~(rows[a].isin([None, "NA"]) | rows[b].isin([None, "NA"]))]
        observed = pd.crosstab(both[a], both[b]).to_numpy(float)
        expected = observed.sum(1, keepdims=True) * observed.sum(0) / observed.sum()
        assert (r.respondents, r.labels_a, r.labels_b) == (len(both), *observed.shape)
        assert math.isclose(r.chi_square, ((observed - expected) ** 2 / expected).sum(), rel_tol=1e-9)


def test_migration_scores_solve_their_equation(spark, folder):
    rows = _table(folder, "responses")
    got = jobs.technology_migration(spark, folder).toPandas()
    for family, scores in got.groupby("family"):
        place = {label: i for i, label in enumerate(scores.label)}
        moves = np.zeros((len(place), len(place)))
        for used, wanted in zip(rows[f"{family}_have_worked_with"], rows[f"{family}_want_to_work_with"]):
            used, wanted = set(_labels(used) or ()), set(_labels(wanted) or ())
            for a in used:
                for b in wanted:
                    moves[place[a], place[b]] += 1 / len(used) / len(wanted)
        left = moves.sum(1, keepdims=True)
        share = np.where(left > 0, moves / np.where(left > 0, left, 1), 1 / len(place))
        assert np.allclose(scores.score, 0.15 / len(place) + 0.85 * scores.score.to_numpy() @ share, atol=1e-12)


def test_release_hides_small_groups_and_counts_every_row(spark, folder):
    responses = spark.read.parquet(f"{folder}/responses.parquet")
    released, report = release.public_release(responses)
    rows = released.toPandas()
    assert list(rows.columns) == release.PUBLISHED
    assert rows.groupby(release.RECOGNISABLE).size().min() >= release.LEAST_ROWS
    counts = {r.stage: r.rows for r in report.collect()}
    assert sum(n for stage, n in counts.items() if stage) == len(rows)
    current = current_rows(responses).select(*release.RECOGNISABLE).toPandas().fillna("NA")
    assert sum(counts.values()) == len(current)
    for stage, given_up in enumerate([None, *release.RECOGNISABLE], 1):
        if given_up:
            current[given_up] = "NA"
        large = current.groupby(release.RECOGNISABLE)["age"].transform("size") >= release.LEAST_ROWS
        assert counts.get(stage, 0) == large.sum()
        current = current[~large].copy()


def test_job_points_of_made_up_answers(spark):
    def row(i, role, *points):
        answers = dict(zip(JOB_POINT_COLUMNS, points), dev_type=role)
        return (i, *(answers.get(c) for c in EXPORT_SCHEMA.names[1:]))

    # Made-up answers: two that add up, one that doesn't, one with a word, one unanswered,
    # one that misses the total by little and one that doesn't.
    rest = ["0"] * 6
    export = spark.createDataFrame([
        row(1, "x; y;x", "50", "50", "0", *rest), row(2, "x", " 99.5", ".5".rjust(3, "0"), "0.0", *rest),
        row(3, "x", "50", "49", "0", *rest), row(4, "x", "all", "0", "0", *rest), row(5, "x", *["NA"] * 9),
        row(6, "z", "50", "50.0000000000001", "0", *rest), row(7, None, "33.3333333333333", "66.6666666666667", "0", *rest),
    ], EXPORT_SCHEMA)
    book = spark.createDataFrame([("JobSatPoints_1", "Pay?")], "qname string, question string")
    got = {(r.role, r.attribute): tuple(r)[2:] for r in job_points.job_attribute_points(export, book).collect()}
    assert len(got) == 18
    assert got["x", "JobSatPoints_1"] == ("Pay?", 2, 74.75, 2) and got["x", "JobSatPoints_4"] == (None, 2, 25.25, 1)
    assert got["y", "JobSatPoints_11"] == (None, 1, 0.0, 0)
    assert sorted(r.response_id for r in job_points.faulty_shares(export).collect()) == [3, 4, 6]


def test_full_export_and_catalog_table(spark):
    folder = data_dir("sf0.001")
    export = jobs.load_full_export(spark, folder)
    assert export.schema.names == EXPORT_SCHEMA.names and export.count() > 0
    assert export.filter("job_sat is not null and job_sat != 'NA' and not job_sat rlike '^[0-9]+$'").isEmpty()
    saved = jobs.response_catalog_table(spark, folder)
    answers = spark.read.parquet(f"{folder}/responses.parquet").select(*ANSWERS_SCHEMA.names)
    assert saved.exceptAll(answers).isEmpty() and answers.exceptAll(saved).isEmpty()
