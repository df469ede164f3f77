"""Operators and reports on small hand-made tables with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canvass.functions import leading_integer, leading_number, percent, tokens
from canvass.operators.choices import cross_choices, label_counts, side_by_side, top_combinations
from canvass.operators.stats import exact_median, text_bucket
from canvass.plans import reports
from canvass.sources.schema import RESPONSES_SCHEMA

PRO = "I am a developer by profession"
FT = "Employed, full-time"

# Made-up respondents: id, branch, country, employment, role, have, want, pay, years.
GOLDEN = [
    (1, PRO, "A", FT, "Back;Front", "PG;Lite", "PG", "100", "16"),
    (2, PRO, "A", f"{FT};Freelancer", "Back", "PG", "PG;Redis", "200", "15"),
    (3, "I am learning to code", "A", "Student, full-time", "NA", "Lite; PG;", "NA", "300", "Less than 1 year"),
    (4, "I used to be a developer by profession", "A", "Freelancer", "Front", "NA", "Redis", "1e+03", "More than 50 years"),
    (5, PRO, "B", FT, "Back", "My", None, "50", "20"),
    (6, "I code as a hobby", "B", "NA", None, None, "PG", "0", "2"),
    (7, PRO, "NA", FT, "Front", "PG", "NA", "70", "NA"),
    (8, None, None, None, "Back", "NA", "NA", "NA", None),
]
FIELDS = ["response_id", "main_branch", "country", "employment", "dev_type",
          "database_have_worked_with", "database_want_to_work_with", "comp_total", "years_code"]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for g in GOLDEN:
        values = {f.name: None for f in RESPONSES_SCHEMA.fields}
        values.update(dict(zip(FIELDS, g)))
        rows.append(tuple(values[f.name] for f in RESPONSES_SCHEMA.fields))
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def _as_dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


CELLS = [
    ("a;b", ["a", "b"]), (" a ; b ", ["a", "b"]), ("a;", ["a"]), ("a;;", ["a", ""]), ("a; ", ["a", ""]),
    ("a;;b", ["a", "", "b"]), (";a", ["", "a"]), ("", [""]), (";", [""]), ("a;a", ["a", "a"]),
    ("a;NA", ["a", "NA"]), ("NA", ["NA"]), (None, None), ("é;abc", ["é", "abc"]), ("a;\n", ["a", "\n"]),
]


def test_tokens_of_cells(spark):
    df = spark.createDataFrame([(c,) for c, _ in CELLS], "c string")
    got = [r.t for r in df.select(tokens("c").alias("t")).collect()]
    assert got == [t for _, t in CELLS]


NUMBERS = [
    ("16", 16, 16.0), (" 16", 16, 16.0), ("16 years", 16, 16.0), ("15.9", 15, 15.9), ("50 or more", 50, 50.0),
    ("1e+05", 1, 100000.0), ("1,000", 1, 1.0), ("-5", 0, -5.0), ("NA", 0, 0.0), ("", 0, 0.0), ("NaN", 0, 0.0),
    ("Less than 1 year", 0, 0.0), (None, None, None), (".5", 0, 0.5), ("+7", 7, 7.0),
]


def test_text_to_number(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    got = [(r.i, r.d) for r in df.select(leading_integer("t").alias("i"), leading_number("t").alias("d")).collect()]
    assert got == [(i, d) for _, i, d in NUMBERS]


def test_percent_is_exact_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (1, 3), (2, 3), (5, 0), (0, 7)], "n long, d long")
    got = [r.p for r in df.select(percent("n", "d").alias("p")).collect()]
    assert got == [1.01, 12.5, 33.33, 66.67, None, 0.0]


def test_rates(golden):
    assert tuple(reports.full_time_rate(golden).first()) == (3, 42.86)
    assert tuple(reports.over_15_years_rate(golden).first()) == (33.33,)


def test_natural_order(golden):
    got = [r.Experience_Overall for r in reports.years_coding(golden).collect()]
    assert got == ["2", "15", "16", "20", "Less than 1 year", "More than 50 years"]


def test_respondent_and_mention_bases(golden):
    usage = _as_dict(reports.database_usage(golden), "DatabaseName", "users", "percentage")
    assert usage == {"PG": (4, 80.0), "Lite": (2, 40.0), "My": (1, 20.0)}
    c = label_counts(golden, "database_have_worked_with")
    mentions = _as_dict(c.select("label", percent("mentions", "group_mentions").alias("p")), "label", "p")
    assert mentions == {"PG": (57.14,), "Lite": (28.57,), "My": (14.29,)}


def test_segments_count_separately(golden):
    seg = golden.withColumn(
        "s", F.when(F.lower("main_branch").contains("developer by profession"), "Professional").otherwise("Learners")
    )
    c = label_counts(seg, "database_have_worked_with", by=["s"])
    got = {(r.s, r.label): r.mentions for r in c.collect()}
    assert got == {("Professional", "PG"): 3, ("Professional", "Lite"): 1, ("Professional", "My"): 1,
                   ("Learners", "PG"): 1, ("Learners", "Lite"): 1}


def test_top_choice_ties_by_label(golden):
    got = _as_dict(reports.top_role_by_country(golden), "country", "Most_Common_DevType", "CountPerDevType")
    assert got == {"A": ("Back", 2), "B": ("Back", 1), "NA": ("Front", 1)}


def test_side_by_side_keeps_one_sided_labels(golden):
    s = side_by_side(golden, {"have": "database_have_worked_with", "want": "database_want_to_work_with"})
    got = {
        r.label: (r.have_count, r.hp, r.want_count, r.wp)
        for r in s.select(
            "label", "have_count", "want_count",
            F.when(F.col("have_count") == 0, 0.0).otherwise(percent("have_count", "have_total")).alias("hp"),
            F.when(F.col("want_count") == 0, 0.0).otherwise(percent("want_count", "want_total")).alias("wp"),
        ).collect()
    }
    assert got == {"PG": (4, 57.14, 3, 60.0), "Lite": (2, 28.57, 0, 0.0), "My": (1, 14.29, 0, 0.0),
                   "Redis": (0, 0.0, 2, 40.0)}


def test_medians_numeric_and_text_order(golden):
    pay = reports.salary_by_country(golden)
    assert _as_dict(pay, "country", "Average_Salary", "Median_Salary") == {
        "A": (400.0, 250.0), "B": (50.0, 50.0), "NA": (70.0, 70.0)}
    text = reports.salary_by_country_text_order(golden)
    assert _as_dict(text, "country", "Median_Salary")["A"] == (600.0,)


def test_exact_median_matches_sorted_middle(spark):
    # Made-up values with a hot group, ties and values spread over many buckets.
    import random

    rnd = random.Random(3)
    rows = [("hot", float(rnd.choice([1, 2, 2, 3, 10, 1e6, 2.5, 7.25]) * rnd.randint(1, 50))) for _ in range(3001)]
    rows += [("small", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = _as_dict(exact_median(df, ["g"], F.col("v")), "g", "n", "median")
    for g in ("hot", "small", "one"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == (n, want)


def test_text_order_median_on_prefix_buckets(spark):
    rows = [("a", t) for t in ("100", "200", "300", "1e+03", "95", "9")]
    df = spark.createDataFrame(rows, "g string, t string")
    got = exact_median(df, ["g"], F.col("t"), value=leading_number, bucket=text_bucket).first()
    ordered = sorted(t for _, t in rows)
    mid = [ordered[2], ordered[3]]
    assert got["median"] == sum(float(leading_number_py(x)) for x in mid) / 2


def leading_number_py(text):
    import re

    m = re.match(r"^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", text)
    return float(m.group(1)) if m else 0.0


def test_pairs_within_rows(golden):
    c = cross_choices(golden, "dev_type", "employment", missing="null")
    got = {(r.row_label, r.col_label): (r.pairs, r.p) for r in c.select("*", percent("pairs", "row_pairs").alias("p")).collect()}
    assert got == {("Back", FT): (3, 75.0), ("Back", "Freelancer"): (1, 25.0), ("Front", FT): (2, 66.67),
                   ("Front", "Freelancer"): (1, 33.33), ("NA", "Student, full-time"): (1, 100.0)}


def test_whole_cell_stacks(golden):
    ft = golden.filter(F.lower("employment").contains("full-time"))
    top = top_combinations(ft, ["database_have_worked_with", "database_want_to_work_with"], k=10)
    stacks = sorted(r.stack for r in top.collect())
    assert stacks == sorted(["PG;Lite | PG", "PG | PG;Redis", "Lite; PG;", "My", "PG"])
    assert all(r.rows == 1 for r in top.collect())


def test_repartitioning_changes_nothing(golden):
    a = sorted(map(tuple, reports.database_usage(golden).collect()))
    b = sorted(map(tuple, reports.database_usage(golden.repartition(5)).collect()))
    assert a == b


def test_count_responses_skips_null_ids_and_keeps_null_groups(spark):
    # Made-up rows: a NULL id, a repeated id and a NULL group.
    df = spark.createDataFrame(
        [(1, "A"), (1, "A"), (None, "A"), (2, None), (3, "B")], "response_id long, country string"
    )
    from canvass.operators.choices import count_responses

    assert count_responses(df).first()["responses"] == 4
    got = {(r["country"], r["responses"]) for r in count_responses(df, by=["country"]).collect()}
    assert got == {("A", 2), (None, 1), ("B", 1)}


def test_choices_by_segment_first_rule_wins_and_null_takes_default(spark):
    # Made-up rows: a NULL branch, a branch matching both rules, an NA cell.
    from canvass.operators.choices import choices_by_segment

    df = spark.createDataFrame(
        [
            ("pro and student", "x;y"),
            ("pro", "x;x"),
            ("student", "y"),
            (None, "x"),
            ("pro", "NA"),
        ],
        "branch string, tools string",
    )
    rules = [(F.col("branch").contains("pro"), "P"), (F.col("branch").contains("student"), "S")]
    got = {
        (r["segment"], r["label"]): (r["mentions"], r["respondents"], r["rows"])
        for r in choices_by_segment(df, "tools", rules, "other").collect()
    }
    assert got == {
        ("P", "x"): (3, 2, 2),
        ("P", "y"): (1, 1, 2),
        ("S", "y"): (1, 1, 1),
        ("other", "x"): (1, 1, 1),
    }


def _responses(spark, fields, rows):
    out = []
    for r in rows:
        values = {f.name: None for f in RESPONSES_SCHEMA.fields}
        values.update(dict(zip(fields, r)))
        out.append(tuple(values[f.name] for f in RESPONSES_SCHEMA.fields))
    return spark.createDataFrame(out, RESPONSES_SCHEMA)


def test_jobsat_keeps_whole_scores_in_range(spark):
    from canvass.plans import pay

    # Made-up rows: padded, fractional, out-of-range, NA and NULL scores, and NA and NULL groups.
    df = _responses(spark, ["org_size", "job_sat"], [
        ("Small", "8"), ("Small", " 10 "), ("Small", "3"), ("Small", "7.5"), ("Small", "11"),
        ("Small", "NA"), ("Small", None), ("Large", "0"), ("Large", "-1"), ("NA", "9"), (None, "9"),
    ])
    got = {r["org_size"]: (r["respondents"], r["mean_jobsat"], r["share_high"])
           for r in pay.jobsat_by_org_size(df).collect()}
    assert got == {"Small": (3, 7.0, 66.67), "Large": (1, 0.0, 0.0)}


def test_ai_adoption_by_role_counts_a_row_once_per_distinct_role(spark):
    from canvass.plans import segments

    # Made-up rows: a role repeated in one cell, a trailing separator, NA answers.
    df = _responses(spark, ["dev_type", "ai_select"], [
        ("Back;Back;Front", "Yes"), ("Back;", "No, and I don't plan to"), ("Front", "Yes"),
        ("NA", "Yes"), ("Back", "NA"), ("Back", None),
    ])
    got = {r["dev_type"]: (r["users"], r["respondents"], r["percentage"])
           for r in segments.ai_adoption_by_role(df).collect()}
    assert got == {"Back": (1, 2, 50.0), "Front": (2, 2, 100.0)}
