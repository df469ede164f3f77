"""Properties of the operators on random small tables with dirty cells."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canvass.functions import answered, tokens
from canvass.operators.choices import cross_choices, label_counts, side_by_side
from canvass.operators.stats import exact_median

LABELS = ["a", "b", "B", "c d", "é", ""]
token = st.sampled_from(LABELS).map(lambda t: st.sampled_from([t, f" {t}", f"{t} "])).flatmap(lambda s: s)
cell = st.one_of(
    st.none(),
    st.just("NA"),
    st.lists(token, min_size=1, max_size=4).map(";".join),
    st.lists(token, min_size=1, max_size=3).map(lambda xs: ";".join(xs) + ";"),
)
table = st.lists(st.tuples(cell, cell), min_size=0, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_tokens(c):
    if c.endswith(";"):
        c = c[:-1]
    return [t.strip(" ") for t in c.split(";")]


def _df(spark, rows):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id long, x string, y string")


@SETTINGS
@given(rows=table)
def test_label_counts_match_python(spark, rows):
    df = _df(spark, rows)
    got = {r.label: (r.mentions, r.respondents, r.rows) for r in label_counts(df, "x").collect()}
    cells = [a for a, _ in rows if a is not None and a != "NA"]
    mentions = Counter(t for c in cells for t in py_tokens(c))
    holders = Counter(t for c in cells for t in set(py_tokens(c)))
    assert got == {t: (mentions[t], holders[t], len(cells)) for t in mentions}


@SETTINGS
@given(rows=table)
def test_side_by_side_equals_outer_join(spark, rows):
    df = _df(spark, rows)
    s = side_by_side(df, {"l": "x", "r": "y"})
    got = {r.label: (r.l_count, r.r_count) for r in s.collect()}

    def counts(col):
        return (
            df.filter(answered(col)).select(F.explode(tokens(col)).alias("label"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        )

    joined = counts("x").alias("l").join(counts("y").alias("r"), "label", "full_outer")
    expected = {
        r.label: (r.ln, r.rn)
        for r in joined.select("label", F.coalesce("l.n", F.lit(0)).alias("ln"), F.coalesce("r.n", F.lit(0)).alias("rn")).collect()
    }
    assert got == expected


@SETTINGS
@given(rows=table)
def test_row_pairs_equal_self_join_on_unique_ids(spark, rows):
    df = _df(spark, rows)
    got = {(r.row_label, r.col_label): r.pairs for r in cross_choices(df, "x", "y", missing="null").collect()}
    left = df.filter(F.col("x").isNotNull()).select("id", F.explode(tokens("x")).alias("a"))
    right = df.filter(F.col("y").isNotNull()).select("id", F.explode(tokens("y")).alias("b"))
    joined = left.join(right, "id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    assert got == {(r.a, r.b): r.n for r in joined.collect()}


values = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", "g3"]),
              st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))),
    min_size=1, max_size=40,
)


@SETTINGS
@given(rows=values)
def test_exact_median_equals_spark_median(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], F.col("v")).collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got.keys() == want.keys()
    for g in got:
        assert abs(got[g] - want[g]) <= 1e-9 * max(1.0, abs(want[g]))
