"""Approximate reports within their error bounds, and technology clusters
against a brute-force computation."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import combinations

import pandas as pd

from canvass import jobs
from canvass.sources.schema import HAVE_WORKED_WITH_COLUMNS
from tests.conftest import data_dir

NUMBER = re.compile(r"^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def _num(text):
    m = NUMBER.match(text)
    return float(m.group(1)) if m else 0.0


def _answered(v):
    return v is not None and v == v and v != "NA"


def _tokens(cell):
    if cell.endswith(";"):
        cell = cell[:-1]
    return [t.strip(" ") for t in cell.split(";")]


def test_pay_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    pdf = pd.read_parquet(os.path.join(d, "responses.parquet"), columns=["country", "converted_comp_yearly"])
    values = {}
    for c, v in zip(pdf.country, pdf.converted_comp_yearly):
        if _answered(c) and _answered(v) and _num(v) > 0:
            values.setdefault(c, []).append(_num(v))
    got = {r.country: r for r in jobs.pay_quantiles_approx(spark, d).collect()}
    assert set(got) == set(values)
    for c, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[c].respondents == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= got[c][col] <= vals[hi - 1], (c, q)


def test_distinct_ids_per_language_within_five_percent(spark):
    d = data_dir("sf0.01")
    pdf = pd.read_parquet(os.path.join(d, "responses.parquet"), columns=["response_id", "language_have_worked_with"])
    ids = {}
    for rid, cell in zip(pdf.response_id, pdf.language_have_worked_with):
        if rid == rid and rid is not None and _answered(cell):
            for t in _tokens(cell):
                ids.setdefault(t, set()).add(int(rid))
    got = {r.Language: r.distinct_ids for r in jobs.respondents_per_language_approx(spark, d).collect()}
    assert set(got) == set(ids)
    for t, s in ids.items():
        assert abs(got[t] - len(s)) <= 0.05 * len(s), t


def test_technology_clusters_match_brute_force(spark):
    d = data_dir("sf0.01")
    pdf = pd.read_parquet(os.path.join(d, "responses.parquet"), columns=HAVE_WORKED_WITH_COLUMNS)
    baskets = []
    for row in pdf.itertuples(index=False):
        cells = [c for c in row if _answered(c)]
        if cells:
            baskets.append(sorted({t for c in cells for t in _tokens(c)} - {""}))
    n = len(baskets)
    single = Counter(t for b in baskets for t in b)
    pairs = Counter(p for b in baskets for p in combinations(b, 2))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), together in pairs.items():
        if together >= 0.01 * n and together * n >= 1.5 * single[a] * single[b]:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    got = {r.label: (r.cluster, r.size) for r in jobs.technology_clusters(spark, d).collect()}
    assert got == expected
