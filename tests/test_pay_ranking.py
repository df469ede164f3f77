"""Bounds of medians: the coin-toss rule, places in groups, and how often they hold."""

from __future__ import annotations

import random
from math import comb

from pyspark.sql import functions as F

from canvass.operators.stats import values_at_places
from canvass.plans.pay_ranking import median_bound


def test_median_bound_counts_coin_tosses_exactly():
    for n in [*range(1, 60), 999, 1000, 4001]:
        k, fewer = 0, 0
        while 40 * (fewer + comb(n, k)) <= 2**n:
            fewer += comb(n, k)
            k += 1
        assert median_bound(n) == k
    assert abs(median_bound(10**10) - (5 * 10**9 - 1.96 * 10**5 / 2)) < 100


def test_bounds_hold_the_true_median_as_often_as_stated():
    random.seed(5)
    k, held = median_bound(40), 0
    for _ in range(4000):
        drawn = sorted(random.lognormvariate(0, 1) for _ in range(40))
        held += drawn[k - 1] <= 1 <= drawn[-k]
    assert 0.95 <= held / 4000 < 0.98


def test_values_at_places_equal_sorted_groups(spark):
    random.seed(9)
    rows = [(random.choice(["a", "a", "a", "b", None]), random.choice([None, *range(-9, 40), 0.5, 1e9])) for _ in range(900)]
    rows += [("one", 3.0), ("none", None)]
    table = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")

    def places(n):
        return F.array(F.lit(1), n, F.floor(n / 3), F.lit(None).cast("bigint"), n + 1, F.floor(n / 3) + 1)

    found = {r.g: (r.n, r["values"]) for r in values_at_places(table, ["g"], F.col("v"), places).collect()}
    assert set(found) == {"a", "b", None, "one"}
    for group, (n, values) in found.items():
        held = sorted(v for g, v in rows if g == group and v is not None)
        wanted = [1, n, n // 3, 0, n + 1, n // 3 + 1]
        assert n == len(held) and values == [held[p - 1] if 1 <= p <= n else None for p in wanted]
