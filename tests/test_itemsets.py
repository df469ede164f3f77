"""Item-set counting against sets built in plain Python."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import pytest

from canvass.operators import itemsets
from canvass.plans import baskets as basket_reports
from canvass.sources import tables
from tests.conftest import data_dir, data_root


def _rows(df):
    return sorted((tuple(r["itemset"]), r["size"], r["rows"], r["n"]) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sets_equal_those_built_row_by_row(spark, scale):
    b = basket_reports._language_baskets(tables.responses(spark, os.path.join(data_root(), scale)))
    held = [r["items"] for r in b.collect()]
    expected = Counter(s for items in held for size in (1, 2, 3) for s in combinations(items, size))
    assert _rows(itemsets.set_counts(b, max_size=3)) == sorted((s, len(s), n, len(held)) for s, n in expected.items())


def test_made_up_baskets_count_every_subset(spark):
    # Made-up baskets, one empty and one repeated.
    b = spark.createDataFrame(
        [(["a", "b", "c"],), (["a", "c"],), ([],), (["a", "b", "c"],)], "items array<string>"
    )
    got = {(tuple(r["itemset"]), r["rows"], r["n"]) for r in itemsets.set_counts(b, max_size=3).collect()}
    assert got == {
        (("a",), 3, 4), (("b",), 2, 4), (("c",), 3, 4),
        (("a", "b"), 2, 4), (("a", "c"), 3, 4), (("b", "c"), 2, 4), (("a", "b", "c"), 2, 4),
    }


def test_no_item_list_is_gathered_while_planning(spark):
    responses = tables.responses(spark, data_dir("sf0.001"))
    started = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = set(started())
    basket_reports.language_cooccurrence(responses)
    assert set(started()) <= before
