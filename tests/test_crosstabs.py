"""The table book against counts of every row, one table at a time."""

from __future__ import annotations

import math

import pyarrow as pa

from canvass.operators.current import current_rows
from canvass.plans import crosstabs
from canvass.sources import tables
from tests.conftest import data_dir


def _labels(cell):
    return set() if cell in (None, "NA") else {t.strip(" ") for t in cell.split(";")} - {""}


def _half_up(n, d):
    return math.floor((20000 * n + d) / (2 * d)) / 100 if d else None


def _book(rows):
    cells = {}
    for q in crosstabs.QUESTIONS:
        for b in crosstabs.BANNERS:
            both = [(_labels(r[q]), _labels(r[b])) for r in rows if q != b]
            both = [(x, y) for x, y in both if x and y]
            for label in set().union(*(x for x, _ in both)):
                named = [y for x, y in both if label in x]
                for group in set().union(*(y for _, y in both)):
                    n, base, total = sum(group in y for y in named), sum(group in y for _, y in both), len(both)
                    rest, p, z = total - base, len(named) / total, None
                    if min(base, rest) * min(len(named), total - len(named)) >= 5 * total:
                        z = (n / base - (len(named) - n) / rest) / math.sqrt(p * (1 - p) * (1 / base + 1 / rest))
                    cells[q, label, b, group] = base, n, _half_up(n, base), _half_up(len(named) - n, rest), z
    tested = sorted(math.erfc(abs(c[4]) / math.sqrt(2)) for c in cells.values() if c[4] is not None)
    limit = max((p for i, p in enumerate(tested, 1) if p <= 0.05 * i / len(tested)), default=-1)
    return {k: (*c, c[4] is not None and math.erfc(abs(c[4]) / math.sqrt(2)) <= limit) for k, c in cells.items()}


def test_book_equals_plain_counts(spark):
    responses = tables.responses(spark, data_dir("sf0.001"))
    expected = _book(current_rows(responses).collect())
    found = crosstabs.crosstab_book(responses).collect()
    assert len(found) == len(expected)
    marked = 0
    for r in found:
        base, n, share, rest, z, notable = expected[tuple(r)[:1] + (r.label, r.banner, r.banner_label)]
        assert (r.base, r.respondents, r.percent, r.rest_percent, r.notable) == (base, n, share, rest, notable)
        assert (r.z is None) == (z is None) and (z is None or abs(r.z - z) <= 0.00501)
        marked += notable
    assert 0 < marked < len(found) / 2


def test_no_answers_give_no_book(spark):
    assert crosstabs.crosstab_book(tables.responses(spark, data_dir("sf0.001")).limit(0)).isEmpty()


def test_counts_do_not_grow_with_the_rows_that_are_counted():
    """The answers are made up; labels repeat, are padded or empty."""
    once = [{"age": " x", "country": "A", "dev_type": "a; b;;a;", "ed_level": "NA"}, {"age": "x", "country": "B"}]

    def counts(rows):
        schema = pa.schema([(c, pa.string()) for c in crosstabs.QUESTIONS])
        batch = pa.RecordBatch.from_pylist([{"age": "z"}, *rows], schema=schema).slice(1)
        return sorted(
            (tuple(r.values()) for part in crosstabs._pair_counts([batch]) for r in part.to_pylist()), key=str
        )

    found = counts(once)
    assert ("dev_type", "a", "age", "x", 1) in found and ("age", "x", "country", None, 2) in found
    assert not [r for r in found if "ed_level" in r or "" in r]
    assert counts(once * 50) == sorted(((*r[:4], 50 * r[4]) for r in found), key=str)
