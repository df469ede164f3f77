"""Every report with a SQL statement returns the same rows as DuckDB running
that statement over the same stored tables."""

from __future__ import annotations

import os

import pytest

from canvass import jobs
from canvass.plans import sql
from tests.conftest import assert_same_rows, data_dir, data_root, duck_over, rows_of_duck, rows_of_spark

SCALES = ["sf0.01", "odd"]


def _folder(scale):
    folder = data_dir(scale) if scale != "odd" else os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.available())
def test_report_matches_sql(spark, name, scale):
    folder = _folder(scale)
    job = getattr(jobs, name)
    got = job(spark, folder)
    con = duck_over(folder)
    res = con.execute(sql.statement(name))
    columns = [d[0] for d in res.description]
    expected = rows_of_duck(res)
    assert got.columns == columns
    assert_same_rows(rows_of_spark(got), expected)
