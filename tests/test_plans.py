"""Physical plans of the reports: built-in expressions only, filters and
column pruning pushed to the Parquet scan."""

from __future__ import annotations

import re

import pytest

from canvass.plans import reports
from canvass.sources import tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reports.STANDARD_REPORTS))
def test_no_python_in_reports(spark, name):
    df = reports.STANDARD_REPORTS[name](tables.responses(spark, data_dir("sf0.001")))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_answered_filter_reaches_scan(spark):
    df = reports.database_usage(tables.responses(spark, data_dir("sf0.001")))
    plan = _plan(df)
    assert re.search(r"PushedFilters: \[IsNotNull\(database_have_worked_with\), Not\(EqualTo\(database_have_worked_with,NA\)\)", plan)


def test_scan_reads_only_needed_columns(spark):
    df = reports.database_usage(tables.responses(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", _plan(df)).group(1)
    assert schema == "struct<database_have_worked_with:string>"


def test_widest_report_prunes_to_its_columns(spark):
    df = reports.top_tech_stacks(tables.responses(spark, data_dir("sf0.001")))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", _plan(df)).group(1).split(",")
    names = sorted(re.sub(r"#\d+L?$", "", c.strip()) for c in scanned)
    assert names == sorted(["employment", *reports.STACK_COLUMNS])
