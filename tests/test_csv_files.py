"""CSV export round trips and malformed input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from canvass.sources import csv_files, tables
from canvass.sources.schema import ANSWER_COLUMNS, ANSWERS_SCHEMA, CODEBOOK_SCHEMA
from tests.conftest import data_dir


def _bag(df):
    return sorted((tuple((x is None, x) for x in r) for r in df.collect()))


def test_response_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    original = tables.responses(spark, data_dir("sf0.001")).select(*[f.name for f in ANSWERS_SCHEMA.fields])
    csv_files.write_csv_export(original, os.path.join(folder, "export"))
    back = csv_files.read_response_csv(spark, os.path.join(folder, "export"))
    assert _bag(back) == _bag(original)
    stored = csv_files.save_responses(back, os.path.join(folder, "stored"))
    assert _bag(spark.read.parquet(stored)) == _bag(original)


def test_codebook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    book = tables.codebook(spark, data_dir("sf0.001"))
    csv_files.write_csv_export(book, os.path.join(folder, "book"))
    assert _bag(csv_files.read_codebook_csv(spark, os.path.join(folder, "book"))) == _bag(book.select(*CODEBOOK_SCHEMA.names))


def test_quoting_nulls_header_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "a.csv")
    # Made-up export with renamed header, CRLF endings and a quoted line break.
    header = ",".join(["Id"] + [f"q{i}" for i in range(len(ANSWER_COLUMNS))])
    rest = ["x"] * (len(ANSWER_COLUMNS) - 3)
    rec1 = ",".join(["1", '"x, ""y"" z"', "", '""'] + rest)
    rec2 = ",".join(["2", '"two\nlines"', "NA", "v"] + rest)
    with open(path, "w", newline="") as fh:
        fh.write(header + "\r\n" + rec1 + "\r\n" + rec2 + "\r\n")
    rows = {r.response_id: r for r in csv_files.read_response_csv(spark, path).collect()}
    assert rows[1].main_branch == 'x, "y" z' and rows[1].age is None and rows[1].employment == ""
    assert rows[2].main_branch == "two\nlines" and rows[2].age == "NA"


def test_storage_pointer_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "pointer.csv")
    # Made-up three-line storage pointer in place of an export.
    with open(path, "w") as fh:
        fh.write("version https://git-lfs.github.com/spec/v1\noid sha256:abc\nsize 159525875\n")
    with pytest.raises(Exception):
        csv_files.read_response_csv(spark, path).collect()
    # One record per line: counting does not parse the fields, reading them fails.
    single = csv_files.read_response_csv(spark, path, multi_line=False)
    assert single.count() == 2
    with pytest.raises(Exception):
        single.collect()


def test_large_exports_are_many_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(2 * csv_files.ROWS_PER_FILE + 1).coalesce(1).select(F.col("id").alias("response_id"))
    path = csv_files.write_csv_export(rows, os.path.join(folder, "export"))
    assert len(spark.read.text(path).inputFiles()) == 3
    read = csv_files.read_csv_export(spark, path, rows.schema)
    assert read.agg(F.count("response_id"), F.sum("response_id")).first() == rows.agg(F.count("response_id"), F.sum("response_id")).first()
