"""Readers and writers for the stored tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a stored table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response table: one row per submitted questionnaire."""
    return read_table(spark, data_dir, "responses")


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The questionnaire's question list."""
    return read_table(spark, data_dir, "codebook")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw upload files, one text line per row."""
    return read_table(spark, data_dir, "upload_lines")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``; a re-run replaces the earlier output."""
    df.write.mode(mode).parquet(path)
    return path
