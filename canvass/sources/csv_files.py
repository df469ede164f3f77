"""Questionnaire CSV exports: reading them with a declared schema and
storing the response table.

Exports are comma-separated with ``"`` quoting (inner quotes doubled), one
header row and answers bound by position, so a header whose names differ
from the schema is accepted.  An unquoted empty field is NULL, a quoted
empty field is ``''`` and the ``NA`` text stays text, because it is one of
the two forms of a missing answer and reports decide how to treat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.sources.schema import ANSWERS_SCHEMA, CODEBOOK_SCHEMA, EXPORT_SCHEMA


#: Most rows in one exported file.
ROWS_PER_FILE = 50_000

# Read in place of a quoted empty field, so that it can be told apart from an
# unquoted empty field (NULL); it is then turned back into ''.
_QUOTED_EMPTY = "\u0000"


def read_csv_export(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with ``schema``, failing on any malformed record.

    ``multi_line`` allows quoted line breaks; it reads each file in one task,
    so large exports known to be one record per line read faster without it.
    """
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", _QUOTED_EMPTY)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_response_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Bulk-load questionnaire answer files: ``response_id`` and 52 answers."""
    return read_csv_export(spark, path, ANSWERS_SCHEMA, multi_line)


def read_full_export_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Load the questionnaire's public export: ``response_id`` and all 113 answers,
    those of :func:`read_response_csv` among them."""
    return read_csv_export(spark, path, EXPORT_SCHEMA, multi_line)


def read_codebook_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the questionnaire's question list (six text columns)."""
    return read_csv_export(spark, path, CODEBOOK_SCHEMA, multi_line=True)


def write_csv_export(df: DataFrame, path: str) -> str:
    """Write rows as a CSV export readable by :func:`read_csv_export`
    (NULL as an empty field, ``''`` as ``""``, spaces around values kept).

    A file with quoted line breaks is read in one task, so none holds more than
    ``ROWS_PER_FILE`` rows."""
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def save_responses(df: DataFrame, target: str, mode: str = "errorifexists", schema: T.StructType = ANSWERS_SCHEMA) -> str:
    """Store a response table at ``target`` as Parquet with the declared
    column types.  ``mode`` is explicit: a repeated load must choose to
    replace (``overwrite``) or add (``append``) rather than silently duplicate."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode(mode).parquet(target)
    return target


def save_responses_table(
    df: DataFrame,
    database: str,
    table: str,
    mode: str = "errorifexists",
    schema: T.StructType = ANSWERS_SCHEMA,
    path: str | None = None,
) -> str:
    """Store a response table in the session catalog, creating the database
    when needed.  Its files go to ``path``, or else to the catalog's warehouse."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    writer = typed.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(f"`{database}`.`{table}`")
    return f"{database}.{table}"
