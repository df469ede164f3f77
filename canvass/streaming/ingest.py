"""Continuous load of upload files whose lines arrive over time.

Records are loaded as soon as all their lines are there, so nothing has to tell
when a file has ended.  Each step

1. adds the new lines to those that the step before could not parse yet;
2. finds how far each file goes on without a gap to the end of a record;
3. parses the lines up to there as the batch load does, and writes their rows
   and rejects;
4. keeps the other lines, and for each file its next line and whether its header
   was good.

What a step writes lies in folders with its number, which a replay replaces from
the same state.  So no record is loaded twice or lost after a stop and restart,
however long a file pauses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canvass.sources import uploads
from canvass.sources.schema import ANSWERS_SCHEMA, UPLOAD_LINES_SCHEMA

_STATE = "file_name string, next_line long, _has_header boolean"


def read_upload_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of upload lines arriving in ``folder``."""
    return spark.readStream.schema(UPLOAD_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the ``batch_id=N`` sub-folders of ``folder``."""
    p, fs = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name[len("batch_id="):]))
    return ids


def _write(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def _before(spark: SparkSession, target: str, step: int, table: str, schema) -> DataFrame:
    """What the last step before this one left in ``table``."""
    earlier = [i for i in _batch_ids(spark, os.path.join(target, table)) if i < step]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(target, table, f"batch_id={max(earlier)}"))


def load_records(spark: SparkSession, target: str, step: int, arrived: DataFrame | None = None) -> None:
    """Load every record that ``arrived`` completes.  Without new lines the input
    has ended, and the lines that wait are loaded as they are."""
    files = _before(spark, target, step, "files", _STATE)
    waiting = _before(spark, target, step, "pending", UPLOAD_LINES_SCHEMA)
    lines = waiting if arrived is None else waiting.unionByName(arrived.select(*waiting.columns))
    lines = (
        lines.dropDuplicates(["file_name", "line_no"])
        .join(files.select("file_name", "next_line"), "file_name", "left")
        .withColumn("next_line", F.coalesce("next_line", F.lit(1)))
        .filter(F.col("line_no") >= F.col("next_line"))
    )
    _write(lines, os.path.join(target, "lines"), step)
    lines = spark.read.parquet(os.path.join(target, "lines", f"batch_id={step}"))
    ends = lines.groupBy("file_name").agg(F.max("line_no").alias("end")) if arrived is None else uploads.closed_ends(lines)
    _write(ends, os.path.join(target, "ends"), step)
    ends = spark.read.parquet(os.path.join(target, "ends", f"batch_id={step}"))

    placed = lines.join(ends, "file_name", "left")
    ready = placed.filter(F.col("line_no") <= F.col("end")).select("file_name", "line_no", "line")
    judged = files.filter("_has_header is not null").select("file_name", "_has_header")
    # Rows, rejects and headers all come from the parsed records, written once.
    _write(uploads.parse_records(uploads.records_of_distinct(ready), judged), os.path.join(target, "parsed"), step)
    parsed = spark.read.parquet(os.path.join(target, "parsed", f"batch_id={step}"))
    rows = uploads.answer_rows(parsed).select(*[F.col(f.name).cast(f.dataType) for f in ANSWERS_SCHEMA.fields])
    _write(rows, os.path.join(target, "responses"), step)
    _write(uploads.rejected_records(parsed), os.path.join(target, "rejects"), step)

    left = placed.filter(F.col("end").isNull() | (F.col("line_no") > F.col("end")))
    _write(left.select("file_name", "line_no", "line"), os.path.join(target, "pending"), step)
    headers = parsed.filter("line_no = 1").select("file_name", F.col("is_header").alias("_new"))
    state = files.join(ends, "file_name", "full").join(headers, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("end") + 1, "next_line").alias("next_line"),
        F.coalesce("_has_header", "_new").alias("_has_header"),
    )
    _write(state, os.path.join(target, "files"), step)


def ingest_uploads(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start the continuous load of ``stream`` into ``target``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_records(spark, target, 2 * batch_id, batch)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint or os.path.join(target, "checkpoint"))
        .foreachBatch(handle)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def finish(spark: SparkSession, target: str) -> None:
    """Once the input has ended, load the lines still waiting: records with a
    quote left open and lines after a gap.  More input may follow; this is the
    step between the stream's last one and its next, so calling it again without
    new input changes nothing."""
    steps = [i for i in _batch_ids(spark, os.path.join(target, "files")) if i % 2 == 0]
    if steps:
        load_records(spark, target, max(steps) + 1)


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """All response rows loaded so far."""
    return spark.read.schema(ANSWERS_SCHEMA).parquet(os.path.join(target, "responses", "batch_id=*"))


def loaded_rejects(spark: SparkSession, target: str) -> DataFrame:
    """All refused records so far."""
    return spark.read.parquet(os.path.join(target, "rejects"))
