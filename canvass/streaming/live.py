"""Live reports over a stream of response rows.

Each runner takes a streaming DataFrame of response rows, a checkpoint
location and an output folder, starts a Structured Streaming query and
returns it.  State lives in the checkpoint's state store, so a stopped query
resumes where it left off without counting a row twice; results are written
with ``foreachBatch``, replacing the output written for a batch id, so a
replayed batch writes the same files again instead of adding to them.

Late rows are never dropped: the aggregations keep no watermark.  Their state
is bounded by the label lists (database names, countries) or by the hours of
the collection window, but for the distinct ids per hour, which grow with the
respondents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canvass.functions import answered, percent, tokens
from canvass.plans.profiles import utc_hour_start
from canvass.operators.current import current_rows
from canvass.sources.schema import RESPONSE_COLUMNS, RESPONSES_SCHEMA


def read_response_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of response rows arriving in ``folder``."""
    return (
        spark.readStream.schema(RESPONSES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _start(df: DataFrame, mode: str, checkpoint: str, handler, trigger: dict) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return writer.trigger(**trigger).start()


def database_usage_stream(
    stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the database usage report current: token occurrences and their
    share of the answering rows, rewritten at ``output`` after each batch."""
    col = "database_have_worked_with"
    tok = stream.filter(answered(col)).select(F.posexplode(tokens(col)).alias("pos", "label"))
    counts = tok.groupBy("label").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.when(F.col("pos") == 0, 1).otherwise(0)).alias("firsts"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        d = F.sum("firsts").over(Window.partitionBy())
        out = batch.select(
            F.col("label").alias("DatabaseName"), "users", percent(F.col("users"), d).alias("percentage")
        )
        out.write.mode("overwrite").parquet(output)

    return _start(counts, "complete", checkpoint, write, trigger or {"availableNow": True})


def top_countries_stream(
    stream: DataFrame, output: str, checkpoint: str, k: int = 5, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the ``k`` countries with the most respondent ids current."""
    counts = stream.groupBy("country").agg(F.count("response_id").alias("responses"))

    def write(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(F.desc("responses"), F.asc_nulls_last("country")).limit(k)
        top.select("responses", "country").write.mode("overwrite").parquet(output)

    return _start(counts, "complete", checkpoint, write, trigger or {"availableNow": True})


def _delta_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch_id={batch_id}")
        )

    return write


def hourly_submissions_stream(
    stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Rows and distinct respondent ids per UTC hour of submission.

    Two queries share the input: one counts rows per hour, the other keeps
    each (hour, id) once and counts them.  Each writes the hours it revised
    in a batch to ``output/rows`` or ``output/ids``; :func:`hourly_result`
    reads the latest revision of every hour.
    """
    hours = stream.select(utc_hour_start("submitted_at").alias("window_start"), "response_id")
    rows = hours.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows"))
    ids = (
        hours.filter(F.col("response_id").isNotNull())
        .dropDuplicates(["window_start", "response_id"])
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    t = trigger or {"availableNow": True}
    return [
        _start(rows, "update", os.path.join(checkpoint, "rows"), _delta_writer(os.path.join(output, "rows")), t),
        _start(ids, "update", os.path.join(checkpoint, "ids"), _delta_writer(os.path.join(output, "ids")), t),
    ]


def _latest(spark: SparkSession, folder: str, key: str, value: str) -> DataFrame:
    deltas = spark.read.parquet(folder)
    return deltas.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def hourly_result(spark: SparkSession, output: str) -> DataFrame:
    """The current hourly table written by :func:`hourly_submissions_stream`."""
    rows = _latest(spark, os.path.join(output, "rows"), "window_start", "rows")
    ids = _latest(spark, os.path.join(output, "ids"), "window_start", "distinct_ids")
    return rows.join(ids, "window_start", "left").select(
        "window_start", "rows", F.coalesce("distinct_ids", F.lit(0).cast("long")).alias("distinct_ids")
    )


# --- one row per respondent ------------------------------------------------


def dedupe_by_id_stream(
    stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each respondent's preferred row as rows arrive.

    A batch appends the preferred row -- latest submission, then latest load,
    then smallest answers -- of every id it holds; repeats and older
    resubmissions within the batch are dropped there, those of other batches
    when :func:`deduped_rows` reads the result.  No row is too late to count,
    and the query keeps no state.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        current_rows(batch).write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))

    columns = [c for c in RESPONSE_COLUMNS if c in stream.columns]
    return _start(stream.select(*columns), "append", checkpoint, write, trigger or {"availableNow": True})


def deduped_rows(spark: SparkSession, output: str) -> DataFrame:
    """One row per respondent of what :func:`dedupe_by_id_stream` wrote so far."""
    return current_rows(spark.read.schema(RESPONSES_SCHEMA).parquet(os.path.join(output, "batch_id=*")))
