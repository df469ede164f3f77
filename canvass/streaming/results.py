"""Results of every question, kept current while responses stream in.

Each respondent counts once, with the latest answers. Every batch adds its rows to those
kept in the checkpoint folder. Of the rows kept before, only those of respondents who
answer again are compared: the labels they counted for are taken back, and those that
count now are added. So a batch changes the counts only by what it brought.

Each batch writes the whole table of counts, whose size the questionnaire's label lists
bound, from that of the batch before. A batch that runs again after a stop replaces what
it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canvass.functions import answered, distinct_tokens, percent
from canvass.operators.current import current_rows, marked
from canvass.sources.schema import ANSWER_COLUMNS

#: Questions without labels of their own.
UNCOUNTED = ("comp_total", "converted_comp_yearly")


def _changes(rows: DataFrame, sign: int) -> DataFrame:
    """What ``rows`` add to the counts (``sign`` 1) or take back (-1): per question and
    label the rows that name it, and those among them that name it first."""
    cells = F.array(*[F.struct(F.lit(c).alias("question"), F.col(c).alias("cell")) for c in ANSWER_COLUMNS if c not in UNCOUNTED])
    given = rows.select(F.explode(cells).alias("a")).select("a.*").filter(answered("cell"))
    named = given.select("question", F.posexplode(distinct_tokens("cell")).alias("place", "label"))
    return named.groupBy("question", "label").agg(
        (sign * F.count(F.lit(1))).alias("change"), (sign * F.count_if(F.col("place") == 0)).alias("firsts")
    )


def respondent_results_stream(
    stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the counts of all labels current under ``output``. Rows without an id are
    skipped, repeats change nothing, and no row is too late."""
    rows = stream.select("response_id", "submitted_at", "loaded_at", *ANSWER_COLUMNS)

    def kept(df: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = os.path.join(checkpoint, table, f"batch_id={batch_id}")
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = kept(current_rows(batch), "rows", batch_id)
        changes = _changes(new, 1)
        if batch_id:
            earlier = spark.read.parquet(os.path.join(checkpoint, "rows")).filter(F.col("batch_id") < batch_id)
            again = marked(earlier.select(*new.columns), new.select("response_id")).filter("marked").drop("marked")
            before = kept(current_rows(again), "before", batch_id)
            changes = _changes(current_rows(before.union(new)), 1).union(_changes(before, -1))
            changes = changes.union(spark.read.parquet(os.path.join(output, f"batch_id={batch_id - 1}")))
        counts = changes.groupBy("question", "label").agg(F.sum("change").alias("change"), F.sum("firsts").alias("firsts")).filter("change <> 0")
        counts.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def respondent_results(spark: SparkSession, output: str) -> DataFrame:
    """The results as of the latest batch: per question and label its ``respondents``,
    how many ``answered`` the question, and the ``percent`` of these."""
    batches = spark.read.parquet(output)
    latest = batches.filter(F.col("batch_id") == (batches.agg(F.max("batch_id")).first()[0] or 0))
    answering = F.sum("firsts").over(Window.partitionBy("question"))
    return latest.withColumn("answered", answering).select(
        "question", "label", F.col("change").alias("respondents"), "answered", percent("change", "answered").alias("percent")
    )
