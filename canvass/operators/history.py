"""Every respondent's answers with the time they were valid.

At any time the valid row of a respondent is the one that
:func:`canvass.operators.current.current_rows` keeps among the rows loaded so far. As a
later load wins a tie, a row becomes valid when it is loaded unless an earlier load
brought a later submission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.current import by_repetition, ranked, unranked
from canvass.sources.schema import ANSWER_COLUMNS


def respondent_history(responses: DataFrame) -> DataFrame:
    """All rows that were ever valid, columns unchanged, with ``valid_to``, the time the
    id's next row took over (NULL for the last), and ``changed``, the answer columns that
    differ from the id's previous valid row (empty for the first).

    Repeats of a row, and rows loaded together with a preferred one of the same id, are
    dropped in the task that reads them, before any shuffle. Rows of respondents who
    answered once are not shuffled at all.
    """
    columns = responses.columns
    single, repeated = by_repetition(responses)
    unchanged = F.array().cast("array<string>")
    loads = (
        repeated.select("response_id", F.col("loaded_at").alias("_at"), ranked(columns).alias("_row"))
        .groupBy("response_id", "_at")
        .agg(F.min("_row").alias("_row"))
    )
    in_order = Window.partitionBy("response_id").orderBy("_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Ranked rows hold negated times: the latest submission is the smallest.
    valid = loads.withColumn("_latest", F.min("_row.submitted_at").over(so_far)).filter(
        F.col("_row.submitted_at") == F.col("_latest")
    )
    answers = [c for c in ANSWER_COLUMNS if c in columns]
    differ = [F.when(~F.col(f"_row.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in answers]
    changes = (
        valid.withColumn("valid_to", F.lead("_at").over(in_order))
        .withColumn("_before", F.lag("_row").over(in_order))
        .withColumn("changed", F.when(F.col("_before").isNull(), unchanged).otherwise(F.array_compact(F.array(*differ))))
        .select(*unranked(columns, "_row"), "valid_to", "changed")
    )
    return single.select("*", F.lit(None).cast("timestamp").alias("valid_to"), unchanged.alias("changed")).union(changes)


def as_of(history: DataFrame, time: Column) -> DataFrame:
    """The response rows as they were at ``time``: one for each respondent known then."""
    valid = (F.col("loaded_at") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.filter(valid).drop("valid_to", "changed")
