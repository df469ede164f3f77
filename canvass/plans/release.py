"""Publication of the current responses without recognisable respondents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import MISSING_TEXT
from canvass.operators.current import current_rows
from canvass.session import cut_lineage
from canvass.sources.schema import ANSWER_COLUMNS

#: Answers by which somebody could be recognised, in the order they are given up.
RECOGNISABLE = ["org_size", "dev_type", "ed_level", "age", "country"]

#: Every combination of them that is published belongs to so many rows at least.
LEAST_ROWS = 5

PUBLISHED = [c for c in ANSWER_COLUMNS if c not in ("currency", "comp_total")]


def release_stages(rows: DataFrame) -> DataFrame:
    """The combinations of recognisable answers in ``rows``, how many ``rows``
    have them, what of them may be published (``new_<column>``) and the ``stage``
    in which they were released, NULL if withheld.

    Small groups give up one answer after the other and join larger ones.
    """
    new = [f"new_{c}" for c in RECOGNISABLE]
    left = rows.groupBy(*RECOGNISABLE).agg(F.count(F.lit(1)).alias("rows"))
    left = left.select("*", *(F.col(c).alias(f"new_{c}") for c in RECOGNISABLE))
    judged = []
    for stage, given_up in enumerate([None, *RECOGNISABLE], 1):
        if given_up:
            left = left.withColumn(f"new_{given_up}", F.lit(MISSING_TEXT))
        left = cut_lineage(left)
        large = left.groupBy(*new).agg(F.sum("rows").alias("_all")).filter(F.col("_all") >= LEAST_ROWS).drop("_all")
        judged.append(left.join(large, new, "left_semi").withColumn("stage", F.lit(stage)))
        left = left.join(large, new, "left_anti")
    judged.append(left.withColumn("stage", F.lit(None).cast("int")))
    return cut_lineage(reduce(DataFrame.unionByName, judged))


def public_release(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows to publish, ordered by a hash of what they say, and the ``rows``
    released in each ``stage`` (NULL: withheld)."""
    current = current_rows(responses).select(*PUBLISHED).withColumns(
        {c: F.coalesce(c, F.lit(MISSING_TEXT)) for c in RECOGNISABLE}
    )
    stages = release_stages(current)
    released = current.join(stages.filter("stage is not null").drop("rows"), RECOGNISABLE).select(
        *(F.col(f"new_{c}").alias(c) if c in RECOGNISABLE else F.col(c) for c in PUBLISHED)
    )
    report = stages.groupBy("stage").agg(F.sum("rows").alias("rows"))
    return released.orderBy(F.xxhash64(*PUBLISHED)), report
