"""What respondents value in their job: 100 points shared out among attributes."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions import answered, any_answered, distinct_tokens
from canvass.sources.schema import JOB_POINT_COLUMNS, JOB_POINT_ITEMS

TOTAL_POINTS = 100


def points(column: str) -> Column:
    """The points of a cell, exactly; NULL if it is no plain number or has more than 20
    decimal places, which the sum of a row could not hold."""
    text = F.trim(column)
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]{1,20}0*)?\z"), text.try_cast("decimal(28,20)"))


def shares_add_up() -> Column:
    """Whether all points of a row are numbers and make up the total."""
    given = [points(c) for c in JOB_POINT_COLUMNS]
    numbers = reduce(and_, (p.isNotNull() for p in given))
    return F.coalesce(numbers & (reduce(add, given) == TOTAL_POINTS), F.lit(False))


def faulty_shares(export: DataFrame) -> DataFrame:
    """Rows with points that are no numbers or miss the total."""
    return export.filter(any_answered(*JOB_POINT_COLUMNS) & ~shares_add_up())


def job_attribute_points(export: DataFrame, codebook: DataFrame) -> DataFrame:
    """Mean points of each job attribute per developer role, and how many gave no
    other attribute more.  A row counts for every role it names."""
    most = F.greatest(*map(points, JOB_POINT_COLUMNS))
    attributes = F.array(*(
        F.struct(
            F.lit(place).alias("place"),
            F.lit(f"JobSatPoints_{item}").alias("attribute"),
            points(column).cast("double").alias("points"),
            (points(column) == most).alias("top"),
        )
        for place, (item, column) in enumerate(zip(JOB_POINT_ITEMS, JOB_POINT_COLUMNS))
    ))
    counts = (
        export.filter(shares_add_up() & answered("dev_type"))
        .select(F.explode(distinct_tokens("dev_type")).alias("role"), attributes.alias("attributes"))
        .select("role", F.explode("attributes").alias("a"))
        .groupBy("role", "a.place", "a.attribute")
        .agg(
            F.count(F.lit(1)).alias("respondents"),
            F.avg("a.points").alias("mean_points"),
            F.count_if("a.top").alias("top_choice"),
        )
    )
    questions = codebook.select(F.col("qname").alias("attribute"), "question").dropDuplicates(["attribute"])
    return counts.join(questions, "attribute", "left").orderBy("role", "place").select(
        "role", "attribute", "question", "respondents", "mean_points", "top_choice"
    )
