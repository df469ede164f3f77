"""Professional experience of respondents who left it out.

The answer is taken from donors: respondents who gave the same related answers. What is
carried over is not their experience itself but by how much it differs from another
answer in years, the work experience or the years of coding, so that a few donors are
enough. The questions are asked in order from the closest group of donors to everyone,
and the first group that is large enough gives its median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions import answer_or_null, whole_number
from canvass.operators.current import current_rows
from canvass.operators.stats import exact_median
from canvass.plans.models import held_out
from canvass.session import cut_lineage

#: Answers that stand for a number of years, and the most that an estimate says.
FEWEST, MOST = ("Less than 1 year", 0), ("More than 50 years", 51)

#: Donors that a group needs.
LEAST_DONORS = 5


def years(c: str) -> Column:
    """An answer in years as a whole number; NULL for anything else."""
    number = whole_number(c, 0, 2**31 - 1)
    return F.when(F.col(c) == FEWEST[0], FEWEST[1]).when(F.col(c) == MOST[0], MOST[1]).otherwise(number).cast("double")


def donor_groups() -> list[tuple[Column, list[Column]]]:
    """From the closest group to the widest: the years that the experience is measured
    from, and the answers that donors share. Where one of them is missing, the row has
    no donors in this group."""
    work, coding = F.col("work"), F.col("coding")
    ahead = F.greatest(F.least(coding - work, F.lit(9.0)), F.lit(-2.0))
    nothing, branch, age = F.lit(0.0), F.col("main_branch"), F.col("age")
    return [
        (work, [ahead, F.least(work, F.lit(3.0)), branch]),
        (work, [F.least(work, F.lit(3.0))]),
        (coding, [F.least(coding, F.lit(12.0)), branch]),
        (coding, [F.least(coding, F.lit(12.0))]),
        (nothing, [age, branch]),
        (nothing, [age]),
        (nothing, []),
    ]


def estimate_experience(rows: DataFrame, least: int = LEAST_DONORS) -> DataFrame:
    """``rows`` (``response_id``, ``known``, ``work``, ``coding``, ``age``, ``main_branch``)
    with ``estimate`` added. Only rows that are not held out are donors. If no group is
    large enough, everyone's median counts, and 0 if nobody answered."""
    donors = rows.filter(~held_out() & F.col("known").isNotNull())
    estimates = []
    for i, (start, shared) in enumerate(donor_groups()):
        group = F.struct(start.isNotNull().alias("start"), *[a.alias(f"a{k}") for k, a in enumerate(shared)])
        complete = start.isNotNull()
        for answer in shared:
            complete = complete & answer.isNotNull()
        medians = exact_median(
            donors.filter(complete).select(group.cast("string").alias("_group"), (F.col("known") - start).alias("_more")),
            ["_group"], F.col("_more"), name=f"_more{i}",
        ).filter(F.col("n") >= (least if shared else 1))
        rows = rows.withColumn("_group", F.when(complete, group.cast("string"))).join(medians.drop("n"), "_group", "left").drop("_group")
        estimates.append(start + F.col(f"_more{i}"))
    estimate = F.greatest(F.lit(0.0), F.least(F.lit(float(MOST[1])), F.coalesce(*estimates, F.lit(0.0))))
    return rows.withColumn("estimate", estimate).drop(*[f"_more{i}" for i in range(len(estimates))])


def fill_in_experience(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per current respondent the ``years`` of professional coding, answered or
    ``filled`` in, and the ``estimate`` that the other answers suggest; and, as one row,
    the mean error over held-out respondents beside that of their age's median."""
    answers = current_rows(responses).select(
        "response_id", years("years_code_pro").alias("known"), years("work_exp").alias("work"), years("years_code").alias("coding"),
        answer_or_null("main_branch").alias("main_branch"), "age",
    )
    estimated = cut_lineage(estimate_experience(cut_lineage(answers)))
    medians = exact_median(
        estimated.filter(~held_out()).withColumnRenamed("age", "_age"), ["_age"], F.col("known"), name="_median"
    ).drop("n")
    test = estimated.filter(held_out() & F.col("known").isNotNull()).join(medians, F.col("age").eqNullSafe(F.col("_age")), "left")
    quality = test.agg(
        F.avg(F.abs(F.col("estimate") - F.col("known"))).alias("held_out_error"),
        F.avg(F.abs(F.col("_median") - F.col("known"))).alias("age_median_error"),
    )
    filled = estimated.select(
        "response_id", F.coalesce("known", "estimate").alias("years"), F.col("known").isNull().alias("filled"), "estimate"
    )
    return filled, quality
