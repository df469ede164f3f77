"""Usual dollar pay for every country, role and experience.

Most combinations have few respondents or none. So pay is modelled as a product of
what a country, a role and an experience each contribute, fitted on the logarithm of
pay, and the range around it is that of all respondents around their own prediction.

Respondents whose id is a multiple of five are held out of all estimates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import answered, leading_number
from canvass.operators.current import current_rows
from canvass.plans.models import held_out, stored_model
from canvass.session import cut_lineage

KEYS = ["country", "dev_type", "years_code_pro"]

#: Percentiles of a range.
RANGE = {"low": 0.25, "middle": 0.5, "high": 0.75}

#: Penalty on large contributions, in respondents, and relative error of the percentiles.
SHRINKAGE, ACCURACY = 2.0, 10_000


def paid_rows(responses: DataFrame) -> DataFrame:
    """``response_id``, the keys and the logarithm of dollar pay (NULL without pay) of
    every current respondent."""
    usd = leading_number("converted_comp_yearly")
    has_pay = answered("converted_comp_yearly") & (usd > 0) & (usd < float("inf"))
    return current_rows(responses).select("response_id", *KEYS, F.when(has_pay, F.log(usd)).alias("log_pay"))


def combinations(rows: DataFrame) -> DataFrame:
    """Every combination of answers to the keys, also of those never given together. Its
    size is that of the questionnaire's label lists multiplied."""
    lists = [rows.filter(answered(key)).select(key).distinct() for key in KEYS]
    return reduce(DataFrame.crossJoin, lists)


def _quality(ranges: DataFrame, rows: DataFrame) -> DataFrame:
    """Share of held-out respondents within their range, and the loss of the ranges
    relative to that of their country's percentiles."""
    paid = rows.filter("log_pay is not null")
    by_country = paid.filter(~held_out()).groupBy("country").agg(
        *[F.percentile_approx("log_pay", F.lit(share), F.lit(ACCURACY)).alias(f"country_{name}") for name, share in RANGE.items()]
    )

    def loss(prefix: str) -> F.Column:
        missed = [(F.col("log_pay") - F.col(f"{prefix}{name}"), share) for name, share in RANGE.items()]
        return F.sum(reduce(lambda a, b: a + b, [F.greatest(d * share, d * (share - 1)) for d, share in missed]))

    logs = ranges.select(*KEYS, *[F.log(name).alias(name) for name in RANGE])
    test = paid.filter(held_out()).join(logs, KEYS).join(by_country, "country")
    return test.agg(
        F.avg(F.col("log_pay").between(F.col("low"), F.col("high")).cast("int")).alias("share_in_range"),
        F.try_divide(loss(""), loss("country_")).alias("relative_loss"),
    )


def pay_ranges(responses: DataFrame, model_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Per combination of ``country``, ``dev_type`` and ``years_code_pro``: its
    ``respondents`` with pay and the ``low``, ``middle`` and ``high`` quartile estimated for
    it; and the held-out quality as one row. Without any pay to learn from, the
    quartiles are NULL."""
    rows = cut_lineage(paid_rows(responses))
    training = rows.filter(~held_out() & F.col("log_pay").isNotNull())
    counts = rows.filter("log_pay is not null").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("respondents"))
    grid = combinations(rows).join(counts, KEYS, "left").withColumn("respondents", F.coalesce("respondents", F.lit(0)))
    n = training.count()
    if n:
        labels = {key: F.coalesce(key, F.lit("NA")) for key in KEYS}
        codes, flags = [f"_{key}" for key in KEYS], [f"_is_{key}" for key in KEYS]
        stages = [
            StringIndexer(inputCols=KEYS, outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=flags, outputCol="features"),
            LinearRegression(labelCol="log_pay", regParam=SHRINKAGE / n, standardization=False, solver="normal"),
        ]
        fitted = Pipeline(stages=stages).fit(training.withColumns(labels))
        model = stored_model(fitted, model_path, responses.sparkSession)
        around = model.transform(training.withColumns(labels)).select((F.col("log_pay") - F.col("prediction")).alias("more"))
        spread = around.agg(F.percentile_approx("more", list(RANGE.values()), ACCURACY)).first()[0]
        priced = model.transform(grid)
        quartiles = {name: F.exp(F.col("prediction") + more) for name, more in zip(RANGE, spread)}
    else:
        priced, quartiles = grid, {name: F.lit(None).cast("double") for name in RANGE}
    ranges = cut_lineage(priced.select(*KEYS, "respondents", *[value.alias(name) for name, value in quartiles.items()]))
    return ranges, _quality(ranges, rows)
