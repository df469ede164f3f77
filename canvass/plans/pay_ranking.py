"""Countries ranked by median pay, with how sure each rank is.

The median of a country's respondents is an estimate for its developers, and a poor one
where few responded. Order statistics bound it without any assumption about how pay is
spread: each respondent is above the true median with probability one half, so the
number of them above it is that of heads in as many tosses of a coin.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from canvass.operators.current import current_rows
from canvass.operators.stats import values_at_places
from canvass.plans.pay import usd_population

#: Probability that the true median lies beyond a bound, on each side.
TAIL = 0.025


def median_bound(n: int, tail: float = TAIL) -> int:
    """The largest whole number k for which ``n`` tosses of a fair coin give fewer than k
    heads with probability ``tail`` at most."""
    first = max(0, int(n / 2 - 20 * math.sqrt(n)))  # fewer heads never happen
    heads = np.arange(first, n // 2 + 1, dtype=float)
    start = math.lgamma(n + 1) - math.lgamma(first + 1) - math.lgamma(n - first + 1) - n * math.log(2)
    steps = np.log(n - heads[:-1]) - np.log(heads[:-1] + 1)
    chance = np.exp(start + np.concatenate([[0.0], np.cumsum(steps)]))
    return first + int(np.searchsorted(np.cumsum(chance), tail, "right"))


@F.pandas_udf(LongType())
def _median_bound(n: pd.Series) -> pd.Series:
    return n.map({size: median_bound(int(size)) for size in n.unique()}).astype("int64")


def country_pay_ranking(responses: DataFrame) -> DataFrame:
    """Per country: respondents with dollar pay, their median, its 95% bounds, and the
    best and the worst rank that the country may have given everyone's bounds. Countries
    with too few respondents for bounds have neither bounds nor ranks."""

    def places(n: F.Column) -> F.Column:
        k = F.nullif(_median_bound(n), F.lit(0))
        return F.array(k, n + 1 - k, F.floor((n + 1) / 2), F.floor(n / 2) + 1)

    population = usd_population(current_rows(responses)).filter(F.col("usd") < float("inf"))
    low, high, middle, next_middle = (F.col("values")[i] for i in range(4))
    medians = values_at_places(population, ["country"], F.col("usd"), places).select(
        "country", F.col("n").alias("respondents"), ((middle + next_middle) / 2).alias("median_usd"),
        low.alias("low_usd"), high.alias("high_usd"),
    )
    # All bounds in one descending line, a few rows for each country. Before a high bound
    # stand the low ones above it, before a low bound the high ones not below it.
    bounds = medians.filter("low_usd is not null").select(
        "country",
        F.explode(F.array(*[F.struct(F.col(f"{e}_usd").alias("usd"), F.lit(e).alias("end")) for e in ("low", "high")])).alias("b"),
    )
    line = Window.partitionBy().orderBy(F.desc("b.usd"), "b.end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = bounds.select("country", "b.end", *[F.count_if(F.col("b.end") == e).over(line).alias(e) for e in ("low", "high")])
    ranks = counted.groupBy("country").agg(
        (F.max(F.when(F.col("end") == "high", F.col("low"))) + 1).alias("best_rank"),
        F.max(F.when(F.col("end") == "low", F.col("high"))).alias("worst_rank"),
    )
    return medians.join(ranks, "country", "left").orderBy(F.desc("median_usd"), "country")
