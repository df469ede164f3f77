"""The survey's table book: every question's answers by respondent group.

All cells of all tables come from one aggregate. A row counts once for each pair of a
label and a group label that it names, and likewise for "any label" on either side,
which gives the bases. Those pairs are many times the rows, so each task counts them in
whole column batches, and only the counts become rows. What is shuffled is bounded by the
questionnaire's label lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from canvass.functions import percent, round_half_up
from canvass.functions.answers import MISSING_TEXT
from canvass.operators.current import current_rows
from canvass.session import cut_lineage
from canvass.sources.schema import ANSWER_COLUMNS

#: Questions with labels, and those that part the respondents into groups.
QUESTIONS = [c for c in ANSWER_COLUMNS if c not in ("comp_total", "converted_comp_yearly")]
BANNERS = ["main_branch", "age", "employment", "dev_type", "country"]

#: Least expected count in a cell that is tested, and share of false findings accepted.
LEAST_EXPECTED, FALSE_SHARE = 5, 0.05


CELLS = "question string, label string, banner string, banner_label string, n long"


def _named(cells: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The distinct labels that each cell names: row numbers in ascending order, places in
    the list of labels, and that list. Its last label is NULL, for "any"."""
    lists = pc.split_pattern(cells, ";")
    found = pc.ascii_trim(pc.list_flatten(lists), characters=" ")
    row = pc.list_parent_indices(lists).to_numpy()
    missing = pc.fill_null(pc.equal(cells, MISSING_TEXT), True).to_numpy(zero_copy_only=False)
    given = pc.not_equal(found, "").to_numpy(zero_copy_only=False) & ~missing[row]
    coded = found.dictionary_encode()
    labels = pa.concat_arrays([coded.dictionary, pa.nulls(1, coded.dictionary.type)])
    row, place = row[given].astype(np.int64), coded.indices.to_numpy()[given]
    once = np.unique(np.concatenate([row * len(labels) + place, row * len(labels) + len(labels) - 1]))
    return *np.divmod(once, len(labels)), labels


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows of a batch name each pair of a label and a group label."""
    for batch in batches:
        named = {c: _named(batch.column(c)) for c in QUESTIONS}
        for banner in BANNERS:
            group_row, group, groups = named[banner]
            size = np.bincount(group_row, minlength=batch.num_rows)
            first = np.cumsum(size) - size
            for question in QUESTIONS:
                if question == banner:
                    continue
                row, place, labels = named[question]
                # Every label of a row meets each of the row's group labels.
                times = size[row]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                pairs = np.repeat(place * len(groups), times) + group[np.repeat(first[row], times) + nth]
                counts = pc.value_counts(pa.array(pairs))
                label, banner_label = np.divmod(counts.field("values").to_numpy(), len(groups))
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(question, len(counts)), labels.take(pa.array(label)),
                    pa.repeat(banner, len(counts)), groups.take(pa.array(banner_label)), counts.field("counts"),
                ], names=["question", "label", "banner", "banner_label", "n"])


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value is at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def notable(z: Column) -> Column:
    """Whether a row's z is significant by the step-up procedure of Benjamini and Hochberg
    over all rows that have one. Runs over one partition: rows are table cells."""
    everyone = Window.partitionBy()
    p = _two_sided(z)
    rank = F.row_number().over(everyone.orderBy(p.asc_nulls_last()))
    return F.struct(p.alias("p"), (p <= FALSE_SHARE * rank / F.count(z).over(everyone)).alias("passes"))


def crosstab_book(responses: DataFrame) -> DataFrame:
    """Per question, label, banner and banner label: the group's ``base`` with an answer
    to both, the ``respondents`` that name the label, their ``percent``, that among all
    others (``rest_percent``), the z-statistic of the difference and whether it is
    ``notable``."""
    counts = cut_lineage(
        current_rows(responses).select(*QUESTIONS).mapInArrow(_pair_counts, CELLS)
        .groupBy("question", "label", "banner", "banner_label").agg(F.sum("n").alias("n"))
    )
    table = ["question", "banner"]
    one, group = F.col("label").isNotNull(), F.col("banner_label").isNotNull()
    book = (
        counts.filter(one & ~group).select(*table, "label", F.col("n").alias("_named"))
        .join(counts.filter(~one & group).select(*table, "banner_label", F.col("n").alias("base")), table)
        .join(counts.filter(~one & ~group).select(*table, F.col("n").alias("_all")), table)
        .join(counts.filter(one & group).withColumnRenamed("n", "_both"), [*table, "label", "banner_label"], "left")
        .withColumn("respondents", F.coalesce("_both", F.lit(0)))
        .withColumn("_rest", F.col("_all") - F.col("base"))
    )
    overall = F.col("_named") / F.col("_all")
    expected = F.least("base", "_rest") * F.least(overall, 1 - overall)
    difference = F.col("respondents") / F.col("base") - F.try_divide(F.col("_named") - F.col("respondents"), F.col("_rest"))
    error = F.sqrt(overall * (1 - overall) * (1 / F.col("base") + F.try_divide(F.lit(1), F.col("_rest"))))
    tested = book.withColumn("_z", F.when(expected >= LEAST_EXPECTED, F.try_divide(difference, error)))
    judged = tested.withColumn("_test", notable(F.col("_z")))
    limit = F.max(F.when(F.col("_test.passes"), F.col("_test.p"))).over(Window.partitionBy())
    return judged.select(
        "question", "label", "banner", "banner_label", "base", "respondents",
        percent("respondents", "base").alias("percent"),
        percent(F.col("_named") - F.col("respondents"), "_rest").alias("rest_percent"),
        round_half_up("_z").alias("z"),
        F.coalesce(F.col("_test.p") <= limit, F.lit(False)).alias("notable"),
    )
