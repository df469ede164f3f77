"""How answers depend on each other: between single-choice questions, and from
the technologies people use to those they want."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import answered, distinct_tokens
from canvass.operators.itemsets import sets_of_size
from canvass.sources.schema import MATRIX_FAMILIES

QUESTIONS = [
    "main_branch", "age", "remote_work", "attention_check", "ed_level", "dev_type", "org_size", "purchase_influence",
    "country", "currency", "so_visit_freq", "so_account", "ai_select", "ai_sent", "ai_threat", "industry",
    "survey_length", "survey_ease",
]

#: Share of the score that follows what users want; the rest is spread evenly.
FOLLOWED = 0.85


def question_associations(responses: DataFrame) -> DataFrame:
    """Chi-square and Cramér's V for every two single-choice questions, over the
    rows that answer both.  NULL where a question has fewer than two answers."""
    given = F.array(*(
        F.when(answered(q), F.struct(F.lit(i).alias("question"), F.col(q).alias("answer"))) for i, q in enumerate(QUESTIONS)
    ))
    observed = sets_of_size(responses.select(F.array_compact(given).alias("items")), 2).select(
        F.col("item_1.question").alias("a"), F.col("item_2.question").alias("b"),
        F.col("item_1.answer").alias("answer_a"), F.col("item_2.answer").alias("answer_b"), "rows",
    )
    of_pair = Window.partitionBy("a", "b")
    expected = F.sum("rows").over(Window.partitionBy("a", "b", "answer_a")) * F.sum("rows").over(
        Window.partitionBy("a", "b", "answer_b")
    ) / F.sum("rows").over(of_pair)
    cells = observed.withColumn("expected", expected)
    # Combinations that never occur add their expected rows: all but those of the others.
    apart = F.sum((F.col("rows") - F.col("expected")) ** 2 / F.col("expected"))
    sums = cells.groupBy("a", "b").agg(
        F.sum("rows").alias("n"),
        F.count_distinct("answer_a").alias("labels_a"),
        F.count_distinct("answer_b").alias("labels_b"),
        (apart + F.greatest(F.sum("rows") - F.sum("expected"), F.lit(0.0))).alias("chi"),
    )
    pairs = responses.sparkSession.createDataFrame(
        [(i, j, QUESTIONS[i], QUESTIONS[j]) for i, j in combinations(range(len(QUESTIONS)), 2)],
        "a int, b int, question_a string, question_b string",
    )
    least = F.least("labels_a", "labels_b")
    zero = F.lit(0).cast("long")
    return pairs.join(sums, ["a", "b"], "left").orderBy("a", "b").select(
        "question_a", "question_b",
        F.coalesce("n", zero).alias("respondents"),
        F.coalesce("labels_a", zero).alias("labels_a"),
        F.coalesce("labels_b", zero).alias("labels_b"),
        F.when(least > 1, F.col("chi")).alias("chi_square"),
        F.when(least > 1, F.sqrt(F.col("chi") / (F.col("n") * (least - 1)))).alias("cramers_v"),
    )


def _scores(moves: pd.DataFrame) -> pd.DataFrame:
    """Stationary scores of one family, from its weights between labels."""
    labels = pd.Index(moves["used"]).union(moves["wanted"]).unique()
    used, wanted = labels.get_indexer(moves["used"]), labels.get_indexer(moves["wanted"])
    n = len(labels)
    left = np.bincount(used, moves["weight"], n)
    share = moves["weight"].to_numpy() / left[used]
    score, before = np.full(n, 1 / n), np.zeros(n)
    while np.abs(score - before).max() > 1e-15:
        before = score
        moved = np.bincount(wanted, before[used] * share, n) + before[left == 0].sum() / n
        score = (1 - FOLLOWED) / n + FOLLOWED * moved
        score /= score.sum()
    return pd.DataFrame({"family": moves["family"].iloc[0], "label": labels, "score": score})


def technology_migration(responses: DataFrame) -> DataFrame:
    """Technologies of each family ranked by where users want to go next.

    A row spreads a weight of 1 over its pairs of a used and a wanted label; a
    label scores high when users of high-scoring labels want it.  The pairs are
    summed first, so the task of a family gets one row for every two labels.
    """
    families = F.array(*(
        F.struct(
            F.lit(f).alias("family"),
            F.when(answered(f"{f}_have_worked_with"), distinct_tokens(f"{f}_have_worked_with")).alias("used"),
            F.when(answered(f"{f}_want_to_work_with"), distinct_tokens(f"{f}_want_to_work_with")).alias("wanted"),
        )
        for f in MATRIX_FAMILIES.values()
    ))
    rows = responses.select(F.explode(families).alias("r")).select("r.*").filter("size(used) > 0 and size(wanted) > 0")
    moves = (
        rows.withColumn("weight", 1 / (F.size("used") * F.size("wanted")))
        .select("family", F.explode("used").alias("used"), "wanted", "weight")
        .select("family", "used", F.explode("wanted").alias("wanted"), "weight")
        .groupBy("family", "used", "wanted")
        .agg(F.sum("weight").alias("weight"))
    )
    scores = moves.groupBy("family").applyInPandas(_scores, "family string, label string, score double")

    def named(side: str) -> Column:
        return F.transform(side, lambda label: F.struct(label.alias("label"), F.lit(side).alias("side")))

    counts = (
        rows.select("family", F.explode(F.concat(named("used"), named("wanted"))).alias("s"))
        .groupBy("family", F.col("s.label").alias("label"))
        .agg(F.count_if(F.col("s.side") == "used").alias("users"), F.count_if(F.col("s.side") == "wanted").alias("wanters"))
    )
    return counts.join(scores, ["family", "label"]).select("family", "label", "users", "wanters", "score").orderBy(
        "family", F.desc("score"), "label"
    )
