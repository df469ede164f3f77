"""Which technologies are used together: pair counts with lift, frequent
language sets, association rules and clusters of co-used technologies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import answered, any_answered
from canvass.operators.itemsets import (
    baskets,
    connected_components,
    pair_table,
    set_counts,
)
from canvass.session import cut_lineage
from canvass.sources.schema import HAVE_WORKED_WITH_COLUMNS

LANGUAGE = "language_have_worked_with"


def _language_baskets(responses: DataFrame) -> DataFrame:
    return baskets(responses, [LANGUAGE], answered(LANGUAGE))


def language_cooccurrence(responses: DataFrame) -> DataFrame:
    """Every pair of languages named in the same answer: rows holding both,
    support and lift."""
    p = pair_table(_language_baskets(responses))
    return p.select(
        "label_a",
        "label_b",
        "together",
        (F.col("together") / F.col("n")).alias("support"),
        (F.col("together") * F.col("n") / (F.col("rows_a") * F.col("rows_b"))).alias("lift"),
    ).orderBy(F.desc("together"), "label_a", "label_b")


def frequent_language_sets(
    responses: DataFrame, min_support: float = 0.05, max_size: int = 3
) -> DataFrame:
    """Sets of 1..``max_size`` languages held together by at least
    ``min_support`` of the answering rows."""
    c = set_counts(_language_baskets(responses), max_size)
    return c.filter(F.col("rows") >= F.col("n") * F.lit(min_support)).select(
        "itemset", "size", "rows", (F.col("rows") / F.col("n")).alias("support")
    ).orderBy("size", F.desc("rows"), "itemset")


def language_association_rules(
    responses: DataFrame, min_support: float = 0.05, min_confidence: float = 0.5
) -> DataFrame:
    """Rules 'users of X also use y' from frequent sets of two or three languages."""
    c = set_counts(_language_baskets(responses), max_size=3)
    frequent = cut_lineage(c.filter(F.col("rows") >= F.col("n") * F.lit(min_support)))
    sets = frequent.filter(F.col("size") >= 2).select(
        "itemset", "rows", "n", F.explode("itemset").alias("consequent")
    ).withColumn(
        "antecedent", F.array_sort(F.array_remove("itemset", F.col("consequent")))
    )
    x = frequent.select(F.col("itemset").alias("antecedent"), F.col("rows").alias("rows_x"))
    y = frequent.filter(F.col("size") == 1).select(
        F.col("itemset")[0].alias("consequent"), F.col("rows").alias("rows_y")
    )
    rules = sets.join(x, "antecedent").join(y, "consequent").withColumn(
        "confidence", F.col("rows") / F.col("rows_x")
    )
    return rules.filter(F.col("confidence") >= min_confidence).select(
        "antecedent",
        "consequent",
        (F.col("rows") / F.col("n")).alias("support"),
        "confidence",
        (F.col("confidence") * F.col("n") / F.col("rows_y")).alias("lift"),
    ).orderBy(F.desc("confidence"), "antecedent", "consequent")


def technology_clusters(
    responses: DataFrame, min_support: float = 0.01, min_lift: float = 1.5
) -> DataFrame:
    """Clusters of technologies used together across all used-last-year
    questions: connected components of pairs with enough support and lift."""
    b = baskets(responses, HAVE_WORKED_WITH_COLUMNS, any_answered(*HAVE_WORKED_WITH_COLUMNS))
    p = pair_table(b)
    links = p.filter(
        (F.col("together") >= F.col("n") * F.lit(min_support))
        & (F.col("together") * F.col("n") >= F.lit(min_lift) * F.col("rows_a") * F.col("rows_b"))
    ).select(F.col("label_a").alias("src"), F.col("label_b").alias("dst"))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").filter(F.col("size") >= 2).select(
        F.col("node").alias("label"), F.col("component").alias("cluster"), "size"
    ).orderBy("cluster", "label")
