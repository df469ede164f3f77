"""Item-set counting over multi-select answers.

A row's *items* are the distinct non-empty labels of one or more cells.  Sets
of a size are generated one item at a time, each item followed only by those
after it, and counted by one hash aggregate on plain text columns.  The work
per row is bounded by the row's own items, popular sets are combined before
the shuffle, and no list of items is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions import answered, tokens


def row_items(cells: Sequence[str]) -> Column:
    """Sorted distinct non-empty tokens of the answered ``cells`` of a row."""
    empty = F.array().cast("array<string>")
    parts = [F.when(answered(c), tokens(c)).otherwise(empty) for c in cells]
    merged = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.array_sort(F.filter(F.array_distinct(merged), lambda x: x != F.lit("")))


def baskets(df: DataFrame, cells: Sequence[str], population: Column) -> DataFrame:
    """One ``items`` array per population row (rows with no items stay, so
    they count towards the population size)."""
    return df.filter(population).select(row_items(cells).alias("items"))


def sets_of_size(baskets_df: DataFrame, size: int) -> DataFrame:
    """Rows holding each set of ``size`` items: ``item_1``, ``item_2``, ... in
    sorted order and ``rows``."""
    chosen: list[str] = []
    left = baskets_df.select(F.col("items").alias("_left"))
    for k in range(1, size + 1):
        item = f"item_{k}"
        left = left.select(*chosen, "_left", F.posexplode("_left").alias("_at", item)).select(
            *chosen, item, F.slice("_left", F.col("_at") + 2, F.size("_left")).alias("_left")
        )
        chosen.append(item)
    return left.groupBy(*chosen).agg(F.count(F.lit(1)).alias("rows"))


def with_population(counts: DataFrame, baskets_df: DataFrame) -> DataFrame:
    """Attach ``n``, the number of baskets, to every count.  It is a single row,
    so it is sent to every task."""
    n = baskets_df.agg(F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(n))


def set_counts(baskets_df: DataFrame, max_size: int = 2) -> DataFrame:
    """Rows holding each item set of 1..``max_size`` items: ``itemset`` (sorted
    array), ``size``, ``rows`` and ``n``, the number of baskets."""
    sizes = [
        sets_of_size(baskets_df, size).select(
            F.array(*(f"item_{k}" for k in range(1, size + 1))).alias("itemset"), F.lit(size).alias("size"), "rows"
        )
        for size in range(1, max_size + 1)
    ]
    return with_population(reduce(DataFrame.unionByName, sizes), baskets_df)


def pair_table(baskets_df: DataFrame) -> DataFrame:
    """``label_a, label_b, together, rows_a, rows_b, n`` for every two items
    that a basket holds together."""
    single = sets_of_size(baskets_df, 1)
    a = single.select(F.col("item_1").alias("label_a"), F.col("rows").alias("rows_a"))
    b = single.select(F.col("item_1").alias("label_b"), F.col("rows").alias("rows_b"))
    pairs = sets_of_size(baskets_df, 2).toDF("label_a", "label_b", "together")
    return with_population(pairs.join(a, "label_a").join(b, "label_b"), baskets_df).select(
        "label_a", "label_b", "together", "rows_a", "rows_b", "n"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``src, dst`` label
    pairs: ``node, component`` with the component named by its smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so a long chain halves per round.  Rounds go on until
    no label changes; each is checkpointed, so the lineage stays one round deep.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint(eager=True)
    comp = both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("component")
    )
    comp = comp.checkpoint(eager=True)
    while True:
        near = both.join(comp.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("component").alias("_near"))
        lower = comp.join(near, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("component")
        )
        further = comp.select(F.col("node").alias("component"), F.col("component").alias("_further"))
        comp = lower.join(further, "component").select(
            "node", "_old", F.least("component", "_further").alias("component")
        ).checkpoint(eager=True)
        if comp.filter(F.col("component") != F.col("_old")).isEmpty():
            return comp.select("node", "component")
        comp = comp.select("node", "component")
