"""Exact order statistics per group without buffering a group in memory.

``F.median`` / ``percentile`` keep every distinct value of a group in one
aggregation buffer, so a group holding a third of the table lands in one
task's memory.  :func:`exact_median` works on a value histogram instead:

1. count rows per (group, value) -- a partial aggregate, shuffled on the
   value too, so a hot group spreads over many tasks;
2. count rows per (group, coarse bucket), where the bucket is an
   order-preserving function of the value, and run a window over those few
   bucket rows to find the bucket(s) holding the middle ranks;
3. keep only histogram rows from those buckets and run the exact running
   count there.

Only step 3 sorts values inside one group, and only the values of at most
two buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numeric_bucket(v: Column, per_doubling: int = 64) -> Column:
    """Order-preserving coarse bucket of a double: ``per_doubling`` buckets for
    each doubling of ``|v| + 1``, mirrored for negative values."""
    mag = F.log2(F.abs(v) + F.lit(1.0)) * F.lit(float(per_doubling))
    b = F.when(mag < F.lit(1e15), F.floor(mag)).otherwise(F.lit(10**15).cast("long"))
    return F.when(v < 0, -b).otherwise(b)


def text_bucket(v: Column, chars: int = 2) -> Column:
    """Order-preserving coarse bucket of a text in binary order: its first
    ``chars`` characters."""
    return F.substring(v, 1, chars)


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    order: Column,
    value: Callable[[Column], Column] | None = None,
    bucket: Callable[[Column], Column] = numeric_bucket,
    name: str = "median",
    with_summary: bool = False,
) -> DataFrame:
    """Exact median per group: the middle row, or the mean of the two middle rows.

    Rows are ranked by ``order`` (NULL ``order`` rows are ignored); ``value``
    maps an ``order`` value to the number averaged (default: the order value
    itself), which lets the median rank rows by their text but report the
    number they hold.  Returns ``by..., n, name``; with ``with_summary`` also
    ``mean``, ``min`` and ``max`` of the values, taken from the same histogram
    so no second pass over the input is needed.
    """
    by = list(by)
    value = value or (lambda c: c)
    hist = (
        df.select(*by, order.alias("_o"))
        .filter(F.col("_o").isNotNull())
        .groupBy(*by, "_o")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", bucket(F.col("_o")))
        .withColumn("_v", value(F.col("_o")).cast("double"))
    )
    buckets = hist.groupBy(*by, "_b").agg(
        F.sum("_c").alias("_bc"),
        F.sum(F.col("_v") * F.col("_c")).alias("_bs"),
        F.min("_v").alias("_bmin"),
        F.max("_v").alias("_bmax"),
    )
    g = Window.partitionBy(*[F.col(c) for c in by])
    running = g.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("_hi", F.sum("_bc").over(running))
        .withColumn("_n", F.sum("_bc").over(g))
        .withColumn("_sum", F.sum("_bs").over(g))
        .withColumn("_min", F.min("_bmin").over(g))
        .withColumn("_max", F.max("_bmax").over(g))
        .withColumn("_lo", F.col("_hi") - F.col("_bc"))
        .withColumn("_r1", F.floor((F.col("_n") + 1) / 2))
        .withColumn("_r2", F.floor(F.col("_n") / 2) + 1)
    )
    targets = buckets.filter((F.col("_lo") < F.col("_r2")) & (F.col("_hi") >= F.col("_r1")))
    targets = targets.select(
        *[F.col(c).alias(f"_t_{c}") for c in by], F.col("_b").alias("_tb"), "_lo", "_n", "_r1", "_r2",
        "_sum", "_min", "_max",
    )
    # Null-safe on every key, so the join infers no extra filter on the
    # histogram: both uses of it stay one plan and Spark reuses its shuffle
    # instead of scanning the input twice.
    on = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in by] + [F.col("_b").eqNullSafe(F.col("_tb"))],
    )
    cand = hist.join(targets, on, "inner").select(
        *by, "_o", "_v", "_c", "_b", "_lo", "_n", "_r1", "_r2", "_sum", "_min", "_max"
    )
    inside = Window.partitionBy(*[F.col(c) for c in by], F.col("_b")).orderBy("_o").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cand = cand.withColumn("_cum", F.col("_lo") + F.sum("_c").over(inside)).withColumn(
        "_prev", F.col("_cum") - F.col("_c")
    )
    v = F.col("_v")
    hit1 = (F.col("_prev") < F.col("_r1")) & (F.col("_cum") >= F.col("_r1"))
    hit2 = (F.col("_prev") < F.col("_r2")) & (F.col("_cum") >= F.col("_r2"))
    picked = cand.groupBy(*by).agg(
        F.max("_n").alias("n"),
        F.max(F.when(hit1, v)).alias("_v1"),
        F.max(F.when(hit2, v)).alias("_v2"),
        F.max("_sum").alias("_sum"),
        F.max("_min").alias("_min"),
        F.max("_max").alias("_max"),
    )
    out = picked.select(*by, "n", ((F.col("_v1") + F.col("_v2")) / 2).alias(name), "_sum", "_min", "_max")
    if not with_summary:
        return out.drop("_sum", "_min", "_max")
    return out.select(
        *by, "n", name, (F.col("_sum") / F.col("n")).alias("mean"),
        F.col("_min").alias("min"), F.col("_max").alias("max"),
    )


def join_on_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join two per-group results on their (possibly NULL) group keys."""
    by = list(by)
    if not by:
        raise ValueError("join_on_groups needs at least one group column")
    r = right.select(*[F.col(c).alias(f"_j_{c}") for c in by], *[c for c in right.columns if c not in by])
    on = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_j_{c}"]) for c in by])
    return left.join(r, on, how).drop(*[f"_j_{c}" for c in by])


def values_at_places(df: DataFrame, by: Sequence[str], value: Column, places: Callable[[Column], Column]) -> DataFrame:
    """Exact order statistics per group: ``by...``, ``n`` (rows with a value) and
    ``values``, those at the given places of the group's values in ascending order.

    ``places`` makes an array of places (from 1) of the group's ``n``. A place that is
    NULL or that the group doesn't have gives NULL. Like :func:`exact_median`, this
    sorts only the values of the buckets that hold the places.
    """
    by = list(by)
    hist = (
        df.select(*by, value.cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", numeric_bucket(F.col("_v")))
    )
    group = Window.partitionBy(*by)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    wanted = (
        hist.groupBy(*by, "_b")
        .agg(F.sum("_c").alias("_bc"))
        .withColumn("n", F.sum("_bc").over(group))
        .withColumn("_before", F.sum("_bc").over(group.orderBy("_b").rowsBetween(*so_far)) - F.col("_bc"))
        .select(*by, "_b", "_bc", "n", "_before", F.posexplode(places(F.col("n"))).alias("_i", "_place"))
    )
    # A place that no bucket holds still needs its row, so each group's first bucket keeps it.
    held = (F.col("_place") > F.col("_before")) & (F.col("_place") <= F.col("_before") + F.col("_bc"))
    nowhere = (F.col("_before") == 0) & (F.col("_place").isNull() | ~F.col("_place").between(1, F.col("n")))
    wanted = wanted.filter(held | nowhere).select(*by, "_b", "n", "_i", (F.col("_place") - F.col("_before")).alias("_place"))
    # Several places may lie in one bucket; each ranks the bucket's values by itself.
    inside = Window.partitionBy(*by, "_b", "_i").orderBy("_v").rowsBetween(*so_far)
    ranked = join_on_groups(hist, wanted, [*by, "_b"], "inner").withColumn("_upto", F.sum("_c").over(inside))
    hit = (F.col("_place") <= F.col("_upto")) & (F.col("_place") > F.col("_upto") - F.col("_c"))
    found = ranked.groupBy(*by, "n", "_i").agg(F.max(F.when(hit, F.col("_v"))).alias("_v"))
    in_order = F.array_sort(F.collect_list(F.struct("_i", "_v")))
    return found.groupBy(*by, "n").agg(F.transform(in_order, lambda x: x["_v"]).alias("values"))
