"""Operators over multi-select answers.

Every operator splits cells with :func:`canvass.functions.tokens` inside a
``Generate`` (no shuffle), then counts with a partial + final hash aggregate,
so a popular label or group is combined map-side before it is shuffled.
Denominators (answered rows, mention totals) are taken in the same scan:
they are summed over the aggregated label counts with a window, never by a
second pass over the raw rows.  Label-level results are bounded by the
questionnaire's label lists, so those windows only see small inputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import answered, keep_rows, percent, tokens


def _group_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*[F.col(c) for c in by])


def count_responses(df: DataFrame, id_column: str = "response_id", by: Sequence[str] = (), name: str = "responses") -> DataFrame:
    """Rows carrying an id (NULL ids are not counted, repeats are), overall
    or per group; NULL is a group of its own."""
    return df.groupBy(*by).agg(F.count(id_column).alias(name))


def segment_of(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first rule whose condition holds, else ``default``;
    a condition that is NULL does not hold."""
    out = None
    for condition, label in rules:
        cond = F.coalesce(condition, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def choices_by_segment(
    df: DataFrame,
    column: str,
    rules: Sequence[tuple[Column, str]],
    default: str,
    segment: str = "segment",
    missing: str = "na",
    sep: str = ";",
) -> DataFrame:
    """Label frequencies of ``column`` per cohort named by ``rules`` (see
    :func:`segment_of`); the columns of :func:`label_counts` with ``segment``
    as the group."""
    return label_counts(df.withColumn(segment, segment_of(rules, default)), column, by=[segment], missing=missing, sep=sep)


def explode_choices(
    df: DataFrame,
    column: str,
    keep: Sequence[str] = (),
    missing: str = "na",
    sep: str = ";",
    label: str = "label",
    position: str | None = None,
) -> DataFrame:
    """One row per token of ``column``, carrying the ``keep`` columns.

    Rows are filtered by the ``missing`` policy first, so ``NA`` is tested on
    whole cells only.  With ``position`` the 0-based token index is added.
    """
    base = df.filter(keep_rows(column, missing)).select(*keep, tokens(column, sep).alias("_t"))
    if position:
        return base.select(*keep, F.posexplode("_t").alias(position, label))
    return base.select(*keep, F.explode("_t").alias(label))


def label_counts(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    missing: str = "na",
    sep: str = ";",
) -> DataFrame:
    """Label frequencies of one multi-select column, overall or per group.

    Returns ``by..., label, mentions, respondents, rows, group_mentions``:
    ``mentions`` counts token occurrences (a label repeated in a cell counts
    twice), ``respondents`` counts rows holding the label at least once,
    ``rows`` is the number of rows in the group passing the ``missing`` policy
    and ``group_mentions`` all token occurrences of the group.
    """
    by = list(by)
    # Tokens are sorted so a repeat of a label sits right after it: a token
    # starts a new label of its row when it differs from its predecessor.
    cells = df.filter(keep_rows(column, missing)).select(*by, F.array_sort(tokens(column, sep)).alias("_s"))
    per_label = cells.select(*by, "_s", F.posexplode("_s").alias("_pos", "label"))
    previous = F.element_at(F.col("_s"), F.greatest(F.col("_pos"), F.lit(1)).cast("int"))
    counts = per_label.groupBy(*by, "label").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if((F.col("_pos") == 0) | (previous != F.col("label"))).alias("respondents"),
        F.count_if(F.col("_pos") == 0).alias("_first"),
    )
    w = _group_window(by)
    return counts.select(
        *by,
        "label",
        "mentions",
        "respondents",
        F.sum("_first").over(w).alias("rows"),
        F.sum("mentions").over(w).alias("group_mentions"),
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), name: str = "question",
    value: str = "cell",
) -> DataFrame:
    """Long form of several text columns: ``keep..., name, value`` (one Generate)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns])
    return df.select(*keep, F.inline(pairs))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank: str | None = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``.

    Spark plans this as a ``WindowGroupLimit`` that trims every partition to
    ``k`` rows per group before the shuffle, so a large group costs little.
    """
    w = Window.partitionBy(*[F.col(c) for c in by]).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    if rank:
        return ranked.withColumnRenamed("_rank", rank)
    return ranked.drop("_rank")


def top_choice(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    k: int = 1,
    missing: str = "na",
    sep: str = ";",
) -> DataFrame:
    """Most frequent tokens per group: ``by..., rank, label, mentions``.

    Ties are broken by label, ascending in binary order.
    """
    counts = explode_choices(df, column, keep=by, missing=missing, sep=sep).groupBy(
        *by, "label"
    ).agg(F.count(F.lit(1)).alias("mentions"))
    return top_per_group(counts, by, [F.desc("mentions"), F.asc("label")], k=k).select(
        *by, "rank", "label", "mentions"
    )


def side_by_side(
    df: DataFrame,
    columns: Mapping[str, str],
    missing: str = "na",
    sep: str = ";",
) -> DataFrame:
    """Token occurrences of several multi-select columns, label by label.

    ``columns`` maps a side name to its column.  Returns ``label`` and, for
    each side ``s``, ``s_count`` (occurrences on that side, 0 when absent) and
    ``s_total`` (all token occurrences on that side).  One scan and one
    aggregate replace the outer joins of per-side counts.
    """
    names = list(columns)
    long = unpivot_columns(df, [columns[n] for n in names], name="_side", value="_cell")
    side_of = {columns[n]: i for i, n in enumerate(names)}
    side_id = F.col("_side")
    exploded = long.filter(keep_rows("_cell", missing)).select(
        side_id, F.explode(tokens("_cell", sep)).alias("label")
    )
    aggs = [
        F.sum(F.when(side_id == F.lit(col_name), 1).otherwise(0)).cast("long").alias(f"{names[i]}_count")
        for col_name, i in side_of.items()
    ]
    counts = exploded.groupBy("label").agg(*aggs)
    w = Window.partitionBy()
    return counts.select(
        "label",
        *[F.col(f"{n}_count") for n in names],
        *[F.sum(f"{n}_count").over(w).alias(f"{n}_total") for n in names],
    )


def share_of_side(count: str, total: str) -> Column:
    """A side's share of its mentions; 0 for a label absent from that side."""
    return F.when(F.col(count) == 0, F.lit(0.0)).otherwise(percent(count, total))


def cross_choices(
    df: DataFrame,
    row: str,
    column: str,
    missing: str = "null",
    sep: str = ";",
) -> DataFrame:
    """Pairs of labels from two multi-select cells of the same row.

    Each row contributes every (row token, column token) pair of its own
    cells; pairs never span rows.  Returns ``row_label, col_label, pairs,
    row_pairs`` with ``row_pairs`` the pairs of that row label.
    """
    cells = df.filter(keep_rows(row, missing) & keep_rows(column, missing)).select(
        tokens(row, sep).alias("_r"), tokens(column, sep).alias("_c")
    )
    pairs = cells.select(F.explode("_r").alias("row_label"), "_c").select(
        "row_label", F.explode("_c").alias("col_label")
    )
    counts = pairs.groupBy("row_label", "col_label").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.withColumn("row_pairs", F.sum("pairs").over(Window.partitionBy("row_label")))


def stack_of(columns: Sequence[str], joiner: str = " | ") -> Column:
    """Whole cells joined in column order, skipping NULL and ``NA`` cells."""
    return F.concat_ws(joiner, *[F.when(answered(c), F.col(c)) for c in columns])


def top_combinations(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    k: int = 10,
    joiner: str = " | ",
    name: str = "stack",
) -> DataFrame:
    """Most frequent whole-cell combinations of ``columns`` (per group).

    Cells are neither split nor sorted; rows whose cells are all missing are
    dropped.  Returns ``by..., rank, name, rows``, ties by text ascending.
    """
    from canvass.functions import any_answered

    stacks = df.filter(any_answered(*columns)).select(*by, stack_of(columns, joiner).alias(name))
    counts = stacks.groupBy(*by, name).agg(F.count(F.lit(1)).alias("rows"))
    if not by:
        # A sorted limit keeps k rows per task before one small final merge;
        # distinct stacks can be as many as rows, so they are never ranked in
        # one window.
        top = counts.orderBy(F.desc("rows"), F.asc(name)).limit(k)
        return top.select(
            F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(name))).alias("rank"), name, "rows"
        )
    return top_per_group(counts, by, [F.desc("rows"), F.asc(name)], k=k).select(
        *by, "rank", name, "rows"
    )


def rate(df: DataFrame, where: Column, base: Column) -> DataFrame:
    """One row: ``hits`` (rows matching ``where`` within ``base``) and ``base``."""
    return df.agg(
        F.count_if(where & base).alias("hits"),
        F.count_if(base).alias("base"),
    )


def distribution(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    missing: str = "na",
) -> DataFrame:
    """Whole-cell answer frequencies: ``by..., column, rows, group_rows``."""
    by = list(by)
    counts = (
        df.filter(keep_rows(column, missing))
        .groupBy(*by, column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.withColumn("group_rows", F.sum("rows").over(_group_window(by)))
