"""One current row per respondent.

Rows sharing a ``response_id`` are ranked by latest ``submitted_at``, then
latest ``loaded_at``, then smallest answer columns in table order (binary
text, NULL first).  The ranking is a total order on distinct rows, so exact
repeats collapse to one row and the result does not depend on input order.

Most respondents answer once.  Their rows stay where they are: a count of the
ids alone tells which ones repeat, and only rows of those are compared.

The winner is found with ``min`` over a struct whose leading fields are the
ranking key.  That is an ordinary aggregate with a map-side partial step,
so an id repeated across a third of the table is reduced per task before
it is shuffled, and no group is ever sorted or buffered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.sources.schema import ANSWER_COLUMNS, TIME_COLUMNS


def ranked(columns: list[str]) -> Column:
    """All columns but the id as a struct that sorts the preferred version of a
    respondent first; :func:`unranked` turns it back into columns."""
    first = [c for c in ANSWER_COLUMNS if c in columns]
    rest = [c for c in columns if c not in {"response_id", "submitted_at", "loaded_at", *first}]
    return F.struct(
        (-F.unix_micros("submitted_at")).alias("submitted_at"),
        (-F.unix_micros("loaded_at")).alias("loaded_at"),
        *first,
        *rest,
    )


def unranked(columns: list[str], row: str) -> list[Column]:
    """The original ``columns`` from ``response_id`` and the struct ``row``."""
    def value(c: str) -> Column:
        if c == "response_id":
            return F.col(c)
        return F.timestamp_micros(-F.col(f"{row}.{c}")) if c in TIME_COLUMNS else F.col(f"{row}.{c}")

    return [value(c).alias(c) for c in columns]


#: Bits in which ids are marked, and how many of them make a block.
MARKS, BLOCK = 2**27, 2**15


def marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with the column ``marked``: true for every ``response_id`` in ``ids``, and
    for the few others that share a bit with one.

    The bits are all that is sent to the tasks: at most 16 MB, whatever the number of ids.
    """
    bit = F.pmod(F.xxhash64("response_id"), F.lit(MARKS))
    block, place = F.shiftright(bit, 15), bit.bitwiseAND(BLOCK - 1)
    bits = ids.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return (
        rows.withColumn("_block", block)
        .join(F.broadcast(bits), "_block", "left")
        .select(*rows.columns, found.alias("marked"))
    )


def by_repetition(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with an id in two parts: those whose id occurs once, and those of all
    repeated ids. A few of the former may be among the latter."""
    rows = responses.filter(F.col("response_id").isNotNull())
    repeated = rows.groupBy("response_id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    rows = marked(rows, repeated)
    return rows.filter(~F.col("marked")).drop("marked"), rows.filter("marked").drop("marked")


def current_rows(responses: DataFrame) -> DataFrame:
    """The preferred row of every non-NULL ``response_id``, all columns unchanged."""
    columns = responses.columns
    single, repeated = by_repetition(responses)
    rows = repeated.select("response_id", ranked(columns).alias("_row"))
    return single.union(rows.groupBy("response_id").agg(F.min("_row").alias("_row")).select(*unranked(columns, "_row")))


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row.  Every value is written with its length before it,
    so different rows are never written alike."""
    def written(field: T.StructField) -> Column:
        value = F.unix_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)
        text = value.cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(written, df.schema)), 256))


def dedupe_counts(responses: DataFrame) -> DataFrame:
    """One row: ``rows``, ``null_ids`` (rows without an id), ``repeats``
    (exact repeats dropped), ``superseded`` (older versions dropped) and
    ``current`` (rows kept)."""
    versions = responses.select("response_id", row_digest(responses).alias("_digest"))
    distinct = versions.groupBy("response_id", "_digest").agg(F.count(F.lit(1)).alias("_c"))
    per_id = distinct.groupBy("response_id").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    has_id = F.col("response_id").isNotNull()
    totals = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_rows"))), F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce(F.sum(F.when(has_id, F.col("_rows"))), F.lit(0)).cast("long").alias("_with_id"),
        F.coalesce(F.sum(F.when(has_id, F.col("_versions"))), F.lit(0)).cast("long").alias("_distinct"),
        F.count_if(has_id).alias("current"),
    )
    return totals.select(
        "rows",
        "null_ids",
        (F.col("_with_id") - F.col("_distinct")).alias("repeats"),
        (F.col("_distinct") - F.col("current")).alias("superseded"),
        "current",
    )


def merge_current(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of rows into a one-row-per-respondent table.

    NULL ids in the batch are skipped; an id not stored yet is inserted; a
    stored row is replaced when the batch's preferred row for the id ranks
    ahead of it; otherwise the stored row stays.  ``merge_action`` tells which:
    ``inserted``, ``updated`` or ``kept``.  Merging the same batch twice changes
    nothing the second time.
    """
    columns = stored.columns
    s = stored.select("response_id", ranked(columns).alias("_stored"))
    b = current_rows(batch.select(*columns)).select("response_id", ranked(columns).alias("_new"))
    action = (
        F.when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(F.col("_new") < F.col("_stored"), F.lit("updated"))
        .otherwise(F.lit("kept"))
    )
    joined = s.join(b, "response_id", "full_outer").select("response_id", "_stored", "_new", action.alias("merge_action"))
    chosen = F.when(F.col("merge_action") == "kept", F.col("_stored")).otherwise(F.col("_new"))
    return joined.select("response_id", "merge_action", chosen.alias("_row")).select(
        *unranked(columns, "_row"), "merge_action"
    )
