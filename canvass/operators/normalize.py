"""Table-level clean-up of raw answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import answer_or_null, leading_integer, leading_number, whole_number


def normalize_answers(
    df: DataFrame,
    nullify: Sequence[str] = (),
    integers: Sequence[str] = (),
    numbers: Sequence[str] = (),
    scores: dict[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Clean answer columns in one projection.

    ``nullify`` columns get ``NA`` turned into NULL; ``integers`` columns
    become the leading integer of the text and ``numbers`` the leading
    decimal number (both NULL for a missing answer); ``scores`` maps a column
    to an inclusive range and keeps only whole numbers inside it.  Other
    columns are left unchanged and column order is kept.
    """
    scores = scores or {}
    exprs = {}
    for c in nullify:
        exprs[c] = answer_or_null(c)
    for c in integers:
        exprs[c] = F.when(F.col(c).isNotNull() & (F.col(c) != "NA"), leading_integer(c))
    for c in numbers:
        exprs[c] = F.when(F.col(c).isNotNull() & (F.col(c) != "NA"), leading_number(c))
    for c, (low, high) in scores.items():
        exprs[c] = whole_number(c, low, high)
    return df.withColumns(exprs)
