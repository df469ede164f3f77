"""Column expressions for questionnaire answers.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never send rows through Python.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

# The text a questionnaire export writes for an unanswered item.
MISSING_TEXT = "NA"

# Leading integer of a text: optional spaces and '+', then digits.
LEADING_INTEGER_PATTERN = r"^ *\+?([0-9]+)"
# Leading decimal number of a text: optional spaces and sign, digits with an
# optional fraction, or a bare fraction, then an optional exponent.
LEADING_NUMBER_PATTERN = r"^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: ColumnOrName) -> Column:
    """True when the cell is not NULL; the ``NA`` text counts as present."""
    return col(c).isNotNull()


def answered(c: ColumnOrName) -> Column:
    """True when the cell is neither NULL nor exactly ``NA``; ``''`` is answered."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(MISSING_TEXT))


def keep_rows(c: ColumnOrName, missing: str = "na") -> Column:
    """Row filter for a missing-answer policy.

    ``'na'`` drops NULL and ``NA`` cells, ``'null'`` drops only NULL cells and
    ``'keep'`` drops nothing.
    """
    if missing == "na":
        return answered(c)
    if missing == "null":
        return present(c)
    if missing == "keep":
        return F.lit(True)
    raise ValueError(f"unknown missing-answer policy {missing!r}")


def any_answered(*cols: ColumnOrName) -> Column:
    """True when at least one of the cells is answered."""
    return reduce(lambda a, b: a | b, (answered(c) for c in cols))


def answer_or_null(c: ColumnOrName) -> Column:
    """The cell with the ``NA`` text turned into NULL."""
    c = col(c)
    return F.when(answered(c), c)


def mentions(c: ColumnOrName, text: str) -> Column:
    """Case-insensitive substring test (NULL stays NULL)."""
    return F.contains(F.lower(col(c)), F.lower(F.lit(text)))


def mentions_any(c: ColumnOrName, *texts: str) -> Column:
    return reduce(lambda a, b: a | b, (mentions(c, t) for t in texts))


def tokens(c: ColumnOrName, sep: str = ";") -> Column:
    """Labels of a multi-select cell as an array.

    One delimiter at the very end is ignored, the rest is split on ``sep`` and
    each token is stripped of spaces.  Empty and repeated tokens stay, and
    ``NA`` is never tested per token.  NULL gives NULL.
    """
    s = re.escape(sep)
    trimmed = F.regexp_replace(col(c), s + r"\z", "")
    return F.transform(F.split(trimmed, s, -1), lambda x: F.trim(x))


def distinct_tokens(c: ColumnOrName, sep: str = ";") -> Column:
    """The distinct non-empty labels of a cell, in first-seen order."""
    return F.filter(F.array_distinct(tokens(c, sep)), lambda x: x != F.lit(""))


def leading_integer(c: ColumnOrName) -> Column:
    """Integer read from the start of a text, 0 when it has none; NULL stays NULL.

    ``'16 years'`` is 16, ``'15.9'`` is 15, ``'1e+05'`` is 1, ``'-5'`` and worded
    answers are 0.
    """
    c = col(c)
    digits = F.regexp_extract(c, LEADING_INTEGER_PATTERN, 1)
    return F.when(c.isNotNull(), F.coalesce(digits.try_cast("long"), F.lit(0).cast("long")))


def leading_number(c: ColumnOrName) -> Column:
    """Decimal number read from the start of a text, 0.0 when it has none.

    ``'1,000'`` is 1.0, ``'1e+05'`` is 100000.0, ``'NaN'`` is 0.0; NULL stays NULL.
    """
    c = col(c)
    text = F.regexp_extract(c, LEADING_NUMBER_PATTERN, 1)
    return F.when(c.isNotNull(), F.coalesce(text.try_cast("double"), F.lit(0.0)))


def whole_number(c: ColumnOrName, low: int, high: int) -> Column:
    """The cell as an integer when, after trimming spaces, it is a whole number
    between ``low`` and ``high``; NULL otherwise."""
    t = F.trim(col(c))
    v = t.try_cast("long")
    return F.when(t.rlike(r"^[0-9]+$") & (v >= low) & (v <= high), v)


def percent(n: ColumnOrName, d: ColumnOrName) -> Column:
    """``100*n/d`` rounded half-up to two places, NULL when ``d`` is 0.

    Computed in exact integer arithmetic, ``floor((20000*n + d) / (2*d)) / 100``,
    so results never depend on floating-point division.
    """
    n, d = col(n).cast("long"), col(d).cast("long")
    a = n * F.lit(20000) + d
    b = d * F.lit(2)
    return F.when(d > 0, (a - F.pmod(a, b)) / b / F.lit(100.0))


def round_half_up(c: ColumnOrName, places: int = 2) -> Column:
    """Round a double half-up on its decimal representation."""
    return F.round(col(c), places)


def natural_order(c: ColumnOrName) -> list[Column]:
    """Sort keys putting shorter texts first: ``'5'`` before ``'10'``, words last."""
    return [F.octet_length(col(c)), col(c)]
