"""Column expressions: missing answers, tokens, number coercion, percentages."""

from canvass.functions.answers import (
    MISSING_TEXT,
    answer_or_null,
    answered,
    any_answered,
    distinct_tokens,
    keep_rows,
    leading_integer,
    leading_number,
    mentions,
    mentions_any,
    natural_order,
    percent,
    present,
    round_half_up,
    tokens,
    whole_number,
)

__all__ = [
    "MISSING_TEXT", "answer_or_null", "answered", "any_answered", "distinct_tokens",
    "keep_rows", "leading_integer", "leading_number", "mentions", "mentions_any",
    "natural_order", "percent", "present", "round_half_up", "tokens", "whole_number",
]
