"""Classification and scoring expressions built from ordered business rules."""

from __future__ import annotations

import operator
from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lower, when

from pumpjack.functions.nulls import ColumnOrName, to_column


def classify(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE expression returning the result of the first matching rule. Results are literals or columns."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def decode(
    code: ColumnOrName, labels: Mapping[Hashable, Any], default: Any = None
) -> Column:
    """Look up a code's label in a code-to-label mapping."""
    code = to_column(code)
    return classify(((code == key, label) for key, label in labels.items()), default)


def map_code_to_group(
    code: ColumnOrName, groups: Mapping[Any, Sequence[Hashable]], default: Any = None
) -> Column:
    """Look up a code's group in a group-to-codes mapping."""
    code = to_column(code)
    return classify(
        ((code.isin(*codes), group) for group, codes in groups.items()), default
    )


def contains_any(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings, ignoring case."""
    lowercase_text = lower(text)
    return reduce(
        operator.or_,
        (lowercase_text.contains(substring.lower()) for substring in substrings),
    )


def classify_by_keywords(
    text: ColumnOrName, labels: Mapping[str, Sequence[str]], default: Any = None
) -> Column:
    """Return the first label with a keyword that appears in the text, ignoring case."""
    return classify(
        ((contains_any(text, *keywords), label) for label, keywords in labels.items()),
        default,
    )


def band(
    value: ColumnOrName,
    upper_bounds: Mapping[float, str],
    overflow_label: str,
    missing: str | None = None,
) -> Column:
    """Bucket a value into labelled ranges. `upper_bounds` are inclusive, so the ranges are contiguous."""
    value = to_column(value)
    bucket_rules = [
        (value <= bound, label) for bound, label in sorted(upper_bounds.items())
    ]
    return classify([(value.isNull(), missing), *bucket_rules], overflow_label)


def weighted_score(weights: Mapping[str, int]) -> Column:
    """Sum the weights of the SQL conditions that evaluate to true."""
    return expr(
        " + ".join(
            f"if({condition}, {weight}, 0)" for condition, weight in weights.items()
        )
    )


def quality_score(penalties: Mapping[str, int]) -> Column:
    """Return 100 minus the row's total penalty. `penalties` maps each defect's SQL condition to its penalty."""
    return 100 - weighted_score(penalties)
