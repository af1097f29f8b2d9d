"""Helpers that convert conditions into flags, labels and lists of rule violations."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    inline,
    lit,
    struct,
    when,
)


def null_as_false(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def to_flag(condition: Column) -> Column:
    """Convert a condition to a 0/1 flag that reports can sum. Null becomes 0."""
    return null_as_false(condition).cast("int")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(
    rules: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in rules), lit(default)
    )


def broken_rules(violations: Mapping[str, Column]) -> Column:
    """Return a sorted array with the names of the rules that each row violates."""
    return array_compact(
        array(*(when(violations[name], name) for name in sorted(violations)))
    )


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into ``rows``, whose values are columns or literals.

    Apply this to a global aggregate to get a report that lists every category, even for empty input.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))
