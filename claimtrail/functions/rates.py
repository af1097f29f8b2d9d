"""Rates and totals, using decimal arithmetic for consistent half-up rounding."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_decimal_count(count: Column | str) -> Column:
    """Cast a count to decimal to avoid overflow and precision loss in multiplication."""
    return _to_column(count).cast("decimal(19,0)")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return one count as a percentage of another, rounded half up to 2 decimals; null if ``denominator`` is 0."""
    return F.round(
        try_divide(to_decimal_count(numerator) * 100, to_decimal_count(denominator)), 2
    ).cast("double")


def grand_total(count: Column | str) -> Column:
    """Sum a count over all rows.

    The window is unpartitioned, so use this only on small summaries, such as one row per facility or code.
    """
    return F.sum(count).over(Window.partitionBy())


def share_of_total(count: Column | str) -> Column:
    """Return a count as a percentage of its `grand_total`."""
    return percent(count, grand_total(count))


def rate_difference(left: Column, right: Column) -> Column:
    """Subtract two rounded percentages in decimal to avoid floating-point error."""
    return (left.cast("decimal(18,2)") - right.cast("decimal(18,2)")).cast("double")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    filtered_value = value if where is None else when(where, _to_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def day_percentiles(days: Column | str, **fractions: float) -> list[Column]:
    """Build aggregates for exact, interpolated percentiles of whole days, each aliased to its keyword name.

    Spark keeps one counter per distinct value and merges the map-side counters, so the aggregation state of
    a group is bounded by the date range, regardless of its row count.
    """
    return [
        percentile(days, fraction).alias(name) for name, fraction in fractions.items()
    ]
