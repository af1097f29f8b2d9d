"""Range joins and window aggregates between orders (``order_day``) and subsequent claim lines (``service_date``).

A walk-in account or a placeholder MRN can heavily skew a join key, and a naive range join would compare
every order with every line for that key. Lines are therefore pre-aggregated to one row per key and day, so
the work per key is bounded by the number of days rather than the number of rows. Null keys never match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lag,
    lit,
    nullifzero,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from claimtrail.defaults import CLAIM_WINDOW_DAYS
from claimtrail.relational.lookups import join_lookup
from claimtrail.relational.pairs import skew_join

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowAggregate:
    """A sum, minimum or maximum over the claim lines from ``first_day`` to ``last_day`` days after an order."""

    aggregate: Callable[[str], Column]
    value: Column
    first_day: int = 0
    last_day: int = CLAIM_WINDOW_DAYS


def line_count(
    where: Column | None = None, first_day: int = 0, last_day: int = CLAIM_WINDOW_DAYS
) -> WindowAggregate:
    """Build an aggregate that counts the lines in a window matching ``where``, yielding null instead of 0."""
    return WindowAggregate(
        F.sum, lit(1) if where is None else when(where, 1), first_day, last_day
    )


def window_sum(
    count_column: str, first_day: int = 0, last_day: int = CLAIM_WINDOW_DAYS
) -> WindowAggregate:
    """Build an aggregate that sums a column of daily counts over a window, yielding null instead of 0."""
    return WindowAggregate(F.sum, nullifzero(count_column), first_day, last_day)


def _period_index(day: Column | str, days: int = CLAIM_WINDOW_DAYS) -> Column:
    """Return the index of the period (range join bin) containing a day. A claim window overlaps at most two periods."""
    return floor(unix_date(day) / (days + 1))


def _explode_periods(
    first_day: Column | str, last_day: Column | str, days: int
) -> Column:
    return explode(
        sequence(_period_index(first_day, days), _period_index(last_day, days))
    )


def get_period_boundary_days(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first and last service day per key and period, which is enough to determine whether an order matches.

    A claim window covers the end of one period and the start of the next. If it contains any line for a key,
    it must contain the last service day of the first period or the first service day of the second.
    """
    boundary_days = array_distinct(array(F.min("service_date"), F.max("service_date")))
    periods = lines.groupBy(*keys, _period_index("service_date")).agg(
        boundary_days.alias("ends")
    )
    return periods.select(*keys, explode("ends").alias("service_date"))


def collect_period_boundary_days(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the same days as `get_period_boundary_days` into one ``service_days`` array per key.

    The array size is bounded by the number of distinct days, so a hot key shuffles only one small row per task.
    """

    def is_period_boundary(_: Column, index: Column) -> Column:
        previous_period, next_period = (
            _period_index(get("days", index + offset)) for offset in (-1, 1)
        )
        return coalesce(previous_period != next_period, lit(True))

    sorted_days = sort_array(collect_set("service_date")).alias("days")
    days_per_key = (
        lines.dropna(subset=[*keys, "service_date"]).groupBy(*keys).agg(sorted_days)
    )
    return days_per_key.select(
        *keys, F.filter("days", is_period_boundary).alias("service_days")
    )


def with_first_claim(
    orders: DataFrame,
    lines: DataFrame,
    keys: Sequence[str] = ("link_key",),
    details: Sequence[str] = (),
    days: int = CLAIM_WINDOW_DAYS,
) -> DataFrame:
    """Match each order row to its earliest claim line 0 to ``days`` days later (a forward as-of join).

    Adds ``matched``, ``service_date``, ``days_to_claim`` and the line's ``details`` columns, which also break
    ties within a day. A service day is the earliest match for all orders placed since the key's previous
    service day. These intervals don't overlap, so each order joins to at most one row.

    If no details are needed, ``lines`` may have one row per key with a small ``service_days`` array. That
    form needs no intervals, which saves two shuffles.
    """
    if "service_days" in lines.columns:
        days_in_window = F.filter(
            "service_days", lambda day: datediff(day, "order_day").between(0, days)
        )
        joined = join_lookup(orders.alias("orders"), lines, keys).withColumn(
            "service_date", array_min(days_in_window)
        )
    else:
        joined = _join_claim_intervals(orders, lines, keys, details, days)
    return joined.select(
        *(f"orders.{name}" for name in orders.columns),
        col("service_date").isNotNull().alias("matched"),
        *(f"first_line.{name}" for name in details),
        "service_date",
        datediff("service_date", "order_day").alias("days_to_claim"),
    )


def _join_claim_intervals(
    orders: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    details: Sequence[str],
    days: int,
) -> DataFrame:
    """Left join each order row to the interval containing its order day, adding ``service_date`` and ``first_line``."""
    service_days = (
        lines.dropna(subset=[*keys, "service_date"])
        .groupBy(*keys, "service_date")
        .agg(F.min(struct(*details, "service_date")).alias("first_line"))
    )
    previous_day = lag("service_date").over(
        Window.partitionBy(*keys).orderBy("service_date")
    )
    intervals = service_days.withColumn(
        "span_start",
        greatest(date_add(previous_day, 1), date_sub("service_date", days)),
    ).withColumn("period", _explode_periods("span_start", "service_date", days))
    join_conditions = [
        *(col(f"orders.{key}") == col(f"spans.{key}") for key in keys),
        _period_index("order_day", days) == col("period"),
        col("order_day").between(col("span_start"), col("service_date")),
    ]
    return orders.alias("orders").join(
        intervals.alias("spans"), join_conditions, "left"
    )


def compute_daily_window_aggregates(
    orders: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Return one row per key and ``order_day``, with its ``order_rows`` count and the named window aggregates."""
    order_events = orders.select(*keys, "order_day", lit(1).alias("order_rows"))
    line_events = lines.dropna(subset=[*keys, "service_date"]).select(
        *keys,
        col("service_date").alias("order_day"),
        *(spec.value.alias(name) for name, spec in aggregates.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy(unix_date("order_day"))
    daily_aggregates = (
        spec.aggregate(name).alias(name) for name, spec in aggregates.items()
    )
    window_aggregates = {
        name: spec.aggregate(name).over(
            key_window.rangeBetween(spec.first_day, spec.last_day)
        )
        for name, spec in aggregates.items()
    }
    return (
        order_events.unionByName(line_events, allowMissingColumns=True)
        .groupBy(*keys, "order_day")
        .agg(count("order_rows").alias("order_rows"), *daily_aggregates)
        .withColumns(window_aggregates)
        .where(col("order_rows") > 0)
    )


def with_window_aggregates(
    orders: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add the named window aggregates to each order row. ``orders`` is read twice, so materialize it first."""
    daily_aggregates = compute_daily_window_aggregates(
        orders, lines, keys, **aggregates
    ).drop("order_rows")
    return orders.join(daily_aggregates, [*keys, "order_day"], "left")


def window_days(
    order_days: DataFrame, service_days: DataFrame, days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Left join each order day to every service day with the same link key 0 to ``days`` days later.

    Both inputs have one row per key and day. Rows are compared only within the same period.
    """
    periods = _explode_periods(date_sub("service_date", days), "service_date", days)
    binned_service_days = service_days.withColumnRenamed(
        "link_key", "line_key"
    ).withColumn("period", periods)
    join_conditions = [
        col("link_key") == col("line_key"),
        _period_index("order_day", days) == col("period"),
        datediff("service_date", "order_day").between(0, days),
    ]
    return order_days.join(binned_service_days, join_conditions, "left")


def range_join_lines(
    orders: DataFrame,
    lines: DataFrame,
    keys: Sequence[str] = ("link_key",),
    days: int = CLAIM_WINDOW_DAYS,
) -> DataFrame:
    """Join each order row to every claim line 0 to ``days`` days later, adding ``days_to_claim``.

    Use this when the output must list individual pairs. Each order is compared with the lines of at most two
    periods, and a skew join distributes the pairs of a hot key across tasks.
    """
    orders = orders.withColumn(
        "period", _explode_periods("order_day", date_add("order_day", days), days)
    )
    return (
        skew_join(
            orders,
            lines.withColumn("period", _period_index("service_date", days)),
            [*keys, "period"],
        )
        .withColumn("days_to_claim", datediff("service_date", "order_day"))
        .where(col("days_to_claim").between(0, days))
        .drop("period")
    )
