"""Order lifecycle metrics: vendor performance, authorization turnaround, stage durations and overdue orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, when

from claimtrail.functions.dates import seconds_between
from claimtrail.functions.rates import day_percentiles, percent
from claimtrail.functions.rules import null_as_false
from claimtrail.functions.text import is_one_of
from claimtrail.relational.ordering import (
    summarize_distribution,
    assign_range_slices,
    with_previous_row,
)

OPEN_STATUSES = ("Placed", "Sent_to_Vendor", "In_Progress")
STOPPED_STATUSES = ("Cancelled", "Denied")

OVERDUE_COLUMNS = (
    "order_id",
    "order_status",
    "facility_id",
    "vendor_id",
    "expected_delivery_ts",
)


def _is_delivered() -> Column:
    return col("order_status") == "Delivered"


def _days_from_order(event_column: str, where: Column) -> Column:
    """Return calendar days from order to event if ``where`` holds; null if the event is missing or predates the order."""
    return when(
        where & (col(event_column) >= col("order_ts")),
        datediff(event_column, "order_ts"),
    )


def vendor_performance(orders: DataFrame) -> DataFrame:
    """Return total, delivered and stopped order counts, delivery time percentiles and on-time rate per vendor."""
    delivery_days = _days_from_order("actual_delivery_ts", where=_is_delivered())
    is_on_time = when(
        delivery_days.isNotNull(),
        col("actual_delivery_ts") <= col("expected_delivery_ts"),
    )
    return (
        orders.where(col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("order_count"),
            count_if(_is_delivered()).alias("delivered"),
            count_if(col("order_status").isin(*STOPPED_STATUSES)).alias("stopped"),
            *day_percentiles(delivery_days, median_days=0.5, p90_days=0.9),
            percent(count_if(is_on_time), count(is_on_time)).alias("on_time_pct"),
        )
    )


def authorization_turnaround(orders: DataFrame) -> DataFrame:
    """Summarize decisions, turnaround and unapproved deliveries by category for orders requiring authorization."""
    is_approved, is_denied = (
        null_as_false(is_one_of("auth_status", status))
        for status in ("Approved", "Denied")
    )
    return (
        orders.where("auth_required")
        .groupBy("dme_category")
        .agg(
            count("*").alias("order_count"),
            count_if(is_approved).alias("approved"),
            count_if(is_denied).alias("denied"),
            count_if(~is_approved & ~is_denied).alias("undecided"),
            count_if(_is_delivered() & ~is_approved).alias("delivered_unapproved"),
            *day_percentiles(
                _days_from_order("auth_ts", where=is_approved | is_denied),
                median_days=0.5,
                p90_days=0.9,
            ),
        )
    )


def order_stage_durations(records: DataFrame) -> DataFrame:
    """Return the count and duration statistics, in hours, for each status transition.

    ``records`` must contain all conformed versions. Consecutive versions with the same status count as one stage.
    """
    history_columns = ["updated_ts", "record_id", "order_status"]
    versions = assign_range_slices(
        records.select("order_id", *history_columns).distinct(),
        ["order_id"],
        history_columns,
    )
    is_status_change = ~col("order_status").eqNullSafe(col("previous.order_status"))
    stage_starts = with_previous_row(versions, ["order_id"], history_columns).where(
        is_status_change
    )
    transitions = with_previous_row(stage_starts, ["order_id"], history_columns).select(
        col("previous.order_status").alias("from_status"),
        col("order_status").alias("to_status"),
        (
            seconds_between(col("previous.updated_ts"), col("updated_ts")).cast(
                "double"
            )
            / 3600
        ).alias("hours"),
    )
    duration_stats = summarize_distribution(
        transitions,
        ["from_status", "to_status"],
        "hours",
        median_hours=0.5,
        p90_hours=0.9,
    )
    return duration_stats.withColumnsRenamed({"count": "moves", "mean": "avg_hours"})


def is_awaiting_delivery() -> Column:
    """Check whether an order is open and has an expected delivery date."""
    return (
        col("order_status").isin(*OPEN_STATUSES)
        & col("expected_delivery_ts").isNotNull()
    )


def overdue_orders(orders: DataFrame, clock: Column) -> DataFrame:
    """Return open orders whose delivery was expected before ``clock``, with the number of calendar days overdue."""
    overdue = orders.where(
        is_awaiting_delivery() & (col("expected_delivery_ts") < clock)
    )
    return overdue.select(
        *OVERDUE_COLUMNS, datediff(clock, "expected_delivery_ts").alias("days_overdue")
    )
