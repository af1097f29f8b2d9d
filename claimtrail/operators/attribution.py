"""One-to-one attribution of claims to orders.

Within a link key, each order is greedily assigned the earliest unassigned claim in its window. With orders
and claims both ranked by date, same-day orders get consecutive claims: order ``n`` gets claim ``n + shift``,
if that claim is within its window. Only the shift depends on earlier days, so the sequential step runs over
a key's calendar days, while its rows are ranked and joined in parallel regardless of their number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from claimtrail.defaults import CLAIM_WINDOW_DAYS
from claimtrail.relational.ordering import with_row_number


def attribute_claims(
    orders: DataFrame, claim_lines: DataFrame, window_days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Return each order with its attributed claim, if any. A claim's date is its earliest service date."""
    claims = (
        claim_lines.where(col("link_key").isNotNull() & (col("claim_id") != ""))
        .groupBy("link_key", col("claim_id").alias("id"))
        .agg(F.min("service_date").alias("day"), lit(True).alias("is_claim"))
    )
    order_events = orders.select(
        "link_key",
        col("order_number").alias("id"),
        col("order_day").alias("day"),
        lit(False).alias("is_claim"),
    )
    ranked_events = with_row_number(
        order_events.unionByName(claims),
        "place",
        ["link_key", "is_claim"],
        ["day", "id"],
    )

    claim_rank = col("place") + col("shift")
    assignments = (
        ranked_events.where("NOT is_claim")
        .join(
            _compute_daily_offsets(ranked_events, window_days),
            ["link_key", "day"],
            "left",
        )
        .select(
            "id", "link_key", "day", when(claim_rank <= col("last_claim"), claim_rank)
        )
        .toDF("order_number", "link_key", "order_day", "claim_place")
    )
    ranked_claims = (
        ranked_events.where("is_claim")
        .select("link_key", "place", "id", "day")
        .toDF("link_key", "claim_place", "claim_id", "claim_date")
    )
    return (
        assignments.join(ranked_claims, ["link_key", "claim_place"], "left")
        .select("order_number", "link_key", "order_day", "claim_id", "claim_date")
        .withColumn("days_to_claim", datediff("claim_date", "order_day"))
    )


def _compute_daily_offsets(ranked_events: DataFrame, window_days: int) -> DataFrame:
    """Compute the ``shift`` and the rank of the ``last_claim`` in the claim window, per link key and order day.

    Claims dated before the order day set a lower bound on the shift. Orders left without an available claim
    set an upper bound on the shift carried forward to later days.
    """
    day_window = Window.partitionBy("link_key").orderBy(unix_date("day"))
    cumulative_orders = F.sum("orders").over(day_window)
    prior_claims = F.sum("claims").over(day_window) - col("claims")
    last_claim = F.sum("claims").over(
        day_window.rangeBetween(Window.unboundedPreceding, window_days)
    )
    bounds = {
        "last_claim": last_claim,
        "floor": prior_claims - (cumulative_orders - col("orders")),
        "ceiling": last_claim - cumulative_orders,
    }
    prior_days_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_shift = aggregate(
        "earlier_limits",
        lit(0).cast("bigint"),
        lambda shift, day_bounds: least(
            greatest(shift, day_bounds["floor"]), day_bounds["ceiling"]
        ),
    )
    return (
        ranked_events.groupBy("link_key", "day")
        .agg(
            count_if(~col("is_claim")).alias("orders"),
            count_if("is_claim").alias("claims"),
        )
        .withColumns(bounds)
        .where(col("orders") > 0)
        .withColumn(
            "earlier_limits",
            collect_list(struct("floor", "ceiling")).over(prior_days_window),
        )
        .select(
            "link_key",
            "day",
            "last_claim",
            greatest(previous_shift, "floor").alias("shift"),
        )
    )
