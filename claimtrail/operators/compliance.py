"""Compliance checks for equipment billed without a supporting order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, datediff, desc, last, struct, when

from claimtrail.defaults import CLAIM_WINDOW_DAYS, REPORT_MONTHS
from claimtrail.functions.dates import lookback_start
from claimtrail.functions.rates import total
from claimtrail.functions.rules import first_matching_label, null_as_false
from claimtrail.operators.extracts import equipment_claim_lines, enrich_claim_lines
from claimtrail.relational.lookups import join_lookup
from claimtrail.sources.inputs import Sources
from claimtrail.sources.storage import materialize


def linked_claims(
    sources: Sources, report_date: date, months: int = REPORT_MONTHS
) -> DataFrame:
    """Return the first service date, line count and billed fee per equipment claim and link key.

    Only claims that began in the last ``months`` months are included.
    """
    per_account = (
        equipment_claim_lines(sources, report_date)
        .where(col("claim_id") != "")
        .groupBy("claim_id", "patient_key", "location_key")
        .agg(
            F.min("service_date").alias("first"),
            count("*").alias("lines"),
            F.sum("total_fee").alias("fee"),
        )
    )
    billed_fee = total("fee").cast("decimal(29,4)")
    return (
        enrich_claim_lines(per_account, sources)
        .groupBy("claim_id", "link_key")
        .agg(
            F.min("first").alias("claim_date"),
            F.sum("lines").alias("line_count"),
            billed_fee.alias("billed_fee"),
        )
        .where(col("claim_date") >= lookback_start(report_date, months))
    )


def _find_adjacent_orders(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Find the nearest order on or before (``earlier``) and on or after (``later``) each day, per link key.

    The windows run over one row per key and day, so partition size is bounded by the number of days.
    """
    order_struct = struct("order_day", "order_number").alias("order")
    daily_events = (
        orders.select("link_key", col("order_day").alias("claim_date"), order_struct)
        .unionByName(claims.select("link_key", "claim_date"), allowMissingColumns=True)
        .dropna(subset="link_key")
        .groupBy("link_key", "claim_date")
        .agg(F.min("order").alias("order"))
    )
    previous_order, next_order = (
        last("order", ignorenulls=True).over(
            Window.partitionBy("link_key").orderBy(direction("claim_date"))
        )
        for direction in (asc, desc)
    )
    return daily_events.select(
        "link_key",
        "claim_date",
        previous_order.alias("earlier"),
        next_order.alias("later"),
    )


def claims_without_orders(
    claims: DataFrame, orders: DataFrame, days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Return the `linked_claims` with no order in the preceding ``days`` days, adding the nearest order and a finding.

    Ties for the nearest order are broken by earliest order day, then lowest order number.
    """
    claims = materialize(claims)
    days_since = datediff("claim_date", "earlier.order_day")
    days_until = datediff("later.order_day", "claim_date")
    nearest_order = when(
        days_since.isNull() | (days_until < days_since), col("later")
    ).otherwise(col("earlier"))
    finding_rules = [
        ("unlinkable", col("link_key").isNull()),
        ("no_order", col("order_day").isNull()),
        ("billed_before_order", col("order_day") > col("claim_date")),
    ]
    return (
        join_lookup(
            claims, _find_adjacent_orders(claims, orders), ["link_key", "claim_date"]
        )
        .where(~null_as_false(days_since <= days))
        .withColumn("nearest", nearest_order)
        .select(*claims.columns, "nearest.order_number", "nearest.order_day")
        .withColumn("finding", first_matching_label(finding_rules, "outside_window"))
    )
