"""Denial reason analysis and recovery prioritization for equipment claims."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    struct,
    when,
)

from claimtrail.functions.rates import total
from claimtrail.functions.statuses import is_charge, is_denied
from claimtrail.relational.ordering import with_row_number


def denial_breakdown(lines: DataFrame) -> DataFrame:
    """Aggregate denied lines, claims and fees by denial category, reason, appeal status and authorization status."""
    return (
        lines.where(is_denied())
        .groupBy("denial_category", "denial_reason", "appeal_status", "auth_status")
        .agg(
            count("*").alias("line_count"),
            count_distinct("claim_id").alias("claim_count"),
            total("total_fee").alias("denied_fee"),
        )
    )


def denial_recovery_worklist(lines: DataFrame, report_date: date) -> DataFrame:
    """Return the claims with denied charges and no net payment, ranked by denied fee within each location.

    Each claim takes its location, denial reason and appeal status from its last denied charge. Ranking is
    parallelized within a location to handle skew.
    """
    is_denied_charge = is_charge() & is_denied()
    denial_details = struct(
        "transaction_id", "location_key", "denial_reason", "appeal_status"
    )
    unpaid_claims = (
        lines.where(
            (col("claim_id") != "") & (is_denied_charge | (col("net_payments") != 0))
        )
        .groupBy("claim_id")
        .agg(
            count_if(is_denied_charge).alias("denied_lines"),
            total("total_fee", where=is_denied_charge).alias("denied_fee"),
            total("net_payments").alias("paid"),
            F.min(when(is_denied_charge, col("service_date"))).alias("first_denied"),
            F.max(when(is_denied_charge, denial_details)).alias("last_denial"),
        )
        .where((col("denied_lines") > 0) & (col("paid") <= 0))
        .select(
            "claim_id",
            "last_denial.location_key",
            "denied_lines",
            "denied_fee",
            "last_denial.denial_reason",
            "last_denial.appeal_status",
            datediff(lit(report_date), "first_denied").alias("age_days"),
        )
    )
    ranked = with_row_number(
        unpaid_claims,
        "location_rank",
        ["location_key"],
        [desc("denied_fee"), "claim_id"],
    )
    return ranked.withColumn("location_rank", col("location_rank").cast("int"))
