"""Data quality monitoring for linked data: daily metrics, dated snapshots and threshold alerts."""

import operator
from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from claimtrail.functions.rates import percent, total
from claimtrail.functions.rules import explode_rows, first_matching_label, null_as_false
from claimtrail.operators.coverage import included_codes
from claimtrail.operators.outcomes import UNMATCHED_REASONS, TRACKED
from claimtrail.relational.lookups import with_membership_flag
from claimtrail.sources.inputs import Sources

# Metric name used for each mapping check's pass rate in the metric history.
METRIC_NAMES = {
    "patient_mapped": "Patient_Match_Rate",
    "facility_mapped": "Facility_Match_Rate",
    "code_included": "HCPCS_Coverage_Rate",
}


class ThresholdCheck(NamedTuple):
    """A quality check that fails when ``breached(value, threshold)`` is true."""

    breached: Callable[[Column, Column], Column]
    threshold: float


# Built-in quality checks and their default thresholds.
CHECKS = {
    "match_rate_critical": ThresholdCheck(operator.lt, 70),
    "match_rate_low": ThresholdCheck(operator.lt, 80),
    "latency_high": ThresholdCheck(operator.gt, 60),
    "facility_spread": ThresholdCheck(operator.gt, 20),
    "claims_before_order": ThresholdCheck(operator.gt, 0),
    "code_coverage": ThresholdCheck(operator.lt, 95),
    "mapped_orders": ThresholdCheck(operator.lt, 95),
    "high_confidence": ThresholdCheck(operator.lt, 90),
    "mapping_loss": ThresholdCheck(operator.ge, 2),
    "monthly_shift": ThresholdCheck(operator.gt, 10),
}

# Target percentage of orders for each visibility level.
VISIBILITY_TARGETS = {
    TRACKED: ThresholdCheck(operator.lt, 92),
    "pending_review": ThresholdCheck(operator.gt, 5),
    "system_exception": ThresholdCheck(operator.gt, 3),
}


def with_code_check(orders: DataFrame, code_reference: DataFrame) -> DataFrame:
    """Add a ``code_included`` flag for codes included in the code reference, regardless of effective dates."""
    return with_membership_flag(
        orders, "code_included", col("hcpcs_code"), included_codes(code_reference)
    )


def with_mapping_checks(orders: DataFrame, sources: Sources) -> DataFrame:
    """Flag whether each order's code is included and its patient and facility have mappings, active or inactive."""
    mapped_facilities = sources.facility.where(
        col("mapped_location_key").isNotNull()
    ).select("facility_id")
    orders = with_code_check(orders, sources.code_reference)
    orders = with_membership_flag(
        orders, "facility_mapped", col("facility_id"), mapped_facilities
    )
    return with_membership_flag(
        orders,
        "patient_mapped",
        col("patient_id"),
        sources.patient_crosswalk.select("patient_id"),
    )


def pass_rate(check_col: str) -> Column:
    """Return an aggregate expression for the percentage of rows that pass a mapping check."""
    return percent(count_if(check_col), count("*"))


def daily_quality_metrics(checked_orders: DataFrame, report_date: date) -> DataFrame:
    """Return one pass rate row per mapping check, dated ``report_date``."""
    return checked_orders.agg(
        explode_rows(
            {
                "metric_date": report_date,
                "metric_name": name,
                "metric_value": pass_rate(check_col),
            }
            for check_col, name in METRIC_NAMES.items()
        )
    )


def load_day_metrics(checked_records: DataFrame) -> DataFrame:
    """Compute the record count and each mapping check's pass rate per ``load_day``."""
    rates = (
        pass_rate(check_col).alias(name.lower())
        for check_col, name in METRIC_NAMES.items()
    )
    return checked_records.groupBy("load_day").agg(
        count("*").alias("record_count"), *rates
    )


def visibility_breakdown(
    orders: DataFrame, resolution: DataFrame, facility_decisions: DataFrame
) -> DataFrame:
    """Return one row per visibility level with its order count and percentage, compared with its target.

    An order is an exception if its code isn't included, or its patient or facility is unknown or can't be mapped.
    It is pending if either mapping awaits manual review. The tracked target is a minimum; the others are maximums.
    """
    outcome = col("outcome")
    action = col("action")
    is_mappable = (
        col("code_included")
        & (outcome != "exception")
        & ~action.isin("exception", "dormant")
    )
    visibility_rules = [
        ("system_exception", ~null_as_false(is_mappable)),
        ("pending_review", (outcome == "review") | action.isin("review", "conflict")),
    ]

    def build_level_row(
        level: str, check: ThresholdCheck
    ) -> dict[str, Column | str | float]:
        order_count = count_if(col("visibility") == level)
        order_pct = percent(order_count, count("*"))
        return {
            "visibility": level,
            "order_count": order_count,
            "order_pct": order_pct,
            "target_pct": float(check.threshold),
            "meets_target": null_as_false(
                ~check.breached(order_pct, lit(check.threshold))
            ),
        }

    return (
        orders.join(
            facility_decisions.select("facility_id", action), "facility_id", "left"
        )
        .join(resolution.select("patient_id", outcome), "patient_id", "left")
        .select(first_matching_label(visibility_rules, TRACKED).alias("visibility"))
        .agg(
            explode_rows(
                build_level_row(level, check)
                for level, check in VISIBILITY_TARGETS.items()
            )
        )
    )


def quality_snapshot(reason_summary: DataFrame, report_date: date) -> DataFrame:
    """Return one dated row of match totals, with unmatched order counts by reason as a JSON object."""
    counts = {
        name: total("order_count", where=col("reason") == name)
        for name in (TRACKED, *UNMATCHED_REASONS)
    }
    return reason_summary.agg(
        lit(report_date).alias("metric_date"),
        total("order_count").alias("total_orders"),
        counts[TRACKED].alias("matched_orders"),
        percent(counts[TRACKED], total("order_count")).alias("match_rate"),
        to_json(
            struct(*(counts[name].alias(name) for name in sorted(UNMATCHED_REASONS)))
        ).alias("unmatched_reasons"),
        counts["facility_mapping"].alias("facility_mapping_issues"),
        counts["patient_matching"].alias("patient_mapping_issues"),
    )


def build_check_metrics(
    summary: DataFrame, metric_date: Column | date, **metrics: Column
) -> DataFrame:
    """Build one metric row per named check for each row of ``summary``, or just once if the metrics are aggregates."""
    return summary.select(
        explode_rows(
            {
                "check_name": name,
                "metric_date": metric_date,
                "metric_value": value.cast("double"),
            }
            for name, value in metrics.items()
        )
    )


def override_check_thresholds(
    thresholds: Mapping[str, float],
) -> dict[str, ThresholdCheck]:
    """Return the built-in checks with the given threshold overrides applied."""
    if unknown := sorted(set(thresholds) - set(CHECKS)):
        raise ValueError(f"Unknown quality checks: {', '.join(unknown)}")
    return {
        name: ThresholdCheck(check.breached, thresholds.get(name, check.threshold))
        for name, check in CHECKS.items()
    }


def quality_alerts(
    metrics: DataFrame, checks: Mapping[str, ThresholdCheck]
) -> DataFrame:
    """Add ``threshold`` and ``breached`` to the output of `build_check_metrics`. A null value is never a breach."""
    name = col("check_name")
    value = col("metric_value")
    threshold = coalesce(
        *(when(name == key, float(check.threshold)) for key, check in checks.items())
    )
    breach_flags = (
        when(name == key, check.breached(value, col("threshold")))
        for key, check in checks.items()
    )
    return metrics.withColumn("threshold", threshold).withColumn(
        "breached", null_as_false(coalesce(*breach_flags))
    )
