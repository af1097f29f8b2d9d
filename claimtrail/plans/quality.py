"""Daily quality monitoring of the linked data."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from claimtrail.defaults import REPORT_DATE, REPORT_MONTHS
from claimtrail.functions.dates import lookback_start
from claimtrail.functions.rates import rate_difference
from claimtrail.operators import extracts, facilities, feed, matching, quality
from claimtrail.operators.claim_windows import with_first_claim
from claimtrail.operators.constraints import count_foreign_key_violations
from claimtrail.plans import outcomes
from claimtrail.relational.lookups import stacked
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.storage import (
    materialize,
    materialize_concurrently,
    run_concurrently,
)


def daily_quality_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Record the patient, facility and code match rates of the day's new orders in ``quality_metrics``."""
    sources = Sources(spark, source_dir)
    checked_orders = quality.with_mapping_checks(
        feed.get_orders_loaded_since(sources.order_feed, report_date), sources
    )
    metrics = quality.daily_quality_metrics(checked_orders, report_date)
    return (
        Outputs(spark, output_dir)
        .table("quality_metrics")
        .record(metrics, "metric_date", report_date)
    )


def quality_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Record one row of match totals and unmatched reasons for the report date in ``quality_snapshots``."""
    snapshot = quality.quality_snapshot(
        outcomes.unmatched_order_reasons(spark, source_dir, report_date), report_date
    )
    return (
        Outputs(spark, output_dir)
        .table("quality_snapshots")
        .record(snapshot, "metric_date", report_date)
    )


def _build_match_metrics(sources: Sources, report_date: date) -> list[DataFrame]:
    orders, daily_claims = materialize_concurrently(
        extracts.order_extract(sources, report_date).select(
            "link_key", "order_day", "facility_state", "facility_name"
        ),
        extracts.aggregate_daily_claims(sources, report_date).select(
            "link_key", "service_date", "line_rows"
        ),
    )
    first_claims = with_first_claim(
        extracts.distinct_orders(sources, report_date), daily_claims
    )
    latencies, daily_counts = materialize_concurrently(
        first_claims.select("order_day", "matched", "days_to_claim"),
        matching.daily_pair_counts(orders, daily_claims),
    )
    overall = matching.latency_distribution(latencies)
    monthly = matching.monthly_match_trend(latencies)
    by_facility = matching.facility_match_rates(orders, daily_counts)
    by_window = matching.match_window_breakdown(daily_counts)
    rate = col("match_rate_pct")
    p90_days = col("p90_days")
    return [
        quality.build_check_metrics(
            overall,
            report_date,
            match_rate_critical=rate,
            match_rate_low=rate,
            latency_high=p90_days,
        ),
        quality.build_check_metrics(
            by_facility,
            report_date,
            facility_spread=rate_difference(F.max(rate), F.min(rate)),
        ),
        quality.build_check_metrics(
            by_window, report_date, claims_before_order=col("claims_before_order")
        ),
        quality.build_check_metrics(
            monthly, col("order_month"), monthly_shift=F.abs("rate_change")
        ),
    ]


def _build_mapping_metrics(sources: Sources, report_date: date) -> list[DataFrame]:
    coverage = facilities.facility_mapping_coverage(
        *facilities.build_site_catalogs(sources, report_date)
    )
    confidence = col("best_confidence")
    unmapped_pct = F.max(when(confidence == facilities.UNMAPPED, col("order_pct")))
    high_confidence_pct = F.max(
        when(confidence == facilities.HIGH, col("facility_pct"))
    )
    orders = extracts.get_equipment_orders(
        sources.order_log, lookback_start(report_date, REPORT_MONTHS)
    )
    facility_orders = facilities.with_known_facility(
        orders.join(sources.facility, "facility_id", "left"), sources.dim_location
    )
    new_orders = quality.with_code_check(
        feed.get_orders_loaded_since(sources.order_feed, report_date),
        sources.code_reference,
    )
    return materialize_concurrently(
        quality.build_check_metrics(
            coverage,
            report_date,
            mapped_orders=rate_difference(lit(100), unmapped_pct),
            high_confidence=high_confidence_pct,
        ),
        quality.build_check_metrics(
            facility_orders,
            report_date,
            mapping_loss=facilities.unknown_facility_rate(),
        ),
        quality.build_check_metrics(
            new_orders, report_date, code_coverage=quality.pass_rate("code_included")
        ),
    )


def quality_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Evaluate the match, latency, coverage and mapping metrics against their thresholds.

    ``thresholds`` overrides defaults by check name. Returns all check results and appends the breaches to the
    ``quality_alerts`` table, unless an alert already exists for that check and date.
    """
    checks = quality.override_check_thresholds(thresholds or {})
    sources = Sources(spark, source_dir)
    match_metrics, mapping_metrics = run_concurrently(
        spark,
        partial(_build_match_metrics, sources, report_date),
        partial(_build_mapping_metrics, sources, report_date),
    )
    check_results = materialize(
        quality.quality_alerts(stacked(match_metrics + mapping_metrics), checks)
    )
    alerts_table = Outputs(spark, output_dir).table("quality_alerts")
    alerts_table.append_missing(
        check_results.where("breached"), ["check_name", "metric_date"]
    )
    return check_results


def source_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the null and orphaned foreign keys that cause rows to be silently dropped from the reports."""
    sources = Sources(spark, source_dir)
    account_foreign_keys = {
        "patient_key": sources.dim_patient,
        "location_key": sources.dim_location,
    }
    foreign_keys = {
        "order_log": {"patient_id": sources.patient, "facility_id": sources.facility},
        "fact_transactions": {
            **account_foreign_keys,
            "procedure_key": sources.dim_procedure,
        },
        "fact_appointments": account_foreign_keys,
    }
    return stacked(
        count_foreign_key_violations(name, getattr(sources, name), **targets)
        for name, targets in foreign_keys.items()
    )
