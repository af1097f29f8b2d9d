"""Order-to-claim match rate and latency analysis for equipment orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtrail.defaults import REPORT_DATE
from claimtrail.operators import compliance, extracts, linkage, matching
from claimtrail.operators.attribution import attribute_claims
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.storage import materialize


def _get_order_and_claim_extracts(
    sources: Sources, report_date: date
) -> tuple[DataFrame, DataFrame]:
    return extracts.order_extract(sources, report_date), extracts.claim_extract(
        sources, report_date
    )


def _get_distinct_orders_and_claim_lines(
    sources: Sources, report_date: date
) -> tuple[DataFrame, DataFrame]:
    return extracts.distinct_orders(sources, report_date), extracts.claim_extract(
        sources, report_date
    )


def order_extract(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Extract 18 months of equipment orders with their patient, facility and link key."""
    return extracts.order_extract(Sources(spark, source_dir), report_date).select(
        *extracts.ORDER_EXTRACT_COLUMNS
    )


def claim_extract(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Extract 18 months of equipment claim lines with their patient, location and link key."""
    return extracts.claim_extract(Sources(spark, source_dir), report_date).select(
        *extracts.CLAIM_EXTRACT_COLUMNS
    )


def match_rate_analysis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Run the full match analysis and return the overall match rate and latency.

    Writes both extracts, then derives and writes the summary, the daily pair counts and their two breakdowns.
    """
    outputs = Outputs(spark, output_dir)
    orders, claim_lines = outputs.replace_all(
        order_extract=order_extract(spark, source_dir, report_date),
        claim_extract=claim_extract(spark, source_dir, report_date),
    )
    summary, daily_counts = outputs.replace_all(
        match_rate_summary=matching.match_rate_summary(orders, claim_lines),
        daily_pair_counts=matching.daily_pair_counts(orders, claim_lines),
    )
    outputs.replace_all(
        match_window_breakdown=matching.match_window_breakdown(daily_counts),
        facility_match_rates=matching.facility_match_rates(orders, daily_counts),
    )
    return summary


def order_claim_pairs(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Join each order to every claim line with the same state and MRN in the following 180 days."""
    return matching.join_orders_to_claims(
        *_get_order_and_claim_extracts(Sources(spark, source_dir), report_date)
    )


def match_window_breakdown(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Bucket order-claim pairs into 0-90 days, 91-180 days and claims that precede their order."""
    sources = Sources(spark, source_dir)
    orders = extracts.order_extract(sources, report_date)
    daily_claims = extracts.aggregate_daily_claims(sources, report_date)
    return matching.match_window_breakdown(
        matching.daily_pair_counts(orders, daily_claims)
    )


def facility_match_rates(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank facilities by ascending match rate and flag the lowest ten for review."""
    sources = Sources(spark, source_dir)
    required_columns = ["link_key", "order_day", "facility_state", "facility_name"]
    orders = materialize(
        extracts.order_extract(sources, report_date).select(*required_columns)
    )
    daily_counts = matching.daily_pair_counts(
        orders, extracts.aggregate_daily_claims(sources, report_date)
    )
    return matching.facility_match_rates(orders, daily_counts)


def facilities_for_review(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the ten facilities flagged for mapping review because of low match rates."""
    return matching.filter_facilities_for_review(
        facility_match_rates(spark, source_dir, report_date)
    )


def volume_rate_correlation(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the correlation between facility order volume and match rate."""
    return matching.volume_rate_correlation(
        facility_match_rates(spark, source_dir, report_date)
    )


def first_claim_per_order(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Match each order to its earliest claim line within 180 days."""
    return matching.match_first_claims(Sources(spark, source_dir), report_date).select(
        *matching.FIRST_CLAIM_COLUMNS
    )


def latency_distribution(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the order-level match rate and percentiles of days from order to first claim."""
    return matching.latency_distribution(
        matching.compute_claim_latencies(Sources(spark, source_dir), report_date)
    )


def provider_match_rates(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare ordering providers by match rate and time to first claim."""
    return matching.provider_match_rates(
        matching.compute_claim_latencies(Sources(spark, source_dir), report_date)
    )


def monthly_match_trend(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute match rate and latency by order month, with the month-over-month change."""
    return matching.monthly_match_trend(
        matching.compute_claim_latencies(Sources(spark, source_dir), report_date)
    )


def time_to_claim_curve(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate the cumulative share of orders billed by day, treating recent unbilled orders as censored."""
    return matching.time_to_claim_curve(
        matching.compute_claim_latencies(Sources(spark, source_dir), report_date),
        report_date,
    )


def claim_window_sensitivity(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure how the matched order count changes with the length of the claim window."""
    sources = Sources(spark, source_dir)
    orders = extracts.distinct_orders(sources, report_date)
    daily_claims = extracts.aggregate_daily_claims(sources, report_date)
    return matching.claim_window_sensitivity(orders, daily_claims)


def match_rate_history(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Recompute each facility's match rate as of past month ends to show the effect of late-arriving claims."""
    return matching.match_rate_history(Sources(spark, source_dir), report_date)


def exclusive_claim_attribution(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Attribute each claim to at most one order to avoid overcounting filled orders."""
    return attribute_claims(
        *_get_distinct_orders_and_claim_lines(Sources(spark, source_dir), report_date)
    )


def link_strategy_comparison(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare the match rates of four strategies for linking patients across the two systems."""
    sources = Sources(spark, source_dir)
    orders = extracts.distinct_orders(sources, report_date)
    service_days = linkage.get_candidate_service_days(sources, report_date)
    return linkage.link_strategy_comparison(
        orders, service_days, sources.patient_crosswalk
    )


def identifier_conflicts(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find MRNs associated with multiple states, formats or patients."""
    return linkage.find_identifier_conflicts(
        *_get_order_and_claim_extracts(Sources(spark, source_dir), report_date)
    )


def cross_state_fulfillment(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count the orders that appear unfilled only because they were billed in another state."""
    return linkage.cross_state_fulfillment(
        *_get_distinct_orders_and_claim_lines(Sources(spark, source_dir), report_date)
    )


def claims_without_orders(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the year's equipment claims with no order in the preceding 180 days, for the compliance audit."""
    sources = Sources(spark, source_dir)
    claims = compliance.linked_claims(sources, report_date)
    return compliance.claims_without_orders(
        claims, extracts.distinct_orders(sources, report_date)
    )
