"""Code coverage analysis: determine which procedure codes should be classified as equipment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from claimtrail.defaults import REPORT_DATE, REPORT_MONTHS
from claimtrail.functions import codes
from claimtrail.functions.dates import lookback_start
from claimtrail.operators import coverage, estimates
from claimtrail.operators.extracts import get_claim_lines
from claimtrail.operators.feed import current_orders
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.storage import materialize


def _get_trailing_year_claim_lines(
    sources: Sources, report_date: date, code_set: Column | None
) -> DataFrame:
    return get_claim_lines(
        sources, lookback_start(report_date, REPORT_MONTHS), code_set
    )


def _build_code_inventory(
    sources: Sources, report_date: date, code_set: Column
) -> DataFrame:
    claim_lines = _get_trailing_year_claim_lines(sources, report_date, code_set)
    return coverage.code_inventory(
        coverage.code_usage(claim_lines, sources.dim_patient)
    )


def code_coverage_analysis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Run the full coverage analysis and return the inventory of billed candidate equipment codes.

    Writes the inventory, the expansion impact and three code breakdowns derived from the inventory.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    claim_lines = _get_trailing_year_claim_lines(
        sources, report_date, codes.is_candidate_code()
    )
    usage = materialize(
        coverage.code_usage(claim_lines, sources.dim_patient, sources.dim_location)
    )
    inventory, _ = outputs.replace_all(
        code_inventory=coverage.code_inventory(usage),
        code_expansion_impact=coverage.code_expansion_impact(usage),
    )
    outputs.replace_all(
        excluded_code_volume=coverage.excluded_code_volume(inventory),
        supply_code_confidence=coverage.supply_code_confidence(inventory),
        mobility_codes=coverage.mobility_codes(inventory),
    )
    return inventory


def excluded_code_volume(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank the frequently billed A, B and K codes excluded by the equipment filter."""
    inventory = _build_code_inventory(
        Sources(spark, source_dir), report_date, codes.is_excluded_code()
    )
    return coverage.excluded_code_volume(inventory)


def top_excluded_codes(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List the 25 highest-volume codes excluded by the equipment filter."""
    return coverage.top_excluded_codes(
        excluded_code_volume(spark, source_dir, report_date)
    )


def excluded_codes_by_category(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate excluded code volume by equipment category."""
    claim_lines = _get_trailing_year_claim_lines(
        Sources(spark, source_dir), report_date, codes.is_excluded_code()
    )
    return coverage.excluded_by_category(
        coverage.code_inventory(coverage.code_usage(claim_lines))
    )


def supply_code_confidence(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Classify billed A codes by confidence that they are equipment supplies, and total each confidence level."""
    inventory = _build_code_inventory(
        Sources(spark, source_dir), report_date, codes.is_in_code_families("A")
    )
    return coverage.supply_code_confidence(inventory)


def mobility_codes(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Classify billed K codes as wheelchairs, mobility devices or accessories."""
    inventory = _build_code_inventory(
        Sources(spark, source_dir), report_date, codes.is_in_code_families("K")
    )
    return coverage.mobility_codes(inventory)


def code_expansion_impact(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count the additional patients with equipment claims under the expanded code set."""
    sources = Sources(spark, source_dir)
    claim_lines = _get_trailing_year_claim_lines(
        sources, report_date, codes.is_expanded_code()
    )
    return coverage.code_expansion_impact(
        coverage.code_usage(claim_lines, sources.dim_patient)
    )


def code_addition_priority(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Recommend which excluded codes to add to the governed list first."""
    sources = Sources(spark, source_dir)
    usage = coverage.code_usage(
        _get_trailing_year_claim_lines(sources, report_date, codes.is_excluded_code())
    )
    return coverage.code_addition_priority(
        coverage.code_inventory(usage), sources.code_reference, report_date
    )


def governed_claim_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all historical claim lines whose code was on the governed list on the service date."""
    sources = Sources(spark, source_dir)
    return coverage.governed_claims(
        get_claim_lines(sources, since=None, codes=None), sources.code_reference
    )


def code_set_fulfillment_lift(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare the order-level match rate under the current, expanded and governed code sets."""
    latencies = coverage.days_to_claim_by_code_set(
        Sources(spark, source_dir), report_date
    )
    return coverage.code_set_fulfillment_lift(latencies)


def code_set_trend_restatement(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Recompute historical monthly match rates and latency under the expanded and governed code sets."""
    return coverage.code_set_trends(
        coverage.days_to_claim_by_code_set(Sources(spark, source_dir), report_date)
    )


def governed_volume_coverage(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure the governed list's coverage of trailing-year equipment claim lines against the 95% target."""
    sources = Sources(spark, source_dir)
    claim_lines = _get_trailing_year_claim_lines(
        sources, report_date, codes.is_candidate_code()
    )
    return coverage.governed_coverage(claim_lines, sources.code_reference)


def code_list_review(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report overlaps, gaps and in-use codes missing from the governed list for its periodic review."""
    sources = Sources(spark, source_dir)
    claim_lines = _get_trailing_year_claim_lines(sources, report_date, code_set=None)
    return coverage.code_list_review(
        sources.code_reference, claim_lines, current_orders(sources.order_feed)
    )


def approx_code_patient_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct patient count per equipment code, by month and overall."""
    claim_lines = get_claim_lines(
        Sources(spark, source_dir), since=None, codes=codes.is_candidate_code()
    )
    return estimates.estimate_distinct_patients_by_code(claim_lines)
