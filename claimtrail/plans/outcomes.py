"""Order statuses, unmatched order analysis, and worklists for follow-up and denial management."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtrail.defaults import REPORT_DATE
from claimtrail.operators import denials, estimates, extracts, outcomes
from claimtrail.operators.matching import compute_claim_latencies
from claimtrail.sources.inputs import Sources


def order_fulfillment_status(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Classify each order as filled, pending, denied or not filled."""
    return outcomes.order_status(Sources(spark, source_dir), report_date)


def unfilled_order_followup(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build a call list of patients whose equipment was denied or never billed."""
    sources = Sources(spark, source_dir)
    return outcomes.unfilled_order_followup(
        outcomes.order_status(sources, report_date), sources.patient
    )


def unmatched_order_reasons(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count tracked orders and those unmatched due to facility mapping, patient matching, code coverage or timing."""
    return outcomes.summarize_unmatched_reasons(Sources(spark, source_dir), report_date)


def unmatched_order_patterns(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find order segments with match rates far below average, by facility, provider, month and MRN format."""
    return outcomes.find_unmatched_patterns(
        compute_claim_latencies(Sources(spark, source_dir), report_date)
    )


def denial_breakdown(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count denied equipment claim lines by category, reason, appeal status and authorization status."""
    return denials.denial_breakdown(
        extracts.equipment_claim_lines(Sources(spark, source_dir), report_date)
    )


def denial_recovery_worklist(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank each location's denied, unpaid claims by recoverable revenue."""
    claim_lines = extracts.equipment_claim_lines(
        Sources(spark, source_dir), report_date
    )
    return denials.denial_recovery_worklist(claim_lines, report_date)


def approx_billing_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate percentiles of the lag from service to charge posting, per location."""
    return estimates.estimate_billing_lag_percentiles(
        Sources(spark, source_dir).fact_transactions
    )
