"""Operational reports on fulfillment, authorization and patient activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtrail.defaults import REPORT_DATE
from claimtrail.operators import appointments, fulfillment
from claimtrail.operators.constraints import profile_nulls
from claimtrail.operators.matching import match_first_claims
from claimtrail.relational.lookups import stacked
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs


def _build_details_report(sources: Sources, report_date: date) -> DataFrame:
    return fulfillment.fulfillment_details(
        fulfillment.build_patient_order_rollup(sources, report_date),
        fulfillment.build_patient_claim_rollup(sources, report_date),
    )


def patient_order_rollup(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate a year of equipment orders to one row per state and MRN."""
    return fulfillment.build_patient_order_rollup(
        Sources(spark, source_dir), report_date
    )


def patient_claim_rollup(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate a year of equipment claims to one row per patient number, excluding deceased patients."""
    return fulfillment.build_patient_claim_rollup(
        Sources(spark, source_dir), report_date
    )


def fulfillment_details_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Join a year of each patient's orders to billed equipment, with contact details.

    Overwrites the ``fulfillment_details`` table and returns its contents.
    """
    details = _build_details_report(Sources(spark, source_dir), report_date).drop(
        "link_key"
    )
    return Outputs(spark, output_dir).table("fulfillment_details").replace(details)


def fulfillment_summary_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Refresh the stored details report and derive each patient's ordered and filled flags from it."""
    return fulfillment.build_fulfillment_flags(
        fulfillment_details_report(spark, source_dir, output_dir, report_date)
    )


def fulfillment_rates(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the ordered-to-filled conversion rate by facility and by provider."""
    flags = fulfillment.build_fulfillment_flags(
        _build_details_report(Sources(spark, source_dir), report_date)
    )
    return fulfillment.fulfillment_rates(
        flags, facility=["facility_state", "facility_name"], provider=["provider_name"]
    )


def latest_code_audit(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Identify patients for whom the details report shows a code other than the latest, or one of multiple states."""
    return fulfillment.audit_latest_codes(Sources(spark, source_dir), report_date)


def reported_fulfillment_audit(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Identify where the patient-level filled flag overstates or understates order-level fulfillment."""
    sources = Sources(spark, source_dir)
    details = _build_details_report(sources, report_date)
    first_claims = match_first_claims(sources, report_date)
    return fulfillment.audit_reported_fulfillment(details, first_claims, report_date)


def no_auth_appointments_report(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return scheduled appointments without authorization, using a four-year lookback."""
    return appointments.no_auth_appointments(Sources(spark, source_dir), report_date)


def activity_appointment_extract(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Extract the two years of visits and bookings that count toward patient activity."""
    return appointments.appointment_extract(Sources(spark, source_dir), report_date)


def future_seen_visits(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return future-dated visits marked as seen, which the activity report excludes."""
    return appointments.future_seen_visits(Sources(spark, source_dir), report_date)


def last_seen(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each person's latest visit."""
    return appointments.last_seen(
        activity_appointment_extract(spark, source_dir, report_date), report_date
    )


def last_scheduled(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each person's latest past booking and next appointment."""
    return appointments.last_scheduled(
        activity_appointment_extract(spark, source_dir, report_date), report_date
    )


def patient_activity_report(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Classify each person as recent, lapsed or never seen, with their last and next appointments."""
    return appointments.patient_activity(
        activity_appointment_extract(spark, source_dir, report_date), report_date
    )


def patient_activity_rollup(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Sum the patient activity flags by region, practice and facility."""
    return appointments.activity_rollup(
        patient_activity_report(spark, source_dir, report_date)
    )


def publish_report_views(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Create or replace session-scoped temporary views for the four operational reports.

    Returns row and null counts for each column, computed by querying each view by name.
    """
    details = fulfillment_details_report(spark, source_dir, output_dir, report_date)
    views = {
        "fulfillment_details_report": details,
        "fulfillment_summary_report": fulfillment.build_fulfillment_flags(details),
        "no_auth_appointments_report": no_auth_appointments_report(
            spark, source_dir, report_date
        ),
        "patient_activity_report": patient_activity_report(
            spark, source_dir, report_date
        ),
    }
    for name, report in views.items():
        report.createOrReplaceTempView(name)
    return stacked(profile_nulls(name, spark.table(name)) for name in views)
