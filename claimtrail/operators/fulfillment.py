"""The existing patient-level fulfillment report and audits of its known limitations.

The report takes the maximum of each attribute independently and ignores claim status and timing. This behavior
is preserved because its consumers expect it; see `claimtrail.operators.matching` for the order-level view.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from claimtrail.defaults import REPORT_MONTHS
from claimtrail.functions.codes import is_current_code
from claimtrail.functions.dates import lookback_start, subtract_months
from claimtrail.functions.rates import percent
from claimtrail.functions.rules import first_matching_label, to_flag
from claimtrail.functions.statuses import is_living
from claimtrail.functions.text import normalize_code, link_key
from claimtrail.operators.extracts import get_claim_lines, order_extract
from claimtrail.sources.inputs import Sources

# Maps each report column to the order column whose maximum populates it.
_ORDER_ATTRIBUTES = {
    "facility_state": "facility_state",
    "facility_name": "facility_name",
    "provider_name": "provider_name",
    "patient_name": "patient_name",
    "patient_number": "mrn",
    "preferred_number": "preferred_phone_number",
    "phone_type": "preferred_phone",
    "message_ok": "ok_to_leave_detailed_message",
    "order_number": "order_number",
    "order_name": "order_name",
    "order_date": "order_date",
}


def build_patient_order_rollup(sources: Sources, report_date: date) -> DataFrame:
    """Aggregate a year of orders to one row per link key. Orders with a null key are grouped into a single row."""
    max_exprs = (
        F.max(source_column).alias(name)
        for name, source_column in _ORDER_ATTRIBUTES.items()
    )
    return (
        order_extract(sources, report_date, REPORT_MONTHS)
        .groupBy("link_key")
        .agg(*max_exprs)
    )


def _get_report_claim_lines(sources: Sources, report_date: date) -> DataFrame:
    """Return a year of equipment claim lines in active regions. Unlike for orders, the cutoff date is inclusive."""
    lines = get_claim_lines(
        sources, subtract_months(report_date, REPORT_MONTHS), is_current_code()
    )
    return lines.join(sources.dim_location.where("region_active"), "location_key")


def _get_living_patients(sources: Sources) -> DataFrame:
    living_patients = sources.dim_patient.where(is_living())
    return living_patients.select(
        "patient_key", normalize_code("patient_number").alias("patient_number")
    )


def build_patient_claim_rollup(sources: Sources, report_date: date) -> DataFrame:
    """Return the max state, location name, code and date per patient number in a year of living patients' claims."""
    attributes = ("location_state", "location_name", "procedure_code", "service_date")
    max_exprs = [F.max(name).alias(name) for name in attributes]
    by_patient_key = (
        _get_report_claim_lines(sources, report_date)
        .groupBy("patient_key")
        .agg(*max_exprs)
    )
    return (
        by_patient_key.join(_get_living_patients(sources), "patient_key")
        .groupBy("patient_number")
        .agg(*max_exprs)
    )


def fulfillment_details(order_rollup: DataFrame, claim_rollup: DataFrame) -> DataFrame:
    """Join the billed code to the order rollup by link key, and add the report's four null placeholder columns."""
    billed_codes = claim_rollup.groupBy(
        link_key("location_state", "patient_number").alias("link_key")
    ).agg(F.max("procedure_code").alias("cpt_product"))
    return order_rollup.join(billed_codes, "link_key", "left").select(
        "link_key",
        *_ORDER_ATTRIBUTES,
        lit(None).cast("date").alias("service_from"),
        lit(None).cast("date").alias("service_to"),
        lit(None).cast("string").alias("coverage_type"),
        "cpt_product",
        lit(None).cast("string").alias("cpt_product_description"),
    )


def build_fulfillment_flags(details: DataFrame) -> DataFrame:
    """Flag whether any equipment was ordered and whether any was billed, per patient, facility and provider."""
    return details.groupBy(
        "facility_state",
        "facility_name",
        "provider_name",
        "patient_name",
        "patient_number",
    ).agg(
        to_flag(count("order_number") > 0).alias("dme_ordered"),
        to_flag(count("cpt_product") > 0).alias("dme_filled"),
    )


def fulfillment_rates(flags: DataFrame, **groupings: Sequence[str]) -> DataFrame:
    """Compute ordered-to-filled conversion rates for disjoint grouping sets, each labeled in ``grouped_by``."""
    group_columns = [column for grouping in groupings.values() for column in grouping]
    label = first_matching_label(
        (name, F.grouping(grouping[0]) == 0) for name, grouping in groupings.items()
    )
    return (
        flags.groupingSets(list(groupings.values()), *group_columns)
        .agg(
            label.alias("grouped_by"),
            F.sum("dme_ordered").alias("ordered"),
            F.sum("dme_filled").alias("filled"),
        )
        .select(
            "grouped_by",
            *group_columns,
            "ordered",
            "filled",
            percent("filled", "ordered").alias("conversion_pct"),
        )
    )


def audit_latest_codes(sources: Sources, report_date: date) -> DataFrame:
    """Return the reported code and state alongside the most recently billed code for each patient number."""
    audit_exprs = {
        "reported_code": col("procedure_code"),
        "reported_state": col("location_state"),
        "latest": struct("service_date", "transaction_id", "procedure_code"),
    }
    return (
        _get_report_claim_lines(sources, report_date)
        .groupBy("patient_key", normalize_code("location_state").alias("state"))
        .agg(*(F.max(expr).alias(name) for name, expr in audit_exprs.items()))
        .join(_get_living_patients(sources).dropna(), "patient_key")
        .groupBy("patient_number")
        .agg(
            *(F.max(name).alias(name) for name in audit_exprs),
            count_distinct("state").alias("state_count"),
        )
        .select(
            "patient_number",
            "reported_code",
            "reported_state",
            col("latest.service_date").alias("latest_service_date"),
            col("latest.procedure_code").alias("latest_code"),
            (
                normalize_code("reported_code")
                != normalize_code("latest.procedure_code")
            ).alias("code_differs"),
            "state_count",
        )
    )


def audit_reported_fulfillment(
    details: DataFrame, first_claims: DataFrame, report_date: date
) -> DataFrame:
    """Reconcile the report's filled flag with the year's order-level match results for each link key."""
    order_counts = (
        first_claims.where(
            col("order_day") >= lookback_start(report_date, REPORT_MONTHS)
        )
        .groupBy("link_key")
        .agg(
            count("*").alias("total_orders"),
            count_if("matched").alias("matched_orders"),
        )
    )
    reported_filled = col("reported_filled")
    matched_count = col("matched_orders")
    verdict_rules = [
        ("overstated", reported_filled & (matched_count == 0)),
        ("understated", ~reported_filled & (matched_count > 0)),
        ("partly_filled", reported_filled & (matched_count < col("total_orders"))),
    ]
    return (
        details.where(col("link_key").isNotNull())
        .select("link_key", col("cpt_product").isNotNull().alias("reported_filled"))
        .join(order_counts, "link_key", "left")
        .fillna(0, ["total_orders", "matched_orders"])
        .withColumn("verdict", first_matching_label(verdict_rules, "agrees"))
    )
