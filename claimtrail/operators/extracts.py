"""Base extracts of equipment orders and claim lines used by all downstream analyses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count

from claimtrail.defaults import STUDY_MONTHS
from claimtrail.functions.codes import is_current_code
from claimtrail.functions.dates import parse_date_prefix, lookback_start
from claimtrail.functions.text import normalize_identifier, is_one_of, joined, link_key
from claimtrail.relational.ordering import first_per_key
from claimtrail.sources.inputs import Sources

# The clinical system's order type for durable equipment, prosthetics, orthotics and supplies.
EQUIPMENT_ORDER_TYPE = "DMEPOS"

ORDER_EXTRACT_COLUMNS = (
    "order_number",
    "order_date",
    "order_day",
    "provider_name",
    "patient_id",
    "facility_id",
    "facility_state",
    "facility_name",
    "mrn",
    "mrn_normalized",
    "patient_name",
    "link_key",
)
CLAIM_EXTRACT_COLUMNS = (
    "transaction_id",
    "claim_id",
    "service_date",
    "patient_key",
    "patient_number",
    "mrn_normalized",
    "facility_state",
    "facility_name",
    "procedure_code",
    "source_system_name",
    "line_status",
    "link_key",
)


def parse_equipment_orders(order_log: DataFrame) -> DataFrame:
    """Filter the order log to equipment orders and add ``order_day``, which is null for unparseable dates."""
    orders = order_log.where(is_one_of("order_type", EQUIPMENT_ORDER_TYPE))
    return orders.withColumn("order_day", parse_date_prefix("order_date"))


def get_equipment_orders(order_log: DataFrame, since: date | None = None) -> DataFrame:
    """Return equipment orders with a valid date, on or after ``since`` if given. Duplicates are kept."""
    if since:
        # Valid dates sort lexicographically, and a filter on the raw string is pushed down to the file scan.
        order_log = order_log.where(col("order_date") >= since.isoformat())
    return parse_equipment_orders(order_log).where(col("order_day").isNotNull())


def enrich_orders(orders: DataFrame, sources: Sources) -> DataFrame:
    """Left join orders to their facility and patient, and add the link key. Unmatched lookups yield nulls."""
    return (
        orders.join(sources.facility, "facility_id", "left")
        .join(sources.patient, "patient_id", "left")
        .withColumns(
            {
                "mrn_normalized": normalize_identifier("mrn"),
                "patient_name": joined("first_name", " ", "last_name"),
                "link_key": link_key("facility_state", "mrn"),
            }
        )
    )


def order_extract(
    sources: Sources, report_date: date, months: int = STUDY_MONTHS
) -> DataFrame:
    """Return all enriched equipment order rows in the lookback window, including duplicates."""
    return enrich_orders(
        get_equipment_orders(sources.order_log, lookback_start(report_date, months)),
        sources,
    )


def distinct_orders(
    sources: Sources,
    report_date: date,
    months: int = STUDY_MONTHS,
    extra_details: Sequence[str] = (),
) -> DataFrame:
    """Return one enriched row per order number in the lookback window, including any ``extra_details`` columns.

    Amended orders are deduplicated to their earliest row. The other detail columns break ties in ascending order.
    """
    detail_columns = [
        "order_day",
        "patient_id",
        "facility_id",
        "provider_name",
        *extra_details,
    ]
    orders = get_equipment_orders(
        sources.order_log, lookback_start(report_date, months)
    )
    valid_orders = orders.where(col("order_number").isNotNull()).select(
        "order_number", *detail_columns
    )
    earliest_orders = first_per_key(
        valid_orders,
        ["order_number"],
        [asc_nulls_last(name) for name in detail_columns],
    )
    return enrich_orders(earliest_orders, sources)


def get_procedure_lines(
    sources: Sources, since: date | None, codes: Column | None
) -> DataFrame:
    """Join transactions with a service date on or after ``since`` to the procedures matching ``codes``.

    If ``since`` is None, all history is included. If ``codes`` is None, no procedure filter is applied
    and lines without a procedure are also kept.
    """
    lines = sources.fact_transactions
    if since:
        lines = lines.where(col("service_date") >= since)
    if codes is None:
        return lines.join(sources.dim_procedure, "procedure_key", "left")
    return lines.join(sources.dim_procedure.where(codes), "procedure_key")


def get_claim_lines(
    sources: Sources, since: date | None, codes: Column | None
) -> DataFrame:
    """Return the `get_procedure_lines` rows that have a claim ID, regardless of transaction type or status."""
    return get_procedure_lines(sources, since, codes).where(col("claim_id").isNotNull())


def equipment_claim_lines(
    sources: Sources, report_date: date, months: int = STUDY_MONTHS
) -> DataFrame:
    """Return claim lines in the lookback window whose code is currently classified as equipment."""
    return get_claim_lines(
        sources, lookback_start(report_date, months), is_current_code()
    )


def enrich_claim_lines(lines: DataFrame, sources: Sources) -> DataFrame:
    """Left join lines to their location and billing patient, and add the link key. Unmatched lookups yield nulls.

    The patient dimension grows with the data, so it is joined last and without a hint. This puts the skewed
    rows of walk-in accounts on the side of the shuffle that adaptive query execution (AQE) can split.
    """
    return (
        lines.join(sources.dim_location, "location_key", "left")
        .join(sources.dim_patient, "patient_key", "left")
        .withColumns(
            {
                "facility_state": col("location_state"),
                "facility_name": col("location_name"),
                "mrn_normalized": normalize_identifier("patient_number"),
                "link_key": link_key("location_state", "patient_number"),
            }
        )
    )


def claim_extract(
    sources: Sources, report_date: date, months: int = STUDY_MONTHS
) -> DataFrame:
    """Return all equipment claim lines in the lookback window, enriched with account details."""
    return enrich_claim_lines(
        equipment_claim_lines(sources, report_date, months), sources
    )


def aggregate_by_account_day(
    lines: DataFrame, sources: Sources, **aggregates: Column
) -> DataFrame:
    """Compute ``line_rows`` and ``aggregates`` per patient, location and ``service_date``, then add account details.

    Lines are aggregated before the patient join to reduce skew from walk-in accounts.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    daily = lines.groupBy("patient_key", "location_key", "service_date").agg(
        count("*").alias("line_rows"), *agg_exprs
    )
    return enrich_claim_lines(daily, sources)


def aggregate_daily_claims(
    sources: Sources, report_date: date, **aggregates: Column
) -> DataFrame:
    """Apply `aggregate_by_account_day` to the equipment claim lines in the lookback window."""
    return aggregate_by_account_day(
        equipment_claim_lines(sources, report_date), sources, **aggregates
    )
