"""Audit and maintain the mapping from ordering facilities to billing locations."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimtrail.defaults import REPORT_DATE, REPORT_MONTHS
from claimtrail.functions.codes import is_current_code
from claimtrail.functions.dates import lookback_start
from claimtrail.operators import (
    crosswalks,
    extracts,
    facilities,
    linkage,
    master_data,
    reviews,
)
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.storage import materialize, run_concurrently


def _get_trailing_year_equipment_lines(
    sources: Sources, report_date: date
) -> DataFrame:
    """Return equipment lines in the lookback period, claimed or not. Older lines predate all orders in the period."""
    return extracts.get_procedure_lines(
        sources, lookback_start(report_date, REPORT_MONTHS), is_current_code()
    )


def _compute_enforcement_impact(
    sources: Sources, billed_days: DataFrame, report_date: date
) -> DataFrame:
    orders = extracts.order_extract(sources, report_date, REPORT_MONTHS)
    return facilities.mapping_enforcement_impact(
        orders, billed_days, sources.dim_location
    )


def resolve_facility_mappings(
    sources: Sources, report_date: date, by_staff: DataFrame | None = None
) -> DataFrame:
    """Return each facility's refreshed mapping and action, applying any manual review decisions in ``by_staff``."""
    ordering_sites, billing_sites = facilities.build_site_catalogs(sources, report_date)
    sites = sources.facility
    candidates = materialize(
        facilities.facility_crosswalk(ordering_sites, billing_sites)
    )
    if by_staff is not None:
        sites, candidates = reviews.with_facility_decisions(sites, candidates, by_staff)
    return crosswalks.facility_crosswalk_decisions(
        sites, ordering_sites, candidates, report_date
    )


def ordering_facilities(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List the clinical facilities that ordered equipment in the trailing year."""
    return facilities.ordering_facilities(Sources(spark, source_dir), report_date)


def billing_facilities(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List the billing locations with equipment claims in the trailing year."""
    sources = Sources(spark, source_dir)
    claim_lines = extracts.equipment_claim_lines(sources, report_date, REPORT_MONTHS)
    return facilities.billing_facilities(
        claim_lines.join(sources.dim_patient, "patient_key", "left"),
        sources.dim_location,
    )


def facility_mapping_audit(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Run the full facility audit and return the proposed crosswalk with confidence levels.

    Writes the ordering and billing facility catalogs and the enforcement impact, followed by the crosswalk,
    name-matching strategy comparison and exception report derived from the catalogs.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    grain_cols = ["location_key", "claim_id", "service_date"]
    service_days = (
        _get_trailing_year_equipment_lines(sources, report_date)
        .select("patient_key", *grain_cols)
        .distinct()
    )
    ordering_sites, billed_days = run_concurrently(
        spark,
        partial(
            outputs.table("ordering_facilities").replace,
            facilities.ordering_facilities(sources, report_date),
        ),
        partial(
            materialize,
            extracts.enrich_claim_lines(service_days, sources).select(
                *grain_cols, "patient_number", "link_key"
            ),
        ),
    )
    billing_sites, _ = outputs.replace_all(
        billing_facilities=facilities.billing_facilities(
            billed_days.dropna(subset="claim_id"), sources.dim_location
        ),
        mapping_enforcement_impact=_compute_enforcement_impact(
            sources, billed_days, report_date
        ),
    )
    proposed_crosswalk, _ = outputs.replace_all(
        proposed_facility_crosswalk=facilities.facility_crosswalk(
            ordering_sites, billing_sites
        ),
        name_match_strategies=facilities.name_match_strategies(
            ordering_sites, billing_sites
        ),
    )
    outputs.table("unmatched_facilities").replace(
        facilities.unmatched_facilities(ordering_sites, proposed_crosswalk)
    )
    return proposed_crosswalk


def name_match_strategies(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count the facility name pairs found by each name-matching strategy."""
    return facilities.name_match_strategies(
        *facilities.build_site_catalogs(Sources(spark, source_dir), report_date)
    )


def unmatched_facilities(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report ordering facilities with no matching billing location, along with the best candidate for each."""
    ordering_sites, billing_sites = facilities.build_site_catalogs(
        Sources(spark, source_dir), report_date
    )
    return facilities.unmatched_facilities(
        ordering_sites, facilities.facility_crosswalk(ordering_sites, billing_sites)
    )


def mapping_enforcement_impact(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure how requiring a known facility name would affect order counts and the match rate."""
    sources = Sources(spark, source_dir)
    billed_days = extracts.aggregate_by_account_day(
        _get_trailing_year_equipment_lines(sources, report_date), sources
    )
    return _compute_enforcement_impact(sources, billed_days, report_date)


def facility_mapping_coverage(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the share of facilities and orders at each mapping confidence level."""
    return facilities.facility_mapping_coverage(
        *facilities.build_site_catalogs(Sources(spark, source_dir), report_date)
    )


def facility_triage(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Prioritize the facility mapping gaps by their impact on orders."""
    return facilities.prioritize_mapping_gaps(
        *facilities.build_site_catalogs(Sources(spark, source_dir), report_date)
    )


def fuzzy_facility_matches(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find the closest billing location name for facilities with no exact or substring match."""
    return facilities.find_fuzzy_facility_matches(
        *facilities.build_site_catalogs(Sources(spark, source_dir), report_date)
    )


def facility_mapping_delay_alerts(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Alert on the facilities that weren't mapped within 30 days of their first equipment order."""
    sources = Sources(spark, source_dir)
    return facilities.mapping_delay_alerts(
        extracts.get_equipment_orders(sources.order_log), sources.facility, report_date
    )


def facility_crosswalk_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Add high-confidence mappings to the manually maintained facility crosswalk and queue the rest for review.

    Upserts into ``facility_crosswalk``, soft-deleting obsolete mappings by setting ``is_active`` to false, and overwrites
    ``facility_work_queue``. Loaded review decisions take precedence. Returns each facility's mapping and action.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("facility_crosswalk")
    decisions = resolve_facility_mappings(
        sources, report_date, outputs.table("facility_decisions").read_if_stored()
    )
    decisions_with_names = materialize(
        crosswalks.with_site_names(decisions, sources.facility, sources.dim_location)
    )
    run_concurrently(
        spark,
        partial(
            table.upsert,
            crosswalks.build_facility_mapping_upserts(
                decisions_with_names, table.read_if_stored()
            ),
            ["facility_id"],
        ),
        partial(
            outputs.table("facility_work_queue").replace,
            crosswalks.filter_manual_review_decisions(decisions_with_names),
        ),
    )
    return decisions_with_names.select(*decisions.columns)


def facility_crosswalk_lift(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure the lift in same-site order matches from using the crosswalk instead of exact name matching."""
    sources = Sources(spark, source_dir)
    orders = extracts.distinct_orders(sources, report_date)
    billed_days = linkage.get_candidate_service_days(sources, report_date)
    return linkage.facility_crosswalk_lift(
        orders,
        billed_days,
        materialize(resolve_facility_mappings(sources, report_date)),
    )


def facility_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a unified site registry from both systems, with each site's order and billing volume."""
    sources = Sources(spark, source_dir)
    return master_data.build_facility_registry(
        sources.facility,
        sources.dim_location,
        sources.order_log,
        sources.fact_transactions,
    )
