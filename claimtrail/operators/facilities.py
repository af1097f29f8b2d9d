"""Reconcile the facilities that order equipment with the locations that bill for it.

``ordering`` and ``billing`` are the outputs of `ordering_facilities` and `billing_facilities`. They have
one row per site, so unpartitioned windows over them stay small regardless of order and claim volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    least,
    struct,
    upper,
    when,
)

from claimtrail.defaults import REPORT_MONTHS
from claimtrail.functions.dates import lookback_start
from claimtrail.functions.rates import grand_total, percent, share_of_total, total
from claimtrail.functions.rules import explode_rows, first_matching_label, null_as_false
from claimtrail.functions.text import normalize_code, normalize_name
from claimtrail.operators.extracts import equipment_claim_lines, get_equipment_orders
from claimtrail.relational.lookups import join_lookup, with_membership_flag
from claimtrail.relational.ordering import first_per_key
from claimtrail.relational.similarity import containment_join, edit_distance_join
from claimtrail.sources.inputs import Sources
from claimtrail.sources.storage import materialize_concurrently

HIGH = "High"
MEDIUM = "Medium"
UNMAPPED = "Unmapped"

_ORDERING_SITE_COLUMNS = (
    "facility_id",
    "facility_name",
    "facility_state",
    "dme_order_count",
)
_BILLING_SITE_COLUMNS = (
    "location_key",
    "location_name",
    "location_state",
    "dme_claim_count",
)


def ordering_facilities(
    sources: Sources, report_date: date, months: int = REPORT_MONTHS
) -> DataFrame:
    """Return the address and order volume of each clinical facility with equipment orders in the lookback window."""
    volumes = (
        get_equipment_orders(sources.order_log, lookback_start(report_date, months))
        .groupBy("facility_id")
        .agg(
            count_distinct("order_number").alias("dme_order_count"),
            count_distinct("patient_id").alias("unique_patients"),
            F.min("order_date").alias("earliest_order"),
            F.max("order_date").alias("latest_order"),
        )
    )
    sites = sources.facility.select(
        "facility_id", "facility_name", "facility_state", "address1", "city", "zip_code"
    )
    return sites.join(volumes, "facility_id")


def billing_facilities(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the address and claim volume of each billing location that appears in ``lines``.

    ``unique_patients`` is computed only if ``lines`` includes ``patient_number``, which requires a large join.
    """
    count_exprs = [count_distinct("claim_id").alias("dme_claim_count")]
    if "patient_number" in lines.columns:
        count_exprs.append(
            count_distinct(normalize_code("patient_number")).alias("unique_patients")
        )
    volumes = lines.groupBy("location_key").agg(
        *count_exprs,
        F.min("service_date").alias("earliest_claim"),
        F.max("service_date").alias("latest_claim"),
    )
    sites = locations.select(
        "location_key",
        "location_name",
        "location_state",
        "location_city",
        "location_zip",
        "region_operations",
    )
    return sites.join(volumes, "location_key")


def build_site_catalogs(sources: Sources, report_date: date) -> list[DataFrame]:
    """Materialize ``ordering`` and ``billing``, which are expensive to compute and reused by every comparison."""
    ordering = ordering_facilities(sources, report_date).select(
        *_ORDERING_SITE_COLUMNS, "unique_patients"
    )
    billing = billing_facilities(
        equipment_claim_lines(sources, report_date, REPORT_MONTHS), sources.dim_location
    )
    return materialize_concurrently(ordering, billing.select(*_BILLING_SITE_COLUMNS))


def _normalize_sites(sites: DataFrame, prefix: str) -> DataFrame:
    """Add the normalized state as ``state`` and the normalized name as ``<prefix>_text``."""
    return sites.withColumns(
        {
            "state": normalize_code(f"{prefix}_state"),
            f"{prefix}_text": normalize_name(f"{prefix}_name"),
        }
    )


def _join_on_name_containment(
    ordering: DataFrame, billing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join sites where one normalized name contains the other, which every name predicate below implies."""
    facilities = _normalize_sites(ordering, "facility")
    locations = _normalize_sites(billing, "location")
    if "state" not in keys:
        locations = locations.drop("state")
    return containment_join(
        facilities, locations, "facility_text", "location_text", keys
    )


def _is_exact_name_match() -> Column:
    return col("facility_text") == col("location_text")


def _is_partial_name_match() -> Column:
    facility_name = upper("facility_name")
    location_name = upper("location_name")
    return facility_name.contains(location_name) | location_name.contains(facility_name)


def name_match_strategies(ordering: DataFrame, billing: DataFrame) -> DataFrame:
    """Return a single row counting the facility-location pairs matched by each name matching strategy.

    The total pair count is derived from row counts to avoid a cross join; only candidate matches are joined.
    """
    facilities = ordering.select(*_ORDERING_SITE_COLUMNS).drop("facility_id").distinct()
    locations = billing.select(*_BILLING_SITE_COLUMNS).drop("location_key").distinct()
    facility_counts, location_counts = (
        sites.agg(
            struct(count("*").alias("all"), count(name_column).alias("named"))
        ).scalar()
        for sites, name_column in (
            (facilities, "facility_name"),
            (locations, "location_name"),
        )
    )
    all_pairs = facility_counts["all"] * location_counts["all"]
    unnamed_pairs = (facility_counts["all"] - facility_counts["named"]) * (
        location_counts["all"] - location_counts["named"]
    )
    combinations = when(all_pairs > 0, all_pairs - unnamed_pairs).otherwise(
        facility_counts["named"] + location_counts["named"]
    )

    same_name = col("facility_name") == col("location_name")
    same_state = normalize_code("facility_state") == normalize_code("location_state")
    strategies = {
        "exact_matches": same_name,
        "case_insensitive_matches": normalize_code("facility_name")
        == normalize_code("location_name"),
        "trimmed_matches": _is_exact_name_match(),
        "partial_matches": _is_partial_name_match(),
        "exact_with_state": same_name & same_state,
        "trimmed_with_state": _is_exact_name_match() & same_state,
    }
    return (
        _join_on_name_containment(facilities, locations, keys=[])
        .agg(
            *(count_if(condition).alias(name) for name, condition in strategies.items())
        )
        .select(combinations.alias("total_combinations"), *strategies)
    )


def facility_crosswalk(ordering: DataFrame, billing: DataFrame) -> DataFrame:
    """Build candidate mappings within each state: High confidence for equal names, Medium for substring matches."""
    return (
        _join_on_name_containment(
            ordering.select(*_ORDERING_SITE_COLUMNS),
            billing.select(*_BILLING_SITE_COLUMNS),
            keys=["state"],
        )
        .where(_is_exact_name_match() | _is_partial_name_match())
        .select(
            *_ORDERING_SITE_COLUMNS,
            *_BILLING_SITE_COLUMNS,
            when(_is_exact_name_match(), HIGH)
            .otherwise(MEDIUM)
            .alias("mapping_confidence"),
            least("dme_order_count", "dme_claim_count").alias("potential_matches"),
        )
    )


def select_best_candidates(crosswalk: DataFrame) -> DataFrame:
    """Select the best location for each facility by highest confidence, then most claims, then lowest key."""
    sort_order = [
        col("mapping_confidence") != HIGH,
        desc("dme_claim_count"),
        "location_key",
    ]
    best_candidates = first_per_key(crosswalk, ["facility_id"], sort_order)
    return best_candidates.select(
        "facility_id", "location_key", "location_name", "mapping_confidence"
    )


def _with_best_candidate(ordering: DataFrame, crosswalk: DataFrame) -> DataFrame:
    return ordering.join(
        select_best_candidates(crosswalk), "facility_id", "left"
    ).fillna(UNMAPPED, ["mapping_confidence"])


def unmatched_facilities(ordering: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return facilities without a High mapping, with their best candidate and share of orders within that group."""
    return (
        _with_best_candidate(ordering, crosswalk)
        .where(col("mapping_confidence") != HIGH)
        .select(
            *_ORDERING_SITE_COLUMNS,
            "unique_patients",
            col("location_name").alias("potential_match"),
            share_of_total("dme_order_count").alias("pct_of_total_orders"),
        )
    )


def facility_mapping_coverage(ordering: DataFrame, billing: DataFrame) -> DataFrame:
    """Return the count and percentage of facilities and orders by best mapping confidence."""

    def build_coverage_row(level: str) -> dict[str, Column | str]:
        at_level = col("mapping_confidence") == level
        facility_count = count_if(at_level)
        order_count = total("dme_order_count", where=at_level)
        return {
            "best_confidence": level,
            "facility_count": facility_count,
            "order_count": order_count,
            "facility_pct": percent(facility_count, count("*")),
            "order_pct": percent(order_count, total("dme_order_count")),
        }

    best_mappings = _with_best_candidate(
        ordering, facility_crosswalk(ordering, billing)
    )
    return best_mappings.agg(
        explode_rows(map(build_coverage_row, (HIGH, MEDIUM, UNMAPPED)))
    )


def prioritize_mapping_gaps(
    ordering: DataFrame,
    billing: DataFrame,
    high_order_count: int = 100,
    high_share_pct: int = 5,
    low_order_count: int = 10,
) -> DataFrame:
    """Classify facilities without a High mapping by order impact and issue type."""
    order_count = col("dme_order_count")
    impact_rules = [
        (
            "High",
            (order_count > high_order_count)
            | (order_count * 100 > col("all_orders") * high_share_pct),
        ),
        ("Low", order_count < low_order_count),
    ]
    issue_rules = [
        ("partial_name", col("mapping_confidence") == MEDIUM),
        ("state_mismatch", col("facility_known")),
    ]
    return (
        with_known_facility(
            _with_best_candidate(ordering, facility_crosswalk(ordering, billing)),
            billing,
        )
        .withColumn("all_orders", grand_total(order_count))
        .where(col("mapping_confidence") != HIGH)
        .select(
            *_ORDERING_SITE_COLUMNS,
            percent(order_count, "all_orders").alias("pct_of_all_orders"),
            first_matching_label(impact_rules, "Medium").alias("impact"),
            first_matching_label(issue_rules, "no_counterpart").alias("issue"),
        )
    )


def find_fuzzy_facility_matches(
    ordering: DataFrame, billing: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return facilities with no candidate mapping and their closest same-state match within ``max_edits``, if any."""
    fuzzy_matches = edit_distance_join(
        _normalize_sites(ordering.select(*_ORDERING_SITE_COLUMNS), "facility"),
        _normalize_sites(billing.select(*_BILLING_SITE_COLUMNS), "location"),
        "facility_text",
        "location_text",
        ["state"],
        max_edits,
    )
    best_matches = first_per_key(
        fuzzy_matches,
        ["facility_id"],
        ["edits", desc("dme_claim_count"), "location_key"],
    )
    return (
        ordering.join(facility_crosswalk(ordering, billing), "facility_id", "left_anti")
        .select("facility_id", "facility_name")
        .join(
            best_matches.select(
                "facility_id", "location_key", "location_name", "edits"
            ),
            "facility_id",
            "left",
        )
    )


def with_known_facility(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``facility_known``, which is true if the facility name matches a location name in any state."""
    location_names = locations.select(normalize_name("location_name"))
    return with_membership_flag(
        df, "facility_known", normalize_name("facility_name"), location_names
    )


def mapping_enforcement_impact(
    orders: DataFrame, lines: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return a single row of order counts and match rates with and without requiring a known facility name.

    Any claim line on or after the order date counts as a match, so only the latest service date per key is needed.
    """
    last_services = lines.groupBy("link_key").agg(
        F.max("service_date").alias("last_service")
    )
    is_known = col("facility_known")
    is_billed = col("last_service") >= col("order_day")
    order_count = count("*")
    mapped_count = count_if(is_known)
    billed_count = count_if(is_billed)
    mapped_billed_count = count_if(is_known & is_billed)
    return join_lookup(
        with_known_facility(orders, locations), last_services, ["link_key"]
    ).agg(
        order_count.alias("total_orders"),
        mapped_count.alias("orders_with_facility_mapping"),
        billed_count.alias("orders_with_matching_claims"),
        mapped_billed_count.alias("mapped_orders_with_claims"),
        percent(billed_count, order_count).alias("current_match_rate_pct"),
        percent(mapped_billed_count, mapped_count).alias(
            "enforced_mapping_match_rate_pct"
        ),
        unknown_facility_rate().alias("pct_orders_dropped_by_enforcement"),
    )


def unknown_facility_rate() -> Column:
    """Return an aggregate expression for the percentage of `with_known_facility` rows with an unknown facility."""
    return percent(count_if(~col("facility_known")), count("*"))


def has_active_mapping() -> Column:
    """Check whether a facility's entry in the manually maintained crosswalk is active and has a location key."""
    return null_as_false("mapping_active") & col("mapped_location_key").isNotNull()


def mapping_delay_alerts(
    orders: DataFrame, facilities: DataFrame, report_date: date, grace_days: int = 30
) -> DataFrame:
    """Return facilities that were, or still are, unmapped more than ``grace_days`` after their first order."""
    is_mapped = has_active_mapping() & col("mapped_date").isNotNull()
    unmapped_until = when(is_mapped, col("mapped_date")).otherwise(report_date)
    mapping_status = facilities.select(
        "facility_id", is_mapped.alias("is_mapped"), unmapped_until.alias("wait_end")
    )
    unmapped_order_number = when(
        col("order_day") < col("wait_end"), col("order_number")
    )
    return (
        orders.join(mapping_status, "facility_id")
        .groupBy(*mapping_status.columns)
        .agg(
            F.min("order_day").alias("first_order_day"),
            count_distinct(unmapped_order_number).alias("orders_while_unmapped"),
        )
        .withColumn("days_unmapped", datediff("wait_end", "first_order_day"))
        .where(col("days_unmapped") > grace_days)
        .select(
            "facility_id",
            "first_order_day",
            "is_mapped",
            "days_unmapped",
            "orders_while_unmapped",
        )
    )
