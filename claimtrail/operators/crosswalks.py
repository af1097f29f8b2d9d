"""Maintenance and validation of the stored crosswalks between the clinical and billing systems."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, xxhash64

from claimtrail.functions.dates import start_of_day
from claimtrail.functions.rules import first_matching_label, null_as_false
from claimtrail.functions.statuses import is_manual_mapping
from claimtrail.functions.text import normalize_code, is_one_of
from claimtrail.operators.constraints import find_constraint_violations
from claimtrail.operators.facilities import (
    HIGH,
    MEDIUM,
    select_best_candidates,
    has_active_mapping,
)
from claimtrail.operators.identity import CONFIDENCE
from claimtrail.relational.lookups import with_membership_flag, hide_partitioning
from claimtrail.relational.ordering import with_row_number
from claimtrail.sources.storage import materialize

MATCH_METHODS = (*CONFIDENCE, "Manual")

PRIMARY_KEY = "crosswalk_id"
MAPPING_KEYS = ["patient_id", "patient_key"]
FIRST_GENERATED_ID = -(1 << 62)


def build_crosswalk_entries(
    resolution: DataFrame,
    patients: DataFrame,
    billing_patients: DataFrame,
    report_date: date,
) -> DataFrame:
    """Convert identity resolution matches to active crosswalk rows, without assigning IDs.

    The crosswalk columns are non-nullable, so a missing MRN or source system becomes an empty string.
    """
    accounts = billing_patients.select(
        "patient_key", col("patient_number").alias("billing_mrn"), "source_system"
    )
    report_ts = start_of_day(report_date)
    return (
        resolution.select(
            "patient_id", "patient_key", "match_method", "match_confidence"
        )
        .join(accounts, "patient_key")
        .join(
            patients.select("patient_id", col("mrn").alias("clinical_mrn")),
            "patient_id",
        )
        .fillna("", ["clinical_mrn", "billing_mrn", "source_system"])
        .withColumns(
            {"is_active": lit(True), "created_ts": report_ts, "updated_ts": report_ts}
        )
    )


def detect_source_updates(source: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return the source crosswalk rows that are new or changed since the last load, with a row hash in ``source_digest``."""
    hashed = source.withColumn("source_digest", xxhash64(*source.columns))
    return (
        hashed
        if stored is None
        else hashed.join(stored, [PRIMARY_KEY, "source_digest"], "left_anti").select(
            *hashed.columns
        )
    )


def deactivate_mappings(mappings: DataFrame, report_date: date) -> DataFrame:
    """Mark crosswalk rows as inactive as of the report date."""
    return mappings.withColumns(
        {"is_active": lit(False), "updated_ts": start_of_day(report_date)}
    )


def with_new_ids(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign surrogate keys to rows from `build_crosswalk_entries` and conform them to the stored crosswalk schema.

    Generated IDs are far below the source system's ID range to avoid collisions.
    """
    generated_ids = stored.where(col("source_digest").isNull()).select(PRIMARY_KEY)
    last_id = generated_ids.agg(
        coalesce(F.max(PRIMARY_KEY), lit(FIRST_GENERATED_ID - 1))
    ).scalar()
    numbered = with_row_number(entries, "serial", [], ["patient_id", "patient_key"])
    entries_with_ids = numbered.withColumns(
        {
            PRIMARY_KEY: last_id + col("serial"),
            "source_digest": lit(None).cast("bigint"),
        }
    )
    return entries_with_ids.select(*stored.columns)


def patient_crosswalk_changes(
    stored: DataFrame, proposals: DataFrame, report_date: date
) -> DataFrame:
    """Return the patient crosswalk rows to upsert, with ``action`` set to ``deactivated`` or ``inserted``.

    ``proposals`` comes from `build_crosswalk_entries`. Manual decisions take precedence: a proposal is dropped
    if the patient has a manually confirmed mapping, or if the same mapping was manually rejected.
    """
    proposed = materialize(proposals.withColumnRenamed("patient_key", "proposed_key"))
    is_active = col("is_active")
    is_same_mapping = col("patient_key") == col("proposed_key")
    flag_conditions = {
        "overruled": is_manual_mapping() & (is_active | is_same_mapping),
        "present": is_active & is_same_mapping,
        "replaces": is_active & ~is_same_mapping,
    }
    patient_flags = (
        hide_partitioning(
            stored.join(proposed.select("patient_id", "proposed_key"), "patient_id")
        )
        .groupBy("patient_id")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in flag_conditions.items()
            )
        )
    )
    flagged = proposed.join(patient_flags, "patient_id", "left").fillna(
        False, list(flag_conditions)
    )
    accepted = materialize(flagged.where("NOT overruled AND (replaces OR NOT present)"))

    replaced = stored.join(
        accepted.select("patient_id", "proposed_key"), "patient_id"
    ).where(flag_conditions["replaces"])
    inserted = with_new_ids(
        accepted.where("NOT present").withColumnRenamed("proposed_key", "patient_key"),
        stored,
    )
    return with_action(
        deactivate_mappings(replaced, report_date)
        .select(*stored.columns)
        .unionByName(inserted)
    )


def with_action(changes: DataFrame) -> DataFrame:
    """Add ``action`` to changed crosswalk rows. Existing rows are only ever deactivated, so active rows are inserts."""
    return changes.withColumn(
        "action", when(col("is_active"), "inserted").otherwise("deactivated")
    )


def find_overridden_mappings(stored: DataFrame) -> DataFrame:
    """Return the active mappings generated by an earlier refresh that have since been manually overridden."""
    generated = stored.where(
        col("source_digest").isNull() & col("is_active") & ~is_manual_mapping()
    )
    manual = stored.where(is_manual_mapping())
    not_overridden = generated.join(
        manual.where("is_active"), "patient_id", "left_anti"
    ).join(manual, MAPPING_KEYS, "left_anti")
    return generated.join(
        not_overridden.select(PRIMARY_KEY), PRIMARY_KEY, "left_anti"
    ).select(*stored.columns)


def facility_crosswalk_decisions(
    facilities: DataFrame,
    ordering_facilities: DataFrame,
    candidates: DataFrame,
    report_date: date,
) -> DataFrame:
    """Determine each facility's mapping after a refresh and the corresponding ``action``.

    An active manual mapping is always kept, but is flagged as a conflict if name matching indicates another location.
    Other facilities get their best high-confidence candidate, or else are flagged for manual review or marked dormant.
    """
    confirmed = candidates.where(col("mapping_confidence") == HIGH).select(
        "facility_id",
        col("location_key").alias("mapped_location_key"),
        lit(True).alias("confirmed"),
    )
    is_mapped = has_active_mapping()
    is_high_confidence = col("mapping_confidence") == HIGH
    action_rules = [
        ("conflict", is_mapped & is_high_confidence & ~null_as_false("confirmed")),
        ("kept", is_mapped),
        ("added", is_high_confidence),
        ("review", col("mapping_confidence") == MEDIUM),
        ("exception", col("has_orders")),
    ]
    return (
        with_membership_flag(
            facilities,
            "has_orders",
            col("facility_id"),
            ordering_facilities.select("facility_id"),
        )
        .join(select_best_candidates(candidates), "facility_id", "left")
        .join(confirmed, ["facility_id", "mapped_location_key"], "left")
        .select(
            "facility_id",
            when(is_mapped, col("mapped_location_key"))
            .when(is_high_confidence, col("location_key"))
            .alias("location_key"),
            when(is_mapped, col("mapped_date"))
            .when(is_high_confidence, report_date)
            .alias("mapped_date"),
            first_matching_label(action_rules, "dormant").alias("action"),
        )
    )


def with_site_names(
    decisions: DataFrame, facilities: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add the facility name and state, and the mapped location name, if any."""
    with_location_names = decisions.join(
        locations.select("location_key", "location_name"), "location_key", "left"
    )
    return facilities.select("facility_id", "facility_name", "facility_state").join(
        with_location_names, "facility_id"
    )


def build_facility_mapping_upserts(
    decisions: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Build the facility crosswalk rows to upsert: the current mappings and the stored mappings to deactivate.

    A mapping added by an earlier refresh keeps its original ``mapped_date``.
    """
    mappings = decisions.where(col("location_key").isNotNull()).withColumn(
        "is_active", lit(True)
    )
    if stored is None:
        return mappings.drop("action")
    active_mappings = stored.where("is_active")
    stored_dates = active_mappings.select(
        "facility_id", "location_key", col("mapped_date").alias("stored_date")
    )
    mapped_date = coalesce(
        when(col("action") == "added", col("stored_date")), "mapped_date"
    )
    refreshed = mappings.join(
        stored_dates, ["facility_id", "location_key"], "left"
    ).withColumn("mapped_date", mapped_date)
    deactivated = active_mappings.join(mappings, "facility_id", "left_anti").withColumn(
        "is_active", lit(False)
    )
    return refreshed.select(*stored.columns).unionByName(deactivated)


def with_stored_mappings(facilities: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace the facilities' manual mappings with the active mappings from the stored crosswalk."""
    active_mappings = stored.where("is_active").select(
        "facility_id", col("location_key").alias("mapped_location_key")
    )
    return facilities.drop("mapped_location_key").join(
        active_mappings, "facility_id", "left"
    )


def filter_manual_review_decisions(decisions: DataFrame) -> DataFrame:
    """Return the decisions that require manual review."""
    return decisions.where(col("action").isin("conflict", "review", "exception"))


def _find_patients_with_duplicate_mappings(crosswalk: DataFrame) -> DataFrame:
    return (
        crosswalk.where("is_active")
        .groupBy("patient_id")
        .count()
        .where("count > 1")
        .select("patient_id")
    )


def check_duplicate_mappings(crosswalk: DataFrame, report_date: date) -> DataFrame:
    """Check that no patient has multiple active mappings, returning a single PASS or FAIL row."""
    return _find_patients_with_duplicate_mappings(crosswalk).agg(
        lit("PatientCrosswalkAccuracy").alias("test_name"),
        when(count("*") > 0, "FAIL").otherwise("PASS").alias("result"),
        count("*").alias("error_count"),
        lit(report_date).alias("test_date"),
    )


def find_crosswalk_violations(
    crosswalk: DataFrame, patients: DataFrame, billing_patients: DataFrame
) -> DataFrame:
    """Return mappings that violate a constraint, and active mappings that are duplicated or have a stale MRN."""
    blank = lit("")
    clinical_mrns = patients.select(
        "patient_id", normalize_code(coalesce("mrn", blank)).alias("chart_mrn")
    )
    billing_mrns = billing_patients.select(
        "patient_key",
        normalize_code(coalesce("patient_number", blank)).alias("account_mrn"),
    )
    enriched = (
        with_membership_flag(
            crosswalk,
            "mapped_twice",
            col("patient_id"),
            _find_patients_with_duplicate_mappings(crosswalk),
        )
        .join(billing_mrns, "patient_key", "left")
        .join(clinical_mrns, "patient_id", "left")
    )
    is_active = col("is_active")
    rules = {
        "bad_confidence": ~col("match_confidence").between(0, 1),
        "bad_method": ~is_one_of("match_method", *MATCH_METHODS),
        "duplicate_active": is_active & col("mapped_twice"),
        "stale_clinical": is_active
        & ~null_as_false(normalize_code("clinical_mrn") == col("chart_mrn")),
        "stale_billing": is_active
        & ~null_as_false(normalize_code("billing_mrn") == col("account_mrn")),
    }
    return find_constraint_violations(enriched, rules).select(
        "crosswalk_id", "patient_id", "patient_key", "broken_rules"
    )
