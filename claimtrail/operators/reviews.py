"""Apply manual review decisions on record pairs to the crosswalks and review queues.

Each decision has a ``decision_id``, the IDs of both records, a ``confirmed`` flag and a ``decided_ts`` timestamp.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit

from claimtrail.functions.rules import first_matching_label
from claimtrail.functions.statuses import is_manual_mapping
from claimtrail.operators.crosswalks import (
    MAPPING_KEYS,
    build_crosswalk_entries,
    deactivate_mappings,
    with_new_ids,
)
from claimtrail.operators.identity import resolve_patients_excluding_pairs
from claimtrail.relational.lookups import with_membership_flag, stacked
from claimtrail.relational.ordering import first_per_key
from claimtrail.relational.versions import upsert_rows
from claimtrail.sources.inputs import Sources
from claimtrail.sources.schemas import PATIENT_DECISIONS

QUEUED_OUTCOMES = ("review", "exception")


class ReviewDecisions(NamedTuple):
    """Review decisions split by validity.

    ``standing`` holds the latest valid decision per pair. ``unknown`` holds decisions that have a null
    ``confirmed`` flag or reference an unknown record.
    """

    standing: DataFrame
    unknown: DataFrame


def _get_latest_decisions(decisions: DataFrame, keys: Iterable[str]) -> DataFrame:
    return first_per_key(
        decisions,
        list(keys),
        [desc("decided_ts"), desc("decision_id"), *decisions.columns],
    )


def _classify_decisions(
    batches: Iterable[DataFrame | None], reference_tables: Mapping[str, DataFrame]
) -> ReviewDecisions:
    """Separate invalid decisions and keep the latest valid decision per pair, regardless of batch order.

    ``reference_tables`` maps each foreign key of the pair to the table it references.
    """
    decisions = stacked(batch for batch in batches if batch is not None)
    flagged, is_valid = decisions, col("confirmed").isNotNull()
    for key, table in reference_tables.items():
        flagged = with_membership_flag(
            flagged, f"{key}_known", col(key), table.select(key)
        )
        is_valid &= col(f"{key}_known")
    valid, invalid = (
        flagged.where(predicate).select(*decisions.columns)
        for predicate in (is_valid, ~is_valid)
    )
    return ReviewDecisions(_get_latest_decisions(valid, reference_tables), invalid)


def patient_decisions(sources: Sources, *further: DataFrame | None) -> ReviewDecisions:
    """Validate and deduplicate patient decisions from the source crosswalk's manual rows and any additional batches."""
    manual_mappings = sources.patient_crosswalk.where(is_manual_mapping())
    existing = manual_mappings.select(
        "crosswalk_id", *MAPPING_KEYS, "is_active", "updated_ts"
    ).toDF(*PATIENT_DECISIONS.names)
    return _classify_decisions(
        [existing, *further],
        {"patient_id": sources.patient, "patient_key": sources.dim_patient},
    )


def facility_decisions(sources: Sources, *batches: DataFrame | None) -> ReviewDecisions:
    """Validate and deduplicate decisions on facility-location pairs."""
    return _classify_decisions(
        batches, {"facility_id": sources.facility, "location_key": sources.dim_location}
    )


def _to_manual_matches(confirmations: DataFrame) -> DataFrame:
    return confirmations.select(
        *MAPPING_KEYS,
        lit("Manual").alias("match_method"),
        lit(1).cast("decimal(3,2)").alias("match_confidence"),
        lit(1).cast("bigint").alias("candidates"),
        lit("confirmed").alias("outcome"),
    )


def apply_patient_decisions(
    resolution: DataFrame,
    latest_decisions: DataFrame,
    patients: DataFrame,
    billing_patients: DataFrame,
) -> DataFrame:
    """Upsert review decisions into the identity resolution.

    Each reviewed patient gets their latest confirmed match or, if there is none, is rematched without rejected pairs.
    """
    confirmed = _to_manual_matches(
        _get_latest_decisions(latest_decisions.where("confirmed"), ["patient_id"])
    )
    excluded_pairs = latest_decisions.join(
        confirmed.select("patient_id"), "patient_id", "left_anti"
    )
    updates = confirmed.unionByName(
        resolve_patients_excluding_pairs(excluded_pairs, patients, billing_patients)
    )
    return upsert_rows(resolution, updates, "patient_id")


def detect_queue_changes(
    resolution: DataFrame, updated_resolution: DataFrame, latest_decisions: DataFrame
) -> DataFrame:
    """Compare each patient's outcome before and after review, and derive the review queue action."""
    was_queued, is_queued = (
        col(name).isin(*QUEUED_OUTCOMES) for name in ("previous_outcome", "outcome")
    )
    action_rules = [
        ("waiting", was_queued & is_queued),
        ("cleared", was_queued),
        ("opened", is_queued),
    ]
    rejection_counts = (
        latest_decisions.where("NOT confirmed")
        .groupBy("patient_id")
        .agg(count("*").alias("rejected_pairs"))
    )
    return (
        resolution.select("patient_id", col("outcome").alias("previous_outcome"))
        .join(rejection_counts, "patient_id", "left")
        .fillna(0, ["rejected_pairs"])
        .join(
            updated_resolution.select(*MAPPING_KEYS, "match_method", "outcome"),
            "patient_id",
        )
        .withColumn("queue_action", first_matching_label(action_rules, "none"))
    )


def filter_valid_mappings(
    crosswalk: DataFrame, latest_decisions: DataFrame
) -> DataFrame:
    """Return active patient crosswalk rows, excluding pairs rejected in review."""
    return crosswalk.where("is_active").join(
        latest_decisions.where("NOT confirmed"), MAPPING_KEYS, "left_anti"
    )


def build_decision_upserts(
    crosswalk: DataFrame,
    latest_decisions: DataFrame,
    sources: Sources,
    report_date: date,
) -> DataFrame:
    """Build crosswalk upserts that deactivate rejected pairs and add missing manual mappings for confirmed pairs."""
    active = crosswalk.where("is_active")
    rejected = active.join(
        latest_decisions.where("NOT confirmed"), MAPPING_KEYS, "left_semi"
    )
    new_confirmations = latest_decisions.where("confirmed").join(
        active.where(is_manual_mapping()), MAPPING_KEYS, "left_anti"
    )
    inserts = build_crosswalk_entries(
        _to_manual_matches(new_confirmations),
        sources.patient,
        sources.dim_patient,
        report_date,
    )
    return with_new_ids(inserts, crosswalk).unionByName(
        deactivate_mappings(rejected, report_date)
    )


def with_facility_decisions(
    facilities: DataFrame, candidates: DataFrame, latest_decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the facilities and their candidate locations with review decisions applied.

    A facility's latest confirmation overrides its manually maintained mapping and removes all its candidates.
    Rejected pairs are deactivated as mappings and removed from the candidates.
    """
    rejected = latest_decisions.where("NOT confirmed").select(
        "facility_id", "location_key"
    )
    confirmed = _get_latest_decisions(
        latest_decisions.where("confirmed"), ["facility_id"]
    )
    deactivations = rejected.toDF("facility_id", "mapped_location_key").withColumn(
        "is_allowed", lit(False)
    )
    flagged_facilities = facilities.join(
        deactivations, ["facility_id", "mapped_location_key"], "left"
    )
    mapping_updates = {
        "mapped_location_key": coalesce("location_key", "mapped_location_key"),
        "mapping_active": coalesce("confirmed", "is_allowed", "mapping_active"),
        "mapped_date": coalesce(col("decided_ts").cast("date"), "mapped_date"),
    }
    return (
        flagged_facilities.join(confirmed, "facility_id", "left")
        .withColumns(mapping_updates)
        .select(*facilities.columns),
        candidates.join(confirmed, "facility_id", "left_anti").join(
            rejected, rejected.columns, "left_anti"
        ),
    )
