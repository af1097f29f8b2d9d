"""Resolve patient identities across the two systems and maintain the patient crosswalk."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from claimtrail.defaults import REPORT_DATE
from claimtrail.operators import crosswalks, identity, master_data, reviews
from claimtrail.plans import facilities
from claimtrail.relational.lookups import stacked
from claimtrail.relational.versions import upsert_rows
from claimtrail.sources.inputs import Sources, read_source
from claimtrail.sources.outputs import Outputs, StoredTable
from claimtrail.sources.storage import materialize


def store_resolution(
    resolution: DataFrame, sources: Sources, outputs: Outputs, report_date: date
) -> DataFrame:
    """Apply any loaded review decisions, write the proposed crosswalk and work queues, and return the updated resolution."""
    charts = sources.patient
    accounts = sources.dim_patient
    decisions = outputs.table("patient_decisions").read_if_stored()
    if decisions is not None:
        resolution = materialize(
            reviews.apply_patient_decisions(resolution, decisions, charts, accounts)
        )
    outputs.replace_all(
        proposed_patient_crosswalk=crosswalks.build_crosswalk_entries(
            resolution, charts, accounts, report_date
        ),
        patient_validation_queue=identity.build_work_queue(
            resolution, "review", charts
        ),
        patient_exception_queue=identity.build_work_queue(
            resolution, "exception", charts
        ),
    )
    return resolution


def _merge_crosswalk_updates(
    sources: Sources, table: StoredTable, decisions: DataFrame | None, report_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the stored crosswalk merged with source changes and current review decisions, and the changed rows."""
    existing_crosswalk = table.read_if_stored()
    updates = crosswalks.detect_source_updates(
        sources.patient_crosswalk, existing_crosswalk
    ).withColumn("action", lit("kept"))

    def apply_updates() -> DataFrame:
        return (
            updates.drop("action")
            if existing_crosswalk is None
            else upsert_rows(
                existing_crosswalk, updates.drop("action"), crosswalks.PRIMARY_KEY
            )
        )

    def merge_into_updates(changes: DataFrame) -> DataFrame:
        return materialize(
            upsert_rows(
                updates,
                materialize(crosswalks.with_action(changes)),
                crosswalks.PRIMARY_KEY,
            )
        )

    if existing_crosswalk is not None:
        updates = materialize(updates)
    if decisions is not None:
        updates = merge_into_updates(
            reviews.build_decision_upserts(
                apply_updates(), decisions, sources, report_date
            )
        )
    if existing_crosswalk is not None:
        updates = merge_into_updates(
            crosswalks.deactivate_mappings(
                crosswalks.find_overridden_mappings(apply_updates()), report_date
            )
        )
    return apply_updates(), updates


def refresh_patient_crosswalk(
    resolution: DataFrame, sources: Sources, outputs: Outputs, report_date: date
) -> tuple[DataFrame, DataFrame]:
    """Upsert the matches in ``resolution``. Return the stored crosswalk, and the ID and action of each changed row."""
    table = outputs.table("patient_crosswalk")
    primary_key = crosswalks.PRIMARY_KEY
    proposals = crosswalks.build_crosswalk_entries(
        resolution, sources.patient, sources.dim_patient, report_date
    )
    decisions = outputs.table("patient_decisions").read_if_stored()
    if decisions is not None:
        decisions = outputs.table("patient_decisions").replace(
            reviews.patient_decisions(sources, decisions).standing
        )
        proposals = proposals.join(
            decisions.where("NOT confirmed"), crosswalks.MAPPING_KEYS, "left_anti"
        )
    merged_crosswalk, updates = _merge_crosswalk_updates(
        sources, table, decisions, report_date
    )
    changes = materialize(
        crosswalks.patient_crosswalk_changes(merged_crosswalk, proposals, report_date)
    )
    refreshed_crosswalk = table.upsert(
        upsert_rows(updates, changes, primary_key).drop("action"), [primary_key]
    )
    return refreshed_crosswalk, changes.unionByName(
        updates.where("action <> 'kept'")
    ).select(primary_key, "action")


def patient_identity_resolution(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Match each chart to a billing record by MRN, birth date and last name, SSN, or fuzzy name match.

    Writes matches to ``proposed_patient_crosswalk``, low-confidence matches also to
    ``patient_validation_queue``, and unmatched charts to ``patient_exception_queue``.
    These tables reflect any loaded review decisions; the returned rows reflect only the matching rules.
    """
    sources = Sources(spark, source_dir)
    resolution = materialize(
        identity.resolve_patients(sources.patient, sources.dim_patient)
    )
    store_resolution(resolution, sources, Outputs(spark, output_dir), report_date)
    return resolution


def approx_patient_review_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest billing records with similar names for the charts that no rule matches."""
    sources = Sources(spark, source_dir)
    charts = sources.patient
    accounts = sources.dim_patient
    exceptions = identity.build_work_queue(
        identity.resolve_patients(charts, accounts), "exception", charts
    )
    return identity.find_review_candidates(materialize(exceptions), accounts)


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster patient records connected by shared identifiers, with one master identity per cluster."""
    sources = Sources(spark, source_dir)
    return master_data.build_patient_clusters(sources.patient, sources.dim_patient)


def patient_crosswalk_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Add newly resolved mappings to the patient crosswalk and deactivate superseded ones.

    Upserts into ``patient_crosswalk``, a copy of the source table that is synced at the start of each run. Manual
    review decisions take precedence regardless of when they were made. Returns all rows with the action taken;
    ``stored_id`` is the row's existing ID, or null for inserted rows.
    """
    sources = Sources(spark, source_dir)
    resolution = identity.resolve_patients(sources.patient, sources.dim_patient)
    refreshed_crosswalk, actions = refresh_patient_crosswalk(
        resolution, sources, Outputs(spark, output_dir), report_date
    )
    return (
        refreshed_crosswalk.join(actions, crosswalks.PRIMARY_KEY, "left")
        .fillna("kept", ["action"])
        .select(
            when(col("action") != "inserted", col("crosswalk_id")).alias("stored_id"),
            "patient_id",
            "patient_key",
            "match_method",
            "match_confidence",
            "is_active",
            "created_ts",
            "updated_ts",
            "action",
        )
    )


def review_decision_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    patient_decisions: str | None = None,
    facility_decisions: str | None = None,
) -> DataFrame:
    """Apply manual confirmations and rejections to the crosswalks, and clear or reopen work queue entries.

    Decisions come from the source crosswalk's manual rows and the two optional files. The latest decision per pair
    is persisted in ``patient_decisions`` or ``facility_decisions`` for later refreshes. Decisions that reference an
    unknown record go to ``decision_quarantine``. Returns each chart's match after excluding rejected records, and the
    resulting change in queue status.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    decision_paths = {
        "patient_decisions": patient_decisions,
        "facility_decisions": facility_decisions,
    }

    def load_decisions(
        table_name: str, resolve_decisions: Callable[..., reviews.ReviewDecisions]
    ) -> DataFrame:
        new_decisions = (
            read_source(spark, table_name, decision_paths[table_name])
            if decision_paths[table_name]
            else None
        )
        current_decisions, orphaned_decisions = resolve_decisions(
            sources, outputs.table(table_name).read_if_stored(), new_decisions
        )
        quarantine = outputs.table("decision_quarantine")
        quarantine.replace(
            stacked(
                [quarantine.read(), orphaned_decisions]
                if quarantine.exists()
                else [orphaned_decisions]
            ).distinct()
        )
        return outputs.table(table_name).replace(current_decisions)

    table = outputs.table("patient_crosswalk")
    _, updates = _merge_crosswalk_updates(
        sources,
        table,
        load_decisions("patient_decisions", reviews.patient_decisions),
        report_date,
    )
    table.upsert(updates.drop("action"), [crosswalks.PRIMARY_KEY])
    if facility_decisions:
        load_decisions("facility_decisions", reviews.facility_decisions)
        facilities.facility_crosswalk_refresh(
            spark, source_dir, outputs.folder.path, report_date
        )

    resolution = materialize(
        identity.resolve_patients(sources.patient, sources.dim_patient)
    )
    reviewed_resolution = store_resolution(resolution, sources, outputs, report_date)
    return reviews.detect_queue_changes(
        resolution, reviewed_resolution, outputs.table("patient_decisions").read()
    )


def crosswalk_accuracy_test(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Check that no chart has multiple active mappings, and record the result in ``test_results``."""
    check_result = crosswalks.check_duplicate_mappings(
        Sources(spark, source_dir).patient_crosswalk, report_date
    )
    return (
        Outputs(spark, output_dir)
        .table("test_results")
        .record(check_result, "test_date", report_date)
    )


def crosswalk_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List patient mappings that violate a constraint, are duplicated or are stale."""
    sources = Sources(spark, source_dir)
    return crosswalks.find_crosswalk_violations(
        sources.patient_crosswalk, sources.patient, sources.dim_patient
    )
