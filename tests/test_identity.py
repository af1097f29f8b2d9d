"""Brute-force checks of identity resolution, clustering and crosswalk maintenance. All patient data is synthetic."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from claimtrail.operators.crosswalks import FIRST_GENERATED_ID
from claimtrail.plans import identity
from tests import brute_force
from tests.brute_force import normalize_text, compact, normalized_full_name
from tests.support import (
    assert_same_rows,
    clinic,
    day,
    make_crosswalk_row,
    moment,
    collect_sorted_rows,
    fail_before_publish,
    read_output_table,
)


@pytest.fixture(params=["odd", "sf0.001"])
def people(request, odd_dir, test_data):
    """Return a source directory along with its clinical charts and billing accounts."""
    source_dir = odd_dir if request.param == "odd" else str(test_data / request.param)
    charts, accounts = (
        pq.read_table(f"{source_dir}/{name}.parquet")
        for name in ("patient", "dim_patient")
    )
    return source_dir, charts.to_pylist(), accounts.to_pylist()


def test_identity_resolution_matches_brute_force(spark, people, output_dir):
    source_dir, charts, accounts = people
    expected = [brute_force.resolve_identity(chart, accounts) for chart in charts]
    assert_same_rows(
        collect_sorted_rows(
            identity.patient_identity_resolution(spark, source_dir, output_dir)
        ),
        expected,
    )
    outcomes_by_table = {
        "proposed_patient_crosswalk": {"linked", "review"},
        "patient_validation_queue": {"review"},
        "patient_exception_queue": {"exception"},
    }
    for name, outcomes in outcomes_by_table.items():
        patient_ids = collect_sorted_rows(
            read_output_table(spark, output_dir, name), "patient_id"
        )
        assert patient_ids == sorted(row[:1] for row in expected if row[-1] in outcomes)


def test_match_rules_apply_in_priority_order(spark, make_sources):
    base_patient = {
        "first_name": "Ana",
        "last_name": "Lee",
        "date_of_birth": day("1960-01-01"),
        "ssn": "900-00-0001",
    }
    variants = [
        {"mrn": " m1"},
        {},
        {"last_name": "Okonkwo", "ssn": "900000001"},
        {"first_name": "Éna", "last_name": "Lea", "ssn": None},
        {"first_name": "Énna", "last_name": "Lea", "ssn": None},
    ]
    source_dir = make_sources(
        patient=[
            {"patient_id": key, **base_patient, **overrides}
            for key, overrides in enumerate(variants)
        ],
        dim_patient=[{"patient_key": 1, "patient_number": "M1", **base_patient}],
    )
    resolution_df = identity.patient_identity_resolution(spark, source_dir)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            resolution_df, "patient_id", "match_method", "outcome"
        )
    ] == [
        ("Exact_MRN", "linked"),
        ("DOB_Name", "linked"),
        ("SSN", "linked"),
        ("Fuzzy_Match", "review"),
        (None, "exception"),
    ]


def test_review_candidates_match_brute_force_jaccard_similarity(spark, people):
    source_dir, charts, accounts = people
    scored_pairs = [
        (
            chart["patient_id"],
            account["patient_key"],
            brute_force.jaccard(
                normalized_full_name(chart), normalized_full_name(account)
            ),
        )
        for chart in charts
        if normalized_full_name(chart)
        and brute_force.resolve_identity(chart, accounts)[-1] == "exception"
        for account in accounts
        if normalized_full_name(account)
    ]
    result_df = identity.approx_patient_review_candidates(spark, source_dir)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [pair for pair in scored_pairs if pair[2] >= 0.6],
    )


def test_identity_clusters_match_brute_force(spark, people):
    source_dir, charts, accounts = people

    def get_match_keys(row):
        return [
            ("mrn", compact(row.get("mrn") or row.get("patient_number"))),
            ("ssn", compact(row["ssn"])),
            ("person", row.get("person_id")),
            (
                row["date_of_birth"],
                normalize_text(row["first_name"]),
                normalize_text(row["last_name"]),
            ),
        ]

    records = {("clinical", row["patient_id"]): get_match_keys(row) for row in charts}
    records |= {
        ("billing", row["patient_key"]): get_match_keys(row) for row in accounts
    }
    clusters = brute_force.connected_components(
        records, brute_force.shared_identifier_pairs(records, max_holders=20)
    )
    expected = [
        (*node, *min(cluster), len(cluster)) for node, cluster in clusters.items()
    ]
    assert_same_rows(
        collect_sorted_rows(identity.patient_identity_clusters(spark, source_dir)),
        expected,
    )


def test_clustering_ignores_identifiers_shared_by_more_than_twenty_records(
    spark, make_sources
):
    charts = [
        {"patient_id": key, "mrn": "FAMILY" if key < 20 else "UNKNOWN"}
        for key in range(41)
    ]
    clusters_df = identity.patient_identity_clusters(
        spark, make_sources(patient=charts)
    )
    assert collect_sorted_rows(clusters_df.groupBy("cluster_size").count()) == [
        (1, 21),
        (20, 20),
    ]


def test_crosswalk_refresh_matches_applying_proposals_sequentially(spark, odd, odd_dir):
    now = moment("2025-08-19")
    expected = [
        {**row, "stored_id": row["crosswalk_id"], "action": "kept"}
        for row in odd["patient_crosswalk"]
    ]
    for chart in odd["patient"]:
        patient_id, patient_key, method, confidence, _, _ = (
            brute_force.resolve_identity(chart, odd["dim_patient"])
        )
        patient_mappings = [row for row in expected if row["patient_id"] == patient_id]
        manual_mappings = [
            row
            for row in patient_mappings
            if normalize_text(row["match_method"]) == "MANUAL"
        ]
        if patient_key is None or any(
            row["is_active"] or row["patient_key"] == patient_key
            for row in manual_mappings
        ):
            continue
        for row in patient_mappings:
            if row["is_active"] and row["patient_key"] != patient_key:
                row |= {"is_active": False, "updated_ts": now, "action": "deactivated"}
        if not any(row["is_active"] for row in patient_mappings):
            new_mapping = make_crosswalk_row(
                -1,
                patient_id,
                patient_key,
                confidence,
                match_method=method,
                created_ts=now,
                updated_ts=now,
            )
            expected.append({**new_mapping, "stored_id": None, "action": "inserted"})
    result_df = identity.patient_crosswalk_refresh(spark, odd_dir)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [tuple(row[name] for name in result_df.columns) for row in expected],
    )


def test_crosswalk_refresh_preserves_manual_mappings_and_is_atomic_and_idempotent(
    spark, make_sources, output_dir
):
    crosswalk = [
        make_crosswalk_row(10, 1, 1),
        make_crosswalk_row(11, 2, 5),
        make_crosswalk_row(12, 3, 5, match_method="Manual"),
        make_crosswalk_row(13, 4, 4, match_method="manual ", is_active=False),
    ]
    identity.patient_crosswalk_refresh(
        spark, make_sources(patient_crosswalk=crosswalk), output_dir
    )
    source_dir = make_sources(**clinic())
    with fail_before_publish("patient_crosswalk"):
        identity.patient_crosswalk_refresh(spark, source_dir, output_dir)
    assert (
        read_output_table(spark, output_dir, "patient_crosswalk")
        .where("is_active")
        .count()
        == 3
    )

    changes_df = identity.patient_crosswalk_refresh(
        spark, source_dir, output_dir
    ).where("action <> 'kept'")
    assert collect_sorted_rows(changes_df, "patient_id", "patient_key", "action") == [
        (2, 2, "inserted"),
        (2, 5, "deactivated"),
        (5, 5, "inserted"),
    ]
    refreshed_rows = collect_sorted_rows(
        read_output_table(spark, output_dir, "patient_crosswalk")
    )
    assert [row[0] for row in refreshed_rows] == [
        FIRST_GENERATED_ID,
        FIRST_GENERATED_ID + 1,
        10,
        11,
        12,
        13,
    ]
    assert refreshed_rows[1][1:9] == (
        5,
        "M5",
        5,
        "M5",
        "Exact_MRN",
        Decimal("1.00"),
        "B",
        True,
    )

    assert (
        identity.patient_crosswalk_refresh(spark, source_dir, output_dir)
        .where("action <> 'kept'")
        .isEmpty()
    )
    assert (
        collect_sorted_rows(read_output_table(spark, output_dir, "patient_crosswalk"))
        == refreshed_rows
    )


def test_multiple_active_mappings_for_a_patient_count_as_one_error(spark, make_sources):
    crosswalk = [make_crosswalk_row(key, 1, 1) for key in range(3)] + [
        make_crosswalk_row(3, 2, 2),
        make_crosswalk_row(4, 2, 3, is_active=False),
    ]
    result_df = identity.crosswalk_accuracy_test(
        spark, make_sources(patient_crosswalk=crosswalk)
    )
    assert collect_sorted_rows(result_df, "result", "error_count") == [("FAIL", 1)]
