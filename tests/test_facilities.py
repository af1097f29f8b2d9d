"""Tests for facility reconciliation against hand-computed and brute-force results."""

import math
from collections import Counter

import pytest

from claimtrail.plans import facilities
from claimtrail.sql_definitions import build_sql_statement
from tests import brute_force
from tests.brute_force import normalize_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    clinic,
    day,
    make_claim_line,
    make_order,
    collect_sorted_rows,
    run_sql,
    read_output_table,
)


@pytest.fixture
def sites(make_sources):
    """Return a source directory with facilities 0-5 (only 0-4 have orders) and billing locations 0-2 with claims."""
    names = ["North", " north ", "Annex", "Lakesyde", "Lakeside", "Idle"]
    facility_rows = [
        {"facility_id": key, "facility_name": name, "facility_state": "VA"}
        for key, name in enumerate(names)
    ]
    facility_rows[4] |= {
        "mapped_location_key": 0,
        "mapping_active": True,
        "mapped_date": day("2024-01-01"),
    }
    location_rows = [
        {"location_key": key, "location_name": name, "location_state": "va "}
        for key, name in enumerate(["NORTH", "North Annex", "Lakeside"])
    ]
    orders = [make_order(f"R{site}", "2025-01-01", site=site) for site in range(5)]
    lines = [make_claim_line(site, day("2025-01-01"), site=site) for site in range(3)]
    return make_sources(
        **clinic(
            facility=facility_rows,
            dim_location=location_rows,
            order_log=orders,
            fact_transactions=lines,
        )
    )


def test_mapping_confidence_is_high_for_equal_names_and_medium_for_untrimmed_substrings(
    spark, sites
):
    audit_df = facilities.facility_mapping_audit(spark, sites)
    pairs = collect_sorted_rows(
        audit_df, "facility_id", "location_key", "mapping_confidence"
    )
    assert pairs == [
        (0, 0, "High"),
        (0, 1, "Medium"),
        (1, 0, "High"),
        (2, 1, "Medium"),
        (4, 2, "High"),
    ]
    assert collect_sorted_rows(facilities.fuzzy_facility_matches(spark, sites)) == [
        (3, "Lakesyde", 2, "Lakeside", 1)
    ]


def test_crosswalk_refresh_assigns_actions_and_is_idempotent(spark, sites, output_dir):
    decisions_df = facilities.facility_crosswalk_refresh(spark, sites, output_dir)
    expected_actions = ["added", "added", "review", "exception", "conflict", "dormant"]
    assert collect_sorted_rows(decisions_df, "facility_id", "action") == list(
        enumerate(expected_actions)
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "facility_work_queue"), "facility_id"
    ) == [(2,), (3,), (4,)]
    crosswalk = collect_sorted_rows(
        read_output_table(spark, output_dir, "facility_crosswalk")
    )
    assert (
        crosswalk[0] == (0, "North", "VA", 0, day("2025-08-19"), "NORTH", True)
        and len(crosswalk) == 3
    )

    facilities.facility_crosswalk_refresh(spark, sites, output_dir, day("2025-08-26"))
    assert (
        collect_sorted_rows(read_output_table(spark, output_dir, "facility_crosswalk"))
        == crosswalk
    )


def test_named_facilities_count_as_unmatched_pairs_without_billing_locations(
    spark, make_sources
):
    source_dir = make_sources(
        **clinic(
            order_log=[make_order("R1", "2025-01-01", site=site) for site in (1, 2)]
        )
    )
    assert collect_sorted_rows(facilities.name_match_strategies(spark, source_dir)) == [
        (2, 0, 0, 0, 0, 0, 0)
    ]


def test_mapping_audit_rerun_overwrites_intermediate_tables(
    spark, sites, odd_dir, output_dir
):
    facilities.facility_mapping_audit(spark, sites, output_dir)
    facilities.facility_mapping_audit(spark, odd_dir, output_dir)
    table_names = [
        "ordering_facilities",
        "billing_facilities",
        "name_match_strategies",
        "unmatched_facilities",
    ]
    for name in [*table_names, "mapping_enforcement_impact"]:
        assert_matches_sql(read_output_table(spark, output_dir, name), name, odd_dir)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_fuzzy_matching_matches_brute_force(spark, odd_dir, test_data, tables):
    source_dir = odd_dir if tables == "odd" else str(test_data / tables)
    facility_rows, location_rows, matched_ids = (
        run_sql(source_dir, f"SELECT {columns} FROM ({build_sql_statement(name)})")[1]
        for name, columns in (
            (
                "ordering_facilities",
                "facility_id, facility_name, upper(rtrim(facility_state))",
            ),
            (
                "billing_facilities",
                "location_key, location_name, upper(rtrim(location_state)), dme_claim_count",
            ),
            ("facility_mapping_audit", "facility_id"),
        )
    )

    def find_closest_match(name, state):
        candidates = [
            (
                brute_force.edit_distance(
                    normalize_text(name) or "", normalize_text(location_name) or ""
                ),
                -claim_count,
                key,
                location_name,
            )
            for key, location_name, location_state, claim_count in location_rows
            if None not in (name, location_name, state) and state == location_state
        ]
        distance, _, key, location_name = min(candidates, default=(math.inf,) * 4)
        return (key, location_name, distance) if distance <= 2 else (None, None, None)

    expected = [
        (key, name, *find_closest_match(name, state))
        for key, name, state in facility_rows
        if (key,) not in matched_ids
    ]
    assert_same_rows(
        collect_sorted_rows(facilities.fuzzy_facility_matches(spark, source_dir)),
        expected,
    )


def test_facility_registry_matches_brute_force(spark, odd, odd_dir):
    def get_match_keys(row, columns):
        state, name, city, zip_code = (
            normalize_text(row[column]) for column in columns
        )
        return [(state, name), (state, city, zip_code and zip_code[:5])]

    clinical_columns = "facility_state", "facility_name", "city", "zip_code"
    billing_columns = "location_state", "location_name", "location_city", "location_zip"
    records = {
        ("clinical", row["facility_id"]): get_match_keys(row, clinical_columns)
        for row in odd["facility"]
    }
    records |= {
        ("billing", row["location_key"]): get_match_keys(row, billing_columns)
        for row in odd["dim_location"]
    }
    mappings = [
        (("clinical", row["facility_id"]), ("billing", row["mapped_location_key"]))
        for row in odd["facility"]
        if row["mapping_active"] and ("billing", row["mapped_location_key"]) in records
    ]
    order_counts = Counter(("clinical", row["facility_id"]) for row in odd["order_log"])
    line_counts = Counter(
        ("billing", row["location_key"]) for row in odd["fact_transactions"]
    )
    clusters = brute_force.connected_components(
        records, brute_force.shared_identifier_pairs(records, math.inf) + mappings
    )
    expected = [
        (
            *node,
            *min(cluster),
            len(cluster),
            sum(order_counts[member] for member in cluster),
            sum(line_counts[member] for member in cluster),
        )
        for node, cluster in clusters.items()
    ]
    assert_same_rows(
        collect_sorted_rows(facilities.facility_registry(spark, odd_dir)), expected
    )
