"""Check hand-calculated results to catch logic errors shared by a job and its SQL. All test data is synthetic."""

from decimal import Decimal

import pytest

from claimtrail.plans import (
    coverage,
    facilities,
    identity,
    loads,
    mart,
    matching,
    outcomes,
    reports,
)
from claimtrail.streaming.live_mart import continuous_mart_maintenance
from tests.support import (
    MD,
    VA,
    make_appointment,
    make_change_event,
    clinic,
    day,
    append_source_file,
    make_code_reference,
    make_claim_line,
    make_crosswalk_row,
    moment,
    make_order,
    record,
    collect_sorted_rows,
    read_output_table,
    write_tables,
)

ANNEX = 3


@pytest.fixture(scope="module")
def study(tmp_path_factory) -> str:
    """Write sources with six dated orders: two billed within the claim window and one per unmatched reason."""
    tables = clinic(
        order_log=[
            make_order("A", "2025-01-12", patient=2),
            make_order("A", "2025-01-10 09:00:00"),
            make_order("B", "2025-01-15", patient=2),
            make_order("C", "2025-02-01", patient=3),
            make_order("D", "2025-02-02", patient=4),
            make_order("E", "2025-02-03", patient=5),
            make_order("F", "2025-04-01", patient=5, site=ANNEX),
            make_order("G", "02/03/2025"),
        ],
        fact_transactions=[
            make_claim_line(1, day("2025-01-09")),
            make_claim_line(3, day("2025-01-20"), posted_ts=moment("2025-02-01")),
            make_claim_line(2, day("2025-01-20"), "L0650"),
            make_claim_line(4, day("2025-01-15", 180), patient=2),
            make_claim_line(5, day("2025-02-01", 181), patient=3),
            make_claim_line(6, day("2025-02-06"), "A7030", patient=4),
            make_claim_line(7, day("2025-02-06"), "99213", patient=4),
        ],
        code_reference=[
            make_code_reference(1, "E0601", end="2025-06-30"),
            make_code_reference(2, "L0650", include_in_analysis=False),
        ],
    )
    tables["facility"].append(
        {"facility_id": ANNEX, "facility_name": "North Annex", "facility_state": "VA"}
    )
    return write_tables(tmp_path_factory.mktemp("study"), **tables)


def test_first_claim_uses_original_order_date_and_breaks_ties_by_transaction_id(
    spark, study
):
    first_claims_df = matching.first_claim_per_order(spark, study).where(
        "order_number <= 'C'"
    )
    assert collect_sorted_rows(
        first_claims_df, "order_number", "link_key", "transaction_id", "days_to_claim"
    ) == [
        ("A", "VA_M1", 2, 10),
        ("B", "VA_M2", 4, 180),
        ("C", "VA_M3", None, None),
    ]


def test_classifies_unmatched_orders_by_reason(spark, study):
    assert collect_sorted_rows(outcomes.unmatched_order_reasons(spark, study)) == [
        ("code_coverage", 1, 16.67),
        ("facility_mapping", 1, 16.67),
        ("patient_matching", 1, 16.67),
        ("timing", 1, 16.67),
        ("tracked", 2, 33.33),
    ]


def test_month_over_month_change_requires_consecutive_months(spark, study):
    assert collect_sorted_rows(matching.monthly_match_trend(spark, study)) == [
        (day("2025-01-01"), 2, 2, 100.0, 95.0, pytest.approx(163), None),
        (day("2025-02-01"), 3, 0, 0.0, None, None, -100.0),
        (day("2025-04-01"), 1, 0, 0.0, None, None, None),
    ]


def test_alternative_code_sets_restate_affected_months(spark, study):
    restated_df = coverage.code_set_trend_restatement(spark, study).where(
        "restatement <> 0"
    )
    assert collect_sorted_rows(restated_df) == [
        ("expanded", day("2025-02-01"), 3, 1, 33.33, 4.0, 4.0, -66.67, 33.33),
        ("governed", day("2025-01-01"), 2, 1, 50.0, 10.0, 10.0, None, -50.0),
    ]


def test_match_rate_history_counts_matches_from_posting_month(spark, study):
    assert collect_sorted_rows(matching.match_rate_history(spark, study))[:2] == [
        (day("2025-01-31"), VA, 2, 0, 2, 0.0, 100.0),
        (day("2025-02-28"), VA, 5, 1, 2, 20.0, 40.0),
    ]


def test_shorter_claim_windows_lose_matches_and_longer_windows_gain_matches(
    spark, study
):
    windows = collect_sorted_rows(
        matching.claim_window_sensitivity(spark, study),
        "window_days",
        "gained_orders",
        "lost_orders",
    )
    assert windows == [
        (30, 0, 1),
        (60, 0, 1),
        (90, 0, 1),
        (180, 0, 0),
        (270, 1, 0),
        (365, 1, 0),
    ]


def test_mapping_enforcement_counts_every_order_row_and_any_later_claim_line(
    spark, study
):
    assert collect_sorted_rows(facilities.mapping_enforcement_impact(spark, study)) == [
        (7, 6, 4, 4, 57.14, 66.67, 14.29)
    ]


def test_undated_orders_lists_only_unparsable_dates(spark, study):
    assert collect_sorted_rows(
        loads.undated_orders(spark, study), "order_number", "order_date"
    ) == [("G", "02/03/2025")]


def test_patient_rollups_compute_each_column_max_independently(spark, study):
    order_rollup_df = reports.patient_order_rollup(spark, study)
    assert collect_sorted_rows(
        order_rollup_df.where("link_key IN ('VA_M2', 'VA_M5')"),
        "order_number",
        "order_date",
        "facility_name",
    ) == [
        ("B", "2025-01-15", "North"),
        ("F", "2025-04-01", "North Annex"),
    ]
    assert collect_sorted_rows(
        reports.patient_claim_rollup(spark, study),
        "patient_number",
        "procedure_code",
        "service_date",
    ) == [
        ("M1", "L0650", day("2025-01-20")),
        ("M2", "E0601", day("2025-07-14")),
        ("M3", "E0601", day("2025-08-01")),
    ]


def test_refresh_recovers_matches_lost_by_inactive_crosswalk(spark, study):
    lift_df = facilities.facility_crosswalk_lift(spark, study)
    assert collect_sorted_rows(
        lift_df, "strategy", "matched_orders", "lost_orders"
    ) == [
        ("facility_name", 2, 0),
        ("refreshed_crosswalk", 2, 0),
        ("stored_crosswalk", 0, 2),
    ]


def test_governed_coverage_assigns_one_reason_per_uncovered_claim_line(spark, study):
    assert collect_sorted_rows(coverage.governed_volume_coverage(spark, study)) == [
        ("A", 1, 0, 1, 0, 0, 1, 0, 0.0, 0.0, False),
        ("B", 0, 0, 0, 0, 0, 0, 0, None, None, False),
        ("E", 4, 2, 0, 0, 2, 1, 1, 50.0, 100.0, False),
        ("K", 0, 0, 0, 0, 0, 0, 0, None, None, False),
        ("L", 1, 0, 0, 1, 0, 1, 0, 0.0, 0.0, False),
        ("all", 6, 2, 1, 1, 2, 3, 1, 33.33, 33.33, False),
    ]


def test_code_list_review_flags_billed_supply_code_but_not_visit_code(
    spark, make_sources
):
    billed_codes = ["A7030", "A7030", "A4611", "99213"]
    tables = clinic(
        fact_transactions=[
            make_claim_line(key, day("2025-01-01"), code)
            for key, code in enumerate(billed_codes)
        ],
        code_reference=[
            make_code_reference(1, "A4611", end="2021-01-01"),
            make_code_reference(2, "a4611", start="2021-01-03"),
        ],
        order_feed=[record(1, hcpcs_code="K0669")],
    )
    assert collect_sorted_rows(
        coverage.code_list_review(spark, make_sources(**tables))
    ) == [
        ("A4611", 2, 1, 0, ["gap_between_periods"]),
        ("A7030", 0, 2, 0, ["billed_but_unlisted"]),
        ("K0669", 0, 0, 1, ["ordered_but_unlisted"]),
    ]


def test_unmatched_claims_are_reported_with_nearest_order(spark, make_sources):
    service_date = day("2025-01-01")
    order_day_offsets = {"early": -181, "late": 181}
    tables = clinic(
        order_log=[
            *(
                make_order(order_number, str(day("2025-01-01", days)))
                for order_number, days in order_day_offsets.items()
            ),
            make_order("in time", str(day("2025-01-01", -180)), patient=2),
            make_order("next b", "2025-01-02", patient=3),
            make_order("next a", "2025-01-02", patient=3),
        ],
        fact_transactions=[
            *(
                make_claim_line(key, service_date, patient=key, total_fee=Decimal(key))
                for key in (1, 2, 3, 4, 9)
            ),
            make_claim_line(10, day("2025-03-01"), claim_id="C1"),
            make_claim_line(11, day("2024-08-19"), patient=4),
        ],
    )
    assert collect_sorted_rows(
        matching.claims_without_orders(spark, make_sources(**tables))
    ) == [
        (
            "C1",
            "VA_M1",
            service_date,
            2,
            1,
            "early",
            day("2024-07-04"),
            "outside_window",
        ),
        (
            "C3",
            "VA_M3",
            service_date,
            1,
            3,
            "next a",
            day("2025-01-02"),
            "billed_before_order",
        ),
        ("C4", "VA_M4", service_date, 1, 4, None, None, "no_order"),
        ("C9", None, service_date, 1, 9, None, None, "unlinkable"),
    ]


@pytest.fixture(scope="module")
def two_sites(tmp_path_factory) -> str:
    """Write sources with five North orders that each match two claim lines and ten unmatched South orders."""
    orders = [
        make_order(f"R{key}", "2025-01-10", site=VA if key < 5 else MD)
        for key in range(15)
    ]
    claim_lines = [
        make_claim_line(1, day("2025-01-10")),
        make_claim_line(2, day("2025-06-01")),
    ]
    return write_tables(
        tmp_path_factory.mktemp("two_sites"),
        **clinic(order_log=orders, fact_transactions=claim_lines),
    )


def test_facility_match_rates_count_order_claim_pairs_and_rank_lowest_first(
    spark, two_sites
):
    expected = [
        ("MD", "South", 10, 0, 0.0, 1, True),
        ("VA", "North", 10, 10, 100.0, 2, True),
    ]
    assert (
        collect_sorted_rows(matching.facility_match_rates(spark, two_sites)) == expected
    )
    assert collect_sorted_rows(matching.facilities_for_review(spark, two_sites)) == [
        row[:-1] for row in expected
    ]


def test_unmatched_order_patterns_list_all_groupings_for_failing_facility(
    spark, two_sites
):
    assert collect_sorted_rows(outcomes.unmatched_order_patterns(spark, two_sites)) == [
        (MD, None, month, form, 10, 0, 0.0)
        for month in (None, day("2025-01-01"))
        for form in (None, "clean")
    ]


def test_mapping_gaps_are_classified_by_order_volume_and_issue_type(
    spark, make_sources
):
    sites = [
        ("North", "VA", 170),
        ("North Annex", "VA", 11),
        ("north", "MD", 10),
        ("West", "VA", 9),
    ]
    tables = clinic(
        facility=[
            {"facility_id": key, "facility_name": name, "facility_state": state}
            for key, (name, state, _) in enumerate(sites)
        ],
        order_log=[
            make_order(f"R{n}", "2025-01-10", site=key)
            for key, site in enumerate(sites)
            for n in range(site[2])
        ],
        fact_transactions=[make_claim_line(1, day("2025-01-10"))],
    )
    triage_df = facilities.facility_triage(spark, make_sources(**tables))
    assert collect_sorted_rows(
        triage_df, "facility_id", "pct_of_all_orders", "impact", "issue"
    ) == [
        (1, 5.5, "High", "partial_name"),
        (2, 5.0, "Medium", "state_mismatch"),
        (3, 4.5, "Low", "no_counterpart"),
    ]


def test_denied_claim_stays_on_worklist_until_net_payment_is_positive(
    spark, make_sources
):
    def make_denied_charge(transaction_id: int, claim_id: str, fee: int) -> dict:
        overrides = {
            "claim_id": claim_id,
            "total_fee": Decimal(fee),
            "denial_reason": f"reason {transaction_id}",
        }
        return make_claim_line(
            transaction_id,
            day("2025-08-09", transaction_id),
            line_status="Denied",
            **overrides,
        )

    def make_payment(transaction_id: int, claim_id: str, amount: int) -> dict:
        return make_claim_line(
            transaction_id,
            day("2025-08-15"),
            claim_id=claim_id,
            transaction_type="Payment",
            net_payments=Decimal(amount),
        )

    charges = [
        make_denied_charge(1, "twice", 30),
        make_denied_charge(2, "twice", 30),
        make_denied_charge(3, "refunded", 60),
        make_denied_charge(4, "paid", 99),
    ]
    payments = [
        make_payment(5, "refunded", 20),
        make_payment(6, "refunded", -20),
        make_payment(7, "paid", 1),
    ]
    worklist_df = outcomes.denial_recovery_worklist(
        spark, make_sources(**clinic(fact_transactions=charges + payments))
    )
    assert collect_sorted_rows(worklist_df) == [
        ("refunded", VA, 1, 60, "reason 3", None, 7, 1),
        ("twice", VA, 2, 60, "reason 2", None, 9, 2),
    ]


def test_duplicate_and_stale_checks_apply_only_to_active_mappings(spark, make_sources):
    crosswalk = [
        make_crosswalk_row(1, 1, 1, clinical_mrn="m1 "),
        make_crosswalk_row(2, 2, 2),
        make_crosswalk_row(3, 2, 9),
        make_crosswalk_row(4, 1, 9, "1.01", match_method="Guess", is_active=False),
        make_crosswalk_row(5, 3, 3, "0.00", clinical_mrn="old"),
    ]
    violations_df = identity.crosswalk_violations(
        spark, make_sources(**clinic(patient_crosswalk=crosswalk))
    )
    assert collect_sorted_rows(violations_df, "crosswalk_id", "broken_rules") == [
        (2, ["duplicate_active"]),
        (3, ["duplicate_active", "stale_billing"]),
        (4, ["bad_confidence", "bad_method"]),
        (5, ["stale_clinical"]),
    ]


def test_seen_and_scheduled_appointments_are_split_at_report_date(spark, make_sources):
    appointments = [
        ("2025-08-19", "Seen"),
        ("2025-08-20", "Seen"),
        ("2025-08-01", "Scheduled"),
        ("2025-09-01", "Confirmed"),
    ]
    source_dir = make_sources(
        **clinic(
            fact_appointments=[
                make_appointment(key, 1, *row) for key, row in enumerate(appointments)
            ]
        )
    )
    assert collect_sorted_rows(
        reports.last_seen(spark, source_dir), "person_id", "last_appt"
    ) == [(1, day("2025-08-19"))]
    assert collect_sorted_rows(
        reports.future_seen_visits(spark, source_dir), "appointment_id"
    ) == [(1,)]
    scheduled_rows = collect_sorted_rows(
        reports.last_scheduled(spark, source_dir),
        "scheduled_provider",
        "last_sched_appt",
        "next_appt",
    )
    assert scheduled_rows == [("Provider 2", day("2025-08-01"), day("2025-09-01"))]


def test_timing_violation_requires_matching_procedure_code(spark, make_sources):
    early_claim_lines = [
        make_claim_line(1, day("2025-01-01")),
        make_claim_line(2, day("2025-01-10")),
        make_claim_line(3, day("2025-01-02"), "L0650"),
    ]
    tables = clinic(
        order_feed=[record(1)],
        patient_crosswalk=[make_crosswalk_row(1, 1, 1)],
        fact_transactions=early_claim_lines,
    )
    violations_df = mart.timing_violations(spark, make_sources(**tables))
    assert collect_sorted_rows(violations_df, "order_id", "premature_matches") == [
        ("O1", 2)
    ]


def test_orders_are_tracked_only_if_patient_facility_and_code_are_resolved(
    spark, make_sources
):
    tables = clinic(
        order_log=[make_order("R1", "2025-01-10")],
        fact_transactions=[make_claim_line(1, day("2025-01-10"))],
        dim_patient=[
            {"patient_key": key, "patient_number": number}
            for key, number in enumerate(["M1", "M2", "M2"])
        ],
        order_feed=[
            record(1, "tracked"),
            record(2, "tracked", quantity="0"),
            record(3, "two accounts", patient_id=2),
            record(4, "never valid", quantity="0"),
            record(5, "dormant site", facility_id=MD),
            record(6, "unlisted code", hcpcs_code="K0669"),
            record(7, None),
        ],
    )
    assert collect_sorted_rows(
        mart.order_visibility_split(spark, make_sources(**tables))
    ) == [
        ("pending_review", 1, 20.0, 5.0, False),
        ("system_exception", 3, 60.0, 3.0, False),
        ("tracked", 1, 20.0, 92.0, False),
    ]


def test_charge_delete_rematches_order_and_ignores_late_update(
    spark, make_sources, output_dir
):
    first_charge = make_claim_line(1, day("2025-01-11"))
    second_charge = make_claim_line(2, day("2025-01-12"), line_status="Denied")
    tables = clinic(
        order_feed=[record(1)],
        patient_crosswalk=[make_crosswalk_row(1, 1, 1)],
        fact_transactions=[first_charge],
    )
    source_dir = make_sources(**tables, transaction_changes=None)
    append_source_file(
        source_dir,
        "transaction_changes",
        [make_change_event(5, "D", {"transaction_id": 1})],
    )
    append_source_file(
        source_dir,
        "transaction_changes",
        [
            make_change_event(4, "U", first_charge),
            make_change_event(6, "I", second_charge),
        ],
    )
    details_df = continuous_mart_maintenance(
        spark, source_dir, output_dir, files_per_batch=1
    )
    assert collect_sorted_rows(details_df) == [
        ("O1", 1, VA, 2, day("2025-01-12"), Decimal("1.000"), "denied", 6)
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "live_mart_status_counts")
    ) == [(VA, "denied", 1)]
