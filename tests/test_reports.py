"""Tests for the operational reports, with manually calculated expected results."""

import pytest

from claimtrail.plans import reports
from tests.support import (
    MD,
    VA,
    make_appointment,
    clinic,
    day,
    make_claim_line,
    make_order,
    collect_sorted_rows,
    fail_before_publish,
    read_output_table,
)


def get_fulfillment_by_patient(spark, source_dir):
    return dict(
        collect_sorted_rows(
            reports.fulfillment_summary_report(spark, source_dir),
            "patient_number",
            "dme_filled",
        )
    )


def test_lookback_boundary_is_inclusive_for_claims_and_exclusive_for_orders(
    spark, make_sources
):
    orders = [
        make_order("R1", "2024-08-19 23:00:00", patient=1),
        make_order("R2", "2024-08-20", 2),
        make_order("R3", "2024-08-20", 3),
    ]
    lines = [
        make_claim_line(1, day("2024-08-19"), patient=2),
        make_claim_line(2, day("2024-08-18"), patient=3),
    ]
    assert get_fulfillment_by_patient(
        spark, make_sources(**clinic(order_log=orders, fact_transactions=lines))
    ) == {"M2": 1, "M3": 0}


def test_summary_report_counts_only_qualifying_claims_as_filled(spark, make_sources):
    service_date = day("2025-02-01")
    lines = [
        make_claim_line(1, service_date, patient=1, line_status="Denied"),
        make_claim_line(2, service_date, "A7030", patient=2),
        make_claim_line(3, service_date, "L8680", patient=3),
        make_claim_line(4, service_date, patient=4, site=MD),
        make_claim_line(5, service_date, patient=5, claim_id=None),
    ]
    orders = [
        make_order(f"R{patient}", "2025-01-01", patient) for patient in range(1, 6)
    ]
    source_dir = make_sources(**clinic(order_log=orders, fact_transactions=lines))
    assert get_fulfillment_by_patient(spark, source_dir) == {
        "M1": 1,
        "M2": 0,
        "M3": 0,
        "M4": 0,
        "M5": 0,
    }


def test_audits_detect_discrepancies_from_max_code_and_max_state(spark, make_sources):
    lines = [
        make_claim_line(1, day("2025-01-15"), "L0650", site=MD),
        make_claim_line(2, day("2025-06-15"), "E0601", site=VA),
    ]
    source_dir = make_sources(
        **clinic(
            order_log=[make_order("R1", "2025-01-01", site=MD)], fact_transactions=lines
        )
    )
    audit_df = reports.latest_code_audit(spark, source_dir)
    assert collect_sorted_rows(audit_df) == [
        ("M1", "L0650", "VA", day("2025-06-15"), "E0601", True, 2)
    ]
    assert collect_sorted_rows(
        reports.reported_fulfillment_audit(spark, source_dir)
    ) == [("MD_M1", False, 1, 1, "understated")]


def test_orders_with_null_link_key_are_deduplicated_to_one_row(spark, make_sources):
    source_dir = make_sources(
        **clinic(
            order_log=[
                make_order("R1", "2025-01-01", 8),
                make_order("R2", "2025-01-01", 9),
            ]
        )
    )
    assert collect_sorted_rows(
        reports.fulfillment_details_report(spark, source_dir), "order_number"
    ) == [("R2",)]


def test_rerun_overwrites_details_and_failed_run_preserves_them(
    spark, make_sources, output_dir
):
    source_dir = make_sources(
        **clinic(
            order_log=[
                make_order("R1", "2024-01-01", 1),
                make_order("R2", "2025-01-01", 2),
            ]
        )
    )
    assert (
        reports.fulfillment_details_report(
            spark, source_dir, output_dir, day("2024-06-01")
        ).count()
        == 2
    )
    with fail_before_publish("fulfillment_details"):
        reports.fulfillment_details_report(spark, source_dir, output_dir)
    assert read_output_table(spark, output_dir, "fulfillment_details").count() == 2
    reports.fulfillment_summary_report(spark, source_dir, output_dir)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "fulfillment_details"), "order_number"
    ) == [("R2",)]


def test_republishing_replaces_views(spark, make_sources, output_dir):
    for orders in ([make_order("R1", "2025-01-01")], []):
        reports.publish_report_views(
            spark, make_sources(**clinic(order_log=orders)), output_dir
        )
        assert collect_sorted_rows(
            spark.sql("SELECT count(*) FROM fulfillment_summary_report")
        ) == [(len(orders),)]


@pytest.fixture
def activity(spark, make_sources):
    appointments = [
        make_appointment(1, 1, "2024-08-01", "Seen", provider_name=None),
        make_appointment(2, 1, "2025-08-01", "Confirmed"),
        make_appointment(3, 2, "2024-07-31", "Seen"),
        make_appointment(4, 2, "2024-07-31", "Seen"),
        make_appointment(5, 3, "2025-08-20", "Scheduled"),
        make_appointment(6, 3, "2025-09-01", "Scheduled"),
        make_appointment(7, 4, "2025-08-19", "Scheduled"),
        make_appointment(8, 5, "2025-08-20", "Seen"),
    ]
    report_df = reports.patient_activity_report(
        spark, make_sources(**clinic(fact_appointments=appointments))
    )
    return {row.patient_number: row for row in report_df.collect()}


def test_activity_report_classifies_patients_and_selects_representative_appointment(
    activity,
):
    recent, inactive, upcoming, due_today = (
        activity.pop(f"B-M{key}") for key in range(1, 5)
    )
    assert (
        recent.total_recent_pat_cnt,
        recent.last_appt_month,
        recent.scheduled_provider,
    ) == (1, "202408", None)
    assert (
        inactive.inactive_patient_cnt,
        inactive.active_patient_cnt,
        inactive.scheduled_provider,
    ) == (1, 0, "Provider 4")
    assert (
        upcoming.active_patient_cnt,
        upcoming.pat_never_seen_cnt,
        upcoming.scheduled_provider,
    ) == (1, 0, "Provider 5")
    assert (due_today.last_sched_appt, due_today.next_appt) == (day("2025-08-19"), None)
    assert due_today.pat_never_seen_cnt == 1
    assert not activity


def test_nulls_exclude_patient_from_activity_report_but_not_no_auth_report(
    spark, make_sources
):
    encounter_types = [None, "Tele", "np "]
    appointments = [
        make_appointment(
            key, 1, "2025-01-01", "Scheduled", encounter_type=encounter_type
        )
        for key, encounter_type in enumerate(encounter_types)
    ]
    tables = clinic(fact_appointments=appointments)
    tables["dim_patient"][0]["discharge_reason"] = None
    source_dir = make_sources(**tables)
    assert reports.patient_activity_report(spark, source_dir).isEmpty()
    no_auth_df = reports.no_auth_appointments_report(spark, source_dir)
    assert collect_sorted_rows(no_auth_df, "encounter_type_code") == [
        (None,),
        ("Other",),
        ("np ",),
    ]
