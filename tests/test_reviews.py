"""Tests for crosswalk refreshes, manual review decisions, and downstream mart updates. All patient data is synthetic."""

from decimal import Decimal

from claimtrail.plans import facilities, identity, mart
from tests.support import (
    MD,
    VA,
    clinic,
    day,
    make_claim_line,
    make_crosswalk_row,
    moment,
    make_order,
    record,
    collect_sorted_rows,
    fail_before_publish,
    read_output_table,
    write_file,
)


def get_active_pairs(spark, output_dir) -> list[tuple]:
    return collect_sorted_rows(
        read_output_table(spark, output_dir, "patient_crosswalk").where("is_active"),
        "patient_id",
        "patient_key",
    )


def make_manual_crosswalk_row(
    crosswalk_id: int, patient_id: int, patient_key: int, confirmed: bool
) -> dict:
    return make_crosswalk_row(
        crosswalk_id,
        patient_id,
        patient_key,
        match_method="Manual",
        is_active=confirmed,
    )


def make_decision(decision_id: int, confirmed: bool, **pair_keys: int) -> dict:
    return {
        "decision_id": decision_id,
        "confirmed": confirmed,
        "decided_ts": moment(f"2025-08-{decision_id:02d}"),
        **pair_keys,
    }


def test_withdrawn_facility_mapping_is_deactivated(spark, make_sources, output_dir):
    for is_active in (True, False):
        facility_row = {
            "facility_id": VA,
            "facility_name": "Unique",
            "mapped_location_key": MD,
            "mapping_active": is_active,
        }
        facilities.facility_crosswalk_refresh(
            spark, make_sources(**clinic(facility=[facility_row])), output_dir
        )
        crosswalk_df = read_output_table(spark, output_dir, "facility_crosswalk")
        assert collect_sorted_rows(
            crosswalk_df, "facility_id", "location_key", "is_active"
        ) == [(VA, MD, is_active)]


def test_late_arriving_manual_rows_take_precedence_on_next_refresh(
    spark, make_sources, output_dir
):
    identity.patient_crosswalk_refresh(
        spark,
        make_sources(**clinic(patient_crosswalk=[make_crosswalk_row(1, 1, 1)])),
        output_dir,
    )
    updated_source_dir = make_sources(
        **clinic(
            patient_crosswalk=[
                make_crosswalk_row(1, 1, 1),
                make_manual_crosswalk_row(2, 2, 2, False),
                make_manual_crosswalk_row(3, 3, 5, True),
            ]
        )
    )
    changes_df = identity.patient_crosswalk_refresh(
        spark, updated_source_dir, output_dir
    ).where("action <> 'kept'")
    assert collect_sorted_rows(changes_df, "patient_id", "patient_key", "action") == [
        (2, 2, "deactivated"),
        (3, 3, "deactivated"),
    ]
    assert get_active_pairs(spark, output_dir) == [(1, 1), (3, 5), (4, 4), (5, 5)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    read_output_table(spark, output_dir, "patient_crosswalk"),
                    "crosswalk_id",
                )
            )
        )
        == 7
    )


def test_patient_decisions_update_queues_and_persist_across_refresh(
    spark, make_sources, output_dir, tmp_path
):
    accounts = [
        {"patient_key": key, "patient_number": f"M{key // 10}"}
        for key in (10, 11, 20, 30, 31, 32, 50)
    ]
    crosswalk = [
        make_manual_crosswalk_row(1, 1, 10, False),
        make_manual_crosswalk_row(2, 3, 30, True),
        make_manual_crosswalk_row(3, 3, 30, False),
        make_crosswalk_row(4, 2, 20),
    ]
    source_dir = make_sources(
        **clinic(dim_patient=accounts, patient_crosswalk=crosswalk)
    )
    new_decisions = [
        make_decision(1, False, patient_id=2, patient_key=20),
        make_decision(2, True, patient_id=4, patient_key=50),
        make_decision(3, True, patient_id=5, patient_key=99),
    ]
    decisions_path = tmp_path / "further.parquet"
    write_file(decisions_path, "patient_decisions", new_decisions)

    def load_decisions():
        return identity.review_decision_load(
            spark, source_dir, output_dir, patient_decisions=str(decisions_path)
        )

    with fail_before_publish("patient_crosswalk"):
        load_decisions()
    assert collect_sorted_rows(load_decisions()) == [
        (1, "review", 1, 11, "Exact_MRN", "linked", "cleared"),
        (2, "linked", 1, None, None, "exception", "opened"),
        (3, "review", 1, 31, "Exact_MRN", "review", "waiting"),
        (4, "exception", 0, 50, "Manual", "confirmed", "cleared"),
        (5, "linked", 0, 50, "Exact_MRN", "linked", "none"),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "decision_quarantine"), "decision_id"
    ) == [(3,)]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "patient_validation_queue"),
        "patient_id",
        "candidates",
    ) == [(3, 2)]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "patient_exception_queue"), "patient_id"
    ) == [(2,)]
    assert get_active_pairs(spark, output_dir) == [(4, 50)]

    identity.patient_crosswalk_refresh(spark, source_dir, output_dir)
    assert get_active_pairs(spark, output_dir) == [(4, 50), (5, 50)]


def test_facility_decisions_override_name_based_matches(
    spark, make_sources, output_dir, tmp_path
):
    orders = [make_order(f"R{site}", "2025-01-01", site=site) for site in (VA, MD)]
    lines = [make_claim_line(site, day("2025-01-02"), site=site) for site in (VA, MD)]
    source_dir = make_sources(**clinic(order_log=orders, fact_transactions=lines))
    decisions = [
        make_decision(1, True, facility_id=VA, location_key=MD),
        make_decision(2, False, facility_id=MD, location_key=MD),
    ]
    write_file(tmp_path / "sites.parquet", "facility_decisions", decisions)

    identity.review_decision_load(
        spark, source_dir, output_dir, facility_decisions=f"{tmp_path}/sites.parquet"
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "facility_work_queue"),
        "facility_id",
        "action",
    ) == [(MD, "exception")]
    assert collect_sorted_rows(
        facilities.facility_crosswalk_refresh(spark, source_dir, output_dir)
    ) == [
        (VA, MD, day("2025-08-01"), "kept"),
        (MD, None, None, "exception"),
    ]


def test_weekly_cycle_fills_newly_mapped_orders_and_unlinks_rejected_pairs(
    spark, make_sources, output_dir
):
    source_dir = make_sources(
        **clinic(
            order_log=[make_order("R1", "2025-01-10")],
            order_feed=[record(key, f"O{key}", patient_id=key) for key in range(1, 5)],
            fact_transactions=[
                make_claim_line(key, day("2025-01-20"), patient=key)
                for key in range(1, 6)
            ],
            patient_crosswalk=[
                make_manual_crosswalk_row(1, 2, 2, False),
                make_crosswalk_row(2, 3, 5),
                make_crosswalk_row(3, 4, 4),
                make_crosswalk_row(4, 4, 4),
            ],
        )
    )
    max_score = Decimal("1.000")
    expected = [
        ("O1", True, True, 1, max_score, "filled", None, "not_filled", "gained"),
        ("O2", False, True, None, None, "not_filled", 2, "filled", "lost"),
        ("O3", True, True, 3, max_score, "filled", 5, "filled", "moved"),
        ("O4", True, True, 4, max_score, "filled", 4, "filled", "same"),
    ]
    with fail_before_publish("mart_details"):
        mart.weekly_crosswalk_cycle(spark, source_dir, output_dir)
    assert (
        collect_sorted_rows(read_output_table(spark, output_dir, "mart_match_changes"))
        == expected
    )
    crosswalk_before_retry = collect_sorted_rows(
        read_output_table(spark, output_dir, "patient_crosswalk")
    )

    assert (
        collect_sorted_rows(mart.weekly_crosswalk_cycle(spark, source_dir, output_dir))
        == expected
    )
    assert (
        collect_sorted_rows(read_output_table(spark, output_dir, "patient_crosswalk"))
        == crosswalk_before_retry
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "mart_status_counts")
    ) == [(VA, "filled", 3), (VA, "not_filled", 1)]
