"""Tests for batch load idempotency, failure recovery and out-of-order delivery."""

from pathlib import Path

import pytest

from claimtrail.plans import loads
from claimtrail.streaming.orders import incremental_order_load
from tests.support import (
    assert_matches_sql,
    day,
    moment,
    make_order,
    record,
    collect_sorted_rows,
    fail_before_publish,
    read_output_table,
)


def test_null_violates_only_the_missing_value_rule(spark, make_sources):
    feed = [
        record(1, mrn=""),
        record(2, quantity=None, order_status=" Placed"),
        record(3, quantity="0", order_date=""),
    ]
    violations_df = loads.order_feed_violations(spark, make_sources(order_feed=feed))
    assert collect_sorted_rows(violations_df, "record_id", "broken_rules") == [
        (2, ["bad_order_status", "missing_quantity"]),
        (3, ["bad_order_date", "bad_quantity"]),
    ]


def test_overlapping_loads_stage_or_quarantine_each_record_once(
    spark, odd, odd_dir, make_sources, output_dir
):
    loads.order_staging_load(
        spark, make_sources(order_feed=odd["order_feed"][:300]), output_dir
    )
    loads.order_staging_load(spark, odd_dir, output_dir)
    staged_df = loads.order_staging_load(spark, odd_dir, output_dir)
    assert_matches_sql(staged_df, "order_staging_load", odd_dir)
    processed_ids = collect_sorted_rows(staged_df, "record_id") + collect_sorted_rows(
        read_output_table(spark, output_dir, "order_quarantine"), "record_id"
    )
    assert sorted(processed_ids) == sorted(
        {(row["record_id"],) for row in odd["order_feed"]}
    )


def test_nightly_refresh_is_atomic_and_can_be_rolled_back(
    spark, make_sources, output_dir
):
    load_metadata = {"load_ts": moment("2025-08-19")}
    existing_records = [record(1, "same"), record(2, "resent"), record(3, "updated")]
    incoming_records = [
        record(4, "resent", **load_metadata),
        record(5, "updated", vendor_id="V1", **load_metadata),
    ]
    source_dir = make_sources(
        order_feed=[
            *existing_records,
            *incoming_records,
            record(6, "new", **load_metadata),
        ]
    )

    with fail_before_publish("current_orders", after_versions=1):
        loads.nightly_order_refresh(spark, source_dir, output_dir)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "current_orders"), "record_id"
    ) == [(1,), (2,), (3,)]

    report_df = loads.nightly_order_refresh(spark, source_dir, output_dir)
    actions = dict(collect_sorted_rows(report_df, "order_id", "action"))
    assert actions == {
        "same": "unchanged",
        "resent": "resent",
        "updated": "updated",
        "new": "inserted",
    }
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "current_orders"), "record_id"
    ) == [(1,), (4,), (5,), (6,)]

    assert collect_sorted_rows(
        loads.roll_back_order_refresh(spark, output_dir), "record_id"
    ) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="not a nightly refresh"):
        loads.roll_back_order_refresh(spark, output_dir)


@pytest.mark.parametrize("table", ["current_orders", "order_changes"])
def test_failed_refresh_preserves_same_day_orders_in_live_table(
    spark, make_sources, output_dir, table
):
    source_dir = make_sources(
        order_feed=[
            record(1, "old"),
            record(2, "today", load_ts=moment("2025-08-19 08:00")),
        ]
    )
    incremental_order_load(spark, source_dir, output_dir)
    with fail_before_publish(table):
        loads.nightly_order_refresh(spark, source_dir, output_dir)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "current_orders"), "record_id"
    ) == [(1,), (2,)]


def test_corrected_records_are_released_and_logged_once_and_can_be_rolled_back(
    spark, make_sources, output_dir
):
    feed = [
        record(1, "A", order_date="02/30/2025", order_status="sent "),
        record(2, "B", mrn=None),
        record(3, "B", mrn="M7"),
        record(4, "B", mrn=None, order_status="FULFILLED"),
        record(5, "C", order_date="02/28/2025"),
        record(6, "C", patient_id=None),
    ]
    source_dir = make_sources(order_feed=feed + feed)

    def get_record_ids(table_name: str) -> list[int]:
        return [
            record_id
            for (record_id,) in collect_sorted_rows(
                read_output_table(spark, output_dir, table_name), "record_id"
            )
        ]

    with fail_before_publish("current_orders", after_versions=1):
        loads.quarantined_order_correction(spark, source_dir, output_dir)
    for _ in range(2):
        outcomes_df = loads.quarantined_order_correction(spark, source_dir, output_dir)
    assert collect_sorted_rows(
        outcomes_df,
        "record_id",
        "remaining_rules",
        "order_ts",
        "order_status",
        "outcome",
    ) == [
        (1, ["bad_order_date"], None, None, "held"),
        (2, [], moment("2025-01-10 09:00"), "Placed", "superseded"),
        (4, [], moment("2025-01-10 09:00"), "Delivered", "current"),
        (5, [], moment("2025-02-28"), "Placed", "current"),
        (6, ["missing_patient_id"], None, None, "held"),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "order_corrections")
    ) == [
        (1, "order_status", "sent ", "Sent_to_Vendor"),
        (2, "mrn", None, "M7"),
        (4, "mrn", None, "M7"),
        (4, "order_status", "FULFILLED", "Delivered"),
        (5, "order_date", "02/28/2025", "2025-02-28 00:00:00"),
    ]
    table_names = ["staged_orders", "current_orders", "remaining_quarantine"]
    assert list(map(get_record_ids, table_names)) == [[2, 3, 4, 5], [4, 5], [1, 6]]
    assert collect_sorted_rows(
        loads.nightly_order_refresh(spark, source_dir, output_dir), "record_id"
    ) == [(4,), (5,)]

    loads.roll_back_order_correction(spark, output_dir)
    assert list(map(get_record_ids, table_names)) == [[3], [3], [1, 2, 4, 5, 6]]


def get_history_files(spark, output_dir) -> set[str]:
    return set(read_output_table(spark, output_dir, "order_history").inputFiles())


def test_failed_backfill_resumes_with_remaining_months(spark, odd_dir, output_dir):
    with fail_before_publish("order_history", after_versions=1):
        loads.historical_order_backfill(spark, odd_dir, output_dir, months_per_pass=12)
    committed_files = get_history_files(spark, output_dir)
    counts_df = loads.historical_order_backfill(spark, odd_dir, output_dir)
    assert_matches_sql(counts_df, "historical_order_backfill", odd_dir)
    assert committed_files and committed_files < get_history_files(spark, output_dir)


def test_reload_overwrites_only_requested_month_partitions(
    spark, make_sources, output_dir
):
    initial_orders = [
        make_order("R1", "2025-01-05"),
        make_order("R2", "2025-02-05"),
        make_order("R3", "2025-03-05"),
    ]
    loads.historical_order_backfill(
        spark, make_sources(order_log=initial_orders), output_dir
    )
    partition_dirs = sorted(
        Path(file_path).parent.name
        for file_path in get_history_files(spark, output_dir)
    )
    assert partition_dirs == ["part=2025-01-01", "part=2025-02-01", "part=2025-03-01"]

    corrected_dir = make_sources(
        order_log=[make_order("R4", "2025-01-06"), make_order("R5", "2025-02-06")]
    )
    loads.historical_order_backfill(
        spark,
        corrected_dir,
        output_dir,
        reload_months=[day("2025-01-31"), day("2025-03-01")],
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "order_history"), "order_number"
    ) == [("R2",), ("R4",)]


def test_later_backfill_completes_partially_loaded_month(
    spark, make_sources, output_dir
):
    orders = [
        make_order("R1", "2025-08-19"),
        make_order("R2", "2025-08-25"),
        make_order("R3", "2023-09-01"),
    ]
    source_dir = make_sources(order_log=orders)
    loads.historical_order_backfill(spark, source_dir, output_dir)
    loads.historical_order_backfill(spark, source_dir, output_dir, day("2025-09-10"))
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "order_history"), "order_number"
    ) == [("R1",), ("R2",), ("R3",)]


def test_cdc_merge_handles_out_of_order_changes_and_recovers_from_failure(
    spark, odd, odd_dir, make_sources, output_dir
):
    changes = sorted(
        odd["transaction_changes"], key=lambda change: change["change_seq"]
    )
    newer_changes_dir = make_sources(
        fact_transactions=odd["fact_transactions"], transaction_changes=changes[120:]
    )
    rows_before_failure = collect_sorted_rows(
        loads.transaction_change_merge(spark, newer_changes_dir, output_dir)
    )

    older_changes_dir = make_sources(transaction_changes=changes[:120])
    with fail_before_publish("transactions"):
        loads.transaction_change_merge(spark, older_changes_dir, output_dir)
    assert (
        collect_sorted_rows(read_output_table(spark, output_dir, "transactions"))
        == rows_before_failure
    )

    for source_dir in (older_changes_dir, odd_dir):
        merged_df = loads.transaction_change_merge(spark, source_dir, output_dir)
        assert_matches_sql(merged_df, "transaction_change_merge", odd_dir)
