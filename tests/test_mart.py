"""Tests for scored matching, the mart build and the order lifecycle."""

from decimal import Decimal

import pytest

from claimtrail.plans import mart
from claimtrail.sources.outputs import Outputs
from claimtrail.sql_definitions import build_sql_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    clinic,
    day,
    make_claim_line,
    make_crosswalk_row,
    moment,
    record,
    collect_sorted_rows,
    run_sql,
    fail_before_publish,
    read_output_table,
)


def test_scores_are_exact_at_the_threshold(spark, make_sources):
    source_dir = make_sources(
        **clinic(
            order_feed=[record(1, order_date="2025-01-10 09:00:00")],
            patient_crosswalk=[
                make_crosswalk_row(1, 1, 1, "1.00"),
                make_crosswalk_row(2, 1, 1, "0.25"),
                make_crosswalk_row(3, 1, 1, "0.24"),
            ],
            fact_transactions=[
                make_claim_line(1, day("2025-01-10")),
                make_claim_line(2, day("2025-01-11")),
            ],
        )
    )
    matches = collect_sorted_rows(
        mart.scored_order_matches(spark, source_dir),
        "crosswalk_id",
        "transaction_id",
        "match_score",
    )
    assert matches == [
        (1, 1, Decimal("0.700")),
        (1, 2, Decimal("1.000")),
        (2, 2, Decimal("0.700")),
    ]
    assert collect_sorted_rows(mart.scored_match_validation(spark, source_dir)) == [
        (1, 1, 100.0, 1)
    ]
    assert collect_sorted_rows(
        mart.scored_order_matches(spark, source_dir, require_timing=True),
        "transaction_id",
    ) == [(2,), (2,)]


def test_null_service_date_is_outside_match_window_for_max_order_date(
    spark, make_sources
):
    tables = clinic(
        order_feed=[record(1, order_date="9999-12-31 00:00:00")],
        patient_crosswalk=[make_crosswalk_row(1, 1, 1, "0.80")],
        fact_transactions=[make_claim_line(1, None)],
    )
    assert collect_sorted_rows(
        mart.scored_match_validation(spark, make_sources(**tables))
    ) == [(1, 0, 0.0, 0)]


@pytest.mark.parametrize("threshold", [0.32, 0.92])
@pytest.mark.parametrize("name", ["scored_order_matches", "scored_match_validation"])
def test_keeps_only_pairs_at_or_above_custom_threshold(spark, odd_dir, name, threshold):
    _, expected = run_sql(
        odd_dir,
        build_sql_statement(name).replace(
            "match_score >= 0.7", f"match_score >= {threshold}"
        ),
    )
    assert_same_rows(
        collect_sorted_rows(getattr(mart, name)(spark, odd_dir, threshold=threshold)),
        expected,
    )


def test_failed_build_resumes_from_first_incomplete_stage(spark, odd_dir, output_dir):
    stages = [
        "mart_quarantine",
        "mart_orders",
        "mart_matches",
        "mart_details",
        "quality_metrics",
        "mart_status_counts",
    ]

    def get_stage_versions():
        return [Outputs(spark, output_dir).table(name).version() for name in stages]

    with fail_before_publish("mart_details"):
        mart.fulfillment_mart_build(spark, odd_dir, output_dir)
    assert get_stage_versions()[:4] == [1, 1, 1, 0]

    details_df = mart.fulfillment_mart_build(spark, odd_dir, output_dir)
    assert get_stage_versions() == [1] * 6
    assert_matches_sql(details_df, "fulfillment_mart_build", odd_dir)
    counts_df = details_df.groupBy("facility_id", "fulfillment_status").count()
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "mart_status_counts")
    ) == collect_sorted_rows(counts_df)

    mart.fulfillment_mart_build(spark, odd_dir, output_dir)
    assert get_stage_versions() == [2] * 6
    assert_matches_sql(
        read_output_table(spark, output_dir, "quality_metrics"),
        "daily_quality_report",
        odd_dir,
    )


def test_stage_durations_collapse_repeated_statuses_and_allow_backward_transitions(
    spark, make_sources
):
    history = [
        ("Placed", "00:00"),
        ("Placed", "01:00"),
        ("Denied", "03:30"),
        ("Placed", "04:00"),
    ]
    feed = [
        record(key, order_status=status, updated_ts=moment(f"2025-03-09 {time_str}"))
        for key, (status, time_str) in enumerate(history)
    ]
    transitions_df = mart.order_stage_durations(
        spark, make_sources(order_feed=feed[::-1] + feed)
    )
    assert collect_sorted_rows(transitions_df) == [
        ("Denied", "Placed", 1, 0.5, 0.5, 0.5),
        ("Placed", "Denied", 1, 3.5, 3.5, 3.5),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_stage_durations_match_sql_when_order_spans_partitions(spark, odd_dir):
    assert_matches_sql(
        mart.order_stage_durations(spark, odd_dir), "order_stage_durations", odd_dir
    )
