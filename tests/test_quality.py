"""Tests for quality history tables and alerts across reruns."""

import pytest

from claimtrail.plans import identity, quality
from tests.support import (
    clinic,
    day,
    make_crosswalk_row,
    moment,
    make_order,
    record,
    collect_sorted_rows,
    read_output_table,
)


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (quality.daily_quality_report, "quality_metrics"),
        (quality.quality_snapshot, "quality_snapshots"),
        (identity.crosswalk_accuracy_test, "test_results"),
    ],
)
def test_rerun_overwrites_only_its_run_date(
    spark, make_sources, output_dir, job, history
):
    empty_source_dir = make_sources()
    populated_source_dir = make_sources(
        **clinic(
            order_log=[make_order("R1", "2025-08-01")],
            order_feed=[record(1, load_ts=moment("2025-08-19"))],
            patient_crosswalk=[
                make_crosswalk_row(1, 1, 1),
                make_crosswalk_row(2, 1, 2),
            ],
        )
    )
    previous_day_rows = collect_sorted_rows(
        job(spark, empty_source_dir, output_dir, day("2025-08-18"))
    )
    first_run_rows = collect_sorted_rows(job(spark, empty_source_dir, output_dir))
    rerun_rows = collect_sorted_rows(job(spark, populated_source_dir, output_dir))
    assert rerun_rows != first_run_rows
    assert set(collect_sorted_rows(read_output_table(spark, output_dir, history))) == {
        *previous_day_rows,
        *rerun_rows,
    }
    assert read_output_table(spark, output_dir, history).count() == len(
        previous_day_rows
    ) + len(rerun_rows)


def test_thresholds_are_configurable_and_alerts_are_not_duplicated(
    spark, make_sources, output_dir
):
    source_dir = make_sources(**clinic(order_log=[make_order("R1", "2025-01-01")]))
    lenient_checks_df = quality.quality_alerts(
        spark, source_dir, output_dir, thresholds={"match_rate_critical": 0}
    )
    assert collect_sorted_rows(
        lenient_checks_df.where("check_name = 'match_rate_critical'"),
        "threshold",
        "breached",
    ) == [(0.0, False)]
    checks_df = quality.quality_alerts(spark, source_dir, output_dir)
    alerts = collect_sorted_rows(read_output_table(spark, output_dir, "quality_alerts"))
    assert alerts == collect_sorted_rows(checks_df.where("breached"))
    assert [row[0] for row in alerts] == [
        "high_confidence",
        "mapped_orders",
        "match_rate_critical",
        "match_rate_low",
    ]


def test_rejects_unknown_check_name(spark, make_sources):
    with pytest.raises(ValueError, match="match_rate_lo$"):
        quality.quality_alerts(spark, make_sources(), thresholds={"match_rate_lo": 50})
