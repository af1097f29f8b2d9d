"""Check that each streaming job converges to its batch result, regardless of arrival order or failure point."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtrail.catalog import JOBS
from claimtrail.sources.outputs import Outputs
from claimtrail.streaming import orders
from tests.support import (
    assert_matches_sql,
    day,
    append_source_file,
    moment,
    record,
    collect_sorted_rows,
    fail_before_publish,
    read_output_table,
)

# Job name -> (streaming sources, tables written by each micro-batch).
STREAMS = {
    "incremental_order_load": (["order_feed"], ["current_orders", "order_quarantine"]),
    "streaming_overdue_orders": (
        ["order_feed"],
        ["open_orders", "order_deadlines", "overdue_orders"],
    ),
    "streaming_quality_metrics": (
        ["order_feed"],
        ["checked_records", "load_day_metrics"],
    ),
    "streaming_claim_status_totals": (
        ["transaction_changes"],
        ["claim_status_totals", "claim_line_states"],
    ),
    "streaming_order_claim_matches": (
        ["order_log", "fact_transactions"],
        ["order_claim_matches", "seen_orders", "seen_claim_lines"],
    ),
    "continuous_mart_maintenance": (
        ["order_feed", "transaction_changes"],
        ["live_mart_details", "live_mart_orders", "live_mart_lines"],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_duplicates_and_restarts(
    spark, odd, odd_dir, make_sources, output_dir, name
):
    source_tables, output_tables = STREAMS[name]
    source_dir = make_sources(**{**odd, **dict.fromkeys(source_tables)})
    num_batches = len(output_tables) + 1
    shuffled_rows = {
        table: random.Random(5).sample(odd[table], len(odd[table]))
        for table in source_tables
    }

    def append_batch(batch_index: int) -> None:
        for table, rows in shuffled_rows.items():
            append_source_file(
                source_dir, table, rows[batch_index::num_batches] + rows[:20]
            )

    def run_job():
        return JOBS[name](spark, source_dir, output_dir, files_per_batch=1)

    append_batch(0)
    run_job()
    for batch_index, table in enumerate(output_tables, 1):
        append_batch(batch_index)
        with fail_before_publish(table):
            run_job()
        result_df = run_job()
    assert_matches_sql(result_df, name, odd_dir)
    assert collect_sorted_rows(run_job()) == collect_sorted_rows(result_df)
    if name == "continuous_mart_maintenance":
        counts_df = result_df.groupBy("facility_id", "fulfillment_status").count()
        assert collect_sorted_rows(
            read_output_table(spark, output_dir, "live_mart_status_counts")
        ) == collect_sorted_rows(counts_df)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_returns_empty_table_without_input_files(spark, make_sources, name):
    assert JOBS[name](spark, make_sources(**dict.fromkeys(STREAMS[name][0]))).isEmpty()


def test_late_or_invalid_version_does_not_overwrite_current_order(
    spark, make_sources, output_dir
):
    source_dir = make_sources(order_feed=None)
    append_source_file(
        source_dir, "order_feed", [record(1, updated_ts=moment("2025-02-01"))]
    )
    append_source_file(
        source_dir,
        "order_feed",
        [record(2), record(3, updated_ts=moment("2025-03-01"), quantity="0")],
    )
    current_df = orders.incremental_order_load(
        spark, source_dir, output_dir, files_per_batch=1
    )
    assert collect_sorted_rows(current_df, "record_id") == [(1,)]
    quarantine_df = read_output_table(spark, output_dir, "order_quarantine")
    assert collect_sorted_rows(quarantine_df, "record_id", "broken_rules") == [
        (3, ["bad_quantity"])
    ]


def test_order_becomes_overdue_as_load_time_advances_and_clears_on_delivery(
    spark, make_sources, output_dir
):
    source_dir = make_sources(order_feed=None)

    def ingest_and_get_overdue(feed_record: dict):
        append_source_file(source_dir, "order_feed", [feed_record])
        return collect_sorted_rows(
            orders.streaming_overdue_orders(spark, source_dir, output_dir),
            "order_id",
            "days_overdue",
        )

    assert (
        ingest_and_get_overdue(
            record(1, expected_delivery_ts=moment("2025-01-20 17:00"))
        )
        == []
    )
    assert ingest_and_get_overdue(
        record(2, order_id=None, load_ts=moment("2025-01-23 08:00"))
    ) == [("O1", 3)]
    assert (
        ingest_and_get_overdue(
            record(3, order_status="Delivered", load_ts=moment("2025-01-22"))
        )
        == []
    )


def test_quality_metrics_include_sentinel_load_dates(spark, make_sources):
    feed_records = [
        record(1, load_ts=moment("0001-01-02")),
        record(2, load_ts=moment("9999-12-31")),
    ]
    metrics_df = orders.streaming_quality_metrics(
        spark, make_sources(order_feed=feed_records)
    )
    assert collect_sorted_rows(metrics_df, "load_day", "record_count") == [
        (day("0001-01-02"), 1),
        (day("9999-12-31"), 1),
    ]


def test_polling_stream_processes_new_files_until_stopped(
    spark, make_sources, output_dir
):
    source_dir = make_sources(order_feed=None)
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            orders.incremental_order_load,
            spark,
            source_dir,
            output_dir,
            poll_interval="1 second",
        )
        while not (spark.streams.active or job_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for key in (1, 2):
                append_source_file(source_dir, "order_feed", [record(key, f"O{key}")])
                while (
                    query.isActive
                    and Outputs(spark, output_dir).table("current_orders").version()
                    < key
                ):
                    query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(job_future.result(), "order_id") == [
            ("O1",),
            ("O2",),
        ]
