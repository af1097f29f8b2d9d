"""Tests for the query plan properties that jobs rely on to handle large and skewed data."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    format_string,
    length,
    lit,
    md5,
    size,
    substring,
    when,
)

from claimtrail.catalog import JOBS
from claimtrail.operators import (
    attribution,
    claim_windows,
    identity,
    linkage,
    matching,
    scoring,
)
from claimtrail.plans import loads, mart, outcomes
from claimtrail.plans import matching as matching_jobs
from claimtrail.relational.lookups import join_lookup, with_membership_flag
from tests.support import (
    make_change_event,
    day,
    append_source_file,
    make_claim_line,
    moment,
    get_executed_plan,
    record,
    collect_sorted_rows,
    inspect_write_plans,
)

HOT_KEY_ROW_COUNT = 200_000


@pytest.fixture
def large_data_planning(configure):
    """Simulate large-data planning by disabling automatic broadcast joins and lowering skew thresholds to 4 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.usefixtures("large_data_planning")
def test_lookup_against_aggregated_table_uses_skew_join(spark):
    key = when(col("id") % 4 > 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(20_000, numPartitions=8).select(
        key, md5(col("id").cast("string")).alias("payload")
    )
    assert "skew=true" in get_final_plan(
        join_lookup(df, df.groupBy("key").count(), ["key"])
    )
    assert "skew=true" in get_final_plan(
        with_membership_flag(df, "known", col("key"), df.select("key"))
    )


@pytest.mark.usefixtures("large_data_planning")
def test_claim_windows_use_skew_join_for_hot_link_key(spark):
    key = (
        when(col("id") % 4 > 0, "hot")
        .otherwise(col("id").cast("string"))
        .alias("link_key")
    )
    df = spark.range(20_000, numPartitions=8).select(
        key, md5(col("id").cast("string")).alias("payload")
    )
    date_col = date_add(lit(day("2025-01-01")), length("link_key"))
    orders_df = df.withColumn("order_day", date_col)
    lines_df = df.withColumn("service_date", date_col)
    assert "skew=true" in get_final_plan(
        claim_windows.with_first_claim(orders_df, lines_df)
    )
    line_counts_df = claim_windows.with_window_aggregates(
        orders_df, lines_df, ["link_key"], found=claim_windows.line_count()
    )
    assert "skew=true" in get_final_plan(line_counts_df)


@pytest.fixture
def one_key(spark):
    """Return orders and claim lines sharing one join key, 400 per day for 500 days (40 billion pairs if joined)."""
    date_col = date_add(lit(day("2024-03-01")), (col("id") % 500).cast("int"))
    df = spark.range(HOT_KEY_ROW_COUNT).withColumns(
        {"link_key": lit("VA_WALKIN"), "text_id": format_string("%06d", "id")}
    )
    orders_df = df.select(
        "link_key", col("text_id").alias("order_number"), date_col.alias("order_day")
    )
    return orders_df, df.select(
        "link_key", col("text_id").alias("claim_id"), date_col.alias("service_date")
    )


def test_counts_hot_key_pairs_without_materializing_them(one_key):
    pairs_in_window = 400 * 400 * sum(min(181, 500 - start) for start in range(500))
    assert collect_sorted_rows(
        matching.match_rate_summary(*one_key), "matched_orders"
    ) == [(pairs_in_window,)]
    breakdown_df = matching.match_window_breakdown(matching.daily_pair_counts(*one_key))
    assert collect_sorted_rows(breakdown_df, "total_orders", "total_matched") == [
        (HOT_KEY_ROW_COUNT**2, pairs_in_window)
    ]


def test_first_claim_and_attribution_match_every_hot_key_order(one_key):
    assert (
        claim_windows.with_first_claim(*one_key).where("days_to_claim = 0").count()
        == HOT_KEY_ROW_COUNT
    )
    assert (
        attribution.attribute_claims(*one_key).where("claim_id = order_number").count()
        == HOT_KEY_ROW_COUNT
    )


def test_counts_premature_matches_for_hot_account_without_materializing_pairs(one_key):
    orders_df, lines_df = (
        df.withColumns({"patient_key": lit(1), "location_key": lit(1)})
        for df in one_key
    )
    mapped_orders_df = orders_df.withColumns(
        {
            "order_id": col("order_number"),
            "hcpcs_code": lit("E0601"),
            "match_confidence": lit(1).cast("decimal(3,2)"),
            "first_day": col("order_day"),
            "last_day": date_add("order_day", 180),
        }
    ).drop("order_day")
    premature_counts_df = scoring.count_premature_matches(
        mapped_orders_df, lines_df.withColumn("billed_code", lit("E0601"))
    )
    assert collect_sorted_rows(
        premature_counts_df.agg(count("*"), F.sum("premature"))
    ) == [(HOT_KEY_ROW_COUNT, 400 * 400 * sum(range(500)))]


def test_crosswalk_join_avoids_row_explosion_when_all_charts_map_to_one_account(
    one_key,
):
    orders_df, lines_df = (
        df.withColumns({"facility_state": lit("VA"), "mrn_normalized": lit("")})
        for df in one_key
    )
    account_cols = {"patient_key": lit(1), "source_system": lit("B")}
    orders_df = orders_df.withColumn("patient_id", col("order_number").cast("bigint"))
    crosswalk_df = orders_df.select("patient_id").withColumns(
        {**account_cols, "is_active": lit(True)}
    )
    rates_df = linkage.link_strategy_comparison(
        orders_df, lines_df.withColumns(account_cols), crosswalk_df
    )
    assert (
        dict(collect_sorted_rows(rates_df, "strategy", "matched_orders"))["crosswalk"]
        == HOT_KEY_ROW_COUNT
    )


@pytest.mark.usefixtures("large_data_planning")
def test_link_strategies_share_one_date_array_per_key_and_use_skew_join(
    spark, configure
):
    # Three strategies produce three hot keys, so more partitions are needed to detect skew against the median size.
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_key = when(col("id") % 4 > 0, "hot").otherwise(col("id").cast("string"))
    key_cols = {
        "link_key": skewed_key,
        "mrn_normalized": skewed_key,
        "facility_state": lit("VA"),
        "source_system": lit("B"),
    }
    id_cols = ["patient_id", "patient_key"]
    df = spark.range(20_000, numPartitions=8).withColumns(
        key_cols | dict.fromkeys(id_cols, col("id"))
    )
    date_col = date_add(lit(day("2024-03-01")), (col("id") % 500).cast("int"))
    orders_df = df.withColumns(
        {"order_number": md5(col("id").cast("string")), "order_day": date_col}
    )
    lines_df = df.withColumn("service_date", date_col)
    crosswalk_df = df.withColumn("is_active", lit(True))
    rates_df = linkage.link_strategy_comparison(orders_df, lines_df, crosswalk_df)
    plan = get_final_plan(rates_df)
    assert {row.matched_orders for row in rates_df.collect()} == {20_000}
    assert "SortMergeJoin(skew=true) [identifier" in plan
    assert "Window" not in plan
    assert plan.count("Exchange hashpartitioning(identifier") == 3
    boundary_days_df = claim_windows.collect_period_boundary_days(
        lines_df, ["link_key"]
    )
    assert collect_sorted_rows(boundary_days_df.agg(F.max(size("service_days")))) == [
        (8,)
    ]


def test_shared_placeholder_values_do_not_make_identity_resolution_quadratic(spark):
    def make_patients_df(salt: str):
        name_hash = md5(concat(lit(salt), col("id")))
        patient_cols = {
            "first_name": substring(name_hash, 1, 7),
            "last_name": substring(name_hash, 8, 14),
            "date_of_birth": lit(day("1900-01-01")),
            "ssn": when(col("id") % 2 == 0, "000-00-0000"),
            "mrn": lit(""),
        }
        return spark.range(60_000).withColumns(patient_cols)

    charts_df = make_patients_df("chart").withColumnRenamed("id", "patient_id")
    accounts_df = make_patients_df("account").withColumnsRenamed(
        {"id": "patient_key", "mrn": "patient_number"}
    )
    outcome_counts_df = (
        identity.resolve_patients(charts_df, accounts_df)
        .groupBy("outcome", "candidates")
        .count()
    )
    assert collect_sorted_rows(outcome_counts_df) == [
        ("exception", 0, 30_000),
        ("review", 30_000, 30_000),
    ]


def test_lookback_filters_are_pushed_down_to_file_scans(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(matching_jobs.latency_distribution(spark, odd_dir))
    assert "GreaterThanOrEqual(order_date,2024-02-20)" in plan
    assert "GreaterThanOrEqual(service_date,2024-02-20)" in plan


def test_long_text_columns_and_unused_tables_are_pruned(spark, odd_dir):
    assert "order_name" not in get_executed_plan(
        matching_jobs.first_claim_per_order(spark, odd_dir)
    )
    assert "clinical_notes" not in get_executed_plan(
        mart.vendor_performance(spark, odd_dir)
    )
    denial_plan = get_executed_plan(outcomes.denial_breakdown(spark, odd_dir))
    assert "reason_detail" not in denial_plan and "patient_number" not in denial_plan


def test_order_versions_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    assert "row_number(), 1, Partial" in get_executed_plan(
        mart.vendor_performance(spark, odd_dir)
    )


def test_feed_violations_prunes_clinical_notes_column(spark, odd_dir):
    assert "clinical_notes" not in get_executed_plan(
        loads.order_feed_violations(spark, odd_dir)
    )


def test_claim_lines_are_aggregated_by_day_before_patient_join(spark, odd_dir):
    plan = get_executed_plan(outcomes.order_fulfillment_status(spark, odd_dir))
    assert re.search(
        r"keys=\[patient_key#\w+, location_key#\w+, service_date#\w+\], functions=\[partial_",
        plan,
    )


@pytest.fixture
def scans(spark, configure, output_dir):
    """Return a function that runs a job and counts scans of a source table across its write and result plans."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def count_scans(job: str, source_dir: str, table: str) -> int:
        plans = []
        with inspect_write_plans(plans.append):
            plans.append(
                get_executed_plan(
                    JOBS[job](
                        spark,
                        source_dir,
                        **(
                            {"output_dir": output_dir}
                            if accepts_output_dir(job)
                            else {}
                        ),
                    )
                )
            )
        return "".join(plans).count(f"/{table}.parquet]")

    def accepts_output_dir(job: str) -> bool:
        return "output_dir" in JOBS[job].__annotations__

    return count_scans


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("order_fulfillment_status", "order_log"),
        ("unmatched_order_reasons", "order_log"),
        ("match_rate_history", "order_log"),
        ("facility_match_rates", "order_log"),
        ("facility_mapping_audit", "fact_transactions"),
        ("code_coverage_analysis", "fact_transactions"),
        ("scored_order_matches", "fact_transactions"),
    ],
)
def test_large_table_is_scanned_once(scans, odd_dir, job, table):
    assert scans(job, odd_dir, table) == 1


def test_staging_load_rerun_does_not_add_feed_scans(scans, odd_dir):
    assert [scans("order_staging_load", odd_dir, "order_feed") for _ in range(2)] == [
        2,
        2,
    ]


def test_quality_stream_scans_crosswalk_once_per_batch(scans, make_sources):
    source_dir = make_sources(order_feed=None)
    for key in range(2):
        append_source_file(source_dir, "order_feed", [record(key)])
        assert scans("streaming_quality_metrics", source_dir, "patient_crosswalk") == 1


@pytest.mark.parametrize(
    ("job", "most_rows"),
    [
        ("incremental_order_load", 50),
        ("streaming_overdue_orders", 100),
        ("transaction_change_merge", 50),
        ("streaming_claim_status_totals", 52),
    ],
)
@pytest.mark.usefixtures("many_partitions")
def test_sparse_updates_write_only_affected_rows(
    spark, make_sources, output_dir, job, most_rows
):
    service_date = day("2025-01-20")
    lines = [make_claim_line(key, service_date) for key in range(5000)]
    source_dir = make_sources(
        fact_transactions=lines, order_feed=None, transaction_changes=None
    )
    append_source_file(
        source_dir, "order_feed", [record(key, f"O{key}") for key in range(5000)]
    )
    append_source_file(source_dir, "transaction_changes", [])
    JOBS[job](spark, source_dir, output_dir)
    existing_files = set(Path(output_dir).rglob("*.parquet"))

    updated_keys = range(0, 5000, 100)
    update_ts = moment("2025-02-01")
    append_source_file(
        source_dir,
        "order_feed",
        [record(5000 + key, f"O{key}", load_ts=update_ts) for key in updated_keys],
    )
    denial_events = [
        make_change_event(
            key, "U", make_claim_line(key, service_date, line_status="Denied")
        )
        for key in updated_keys
    ]
    append_source_file(source_dir, "transaction_changes", denial_events)
    JOBS[job](spark, source_dir, output_dir)
    written_row_counts = [
        pq.read_metadata(path).num_rows
        for path in set(Path(output_dir).rglob("*.parquet")) - existing_files
    ]
    assert 50 <= sum(written_row_counts) <= most_rows
