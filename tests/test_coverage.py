"""Tests for procedure code coverage (hand-computed cases) and the accuracy of approximate aggregates."""

import math

from claimtrail.plans import coverage, outcomes
from claimtrail.sql_definitions import build_sql_statement
from tests.support import (
    assert_matches_sql,
    clinic,
    day,
    make_code_reference,
    make_claim_line,
    collect_sorted_rows,
    run_sql,
    read_output_table,
)


def make_billing_tables(**line_counts):
    codes = [code for code, count in line_counts.items() for _ in range(count)]
    patient_by_code = {code: patient for patient, code in enumerate(line_counts, 1)}
    lines = [
        make_claim_line(key, day("2025-01-01"), code, patient_by_code[code])
        for key, code in enumerate(codes)
    ]
    return clinic(fact_transactions=lines)


def test_excluded_volume_percentages_use_only_frequent_codes(spark, make_sources):
    volume_df = coverage.excluded_code_volume(
        spark,
        make_sources(**make_billing_tables(A7030=30, A4611=10, A4607=9, E0601=50)),
    )
    assert collect_sorted_rows(
        volume_df,
        "volume_rank",
        "procedure_code",
        "pct_of_excluded_volume",
        "dme_category",
    ) == [
        (1, "A7030", 75.0, "DME Supplies"),
        (2, "A4611", 25.0, "Other/Unknown"),
    ]


def test_supply_confidence_and_expansion_use_different_code_sets(spark, make_sources):
    source_dir = make_sources(
        **make_billing_tables(E0601=1, A4611=1, A4607=1, L8680=1, K0669=5)
    )
    confidence_counts = collect_sorted_rows(
        coverage.supply_code_confidence(spark, source_dir),
        "dme_confidence",
        "code_count",
    )
    assert confidence_counts == [("High Confidence DME", 1), ("Review Required", 1)]
    assert collect_sorted_rows(coverage.code_expansion_impact(spark, source_dir)) == [
        (1, 2, 1, 100.0)
    ]
    assert collect_sorted_rows(
        coverage.mobility_codes(spark, source_dir), "k_code_category"
    ) == [("Wheelchair",)]


def test_falls_back_to_older_code_reference_after_newer_expires(spark, make_sources):
    references = [
        make_code_reference(1, "E0601", "2024-01-01", "2024-12-31"),
        make_code_reference(2, "e0601 ", "2024-03-01", "2024-03-31"),
    ]
    service_dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-03-01",
        "2024-03-31",
        "2024-04-01",
        "2024-12-31",
        "2025-01-01",
    ]
    tables = clinic(
        code_reference=references,
        fact_transactions=[
            make_claim_line(key, day(date_str))
            for key, date_str in enumerate(service_dates)
        ],
    )
    result_df = coverage.governed_claim_lines(spark, make_sources(**tables))
    assert dict(collect_sorted_rows(result_df, "transaction_id", "reference_id")) == {
        1: 1,
        2: 2,
        3: 2,
        4: 1,
        5: 1,
    }


def test_coverage_analysis_rerun_overwrites_intermediate_tables(
    spark, odd_dir, output_dir
):
    coverage.code_coverage_analysis(spark, odd_dir, output_dir, day("2026-06-30"))
    coverage.code_coverage_analysis(spark, odd_dir, output_dir)
    for name in (
        "excluded_code_volume",
        "supply_code_confidence",
        "mobility_codes",
        "code_expansion_impact",
    ):
        assert_matches_sql(read_output_table(spark, output_dir, name), name, odd_dir)


def test_approx_patient_counts_are_within_tolerance(spark, test_data, odd_dir):
    exact_counts_sql = f"""
        SELECT code, coalesce(strftime(service_date, '%Y-%m'), 'all'), count(*), count(DISTINCT patient_key)
        FROM ({build_sql_statement("described_lines")})
        WHERE COLUMNS('^(claim_id|patient_key|service_date)$') IS NOT NULL AND (is_current OR is_excluded)
        GROUP BY code, ROLLUP (strftime(service_date, '%Y-%m')) ORDER BY ALL"""
    for source_dir in (odd_dir, str(test_data / "sf0.1")):
        _, exact_rows = run_sql(source_dir, exact_counts_sql)
        approx_rows = collect_sorted_rows(
            coverage.approx_code_patient_reach(spark, source_dir)
        )
        assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
        assert all(
            abs(approx[3] - exact[3]) <= max(0.05 * exact[3], 2)
            for approx, exact in zip(approx_rows, exact_rows)
        )


def test_approx_lag_percentiles_are_within_one_percent_rank_error(
    spark, test_data, odd_dir
):
    sorted_lags_sql = """
        SELECT location_key, list_sort(list(floor(epoch(posted_ts - service_date::TIMESTAMP))::BIGINT))
        FROM fact_transactions
        WHERE upper(rtrim(transaction_type)) = 'CHARGE' AND posted_ts IS NOT NULL AND service_date IS NOT NULL
        GROUP BY location_key"""
    for source_dir in (odd_dir, str(test_data / "sf0.1")):
        lags_by_location = dict(run_sql(source_dir, sorted_lags_sql)[1])
        approx_rows = collect_sorted_rows(
            outcomes.approx_billing_lag_percentiles(spark, source_dir)
        )
        assert {row[0]: row[1] for row in approx_rows} == {
            location: len(lags) for location, lags in lags_by_location.items()
        }
        for location, count, *estimates in approx_rows:
            assert estimates == sorted(estimates)
            for quantile, estimate in zip((0.5, 0.9, 0.95), estimates):
                min_rank = max(math.floor((quantile - 0.01) * count), 1)
                max_rank = math.ceil((quantile + 0.01) * count)
                assert estimate in lags_by_location[location][min_rank - 1 : max_rank]
