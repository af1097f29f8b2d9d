"""Tests for order-to-claim matching against hand-computed and brute-force results."""

import random

import pytest

from claimtrail.operators.claim_windows import (
    collect_period_boundary_days,
    with_first_claim,
)
from claimtrail.operators.linkage import link_strategy_comparison
from claimtrail.plans import matching, outcomes
from claimtrail.sql_definitions import build_sql_statement
from tests import brute_force
from tests.support import (
    MD,
    assert_matches_sql,
    assert_same_rows,
    clinic,
    day,
    create_df,
    make_claim_line,
    make_order,
    collect_sorted_rows,
    run_sql,
    read_output_table,
)


def make_claim_lines_after(order_date, *day_offsets, **overrides):
    return [
        make_claim_line(key, day(order_date, offset), **overrides)
        for key, offset in enumerate(day_offsets)
    ]


def test_match_window_bounds_are_inclusive(spark, make_sources):
    lines = make_claim_lines_after("2024-12-15", -1, 0, 90, 91, 180, 181)
    source_dir = make_sources(
        **clinic(order_log=[make_order("R1", "2024-12-15")], fact_transactions=lines)
    )
    assert collect_sorted_rows(
        matching.order_claim_pairs(spark, source_dir), "days_to_claim"
    ) == [(0,), (90,), (91,), (180,)]
    assert collect_sorted_rows(matching.match_window_breakdown(spark, source_dir)) == [
        (6, 2, 2, 4, 1, 33.33, 33.33, 66.67)
    ]


def test_match_rate_analysis_counts_pairs_and_latency_distribution_counts_orders(
    spark, make_sources
):
    orders = [
        make_order("R1", "2025-01-01", patient=1),
        make_order("R2", "2025-01-01", patient=2),
    ]
    source_dir = make_sources(
        **clinic(
            order_log=orders,
            fact_transactions=make_claim_lines_after("2025-01-01", 1, 2),
        )
    )
    assert_same_rows(
        collect_sorted_rows(matching.match_rate_analysis(spark, source_dir)),
        [(3, 2, 66.67, 1, 1.5, 1.9)],
    )
    assert collect_sorted_rows(matching.latency_distribution(spark, source_dir)) == [
        (2, 1, 50.0, 1.0, 1.0, 1.0)
    ]


def test_match_rate_analysis_rerun_overwrites_intermediate_tables(
    spark, odd_dir, output_dir
):
    matching.match_rate_analysis(spark, odd_dir, output_dir, day("2026-06-30"))
    assert (
        read_output_table(spark, output_dir, "order_extract")
        .where("order_day <= '2024-12-30'")
        .isEmpty()
    )
    matching.match_rate_analysis(spark, odd_dir, output_dir)
    for name in (
        "order_extract",
        "claim_extract",
        "match_window_breakdown",
        "facility_match_rates",
    ):
        assert_matches_sql(read_output_table(spark, output_dir, name), name, odd_dir)


def test_cross_state_claims_match_only_when_join_key_excludes_state(
    spark, make_sources
):
    lines = make_claim_lines_after("2025-01-01", 26, site=MD)
    source_dir = make_sources(
        **clinic(order_log=[make_order("R1", "2025-01-01")], fact_transactions=lines)
    )
    gains_by_strategy = dict(
        collect_sorted_rows(
            matching.link_strategy_comparison(spark, source_dir),
            "strategy",
            "gained_orders",
        )
    )
    assert gains_by_strategy == {
        "state_mrn": 0,
        "state_normalized_mrn": 0,
        "normalized_mrn": 1,
        "crosswalk": 0,
    }
    assert collect_sorted_rows(matching.cross_state_fulfillment(spark, source_dir)) == [
        ("VA", "MD", 1, 1, 26.0)
    ]


def test_period_boundary_days_match_same_orders_as_all_claim_lines(spark):
    rng = random.Random(1)

    def make_random_df(date_column: str, keys: list[str | None], num_rows: int):
        rows = [
            (rng.choice(keys), day("2024-01-01", rng.randrange(900)))
            for _ in range(num_rows)
        ]
        return create_df(
            spark,
            [*rows, *rows[:5], ("a", None), (None, None)],
            f"link_key string, {date_column} date",
        )

    orders_df = make_random_df("order_day", [None, "", "unbilled", *"abcdefgh"], 900)
    all_lines_df = make_random_df("service_date", [None, "", *"aaaabbcdefgh"], 70)
    for lines_df in (all_lines_df, all_lines_df.limit(0)):
        result_df = with_first_claim(
            orders_df, collect_period_boundary_days(lines_df, ["link_key"])
        )
        columns = "link_key", "order_day", "matched"
        assert collect_sorted_rows(result_df, *columns) == collect_sorted_rows(
            with_first_claim(orders_df, lines_df), *columns
        )


def test_link_strategies_include_window_bounds_and_deduplicate_orders(spark):
    def make_keyed_df(extra_schema: str, *rows: tuple):
        return create_df(
            spark,
            rows,
            f"link_key string, mrn_normalized string, facility_state string, {extra_schema}",
        )

    keys_by_offset = {
        offset: (f"VA_{offset}", str(offset), "VA") for offset in (-1, 0, 180, 181)
    }
    keys_by_offset |= {1: (None, None, None), 2: (None, "", "VA"), 3: (None, "3", None)}
    orders = [
        (*key, offset, f"R{offset}", day("2025-01-01"))
        for offset, key in keys_by_offset.items()
    ]
    lines = [
        (*key, offset, "B", day("2025-01-01", offset))
        for offset, key in keys_by_offset.items()
    ]
    crosswalk_schema = (
        "patient_id long, patient_key long, source_system string, is_active boolean"
    )
    rates_df = link_strategy_comparison(
        make_keyed_df(
            "patient_id long, order_number string, order_day date", *orders, *orders
        ),
        make_keyed_df(
            "patient_key long, source_system string, service_date date", *lines, *lines
        ),
        create_df(spark, [(1, 1, "b ", True)] * 2, crosswalk_schema),
    )
    assert collect_sorted_rows(
        rates_df, "strategy", "total_orders", "matched_orders", "gained_orders"
    ) == [
        ("crosswalk", 7, 1, 1),
        ("normalized_mrn", 7, 3, 1),
        ("state_mrn", 7, 2, 0),
        ("state_normalized_mrn", 7, 2, 0),
    ]


def test_time_to_claim_curve_right_censors_recent_orders(spark, make_sources):
    orders = [
        make_order("R1", "2025-01-01", 1),
        make_order("R2", "2025-01-01", 2),
        make_order("R3", "2025-08-14", 3),
    ]
    lines = [
        make_claim_line(1, day("2025-01-03"), patient=1),
        make_claim_line(2, day("2025-01-11"), patient=2),
    ]
    source_dir = make_sources(**clinic(order_log=orders, fact_transactions=lines))
    curve = collect_sorted_rows(matching.time_to_claim_curve(spark, source_dir))
    assert (curve[2], curve[10]) == ((2, 3, 1, pytest.approx(1 / 3)), (10, 1, 1, 1.0))


def test_fulfillment_status_uses_highest_priority_line_status_in_window(
    spark, make_sources
):
    orders = [
        make_order(f"R{patient}", "2025-02-19", patient) for patient in range(1, 5)
    ] + [make_order("R5", "2025-02-20", 5)]
    line_statuses = [
        (1, "Denied"),
        (1, "paid "),
        (2, "Denied"),
        (2, "Under Review"),
        (3, "Denied"),
        (4, "Void"),
    ]
    service_date = day("2025-03-01")
    lines = [
        make_claim_line(key, service_date, patient=patient, line_status=status)
        for key, (patient, status) in enumerate(line_statuses)
    ]
    source_dir = make_sources(**clinic(order_log=orders, fact_transactions=lines))
    statuses_df = outcomes.order_fulfillment_status(spark, source_dir)
    assert dict(
        collect_sorted_rows(statuses_df, "order_number", "fulfillment_status")
    ) == {
        "R1": "filled",
        "R2": "pending",
        "R3": "denied",
        "R4": "not_filled",
        "R5": "pending",
    }


def test_unmatched_order_does_not_block_attribution_of_later_orders(
    spark, make_sources
):
    orders = [
        make_order("R1", "2024-04-01"),
        make_order("R2", "2024-04-01"),
        make_order("R3", "2025-01-01"),
    ]
    lines = [
        make_claim_line(0, day("2024-03-01")),
        make_claim_line(1, day("2024-04-02")),
        make_claim_line(2, day("2025-01-05")),
    ]
    source_dir = make_sources(**clinic(order_log=orders, fact_transactions=lines))
    result_df = matching.exclusive_claim_attribution(spark, source_dir)
    assert collect_sorted_rows(result_df, "order_number", "claim_id") == [
        ("R1", "C1"),
        ("R2", None),
        ("R3", "C2"),
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_claim_attribution_matches_brute_force(spark, odd_dir, test_data, tables):
    source_dir = odd_dir if tables == "odd" else str(test_data / tables)
    _, orders = run_sql(
        source_dir,
        f"SELECT order_day, order_number, link_key FROM ({build_sql_statement('distinct_orders')})",
    )
    _, claims = run_sql(
        source_dir,
        f"""SELECT min(service_date), claim_id, link_key FROM ({build_sql_statement("claim_extract")})
            WHERE link_key IS NOT NULL AND claim_id <> '' GROUP BY ALL""",
    )
    result_df = matching.exclusive_claim_attribution(spark, source_dir)
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force.attribute_claims(orders, claims)
    )
