"""Check that each job with a SQL definition returns the same rows as its SQL and uses a scalable query plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtrail.catalog import JOBS
from claimtrail.sql_definitions import list_statement_names
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    inspect_write_plans,
    write_tables,
)

SQL_DEFINED_JOBS = [name for name in JOBS if name in list_statement_names()]

FIXED_ROW_COUNTS = {
    "match_rate_analysis": 1,
    "match_window_breakdown": 1,
    "latency_distribution": 1,
    "volume_rate_correlation": 1,
    "time_to_claim_curve": 181,
    "claim_window_sensitivity": 6,
    "link_strategy_comparison": 4,
    "unmatched_order_reasons": 5,
    "code_expansion_impact": 1,
    "code_set_fulfillment_lift": 3,
    "governed_volume_coverage": 6,
    "order_visibility_split": 3,
    "name_match_strategies": 1,
    "mapping_enforcement_impact": 1,
    "facility_mapping_coverage": 3,
    "facility_crosswalk_lift": 3,
    "crosswalk_accuracy_test": 1,
    "scored_match_validation": 1,
    "daily_quality_report": 3,
    "quality_snapshot": 1,
    "quality_alerts": 9,
    "source_integrity_audit": 7,
    "patient_activity_rollup": 1,
    "publish_report_views": 56,
}


def assert_scalable_plan(plan: str) -> None:
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


def assert_job_matches_sql(spark, name: str, tables: str, source_dir: str) -> None:
    result_df = JOBS[name](spark, source_dir)
    assert_scalable_plan(get_executed_plan(result_df))
    assert_matches_sql(result_df, name, source_dir)
    if tables == "empty":
        assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def checks(request, spark, test_data, odd_dir, tmp_path_factory):
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    source_dirs = {
        "sample": str(test_data / "sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with inspect_write_plans(assert_scalable_plan):
        yield {
            (case["name"], case["tables"]): pool.submit(
                assert_job_matches_sql,
                spark,
                **case,
                source_dir=source_dirs[case["tables"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(checks, name, tables):
    checks[name, tables].result()
