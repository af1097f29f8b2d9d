"""Evaluate patient linkage on state and MRN, and compare it with alternative join keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)

from claimtrail.functions.rules import explode_rows
from claimtrail.functions.text import normalize_code, normalize_name, null_if_empty
from claimtrail.operators.claim_windows import (
    collect_period_boundary_days,
    get_period_boundary_days,
    with_first_claim,
)
from claimtrail.operators.extracts import equipment_claim_lines, enrich_claim_lines
from claimtrail.operators.facilities import has_active_mapping
from claimtrail.operators.matching import compare_with_baseline
from claimtrail.sources.inputs import Sources
from claimtrail.sources.storage import materialize, materialize_concurrently

_LinkKey = dict[str, Column | str]


def get_candidate_service_days(sources: Sources, report_date: date) -> DataFrame:
    """Return the boundary service days needed for matching per patient and location, with account details."""
    lines = equipment_claim_lines(sources, report_date)
    return enrich_claim_lines(
        get_period_boundary_days(lines, ["patient_key", "location_key"]), sources
    )


def _build_link_key(
    strategy: str, identifier: Column, scope: Column | str = ""
) -> _LinkKey:
    """Build a strategy's composite join key from an identifier and its scope, such as a state."""
    return {
        "identifier": identifier.cast("string"),
        "scope": lit(scope).cast("string"),
        "strategy": strategy,
    }


def _compare_strategies(
    orders: DataFrame, link_keys: Sequence[_LinkKey], keyed_days: DataFrame
) -> DataFrame:
    """Compare each strategy with the first, using a single as-of join on the exploded keys of both sides."""
    strategies = [link_key["strategy"] for link_key in link_keys]
    join_keys = list(link_keys[0])
    keyed_orders = orders.select("order_number", "order_day", explode_rows(link_keys))
    match_flags = (
        with_first_claim(
            keyed_orders, collect_period_boundary_days(keyed_days, join_keys), join_keys
        )
        .groupBy("order_number")
        .agg(
            *(
                bool_or(col("matched") & (col("strategy") == name)).alias(name)
                for name in strategies
            )
        )
    )
    return compare_with_baseline(match_flags.select(*strategies), "strategy")


def link_strategy_comparison(
    orders: DataFrame, service_days: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute each patient linkage strategy's match rate and its gain over joining on ``link_key``.

    ``service_days`` is the output of `get_candidate_service_days`.
    """
    mrn_keys = [
        _build_link_key("state_mrn", col("link_key")),
        _build_link_key("normalized_mrn", null_if_empty("mrn_normalized")),
        _build_link_key(
            "state_normalized_mrn",
            null_if_empty("mrn_normalized"),
            scope=normalize_code("facility_state"),
        ),
    ]
    crosswalk_keys = [_build_link_key("crosswalk", col("patient_id"))]
    account_keys = ["patient_key", "source_system"]
    normalized_cols = {"source_system": normalize_code("source_system")}
    days = materialize(
        service_days.withColumns(normalized_cols).select(
            *account_keys,
            "facility_state",
            "link_key",
            "mrn_normalized",
            "service_date",
        )
    )
    mappings = (
        crosswalk.where("is_active")
        .withColumns(normalized_cols)
        .select("patient_id", *account_keys)
    )
    crosswalk_days = mappings.join(
        get_period_boundary_days(days, account_keys), account_keys
    )
    keyed_days = days.select("service_date", explode_rows(mrn_keys)).unionByName(
        crosswalk_days.select("service_date", explode_rows(crosswalk_keys))
    )
    return _compare_strategies(orders, mrn_keys + crosswalk_keys, keyed_days).drop(
        "lost_orders"
    )


def facility_crosswalk_lift(
    orders: DataFrame, service_days: DataFrame, refreshed_crosswalk: DataFrame
) -> DataFrame:
    """Compare match rates when a claim must come from the ordering facility.

    Facilities are linked by normalized name, the manually maintained crosswalk, or ``refreshed_crosswalk``.
    ``service_days`` is the output of `get_candidate_service_days`.
    """

    def build_link_keys(mrn_col: str, stored_key: Column) -> list[_LinkKey]:
        scopes = {
            "facility_name": normalize_name("facility_name"),
            "stored_crosswalk": stored_key,
            "refreshed_crosswalk": col("location_key"),
        }
        return [
            _build_link_key(strategy, null_if_empty(normalize_code(mrn_col)), scope)
            for strategy, scope in scopes.items()
        ]

    return _compare_strategies(
        orders.join(
            refreshed_crosswalk.select("facility_id", "location_key"),
            "facility_id",
            "left",
        ),
        build_link_keys("mrn", when(has_active_mapping(), col("mapped_location_key"))),
        service_days.select(
            "service_date",
            explode_rows(build_link_keys("patient_number", col("location_key"))),
        ),
    )


def find_identifier_conflicts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find normalized MRNs associated with multiple states, raw values or patients."""
    common_cols = ["mrn_normalized", "facility_state"]
    order_mrns = orders.select(*common_cols, col("mrn").alias("spelling"), "patient_id")
    claim_mrns = lines.select(
        *common_cols, col("patient_number").alias("spelling"), "patient_key"
    )
    all_mrns = order_mrns.unionByName(claim_mrns, allowMissingColumns=True).where(
        col("mrn_normalized") != ""
    )
    distinct_count_cols = {
        "state_count": normalize_code("facility_state"),
        "spelling_count": "spelling",
        "clinical_patients": "patient_id",
        "billing_patients": "patient_key",
    }
    return (
        all_mrns.groupBy(*all_mrns.columns)
        .agg(
            count("patient_id").alias("order_rows"),
            count("patient_key").alias("claim_rows"),
        )
        .groupBy("mrn_normalized")
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_count_cols.items()
            ),
            F.sum("order_rows").alias("order_rows"),
            F.sum("claim_rows").alias("claim_rows"),
        )
        .where(greatest(*distinct_count_cols) > 1)
    )


def cross_state_fulfillment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize, by state pair, unmatched orders whose MRN was billed in another state within the claim window."""
    order_keys = {
        "number": normalize_code("mrn"),
        "order_state": normalize_code("facility_state"),
    }
    line_keys = {
        "number": null_if_empty(normalize_code("patient_number")),
        "claim_state": normalize_code("facility_state"),
    }
    keyed_orders, service_days = materialize_concurrently(
        orders.withColumns(order_keys)
        .select("link_key", "patient_id", "order_day", *order_keys)
        .dropna(),
        lines.withColumns(line_keys)
        .groupBy("link_key", "service_date", *line_keys)
        .agg(F.min("transaction_id").alias("transaction_id")),
    )
    unmatched = (
        with_first_claim(keyed_orders, service_days)
        .where("NOT matched")
        .select(*keyed_orders.columns)
    )
    order_states = keyed_orders.select(*order_keys).distinct()
    cross_state_claims = service_days.join(order_states, "number").where(
        col("claim_state") != col("order_state")
    )
    return (
        with_first_claim(
            unmatched,
            cross_state_claims,
            list(order_keys),
            details=["transaction_id", "claim_state"],
        )
        .where("matched")
        .groupBy("order_state", "claim_state")
        .agg(
            count("*").alias("order_count"),
            count_distinct("patient_id").alias("patient_count"),
            avg("days_to_claim").alias("avg_days"),
        )
    )
