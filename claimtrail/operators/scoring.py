"""Match current orders to billed charges through the crosswalks using a weighted score.

The score combines patient mapping confidence, an exact code match and a service date within the claim
window. A full-confidence mapping with an exact code match meets the default threshold even if the service
predates the order; `find_timing_violations` reports these cases.
"""

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    when,
)

from claimtrail.defaults import CLAIM_WINDOW_DAYS
from claimtrail.functions.dates import start_of_day
from claimtrail.functions.rates import total
from claimtrail.functions.rules import first_matching_label, to_flag
from claimtrail.functions.statuses import is_charge, is_denied, is_paid, is_window_open
from claimtrail.functions.text import normalize_code
from claimtrail.operators.claim_windows import (
    UNBOUNDED_FOLLOWING,
    UNBOUNDED_PRECEDING,
    WindowAggregate,
    line_count,
    with_first_claim,
    with_window_aggregates,
)
from claimtrail.operators.coverage import included_codes
from claimtrail.operators.extracts import get_procedure_lines
from claimtrail.operators.matching import build_match_aggregates
from claimtrail.relational.lookups import semi_join
from claimtrail.relational.ordering import first_per_key
from claimtrail.relational.pairs import skew_join
from claimtrail.sources.inputs import Sources
from claimtrail.sources.storage import materialize

# Match score weights, in thousandths to avoid floating-point error, and the minimum score for a match.
CONFIDENCE_POINTS = 400
CODE_POINTS = 300
TIMING_POINTS = 300
MATCH_THRESHOLD = 0.7

ORDER_COLUMNS = (
    "order_id",
    "patient_id",
    "facility_id",
    "order_ts",
    "hcpcs_code",
    "dme_category",
)

ACCOUNT_KEYS = ("patient_key", "location_key")
_ALL_CODES = "*"
_SCORE_PER_POINT = Decimal("0.001")


def _with_mapping_points(mapped_orders: DataFrame) -> DataFrame:
    return mapped_orders.withColumn(
        "mapping_points", (col("match_confidence") * CONFIDENCE_POINTS).cast("int")
    )


def _compute_match_points(same_code: Column, in_window: Column) -> Column:
    return (
        col("mapping_points")
        + to_flag(same_code) * CODE_POINTS
        + to_flag(in_window) * TIMING_POINTS
    )


def _compute_match_score(same_code: Column, in_window: Column) -> Column:
    return (_compute_match_points(same_code, in_window) * _SCORE_PER_POINT).cast(
        "decimal(5,3)"
    )


def _meets_threshold(
    same_code: Column | bool, in_window: Column | bool, threshold: float
) -> Column:
    return _compute_match_points(lit(same_code), lit(in_window)) >= math.ceil(
        Decimal(str(threshold)) / _SCORE_PER_POINT
    )


def get_billed_charges(sources: Sources) -> DataFrame:
    """Return all charges, claimed or not, with the normalized procedure code as ``billed_code``."""
    return (
        get_procedure_lines(sources, since=None, codes=None)
        .where(is_charge())
        .select(
            "transaction_id",
            *ACCOUNT_KEYS,
            "service_date",
            "line_status",
            normalize_code("procedure_code").alias("billed_code"),
        )
    )


def mapped_orders(orders: DataFrame, sources: Sources) -> DataFrame:
    """Map orders with an included code to billing accounts, returning one row per order and patient mapping.

    Both active and inactive mappings are used. Service dates are treated as start of day, so the window from
    ``first_day`` to ``last_day`` starts the day after the order, unless the order was placed exactly at midnight.
    """
    locations = sources.facility.select(
        "facility_id", col("mapped_location_key").alias("location_key")
    )
    mappings = sources.patient_crosswalk.select(
        "patient_id", "crosswalk_id", "patient_key", "match_confidence"
    )
    order_day = col("order_ts").cast("date")
    return (
        orders.select(*ORDER_COLUMNS)
        .join(included_codes(sources.code_reference), "hcpcs_code", "left_semi")
        .join(locations, "facility_id")
        .join(mappings, "patient_id")
        .withColumn(
            "first_day",
            date_add(order_day, to_flag(start_of_day(order_day) < col("order_ts"))),
        )
        .withColumn("last_day", date_add(order_day, CLAIM_WINDOW_DAYS))
    )


def _code_scope(code_col: str) -> Column:
    return concat(lit("="), code_col)


def _explode_code_scopes(code_col: str, any_code: Column) -> Column:
    """Explode into the exact-code scope and the wildcard scope, which is null unless ``any_code`` is true."""
    return explode(array(_code_scope(code_col), when(any_code, _ALL_CODES)))


def _explode_charges_by_scope(
    charges: DataFrame, mapped_orders: DataFrame
) -> DataFrame:
    """Filter charges to accounts with an order, then explode each into its exact-code and wildcard scopes."""
    return semi_join(charges, mapped_orders, ACCOUNT_KEYS).withColumn(
        "scope", _explode_code_scopes("billed_code", any_code=lit(True))
    )


def find_scored_matches(
    mapped_orders: DataFrame, charges: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return all order-charge pairs in the same account whose score meets the threshold.

    An order joins only to charges with the same code, unless its mapping confidence is high enough to meet the
    threshold without a code match. A skew join distributes the pairs of high-volume accounts across tasks.
    """
    scope = when(_meets_threshold(False, True, threshold), _ALL_CODES).otherwise(
        _code_scope("hcpcs_code")
    )
    eligible_orders = materialize(
        _with_mapping_points(mapped_orders)
        .where(_meets_threshold(True, True, threshold))
        .withColumn("scope", scope)
    )
    scoped_charges = _explode_charges_by_scope(charges, eligible_orders)
    same_code = col("billed_code") == col("hcpcs_code")
    in_window = col("service_date").between(col("first_day"), col("last_day"))
    return (
        skew_join(eligible_orders, scoped_charges, [*ACCOUNT_KEYS, "scope"])
        .where(_meets_threshold(same_code, in_window, threshold))
        .select(
            "order_id",
            "crosswalk_id",
            "transaction_id",
            "patient_id",
            *ACCOUNT_KEYS,
            "order_ts",
            "hcpcs_code",
            "dme_category",
            "service_date",
            "match_confidence",
            to_flag(in_window).alias("valid_timing"),
            to_flag(same_code).alias("exact_code_match"),
            _compute_match_score(same_code, in_window).alias("match_score"),
            "line_status",
        )
    )


def find_best_match_candidates(
    mapped_orders: DataFrame, charges: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return a small subset of scored matches that includes each order's best match within the claim window.

    Avoids enumerating all pairs. Each mapping looks up the earliest charge with the order's code and, if its
    confidence is high enough to meet the threshold without a code match, the earliest charge with any code.
    """
    join_keys = [*ACCOUNT_KEYS, "scope"]
    scoped_orders = materialize(_explode_orders_by_scope(mapped_orders, threshold))
    same_code = col("scope") != _ALL_CODES
    return (
        with_first_claim(
            scoped_orders,
            _explode_charges_by_scope(charges, scoped_orders),
            join_keys,
            details=["transaction_id", "line_status"],
        )
        .where(
            (col("service_date") <= col("last_day"))
            & _meets_threshold(same_code, True, threshold)
        )
        .withColumns(
            {
                "match_score": _compute_match_score(same_code, lit(True)),
                "valid_timing": lit(1),
            }
        )
    )


def _explode_orders_by_scope(mapped_orders: DataFrame, threshold: float) -> DataFrame:
    """Explode each mapped order into one row per eligible code scope, with its claim window bounds."""
    return (
        _with_mapping_points(mapped_orders)
        .withColumn(
            "scope",
            _explode_code_scopes(
                "hcpcs_code", any_code=_meets_threshold(False, True, threshold)
            ),
        )
        .dropna(subset=[*ACCOUNT_KEYS, "scope"])
        .select(
            "order_id",
            *ACCOUNT_KEYS,
            "scope",
            "mapping_points",
            col("first_day").alias("order_day"),
            "last_day",
        )
    )


def count_premature_matches(
    mapped_orders: DataFrame, charges: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """For each order with scored matches, count those whose service predates the order as ``premature``.

    Uses daily charge counts per account instead of enumerating pairs. Each mapping counts charges with the
    order's code and, if its confidence is high enough to meet the threshold without a code match, all charges.
    """
    join_keys = [*ACCOUNT_KEYS, "scope"]
    scoped_orders = materialize(_explode_orders_by_scope(mapped_orders, threshold))
    # A null service date is neither in the window nor premature, so replace it with a date after all windows.
    after_all_windows = date_add(lit(date.max), CLAIM_WINDOW_DAYS + 1)
    dated_charges = charges.withColumn(
        "service_date", coalesce("service_date", after_all_windows)
    )
    orders_with_counts = with_window_aggregates(
        scoped_orders,
        _explode_charges_by_scope(dated_charges, scoped_orders),
        join_keys,
        charged=line_count(first_day=UNBOUNDED_PRECEDING, last_day=UNBOUNDED_FOLLOWING),
        earlier=line_count(first_day=UNBOUNDED_PRECEDING, last_day=-1),
        next_service=WindowAggregate(F.min, col("service_date")),
    )
    same_code = col("scope") != _ALL_CODES
    in_window = col("next_service") <= col("last_day")
    # To avoid double counting, count a premature charge only in the widest scope where it meets the threshold.
    is_widest_scope = same_code != _meets_threshold(False, False, threshold)
    return (
        orders_with_counts.where(
            col("charged").isNotNull()
            & _meets_threshold(same_code, in_window, threshold)
        )
        .groupBy("order_id")
        .agg(
            total(
                "earlier",
                where=_meets_threshold(same_code, False, threshold) & is_widest_scope,
            ).alias("premature")
        )
    )


def with_match_result(orders: DataFrame, premature_counts: DataFrame) -> DataFrame:
    """Add a ``matched`` flag and the ``premature`` match count to each order."""
    return orders.join(premature_counts, "order_id", "left").withColumn(
        "matched", col("premature").isNotNull()
    )


def summarize_match_validation(match_results: DataFrame) -> DataFrame:
    """Return one row with the order match rate and the number of matches that predate their order."""
    return match_results.agg(
        *build_match_aggregates(), total("premature").alias("invalid_timing_records")
    )


def category_coverage(match_results: DataFrame) -> DataFrame:
    """Count total and matched orders per equipment category."""
    counts = count("*").alias("order_count"), count_if("matched").alias("claims_found")
    return match_results.groupBy("dme_category").agg(*counts)


def find_timing_violations(match_results: DataFrame) -> DataFrame:
    """Return orders that have matches whose service predates the order, with the count of those matches."""
    premature = col("premature")
    return match_results.where(premature > 0).select(
        "order_id",
        "order_ts",
        "facility_id",
        "dme_category",
        "hcpcs_code",
        premature.alias("premature_matches"),
    )


def with_best_match(
    orders: DataFrame, matches: DataFrame, report_date: date
) -> DataFrame:
    """Add each order's best match within the claim window and the resulting ``fulfillment_status``."""
    sort_order = [desc("match_score"), "service_date", "transaction_id"]
    best_matches = first_per_key(
        matches.where(col("valid_timing") == 1), ["order_id"], sort_order
    )
    match_cols = ["transaction_id", "service_date", "match_score"]
    is_pending = col("transaction_id").isNotNull() | is_window_open(
        col("order_ts").cast("date"), report_date
    )
    status = first_matching_label(
        [("filled", is_paid()), ("denied", is_denied()), ("pending", is_pending)],
        "not_filled",
    )
    orders_with_match = orders.join(
        best_matches.select("order_id", "line_status", *match_cols), "order_id", "left"
    )
    return orders_with_match.select(
        *orders.columns, *match_cols, status.alias("fulfillment_status")
    )


def build_order_details(
    checked_orders: DataFrame, matches: DataFrame, report_date: date
) -> DataFrame:
    """Return each order with its mapping checks, best match and fulfillment status."""
    check_cols = ["patient_mapped", "facility_mapped", "code_included"]
    orders = checked_orders.select(
        "order_id", "order_ts", "facility_id", "dme_category", *check_cols
    )
    return with_best_match(orders, matches, report_date)


def count_orders_by_status(details: DataFrame) -> DataFrame:
    """Count the rows from `build_order_details` by facility and fulfillment status."""
    return details.groupBy("facility_id", "fulfillment_status").agg(
        count("*").alias("order_count")
    )


def update_status_counts(
    counts: DataFrame, old_details: DataFrame, new_details: DataFrame
) -> DataFrame:
    """Update status counts incrementally: subtract ``old_details``, add ``new_details`` and drop empty groups."""
    retractions = count_orders_by_status(old_details).withColumn(
        "order_count", -col("order_count")
    )
    return (
        counts.unionByName(retractions)
        .unionByName(count_orders_by_status(new_details))
        .groupBy("facility_id", "fulfillment_status")
        .agg(F.sum("order_count").alias("order_count"))
        .where(col("order_count") > 0)
    )


def detect_match_changes(details: DataFrame, previous_details: DataFrame) -> DataFrame:
    """Join each order to its previous match and status, and label the match as same, gained, lost or moved."""
    current_id = col("transaction_id")
    previous_id = col("previous_transaction_id")
    change_rules = [
        ("same", current_id.eqNullSafe(previous_id)),
        ("gained", previous_id.isNull()),
        ("lost", current_id.isNull()),
    ]
    previous_matches = previous_details.select(
        "order_id", "transaction_id", "fulfillment_status"
    )
    return (
        details.select(
            "order_id",
            "patient_mapped",
            "facility_mapped",
            current_id,
            "match_score",
            "fulfillment_status",
        )
        .join(
            previous_matches.toDF(
                "order_id", "previous_transaction_id", "previous_status"
            ),
            "order_id",
        )
        .withColumn("match_change", first_matching_label(change_rules, "moved"))
    )
