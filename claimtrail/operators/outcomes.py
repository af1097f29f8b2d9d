"""Order fulfillment status, root causes of unmatched orders, and patient follow-up lists."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    grouping,
    sort_array,
    struct,
    trunc,
)

from claimtrail.defaults import STUDY_MONTHS
from claimtrail.functions.codes import is_current_code, is_excluded_code
from claimtrail.functions.dates import lookback_start
from claimtrail.functions.rates import to_decimal_count, percent
from claimtrail.functions.rules import (
    any_of,
    explode_rows,
    first_matching_label,
    null_as_false,
)
from claimtrail.functions.statuses import (
    is_denied,
    is_paid,
    is_undecided,
    is_window_open,
)
from claimtrail.functions.text import is_one_of, null_if_empty
from claimtrail.operators.claim_windows import (
    UNBOUNDED_FOLLOWING,
    UNBOUNDED_PRECEDING,
    window_sum,
    with_window_aggregates,
)
from claimtrail.operators.extracts import (
    aggregate_by_account_day,
    aggregate_daily_claims,
    get_claim_lines,
    distinct_orders,
)
from claimtrail.operators.facilities import with_known_facility
from claimtrail.operators.matching import build_match_aggregates
from claimtrail.sources.inputs import Sources
from claimtrail.sources.storage import materialize

TRACKED = "tracked"
UNMATCHED_REASONS = ("facility_mapping", "patient_matching", "code_coverage", "timing")


def order_status(sources: Sources, report_date: date) -> DataFrame:
    """Classify each order as filled, pending, denied or not filled, based on all claim lines in its window."""
    order_cols = ["order_number", "order_day", "patient_id", "facility_id"]
    orders = materialize(
        distinct_orders(sources, report_date).select("link_key", *order_cols)
    )
    predicates = {
        "paid_lines": is_paid(),
        "pending_lines": is_undecided(),
        "denied_lines": is_denied(),
    }
    daily_claims = aggregate_daily_claims(
        sources,
        report_date,
        **{name: count_if(expr) for name, expr in predicates.items()}
    )
    line_counts = {name: window_sum(name) for name in predicates}
    status_rules = [
        ("filled", col("paid_lines") > 0),
        ("pending", col("pending_lines") > 0),
        ("denied", col("denied_lines") > 0),
        ("pending", is_window_open(col("order_day"), report_date)),
    ]
    return (
        with_window_aggregates(orders, daily_claims, ["link_key"], **line_counts)
        .select(*order_cols, *line_counts)
        .fillna(0, list(line_counts))
        .withColumn(
            "fulfillment_status", first_matching_label(status_rules, "not_filled")
        )
    )


def unfilled_order_followup(statuses: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per known patient with denied or unfilled orders, including contact details and order numbers."""
    is_denied_order = col("fulfillment_status") == "denied"
    unfilled_by_patient = (
        statuses.where(col("fulfillment_status").isin("denied", "not_filled"))
        .groupBy("patient_id")
        .agg(
            count_if(is_denied_order).alias("denied_orders"),
            count_if(~is_denied_order).alias("not_filled_orders"),
            F.min("order_day").alias("oldest_order_day"),
            sort_array(collect_list(struct("order_day", "order_number")))[
                "order_number"
            ].alias("order_numbers"),
        )
    )
    may_leave_message = null_as_false(
        is_one_of("ok_to_leave_detailed_message", "Yes")
    ).alias("may_leave_message")
    contacts = patients.select(
        "patient_id",
        "first_name",
        "last_name",
        "preferred_phone_number",
        may_leave_message,
    )
    return contacts.join(unfilled_by_patient, "patient_id")


def summarize_unmatched_reasons(sources: Sources, report_date: date) -> DataFrame:
    """Return counts and percentages of tracked orders and of unmatched orders by reason, using lines of any code."""
    lines = get_claim_lines(
        sources, lookback_start(report_date, STUDY_MONTHS), codes=None
    )
    order_line_counts = with_window_aggregates(
        materialize(
            distinct_orders(sources, report_date).select(
                "link_key", "order_day", "facility_name"
            )
        ),
        aggregate_by_account_day(
            lines,
            sources,
            current=count_if(is_current_code()),
            excluded=count_if(is_excluded_code()),
        ),
        ["link_key"],
        current_lines=window_sum("current"),
        excluded_lines=window_sum("excluded"),
        any_lines=window_sum("line_rows", UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING),
    )
    reason_rules = [
        (TRACKED, col("current_lines").isNotNull()),
        ("facility_mapping", ~col("facility_known")),
        ("patient_matching", col("any_lines").isNull()),
        ("code_coverage", col("excluded_lines").isNotNull()),
    ]
    reason_col = first_matching_label(reason_rules, "timing").alias("verdict")
    classified_orders = with_known_facility(
        order_line_counts, sources.dim_location
    ).select(reason_col)
    counts = {
        reason: count_if(col("verdict") == reason)
        for reason in (TRACKED, *UNMATCHED_REASONS)
    }
    return classified_orders.agg(
        explode_rows(
            {
                "reason": reason,
                "order_count": count,
                "order_pct": percent(count, F.count("*")),
            }
            for reason, count in counts.items()
        )
    )


def find_unmatched_patterns(
    first_claims: DataFrame,
    min_orders: int = 10,
    margin_pct_points: int = 20,
    max_attributes: int = 3,
) -> DataFrame:
    """Find combinations of facility, provider, month and MRN format with unusually low match rates.

    A pattern must be more than ``margin_pct_points`` percentage points below the overall match rate. Attributes
    outside its grouping set are null.
    """
    format_rules = [
        ("missing", null_if_empty("mrn_normalized").isNull()),
        ("clean", col("mrn_normalized") == col("mrn")),
    ]
    attributes = ["facility_id", "provider_name", "order_month", "mrn_form"]
    segment_counts = materialize(
        first_claims.withColumn("order_month", trunc("order_day", "month"))
        .withColumn("mrn_form", first_matching_label(format_rules, "formatted"))
        .groupBy(*attributes)
        .agg(F.count("*").alias("orders"), count_if("matched").alias("hits"))
    )
    overall = segment_counts.agg(
        struct(
            *(to_decimal_count(F.sum(name)).alias(name) for name in ("orders", "hits"))
        )
    ).scalar()
    orders = to_decimal_count("total_orders")
    matches = to_decimal_count("matched_orders")
    # Cross-multiply the rates to avoid division rounding errors at the threshold.
    has_low_rate = (
        overall["hits"] * orders - matches * overall["orders"]
    ) * 100 > orders * overall["orders"] * margin_pct_points
    grouping_sets = [
        subset
        for size in range(1, max_attributes + 1)
        for subset in combinations(attributes, size)
    ]
    has_null_group_key = any_of(
        col(name).isNull() & (grouping(name) == 0) for name in attributes
    )
    return (
        segment_counts.groupingSets(grouping_sets, *attributes)
        .agg(
            *build_match_aggregates(F.sum("orders"), F.sum("hits")),
            has_null_group_key.alias("fixes_a_null")
        )
        .where(
            ~col("fixes_a_null") & (col("total_orders") >= min_orders) & has_low_rate
        )
        .drop("fixes_a_null")
    )
