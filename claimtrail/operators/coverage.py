"""Coverage analysis of the billed procedure codes that the equipment filter excludes, and the impact of adding them.

Shares and ranks are computed over one row per inventory code, regardless of the number of billed lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from claimtrail.defaults import STUDY_MONTHS
from claimtrail.functions import codes
from claimtrail.functions.dates import lookback_start
from claimtrail.functions.rates import percent, rate_difference, share_of_total, total
from claimtrail.functions.rules import (
    any_of,
    explode_rows,
    first_matching_label,
    to_flag,
    null_as_false,
)
from claimtrail.functions.text import normalize_code
from claimtrail.operators.claim_windows import WindowAggregate, with_window_aggregates
from claimtrail.operators.constraints import find_constraint_violations
from claimtrail.operators.extracts import (
    aggregate_by_account_day,
    get_claim_lines,
    distinct_orders,
)
from claimtrail.operators.matching import compare_with_baseline, monthly_match_trend
from claimtrail.relational.lookups import with_membership_flag, stacked
from claimtrail.sources.inputs import Sources
from claimtrail.sources.storage import materialize

CODE_SETS = ("current", "expanded", "governed")

_CODE_VOLUME_COLUMNS = (
    "procedure_code",
    "procedure_description",
    "claim_count",
    "unique_patients",
)


def code_usage(
    lines: DataFrame,
    patients: DataFrame | None = None,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Compute the line count and the first and last service date per code and description.

    Results are also broken down by ``patient_number`` and ``location_name`` if the corresponding dimension is given.
    """
    dimension_specs = {
        "patient_key": (patients, "patient_number"),
        "location_key": (locations, "location_name"),
    }
    dimensions = {
        key: table.select(key, name)
        for key, (table, name) in dimension_specs.items()
        if table is not None
    }
    usage = lines.groupBy("procedure_code", "procedure_description", *dimensions).agg(
        count("*").alias("lines"),
        F.min("service_date").alias("first"),
        F.max("service_date").alias("last"),
    )
    for key, dimension in dimensions.items():
        usage = usage.join(dimension, key, "left").drop(key)
    return usage


def code_inventory(usage: DataFrame) -> DataFrame:
    """Summarize each code and description: line count, date range, family and whether it currently counts as equipment.

    The distinct counts ``unique_patients`` and ``unique_facilities`` are expensive, and are computed only if the
    `code_usage` output includes the corresponding column.
    """
    distinct_metrics = {
        "unique_patients": "patient_number",
        "unique_facilities": "location_name",
    }
    available_metrics = {
        name: column
        for name, column in distinct_metrics.items()
        if column in usage.columns
    }
    return (
        usage.groupBy(
            normalize_code("procedure_code").alias("procedure_code"),
            "procedure_description",
        )
        .agg(
            F.sum("lines").alias("claim_count"),
            *(
                count_distinct(normalize_code(column)).alias(name)
                for name, column in available_metrics.items()
            ),
            F.min("first").alias("earliest_service_date"),
            F.max("last").alias("latest_service_date"),
        )
        .withColumns(
            {
                "code_category": codes.code_family(),
                "currently_included": to_flag(codes.is_current_code()),
            }
        )
    )


def _frequent_excluded_codes(inventory: DataFrame, min_lines: int) -> DataFrame:
    frequent_codes = inventory.where(
        codes.is_excluded_code() & (col("claim_count") >= min_lines)
    )
    return frequent_codes.withColumn(
        "dme_category",
        codes.classify_by_keyword(codes.EQUIPMENT_CATEGORY_KEYWORDS, "Other/Unknown"),
    )


def excluded_code_volume(inventory: DataFrame, min_lines: int = 10) -> DataFrame:
    """Rank the frequently billed excluded codes, adding each one's equipment category and share of their total volume."""
    volume_window = Window.orderBy(
        desc("claim_count"), "procedure_code", asc_nulls_last("procedure_description")
    )
    return (
        _frequent_excluded_codes(inventory, min_lines)
        .select(
            *_CODE_VOLUME_COLUMNS,
            share_of_total("claim_count").alias("pct_of_excluded_volume"),
            "dme_category",
        )
        .withColumn("volume_rank", row_number().over(volume_window))
        .withColumn("top_25", col("volume_rank") <= 25)
    )


def top_excluded_codes(excluded_codes: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` highest-volume rows of `excluded_code_volume`."""
    return excluded_codes.where(col("volume_rank") <= top_n).drop("top_25")


def excluded_by_category(inventory: DataFrame, min_lines: int = 10) -> DataFrame:
    """Aggregate the count and volume of frequently billed excluded codes by equipment category."""
    return (
        _frequent_excluded_codes(inventory, min_lines)
        .groupBy("dme_category")
        .agg(
            count_distinct("procedure_code").alias("code_count"),
            F.sum("claim_count").alias("claim_count"),
        )
        .withColumn("pct_of_excluded_volume", share_of_total("claim_count"))
    )


def supply_code_confidence(inventory: DataFrame) -> DataFrame:
    """Aggregate A codes by the confidence that they are supplies. A patient may be counted under multiple codes."""
    return (
        inventory.where(codes.is_in_code_families("A"))
        .groupBy(codes.classify_supply_confidence().alias("dme_confidence"))
        .agg(
            count("*").alias("code_count"),
            F.sum("claim_count").alias("total_claims"),
            F.sum("unique_patients").alias("total_patients"),
        )
    )


def mobility_codes(inventory: DataFrame, min_lines: int = 5) -> DataFrame:
    """Classify frequently billed K codes as wheelchairs, mobility devices or accessories."""
    category = codes.classify_by_keyword(
        codes.MOBILITY_CATEGORY_KEYWORDS, "Other K-Code"
    ).alias("k_code_category")
    return inventory.where(
        codes.is_in_code_families("K") & (col("claim_count") >= min_lines)
    ).select(*_CODE_VOLUME_COLUMNS, category)


def code_expansion_impact(usage: DataFrame) -> DataFrame:
    """Return one row comparing the number of patients with equipment claims under the current and expanded code sets."""
    current_count = count_if("has_current")
    expanded_count = count("*")
    return (
        usage.where(codes.is_expanded_code() & col("patient_number").isNotNull())
        .groupBy(normalize_code("patient_number"))
        .agg(bool_or(codes.is_current_code()).alias("has_current"))
        .agg(
            current_count.alias("patients_with_current_codes"),
            expanded_count.alias("patients_with_expanded_codes"),
            (expanded_count - current_count).alias("additional_patients"),
            percent(expanded_count - current_count, current_count).alias(
                "pct_increase"
            ),
        )
    )


def included_codes(
    code_reference: DataFrame, as_of_date: date | None = None
) -> DataFrame:
    """Return the normalized codes included in the governed list on ``as_of_date``, or at any time if it is omitted."""
    entries = code_reference.where("include_in_analysis")
    if as_of_date:
        is_expired = null_as_false(col("expiration_date") < as_of_date)
        entries = entries.where((col("effective_date") <= as_of_date) & ~is_expired)
    return entries.select(normalize_code("hcpcs_code").alias("hcpcs_code"))


def code_addition_priority(
    inventory: DataFrame,
    code_reference: DataFrame,
    report_date: date,
    min_lines: int = 10,
) -> DataFrame:
    """Assign each excluded code a priority for inclusion, and flag those already on the governed list."""
    priority_rules = [
        ("Low", col("claim_count") < min_lines),
        ("High", col("proposed")),
        ("Medium", codes.is_in_code_families("A", "B")),
    ]
    prioritized = (
        inventory.where(codes.is_excluded_code())
        .groupBy("procedure_code")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            bool_or(codes.is_expansion_code()).alias("proposed"),
        )
        .select(
            "procedure_code",
            "claim_count",
            first_matching_label(priority_rules, "Low").alias("priority"),
        )
    )
    governed_codes = included_codes(code_reference, report_date)
    return with_membership_flag(
        prioritized, "already_governed", col("procedure_code"), governed_codes
    )


def _build_effective_periods(code_reference: DataFrame) -> DataFrame:
    """Split the governed list into non-overlapping periods, keeping the entry with the latest effective date in each."""
    entries = code_reference.where("include_in_analysis").select(
        normalize_code("hcpcs_code").alias("governed_code"),
        "effective_date",
        date_add("expiration_date", 1).alias("lapse_date"),
        "reference_id",
        "dme_category",
    )
    period_start = col("period_start")
    periods = (
        entries.select(
            "governed_code",
            explode(array("effective_date", "lapse_date")).alias("period_start"),
        )
        .dropna()
        .withColumn(
            "next_start",
            lead(period_start).over(
                Window.partitionBy("governed_code").orderBy(period_start)
            ),
        )
    )
    return (
        periods.join(entries, "governed_code")
        .where(
            (col("effective_date") <= period_start)
            & ~null_as_false(col("lapse_date") <= period_start)
        )
        .groupBy(*periods.columns)
        .agg(
            F.max(struct("effective_date", "reference_id", "dme_category")).alias(
                "entry"
            )
        )
        .select(*periods.columns, "entry.reference_id", "entry.dme_category")
    )


def with_effective_reference(lines: DataFrame, code_reference: DataFrame) -> DataFrame:
    """Add the ``reference_id`` and ``dme_category`` in effect for each line's code on its service date, or nulls.

    Overlaps in the reference list are resolved before the join, so lines are not duplicated. The list is
    materialized so that Spark knows it is small enough to broadcast, which avoids shuffling the lines.
    """
    join_conditions = [
        normalize_code("procedure_code") == col("governed_code"),
        col("service_date") >= col("period_start"),
        ~null_as_false(col("service_date") >= col("next_start")),
    ]
    periods = materialize(_build_effective_periods(code_reference))
    return lines.join(periods, join_conditions, "left").select(
        *lines.columns, "reference_id", "dme_category"
    )


def governed_claims(lines: DataFrame, code_reference: DataFrame) -> DataFrame:
    """Return the claim lines whose code was on the governed list on the service date."""
    code = normalize_code("procedure_code").alias("procedure_code")
    return (
        with_effective_reference(lines, code_reference)
        .where(col("reference_id").isNotNull())
        .select(
            "transaction_id",
            "claim_id",
            "patient_key",
            "service_date",
            code,
            "reference_id",
            "dme_category",
        )
    )


def governed_coverage(
    lines: DataFrame, code_reference: DataFrame, target_pct: float = 95
) -> DataFrame:
    """Compute the governed list's line and code coverage, per code family and overall.

    Uncovered lines are counted by reason: the code is unlisted, is excluded on the service date, or has no
    entry in effect on that date. Lines are pre-aggregated by code and day before they are joined to the list.
    """
    service_date = col("service_date")
    is_included = col("include_in_analysis")
    is_effective = (col("effective_date") <= service_date) & ~null_as_false(
        col("expiration_date") < service_date
    )
    status_rules = [
        ("captured", bool_or(is_effective & is_included)),
        ("unlisted", count("reference_id") == 0),
        ("excluded", bool_or(is_effective & ~is_included)),
    ]
    daily_counts = lines.groupBy(
        normalize_code("procedure_code").alias("procedure_code"), service_date
    ).count()
    classified = (
        daily_counts.join(
            code_reference,
            col("procedure_code") == normalize_code("hcpcs_code"),
            "left",
        )
        .groupBy(*daily_counts.columns)
        .agg(first_matching_label(status_rules, "out_of_period").alias("verdict"))
    )
    statuses = ("captured", "unlisted", "excluded", "out_of_period")
    per_code = classified.groupBy("procedure_code").agg(
        total("count").alias("lines"),
        *(
            total("count", where=col("verdict") == status).alias(status)
            for status in statuses
        ),
    )

    def build_family_metrics(prefix: str, in_family: Column) -> dict[str, Column | str]:
        code_count = count_if(in_family)
        captured_count = count_if(in_family & (col("captured") > 0))
        line_coverage_pct = percent(
            total("captured", where=in_family), total("lines", where=in_family)
        )
        return {
            "code_prefix": prefix,
            "line_count": total("lines", where=in_family),
            **{
                f"{status}_lines": total(status, where=in_family) for status in statuses
            },
            "code_count": code_count,
            "captured_codes": captured_count,
            "line_coverage_pct": line_coverage_pct,
            "code_coverage_pct": percent(captured_count, code_count),
            "meets_target": null_as_false(line_coverage_pct >= target_pct),
        }

    family_filters = {
        prefix: codes.is_in_code_families(prefix) for prefix in codes.CODE_FAMILIES
    } | {"all": lit(True)}
    return per_code.agg(
        explode_rows(
            build_family_metrics(prefix, in_family)
            for prefix, in_family in family_filters.items()
        )
    )


def days_to_claim_by_code_set(sources: Sources, report_date: date) -> DataFrame:
    """Return each order's ``order_day`` and the days to its first claim under each of the `CODE_SETS` (null if none)."""
    code_set_filters = dict(
        zip(
            CODE_SETS,
            (
                codes.is_current_code(),
                codes.is_expanded_code(),
                isnotnull("reference_id"),
            ),
        )
    )
    lines = get_claim_lines(
        sources, lookback_start(report_date, STUDY_MONTHS), codes=None
    )
    relevant_lines = with_effective_reference(lines, sources.code_reference).where(
        any_of(code_set_filters.values())
    )
    daily_flags = aggregate_by_account_day(
        relevant_lines,
        sources,
        **{name: bool_or(in_set) for name, in_set in code_set_filters.items()},
    )
    orders = materialize(
        distinct_orders(sources, report_date).select("link_key", "order_day")
    )
    first_claim_aggregates = {
        name: WindowAggregate(F.min, when(col(name), col("service_date")))
        for name in CODE_SETS
    }
    first_claim_dates = with_window_aggregates(
        orders, daily_flags, ["link_key"], **first_claim_aggregates
    )
    return first_claim_dates.select(
        "order_day", *(datediff(name, "order_day").alias(name) for name in CODE_SETS)
    )


def code_set_fulfillment_lift(latencies: DataFrame) -> DataFrame:
    """Compute the order-level match rate for each code set from the output of `days_to_claim_by_code_set`."""
    return compare_with_baseline(
        latencies.select(*(isnotnull(name).alias(name) for name in CODE_SETS)),
        "code_set",
    )


def code_set_trends(latencies: DataFrame) -> DataFrame:
    """Compute the monthly match trend per code set and its percentage-point difference from the current code set."""
    outcomes = latencies.unpivot(
        "order_day", list(CODE_SETS), "code_set", "days_to_claim"
    )
    trends = monthly_match_trend(
        outcomes.withColumn("matched", isnotnull("days_to_claim")), within=["code_set"]
    )
    rate = col("match_rate_pct")
    current_rate = F.max(when(col("code_set") == "current", rate)).over(
        Window.partitionBy("order_month")
    )
    return trends.withColumn("restatement", rate_difference(rate, current_rate))


def code_list_review(
    code_reference: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find codes that have overlaps or gaps in their effective periods, or are billed or ordered but unlisted.

    ``lines`` may contain any code, and all lines are counted. Only candidate equipment codes are flagged as
    billed but unlisted.
    """
    code_window = Window.partitionBy(normalize_code("hcpcs_code")).orderBy(
        "effective_date", "reference_id"
    )
    end_date = coalesce("expiration_date", lit(date.max))
    covered_until = F.max(end_date).over(
        code_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_candidate = codes.is_candidate_code().alias("may_be_equipment")
    code_occurrences = [
        code_reference.select(
            "hcpcs_code",
            "reference_id",
            datediff("effective_date", covered_until).alias("step"),
        ),
        lines.select(
            col("procedure_code").alias("hcpcs_code"), "transaction_id", is_candidate
        ),
        orders.select("hcpcs_code", "order_id"),
    ]
    per_code = (
        stacked(code_occurrences)
        .groupBy(normalize_code("hcpcs_code").alias("hcpcs_code"))
        .agg(
            count("reference_id").alias("entries"),
            count("transaction_id").alias("billed_lines"),
            count("order_id").alias("order_count"),
            bool_or(col("step") < 1).alias("has_overlap"),
            bool_or(col("step") > 1).alias("has_gap"),
            bool_or("may_be_equipment").alias("is_billed_equipment"),
        )
    )
    is_unlisted = col("entries") == 0
    rules = {
        "overlapping_periods": col("has_overlap"),
        "gap_between_periods": col("has_gap"),
        "billed_but_unlisted": is_unlisted & col("is_billed_equipment"),
        "ordered_but_unlisted": is_unlisted & (col("order_count") > 0),
    }
    return find_constraint_violations(per_code, rules).drop(
        "has_overlap", "has_gap", "is_billed_equipment"
    )
