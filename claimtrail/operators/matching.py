"""Order-to-claim match rates and latency metrics.

Pair-level metrics count an order once per matching claim line, consistent with the existing study. They are
computed from daily counts without materializing the pairs. Order-level metrics count each order once and
take the output of `compute_claim_latencies` as ``outcomes``.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    nullifzero,
    percentile,
    product,
    row_number,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from claimtrail.defaults import CLAIM_WINDOW_DAYS
from claimtrail.functions.dates import month_starts
from claimtrail.functions.rates import (
    day_percentiles,
    to_decimal_count,
    percent,
    rate_difference,
    total,
)
from claimtrail.functions.rules import explode_rows, to_flag, null_as_false
from claimtrail.operators.claim_windows import (
    UNBOUNDED_FOLLOWING,
    UNBOUNDED_PRECEDING,
    WindowAggregate,
    compute_daily_window_aggregates,
    line_count,
    window_days,
    range_join_lines,
    window_sum,
    with_first_claim,
    with_window_aggregates,
)
from claimtrail.operators.extracts import aggregate_daily_claims, distinct_orders
from claimtrail.sources.inputs import Sources
from claimtrail.sources.storage import materialize, materialize_concurrently

FIRST_CLAIM_COLUMNS = (
    "order_number",
    "order_day",
    "patient_id",
    "facility_id",
    "provider_name",
    "link_key",
    "matched",
    "transaction_id",
    "claim_id",
    "procedure_code",
    "service_date",
    "days_to_claim",
)


def build_match_aggregates(
    total_count: Column | None = None, matched_count: Column | None = None
) -> list[Column]:
    """Build the ``total_orders``, ``matched_orders`` and ``match_rate_pct`` aggregates, counting rows by default."""
    total_count = count("*") if total_count is None else total_count
    matched_count = count_if("matched") if matched_count is None else matched_count
    return [
        total_count.alias("total_orders"),
        matched_count.alias("matched_orders"),
        percent(matched_count, total_count).alias("match_rate_pct"),
    ]


def compare_with_baseline(match_flags: DataFrame, label_col: str) -> DataFrame:
    """Return one row per matching rule variant, with the orders gained and lost relative to the baseline.

    ``match_flags`` has one row per order and one boolean column per variant. The first column is the baseline.
    """
    baseline = col(match_flags.columns[0])
    return match_flags.agg(
        explode_rows(
            {
                label_col: name,
                "total_orders": count("*"),
                "matched_orders": count_if(name),
                "gained_orders": count_if(col(name) & ~baseline),
                "lost_orders": count_if(~col(name) & baseline),
                "match_rate_pct": percent(count_if(name), count("*")),
            }
            for name in match_flags.columns
        )
    )


def join_orders_to_claims(
    orders: DataFrame, lines: DataFrame, days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Left join each order row to all claim lines in its claim window."""
    detail_cols = ["transaction_id", "service_date", "procedure_code"]
    orders, lines = materialize_concurrently(
        orders.select(
            "order_number",
            "order_day",
            "provider_name",
            "facility_state",
            "facility_name",
            "link_key",
        ),
        lines.select("link_key", *detail_cols),
    )
    unmatched = (
        with_first_claim(orders, lines, days=days)
        .where("NOT matched")
        .select(*orders.columns)
    )
    has_claim = to_flag(col("days_to_claim").isNotNull())
    return (
        range_join_lines(orders, lines, days=days)
        .unionByName(unmatched, allowMissingColumns=True)
        .select(
            *orders.columns,
            *detail_cols,
            has_claim.alias("has_claim"),
            has_claim.alias("valid_timing"),
            "days_to_claim",
        )
    )


def match_rate_summary(
    orders: DataFrame, lines: DataFrame, days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Return one row with the pair-level match rate and the mean (rounded down), median and p90 days to claim."""
    order_days = (
        orders.groupBy("link_key", "order_day")
        .count()
        .toDF("link_key", "order_day", "order_rows")
    )
    service_days = (
        lines.groupBy("link_key", "service_date")
        .count()
        .toDF("link_key", "service_date", "line_rows")
    )
    latency_histogram = (
        window_days(order_days, service_days, days)
        .groupBy(datediff("service_date", "order_day").alias("gap"))
        .agg(F.sum(col("order_rows") * coalesce("line_rows", lit(1))).alias("pairs"))
    )
    matched_pairs = total("pairs", where=col("gap").isNotNull())
    total_latency_days = F.sum(col("gap") * to_decimal_count("pairs"))
    return latency_histogram.agg(
        *build_match_aggregates(total("pairs"), matched_pairs),
        call_function("div", total_latency_days, nullifzero(matched_pairs)).alias(
            "avg_days_to_claim"
        ),
        percentile("gap", 0.5, col("pairs")).alias("median_days_to_claim"),
        percentile("gap", 0.9, col("pairs")).alias("p90_days_to_claim"),
    )


def daily_pair_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count order rows and claim lines per link key and order day.

    Lines are counted overall, before the order day, and in each half of the claim window. Each row of ``lines``
    is weighted by ``line_rows`` if that column exists, and otherwise counts as one line.
    """
    return compute_daily_window_aggregates(
        orders,
        (
            lines
            if "line_rows" in lines.columns
            else lines.withColumn("line_rows", lit(1))
        ),
        ["link_key"],
        ever=window_sum("line_rows", UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING),
        before=window_sum("line_rows", UNBOUNDED_PRECEDING, -1),
        early=window_sum("line_rows", 0, 90),
        late=window_sum("line_rows", 91, 180),
    )


def match_window_breakdown(daily_counts: DataFrame) -> DataFrame:
    """Aggregate `daily_pair_counts` into one row, bucketing all pairs that share a link key by days to claim."""
    total_pairs = total(col("order_rows") * coalesce("ever", lit(1)))
    before, early, late = (
        total(col("order_rows") * col(name)) for name in ("before", "early", "late")
    )
    return daily_counts.agg(
        total_pairs.alias("total_orders"),
        early.alias("matched_0_90_days"),
        late.alias("matched_91_180_days"),
        (early + late).alias("total_matched"),
        before.alias("claims_before_order"),
        percent(early, total_pairs).alias("match_rate_0_90_pct"),
        percent(late, total_pairs).alias("match_rate_91_180_pct"),
        percent(early + late, total_pairs).alias("total_match_rate_pct"),
    )


def facility_match_rates(
    orders: DataFrame,
    daily_counts: DataFrame,
    min_rows: int = 10,
    review_count: int = 10,
) -> DataFrame:
    """Rank facilities with at least ``min_rows`` pair-level rows by ascending match rate, using `daily_pair_counts`."""
    matched_pairs = zeroifnull("early") + zeroifnull("late")
    facility_keys = ["facility_state", "facility_name"]
    # This unpartitioned window sorts only one row per facility, regardless of order volume.
    rank_window = Window.orderBy(
        "match_rate_pct", desc("total_orders"), *map(asc_nulls_last, facility_keys)
    )
    return (
        orders.join(daily_counts, ["link_key", "order_day"], "left")
        .groupBy(*facility_keys)
        .agg(
            *build_match_aggregates(
                total(greatest(matched_pairs, lit(1))), total(matched_pairs)
            )
        )
        .where(col("total_orders") >= min_rows)
        .withColumn("review_rank", row_number().over(rank_window))
        .withColumn("for_review", col("review_rank") <= review_count)
    )


def filter_facilities_for_review(rates: DataFrame) -> DataFrame:
    """Return the facilities flagged for mapping review."""
    return rates.where("for_review").drop("for_review")


def volume_rate_correlation(rates: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation of facility volume and match rate (null if either is constant)."""
    volume = col("total_orders")
    rate = col("match_rate_pct")
    both_vary = (F.min(volume) < F.max(volume)) & (F.min(rate) < F.max(rate))
    correlation = when(
        both_vary,
        try_divide(covar_pop(volume, rate), stddev_pop(volume) * stddev_pop(rate)),
    )
    return rates.agg(count("*").alias("facilities"), correlation.alias("correlation"))


def match_first_claims(
    sources: Sources, report_date: date, days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Match each order to the earliest claim line in its window.

    Ties are broken by the lowest transaction ID. One line may match multiple orders.
    """
    first_line = F.min(struct("transaction_id", "claim_id", "procedure_code"))
    orders = distinct_orders(sources, report_date)
    daily_claims = aggregate_daily_claims(sources, report_date, line=first_line)
    return (
        with_first_claim(orders, daily_claims, details=["line"], days=days)
        .select("*", "line.*")
        .drop("line")
    )


def compute_claim_latencies(sources: Sources, report_date: date) -> DataFrame:
    """Compute each order's days to first claim, skipping the expensive line details of `match_first_claims`."""
    return with_first_claim(
        distinct_orders(sources, report_date),
        aggregate_daily_claims(sources, report_date),
    )


def latency_distribution(outcomes: DataFrame) -> DataFrame:
    """Return one row with the order-level match rate and percentiles of days to first claim."""
    percentiles = day_percentiles(
        "days_to_claim", p50_days=0.5, p90_days=0.9, p95_days=0.95
    )
    return outcomes.agg(*build_match_aggregates(), *percentiles)


def provider_match_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the order-level match rate and latency per ordering provider."""
    return outcomes.groupBy("provider_name").agg(
        *build_match_aggregates(),
        avg("days_to_claim").alias("avg_days"),
        *day_percentiles("days_to_claim", median_days=0.5, p90_days=0.9),
    )


def monthly_match_trend(outcomes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the order-level match rate and latency per order month, with the month-over-month rate change."""
    month_window = Window.partitionBy(*within).orderBy("order_month")
    is_consecutive_month = add_months(lag("order_month").over(month_window), 1) == col(
        "order_month"
    )
    rate_change = rate_difference(
        col("match_rate_pct"), lag("match_rate_pct").over(month_window)
    )
    return (
        outcomes.groupBy(*within, trunc("order_day", "month").alias("order_month"))
        .agg(
            *build_match_aggregates(),
            *day_percentiles("days_to_claim", median_days=0.5, p90_days=0.9),
        )
        .withColumn("rate_change", when(is_consecutive_month, rate_change))
    )


def time_to_claim_curve(
    outcomes: DataFrame, report_date: date, days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of orders billed by each day of the claim window.

    Orders without a claim are right-censored at the report date or the end of their window, whichever is earlier.
    Recent orders therefore contribute only their observed days instead of counting as unfilled.
    """
    followup_days = least(datediff(lit(report_date), "order_day"), lit(days))
    observations = outcomes.where(col("order_day") <= report_date).select(
        least("days_to_claim", followup_days).alias("day_number"),
        to_flag(col("days_to_claim") <= followup_days).alias("claimed"),
    )
    day_spine = observations.sparkSession.range(days + 1, numPartitions=1).select(
        col("id").cast("int").alias("day_number")
    )
    daily_survival = coalesce(1 - try_divide("claimed", "at_risk"), lit(1.0))
    return (
        observations.unionByName(day_spine, allowMissingColumns=True)
        .groupBy("day_number")
        .agg(count("claimed").alias("ended"), total("claimed").alias("claimed"))
        .select(
            "day_number",
            F.sum("ended").over(Window.orderBy(desc("day_number"))).alias("at_risk"),
            "claimed",
        )
        .withColumn(
            "claimed_share",
            1 - product(daily_survival).over(Window.orderBy("day_number")),
        )
    )


def claim_window_sensitivity(
    orders: DataFrame,
    lines: DataFrame,
    other_windows: Sequence[int] = (30, 60, 90, 270, 365),
) -> DataFrame:
    """Compare the order-level match rate for each claim window length against the default length."""
    windows = (CLAIM_WINDOW_DAYS, *other_windows)
    match_flags = with_first_claim(orders, lines, days=max(windows)).select(
        *(
            null_as_false(col("days_to_claim") <= days).alias(str(days))
            for days in windows
        )
    )
    return compare_with_baseline(match_flags, "window_days").withColumn(
        "window_days", col("window_days").cast("int")
    )


def match_rate_history(
    sources: Sources, report_date: date, months: int = 12
) -> DataFrame:
    """Compute point-in-time and current match rates per facility for orders with an open window at each month end."""
    month_ends = [
        start - timedelta(days=1) for start in month_starts(report_date, months - 1)
    ]
    orders = materialize(
        distinct_orders(sources, report_date).select(
            "link_key", "order_day", "facility_id"
        )
    )
    daily_claims = aggregate_daily_claims(
        sources, report_date, posted=F.min(col("posted_ts").cast("date"))
    )
    first_posted = WindowAggregate(F.min, col("posted"))
    return (
        with_window_aggregates(
            orders,
            daily_claims,
            ["link_key"],
            lines_now=line_count(),
            first_posted=first_posted,
        )
        .withColumn("month_end", explode(lit(month_ends)))
        .where(datediff("month_end", "order_day").between(0, CLAIM_WINDOW_DAYS))
        .groupBy("month_end", "facility_id")
        .agg(
            count("*").alias("total_orders"),
            count_if(col("first_posted") <= col("month_end")).alias("matched_then"),
            count("lines_now").alias("matched_now"),
        )
        .withColumn("rate_then_pct", percent("matched_then", "total_orders"))
        .withColumn("rate_now_pct", percent("matched_now", "total_orders"))
    )
