"""Anomaly detection for monthly billing latency by facility.

Latency is modelled as ``log1p`` of the days to the first claim, since delays are multiplicative. A month's
expected latency is the sum of three components:

* the mean over all orders, truncated to the follow-up time of this month's orders. This corrects for
  right-censoring: a recent month only has its quick claims so far and would otherwise always look fast;
* annual seasonality shared by all facilities;
* the facility's own level and annual seasonality, shrunk toward zero if it has few orders.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    datediff,
    expm1,
    greatest,
    lag,
    last_day,
    least,
    lit,
    log1p,
    month,
    percentile,
    sin,
    sqrt,
    struct,
    trunc,
    try_divide,
)

from claimtrail.defaults import CLAIM_WINDOW_DAYS
from claimtrail.functions.rules import first_matching_label
from claimtrail.functions.statuses import is_window_open
from claimtrail.operators.matching import time_to_claim_curve
from claimtrail.sources.storage import materialize

# Billed order counts at which a facility's level and seasonality estimates are shrunk by half.
_LEVEL_PRIOR_ORDERS = 30
_SEASONALITY_PRIOR_ORDERS = 300

# Standard deviation of normal monthly drift in log latency, excluding sampling noise.
_MONTHLY_DRIFT = 0.07


def detect_latency_anomalies(
    first_claims: DataFrame,
    report_date: date,
    z_threshold: float = 3.0,
    min_orders: int = 5,
) -> DataFrame:
    """Return typical and expected days to claim, a z-score and a verdict per facility and order month.

    The verdict is ``too_few_orders`` below ``min_orders`` billed orders, ``slow`` or ``fast`` beyond
    ``z_threshold``, and ``usual`` otherwise. It is provisional until ``window_closed`` is true.
    """
    monthly = _with_facility_baseline(
        _with_global_seasonality(
            materialize(_aggregate_monthly_latency(first_claims, report_date))
        )
    )
    z_score = (col("observed") - col("expected")) / sqrt(
        col("variance") + col("baseline_variance")
    )
    verdict_rules = [
        ("too_few_orders", col("orders") < min_orders),
        ("slow", z_score > z_threshold),
        ("fast", z_score < -z_threshold),
    ]
    return monthly.select(
        "facility_id",
        "order_month",
        col("orders").alias("billed_orders"),
        F.round(expm1("observed"), 2).alias("typical_days"),
        F.round(expm1(greatest("expected", lit(0.0))), 2).alias("expected_days"),
        F.round(z_score, 2).alias("z_score"),
        (~is_window_open(last_day("order_month"), report_date)).alias("window_closed"),
        first_matching_label(verdict_rules, "usual").alias("verdict"),
    )


def _aggregate_monthly_latency(first_claims: DataFrame, report_date: date) -> DataFrame:
    """Compute the ``observed`` and follow-up-adjusted ``expected`` mean log latency per facility and month."""
    orders = materialize(
        first_claims.select("facility_id", "order_day", "days_to_claim")
    )
    day_window = Window.orderBy("day_number")
    log_day = log1p("day_number")
    mean, mean_square = (
        try_divide(F.sum(col("share") * value).over(day_window), "claimed_share")
        for value in (log_day, log_day**2)
    )
    follow_up_stats = (
        time_to_claim_curve(orders, report_date)
        .withColumn(
            "share",
            col("claimed_share") - lag("claimed_share", default=0.0).over(day_window),
        )
        .select(
            col("day_number").alias("followed"),
            mean.alias("mean"),
            (mean_square - mean**2).alias("spread"),
        )
    )
    return (
        orders.withColumn(
            "followed",
            least(datediff(lit(report_date), "order_day"), lit(CLAIM_WINDOW_DAYS)),
        )
        .where(
            col("facility_id").isNotNull() & (col("days_to_claim") <= col("followed"))
        )
        .join(follow_up_stats, "followed")
        .groupBy("facility_id", trunc("order_day", "month").alias("order_month"))
        .agg(
            count("*").alias("orders"),
            avg(log1p("days_to_claim")).alias("observed"),
            avg("mean").alias("expected"),
            avg("spread").alias("spread"),
        )
        .withColumn("variance", col("spread") / col("orders") + _MONTHLY_DRIFT**2)
    )


def _fourier_terms() -> tuple[Column, Column]:
    angle = month("order_month") * (2 * math.pi / 12)
    return sin(angle), cos(angle)


def _with_global_seasonality(monthly: DataFrame) -> DataFrame:
    """Add an intercept and annual seasonality to ``expected``, fitted across all facilities by ridge regression."""

    def mean(value: Column) -> Column:
        return F.sum(col("orders") * value) / F.sum("orders")

    def covariance(x: Column, y: Column) -> Column:
        return mean(x * y) - mean(x) * mean(y)

    (sine, cosine), residual = _fourier_terms(), col("observed") - col("expected")
    penalty = _LEVEL_PRIOR_ORDERS / F.sum("orders")
    ss = covariance(sine, sine) + penalty
    cc = covariance(cosine, cosine) + penalty
    sc = covariance(sine, cosine)
    sin_coef = (cc * covariance(sine, residual) - sc * covariance(cosine, residual)) / (
        ss * cc - sc * sc
    )
    cos_coef = (ss * covariance(cosine, residual) - sc * covariance(sine, residual)) / (
        ss * cc - sc * sc
    )
    intercept = mean(residual) - sin_coef * mean(sine) - cos_coef * mean(cosine)
    fit = monthly.agg(
        struct(
            intercept.alias("level"), sin_coef.alias("sine"), cos_coef.alias("cosine")
        )
    ).scalar()
    seasonality = col("fit.level") + col("fit.sine") * sine + col("fit.cosine") * cosine
    return (
        monthly.withColumn("fit", fit)
        .withColumn("expected", col("expected") + seasonality)
        .drop("fit")
    )


def _with_facility_baseline(monthly: DataFrame) -> DataFrame:
    """Add each facility's level and seasonality to ``expected``, and compute ``baseline_variance``.

    The level is a weighted median and the seasonality is fitted to clipped residuals, so that outlier months
    don't distort the baseline.
    """
    window = Window.partitionBy("facility_id")
    order_count = F.sum("orders").over(window)
    residual = col("observed") - col("expected")
    level = (
        percentile(residual, 0.5, col("orders")).over(window)
        * order_count
        / (order_count + _LEVEL_PRIOR_ORDERS)
    )
    clip_limit = 2 * sqrt("variance")
    clipped = least(greatest(residual, -clip_limit), clip_limit)
    seasonality = sum(
        term
        * 2
        * F.sum(col("orders") * clipped * term).over(window)
        / (order_count + _SEASONALITY_PRIOR_ORDERS)
        for term in _fourier_terms()
    )
    return (
        monthly.withColumn("expected", col("expected") + level)
        .withColumn("expected", col("expected") + seasonality)
        .withColumn(
            "baseline_variance", col("spread") / (order_count + _LEVEL_PRIOR_ORDERS)
        )
    )
