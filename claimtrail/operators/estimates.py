"""Approximate dashboard metrics computed with mergeable sketches, whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from claimtrail.functions.dates import start_of_day, seconds_between
from claimtrail.functions.statuses import is_charge
from claimtrail.functions.text import normalize_code


def estimate_distinct_patients_by_code(
    lines: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Return exact line counts and approximate distinct patients per code, by service month and for ``all`` months.

    The standard error is about ``1.04 / sqrt(2 ** precision_bits)``, or 1.1% by default. The monthly
    HyperLogLog sketches are merged for the overall estimate, so the input is scanned only once.
    """
    approx_patients = hll_sketch_estimate(hll_union_agg("patients"))
    return (
        lines.dropna(subset=["patient_key", "service_date"])
        .groupBy("procedure_code", trunc("service_date", "month").alias("month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("patient_key", precision_bits).alias("patients"),
        )
        .withColumn(
            "service_month", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy(
            normalize_code("procedure_code").alias("procedure_code"), "service_month"
        )
        .agg(
            F.sum("lines").alias("line_count"), approx_patients.alias("approx_patients")
        )
    )


def estimate_billing_lag_percentiles(
    transactions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Return approximate billing lag percentiles per location, in seconds from start of service day to posting.

    The rank error of each percentile is at most ``1 / accuracy`` of the location's charge count.
    """
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p95_seconds": 0.95}
    lag = floor(
        seconds_between(start_of_day(col("service_date")), col("posted_ts"))
    ).cast("bigint")
    estimates = percentile_approx("lag", list(percentiles.values()), accuracy)
    return (
        transactions.where(is_charge())
        .dropna(subset=["service_date", "posted_ts"])
        .select("location_key", lag.alias("lag"))
        .groupBy("location_key")
        .agg(
            count("*").alias("line_count"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles))
        )
    )
