from decimal import Decimal

from pyspark.sql.functions import array, col, explode, lit

from claimtrail.functions import dates, rates, text
from tests.support import day, moment


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.range(1).select(
        explode(array(*(lit(value).cast(data_type) for value in values))).alias("v")
    )
    return [row[0] for row in df.select(column_fn(col("v"))).collect()]


def test_parse_date_prefix_accepts_only_valid_iso_dates(spark):
    valid_values = ["2024-02-29", "2024-02-29 10:00:00", "2024-02-29T23:00:00-05:00"]
    invalid_values = [
        "2025",
        "2025-02-30",
        "2025-1-2 8",
        "01/02/2025",
        " 2025-01-02",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate(spark, dates.parse_date_prefix, valid_values + invalid_values)
        == [day("2024-02-29")] * 3 + [None] * 8
    )


def test_parse_timestamp_strict_preserves_time_in_dst_gap(spark):
    values = [
        "2025-03-09 02:30:00",
        "2025-03-09 02:30",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:00\n",
    ]
    assert evaluate(spark, dates.parse_timestamp_strict, values) == [
        moment("2025-03-09 02:30"),
        None,
        None,
        None,
    ]


def test_seconds_between_ignores_dst_and_keeps_fractional_seconds(spark):
    start = dates.start_of_day(day("2025-03-09"))
    ends = ["2025-03-10 00:00:00.25", "2025-03-08 23:59:59.5"]
    seconds = evaluate(
        spark, lambda end: dates.seconds_between(start, end), ends, "timestamp_ntz"
    )
    assert seconds == [Decimal("86400.25"), Decimal("-0.5")]


def test_subtract_months_clamps_to_month_end():
    assert dates.subtract_months(day("2025-08-31"), 18) == day("2024-02-29")
    assert dates.lookback_start(day("2025-08-19"), 12) == day("2024-08-20")
    assert dates.month_starts(day("2025-01-31"), 1) == [
        day("2024-12-01"),
        day("2025-01-01"),
    ]


def test_percent_rounds_half_up_and_returns_null_for_zero_denominator(spark):
    assert evaluate(
        spark, lambda total: rates.percent(lit(201), total), [20_000, 0], "bigint"
    ) == [1.01, None]


def test_percent_does_not_overflow_on_large_counts(spark):
    assert evaluate(
        spark,
        lambda total: rates.percent(lit(3 * 10**18), total),
        [9 * 10**18],
        "bigint",
    ) == [33.33]


def test_text_normalization(spark):
    assert evaluate(spark, text.normalize_code, [" é-1 ", None]) == [" É-1", None]
    assert evaluate(spark, text.normalize_name, [" é-1 "]) == ["É-1"]
    assert evaluate(spark, text.normalize_identifier, [" é- 1 "]) == ["É1"]
    assert evaluate(
        spark, lambda mrn: text.link_key(lit("va "), mrn), ["m1 ", None]
    ) == ["VA _M1", None]
