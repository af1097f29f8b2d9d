"""Automatic corrections for feed records that failed validation, limited to fixes that need no manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from claimtrail.functions.dates import parse_timestamp_strict
from claimtrail.functions.rules import broken_rules, first_matching_label
from claimtrail.functions.text import is_one_of
from claimtrail.operators.feed import (
    VERSION_COLUMNS,
    conform_valid_records,
    build_validation_rules,
)
from claimtrail.relational.versions import get_latest_versions, filter_newer_versions
from claimtrail.sources.schemas import ORDER_FEED

# Maps each canonical status to the synonym that some senders use for it.
STATUS_SYNONYMS = {"Sent_to_Vendor": "Sent", "Delivered": "Fulfilled"}

# Columns that can be backfilled from the current version of the order.
BACKFILL_COLUMNS = (
    "patient_id",
    "mrn",
    "facility_id",
    "provider_id",
    "order_type",
    "dme_category",
    "hcpcs_code",
)
BACKFILL_SOURCE_COLUMNS = ("order_id", *BACKFILL_COLUMNS, *VERSION_COLUMNS)


def _build_correction_expressions() -> dict[str, Column]:
    iso_date = regexp_replace(
        "order_date", r"\A(\d{2})/(\d{2})/(\d{4})\z", "$3-$1-$2 00:00:00"
    )
    status = first_matching_label(
        (canonical, is_one_of("order_status", synonym))
        for canonical, synonym in STATUS_SYNONYMS.items()
    )
    return {
        "order_date": when(
            parse_timestamp_strict(iso_date).isNotNull(), iso_date
        ).otherwise(col("order_date")),
        "order_status": coalesce(status, "order_status"),
        **{name: coalesce(name, col("supplied")[name]) for name in BACKFILL_COLUMNS},
    }


def apply_corrections(rejected: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Correct rejected records, listing the changes in ``corrections`` and unresolved violations in ``remaining_rules``.

    MM/dd/yyyy dates are converted to midnight timestamps, status synonyms are normalized, and a missing patient,
    facility, provider or product is backfilled from the current version of the order.
    """
    expressions = _build_correction_expressions()

    def build_log_entry(name: str, value: Column) -> Column:
        old = col(name).cast("string").alias("old_value")
        new = value.cast("string").alias("new_value")
        return when(
            ~value.eqNullSafe(col(name)),
            struct(lit(name).alias("column_name"), old, new),
        )

    backfill_lookup = current_orders.select(
        "order_id", struct(*BACKFILL_COLUMNS).alias("supplied")
    )
    return (
        rejected.join(backfill_lookup, "order_id", "left")
        .withColumns(
            {
                **expressions,
                "corrections": array_compact(
                    array(*map(build_log_entry, expressions, expressions.values()))
                ),
            }
        )
        .select(
            *rejected.columns,
            "corrections",
            broken_rules(build_validation_rules()).alias("remaining_rules")
        )
    )


def build_correction_log(corrected: DataFrame) -> DataFrame:
    """Return one row per changed value, with its ``record_id``, ``column_name``, ``old_value`` and ``new_value``."""
    return corrected.select("record_id", inline("corrections"))


def filter_repaired_records(corrected: DataFrame) -> DataFrame:
    """Return the records from `apply_corrections` that now pass validation, in the feed schema."""
    return corrected.where(array_size("remaining_rules") == 0).select(*ORDER_FEED.names)


def filter_held_records(corrected: DataFrame) -> DataFrame:
    """Return the records from `apply_corrections` that still fail validation, with their violations in ``broken_rules``."""
    invalid_records = corrected.where(array_size("remaining_rules") > 0)
    return invalid_records.select(
        *ORDER_FEED.names, col("remaining_rules").alias("broken_rules")
    )


def classify_correction_outcomes(
    corrected: DataFrame, current_orders: DataFrame
) -> DataFrame:
    """Label each corrected record ``held`` (still invalid), ``current`` (latest version of its order) or ``superseded``."""
    repaired = conform_valid_records(filter_repaired_records(corrected))
    latest_versions = get_latest_versions(repaired, "order_id", VERSION_COLUMNS)
    newer_versions = filter_newer_versions(
        latest_versions, current_orders, "order_id", VERSION_COLUMNS
    )
    outcome_rules = [
        ("held", array_size("remaining_rules") > 0),
        ("current", col("wins")),
    ]
    return (
        corrected.select("record_id", "order_id", "broken_rules", "remaining_rules")
        .join(
            repaired.select("record_id", "order_ts", "order_status"),
            "record_id",
            "left",
        )
        .join(
            newer_versions.select("record_id", lit(True).alias("wins")),
            "record_id",
            "left",
        )
        .withColumn("outcome", first_matching_label(outcome_rules, "superseded"))
        .drop("wins")
    )
