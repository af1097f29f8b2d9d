"""Validate the raw order feed and resolve the current version of each order."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullifzero, struct, when

from claimtrail.functions.dates import parse_timestamp_strict, start_of_day
from claimtrail.functions.rules import first_matching_label
from claimtrail.functions.text import normalize_code, to_canonical_value
from claimtrail.operators.constraints import (
    passes_all_rules,
    find_constraint_violations,
    not_null_rules,
)
from claimtrail.relational.lookups import hide_partitioning
from claimtrail.relational.ordering import first_per_key
from claimtrail.relational.versions import get_latest_versions
from claimtrail.sources.storage import materialize

# Values allowed by the staging table, in their canonical spelling.
ORDER_STATUSES = (
    "Placed",
    "Sent_to_Vendor",
    "In_Progress",
    "Delivered",
    "Cancelled",
    "Denied",
)
SUPPLY_TERMS = ("Rental", "Purchase")

REQUIRED_COLUMNS = (
    "order_id",
    "patient_id",
    "mrn",
    "facility_id",
    "provider_id",
    "order_type",
    "dme_category",
    "hcpcs_code",
    "order_date",
    "order_status",
    "quantity",
    "rental_or_purchase",
    "auth_required",
)

# Sort key for the versions of an order; higher values are newer.
VERSION_COLUMNS = ("updated_ts", "record_id")

_INGESTION_METADATA_COLUMNS = ("record_id", "updated_ts", "load_ts", "source_file")


def _build_staging_expressions() -> dict[str, Column]:
    """Map each validated column to its staging expression, which is null for missing or invalid raw values."""
    is_numeric = col("quantity").rlike(r"\A[0-9]{1,9}\z")
    return {
        "order_date": parse_timestamp_strict(col("order_date")),
        "order_status": to_canonical_value("order_status", *ORDER_STATUSES),
        "quantity": when(is_numeric, nullifzero(col("quantity").try_cast("int"))),
        "rental_or_purchase": to_canonical_value("rental_or_purchase", *SUPPLY_TERMS),
    }


def build_validation_rules() -> dict[str, Column]:
    """Map each staging constraint to a condition that is true when a raw record violates it."""
    invalid_value_rules = {
        f"bad_{name}": col(name).isNotNull() & expr.isNull()
        for name, expr in _build_staging_expressions().items()
    }
    return {**not_null_rules(*REQUIRED_COLUMNS), **invalid_value_rules}


def conform_valid_records(feed: DataFrame) -> DataFrame:
    """Conform valid records to the staging schema, keeping duplicates. Needs no shuffle, so it suits streaming."""
    staging_exprs = {
        **_build_staging_expressions(),
        "hcpcs_code": normalize_code("hcpcs_code"),
        "updated_ts": coalesce("updated_ts", "load_ts"),
        "processed": lit(False),
    }
    return (
        feed.where(passes_all_rules(build_validation_rules()))
        .withColumns(staging_exprs)
        .withColumnRenamed("order_date", "order_ts")
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate on ``record_id``. Rows sharing an ID are copies, and using only the ID allows column pruning."""
    return first_per_key(records, ["record_id"], ["load_ts"])


def stage_orders(feed: DataFrame) -> DataFrame:
    """Return deduplicated valid records in the staging schema, keeping all versions of each order."""
    return _deduplicate_records(conform_valid_records(feed))


def get_rejected_records(feed: DataFrame) -> DataFrame:
    """Return deduplicated invalid records in their raw form, with their ``broken_rules``."""
    return _deduplicate_records(
        find_constraint_violations(feed, build_validation_rules())
    )


def current_orders(feed: DataFrame) -> DataFrame:
    """Return the latest valid record for each order, even if records arrive out of order."""
    return get_latest_versions(conform_valid_records(feed), "order_id", VERSION_COLUMNS)


def get_all_feed_orders(feed: DataFrame) -> DataFrame:
    """Return every order ID with its current patient, facility and code, or nulls if it has no valid record."""
    is_valid = passes_all_rules(build_validation_rules())
    attributes = {
        "patient_id": col("patient_id"),
        "facility_id": col("facility_id"),
        "hcpcs_code": normalize_code("hcpcs_code"),
    }
    versions = feed.dropna(subset="order_id").select(
        "order_id",
        *(when(is_valid, expr).alias(name) for name, expr in attributes.items()),
        when(is_valid, coalesce("updated_ts", "load_ts")).alias("updated_ts"),
        "record_id",
    )
    return get_latest_versions(versions, "order_id", VERSION_COLUMNS).drop(
        *VERSION_COLUMNS
    )


def get_orders_loaded_since(feed: DataFrame, since: date) -> DataFrame:
    """Return orders whose current record was loaded on or after ``since``.

    Only orders with newly loaded records are resolved, so a daily run avoids sorting the whole feed.
    """
    is_new = col("load_ts") >= start_of_day(since)
    affected_order_ids = materialize(feed.where(is_new).select("order_id").distinct())
    return current_orders(
        hide_partitioning(feed.join(affected_order_ids, "order_id", "left_semi"))
    ).where(is_new)


def order_changes(new_snapshot: DataFrame, old_snapshot: DataFrame) -> DataFrame:
    """Label each order in the new snapshot as inserted, unchanged, resent (same content) or updated since the old."""
    content = struct(
        *(
            name
            for name in new_snapshot.columns
            if name not in _INGESTION_METADATA_COLUMNS
        )
    ).alias("content")
    compare_columns = ["order_id", "record_id", "order_status", content]
    previous = old_snapshot.select(*compare_columns).toDF(
        "order_id", "previous_record_id", "previous_status", "previous_content"
    )
    action_rules = [
        ("inserted", col("previous_record_id").isNull()),
        ("unchanged", col("previous_record_id") == col("record_id")),
        ("resent", col("previous_content") == col("content")),
    ]
    return (
        new_snapshot.select(*compare_columns)
        .join(previous, "order_id", "left")
        .withColumn("action", first_matching_label(action_rules, "updated"))
        .select(
            "order_id",
            "action",
            "record_id",
            "order_status",
            "previous_record_id",
            "previous_status",
        )
    )
