"""Merge the billing system's change data capture (CDC) feed into the transactions.

A deleted line is kept as a tombstone with its change sequence number, so that a late-arriving older change
can't restore it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from claimtrail.functions.rates import total
from claimtrail.functions.text import normalize_code
from claimtrail.relational.versions import get_latest_versions, filter_newer_versions
from claimtrail.sources.schemas import FACT_TRANSACTIONS

MERGE_KEY = "transaction_id"

# Supported change types; changes of any other type are ignored.
INSERT, UPDATE, DELETE = "I", "U", "D"

_AMOUNT_TYPES = {
    "line_count": "bigint",
    "total_fee": "decimal(29,4)",
    "net_payments": "decimal(30,2)",
}


def transactions_to_merge_rows(transactions: DataFrame) -> DataFrame:
    """Convert transactions to the initial rows of the merged table, before any changes are applied."""
    return transactions.withColumns(
        {"is_deleted": lit(False), "last_change_seq": lit(None).cast("bigint")}
    )


def changes_to_merge_rows(changes: DataFrame) -> DataFrame:
    """Convert each change to a row of the merged table, representing deletes as tombstones."""
    is_delete = col("change_type") == DELETE
    values = (
        when(~is_delete, col(name)).alias(name)
        for name in FACT_TRANSACTIONS.names
        if name != MERGE_KEY
    )
    return changes.where(col("change_type").isin(INSERT, UPDATE, DELETE)).select(
        MERGE_KEY,
        *values,
        is_delete.alias("is_deleted"),
        col("change_seq").alias("last_change_seq")
    )


def get_latest_changes(merge_rows: DataFrame) -> DataFrame:
    """Return the latest row per transaction from the output of `changes_to_merge_rows`."""
    return get_latest_versions(merge_rows, MERGE_KEY, ["last_change_seq"])


def filter_effective_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Keep the rows from `get_latest_changes` that aren't superseded by a change already in ``target``."""
    return filter_newer_versions(latest_changes, target, MERGE_KEY, ["last_change_seq"])


def select_status_amounts(lines: DataFrame) -> DataFrame:
    """Select each non-deleted line's contribution to the totals for its location and status."""
    status = normalize_code("line_status").alias("line_status")
    line_count = lit(1).alias("line_count")
    return lines.where("NOT is_deleted").select(
        "location_key", status, line_count, "total_fee", "net_payments"
    )


def aggregate_status_totals(amounts: DataFrame) -> DataFrame:
    """Sum `select_status_amounts` rows or previous totals by location and status, dropping groups with no lines."""
    return (
        amounts.groupBy("location_key", "line_status")
        .agg(
            *(
                total(name).cast(data_type).alias(name)
                for name, data_type in _AMOUNT_TYPES.items()
            )
        )
        .where(col("line_count") > 0)
    )


def update_status_totals(
    totals: DataFrame, target: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally update the totals of ``target`` with the ``changes`` from `filter_effective_changes`."""
    old_amounts = select_status_amounts(target.join(changes, MERGE_KEY, "left_semi"))
    retractions = old_amounts.withColumns({name: -col(name) for name in _AMOUNT_TYPES})
    return aggregate_status_totals(
        totals.unionByName(retractions).unionByName(select_status_amounts(changes))
    )
