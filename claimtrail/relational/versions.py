"""Deduplication and upserts for versioned rows, keeping the highest version per key.

Precedence depends on version rather than arrival time, so duplicates, replays and late-arriving data are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from claimtrail.relational.ordering import first_per_key


def get_latest_versions(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``version_columns``."""
    return first_per_key(df, [key], [desc(name) for name in version_columns])


def filter_newer_versions(
    updates: DataFrame, target: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the ``updates`` that are newer than their ``target`` row or have no match in ``target``.

    ``updates`` must have one row per key. A null in a target version is treated as older than any value.
    """
    target_versions = target.select(key, struct(*version_columns).alias("held_version"))
    return (
        updates.join(target_versions, key, "left")
        .where(
            col("held_version").isNull()
            | (struct(*version_columns) > col("held_version"))
        )
        .select(*updates.columns)
    )


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with ``updates`` upserted by ``key``."""
    return (
        target.join(updates, key, "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )
