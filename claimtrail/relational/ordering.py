"""Skew-tolerant window operations: first row per key, row numbers, lag and percentiles.

A plain window sorts an entire group in one task. Here rows are range-partitioned into evenly sized slices,
so a large group spans many slices. Each slice is processed independently and then adjusted by a carryover
from the preceding slices. Only one group can cross each slice boundary, so there is at most one carryover
row per shuffle partition, which makes the carryovers safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from claimtrail.functions.rules import any_of
from claimtrail.sources.storage import materialize

SLICE_COLUMN = "sort_slice"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order, treating null as a regular key value.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits only one
    row per key. Unlike a ``max_by`` over whole rows, it also allows column pruning in the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .where("place_in_key = 1")
        .drop("place_in_key")
    )


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add slice IDs. Boundaries are sampled, so the IDs are materialized for stability."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def _with_slice_carryover(
    sliced: DataFrame, per_slice: DataFrame, keys: Sequence[str], carry: Column
) -> DataFrame:
    """Add ``carry``, an expression over ``per_slice`` that is null in the first slice of each group."""
    key = struct(*keys)
    carryovers = per_slice.select(
        SLICE_COLUMN, key.alias("carried_group"), carry.alias("carry")
    ).dropna(subset="carry")
    return (
        sliced.join(broadcast(carryovers), SLICE_COLUMN, "left")
        .withColumn("carry", when(key == col("carried_group"), col("carry")))
        .drop("carried_group")
    )


def with_row_number(
    df: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the column ``name``, holding the 1-based row number within each key in the given order."""
    sliced = assign_range_slices(df, keys, order_by)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = sliced.withColumn(
        name,
        F.row_number().over(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)),
    )
    slice_counts = sliced.groupBy(*keys, SLICE_COLUMN).count()
    return (
        _with_slice_carryover(
            numbered, slice_counts, keys, F.sum("count").over(preceding_slices)
        )
        .withColumn(name, col(name) + coalesce("carry", lit(0)))
        .drop(SLICE_COLUMN, "carry")
    )


def with_previous_row(
    sliced: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Set ``previous`` to a struct of ``columns`` from the key's preceding row, or null for its first row.

    ``sliced`` comes from `assign_range_slices` and may have been filtered since. ``columns`` must start with
    the sort columns used to slice it.
    """
    row = struct(*columns)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*columns)
    last_rows = sliced.groupBy(*keys, SLICE_COLUMN).agg(F.max(row).alias("last_row"))
    carry = lag("last_row").over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    return (
        _with_slice_carryover(
            sliced.withColumn("previous", lag(row).over(slice_window)),
            last_rows,
            keys,
            carry,
        )
        .withColumn("previous", coalesce("previous", "carry"))
        .drop("carry")
    )


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], column: str, **percentiles: float
) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact, interpolated percentiles of a continuous column per key.

    Each percentile is given as a fraction and named by its keyword. Spark's exact percentile would collect all
    distinct values of a group in one task; this selects the two values around each percentile by row number.
    """
    values = materialize(df.select(*keys, column).dropna(subset=column))
    summaries = materialize(
        values.groupBy(*keys).agg(count("*").alias("count"), avg(column).alias("mean"))
    )
    index = col("place") - 1
    positions = {
        name: (col("count") - 1) * fraction for name, fraction in percentiles.items()
    }

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(index == round_fn(position), col(column)))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    group_key = struct(*keys).alias("group")
    return (
        with_row_number(values, "place", keys, [column])
        .select(group_key, column, "place")
        .join(summaries.select(group_key, "*"), "group")
        .where(any_of(F.abs(index - position) < 1 for position in positions.values()))
        .groupBy(*summaries.columns)
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )
