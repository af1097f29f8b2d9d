"""Many-to-one joins.

These joins use no broadcast hint: Spark broadcasts a side after checking its size, and otherwise shuffles
both sides and lets adaptive query execution (AQE) split skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_MAX_COALESCE_PARTITIONS = 1 << 24


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning of ``df`` from the planner without merging or shuffling partitions.

    AQE splits a skewed join key only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. Grouping by the join key immediately before or after the join would
    skip a shuffle, leaving the skewed key in a single task.
    """
    return df.coalesce(_MAX_COALESCE_PARTITIONS)


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a lookup ``table`` already reduced to one row per key."""
    return df.join(hide_partitioning(table), list(keys), how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys exist in ``right``. Either side may be skewed."""
    return join_lookup(left, right.select(*keys).distinct(), keys, "left_semi")


def with_membership_flag(
    df: DataFrame, output_column: str, value: Column, members: DataFrame
) -> DataFrame:
    """Add ``output_column``, flagging whether ``value`` is in the single-column ``members`` (false for null)."""
    distinct_members = hide_partitioning(members.toDF("member").distinct())
    joined = df.join(distinct_members, value == col("member"), "left")
    return joined.withColumn(output_column, col("member").isNotNull()).drop("member")


def stacked(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
