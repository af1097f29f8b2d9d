"""A salted many-to-many join for results that need every matching pair.

Adaptive query execution detects skew by input size. A key with a few thousand rows on each side looks small
by that measure, yet produces millions of pairs in one task. Here such keys are salted on both sides: their
cross product is split into square tiles, and the number of tasks is derived from the number of pairs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from claimtrail.sources.storage import materialize, materialize_concurrently

_MAX_TASKS = 100_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skew_threshold: int = 50,
    tile_rows: int = 1000,
) -> DataFrame:
    """Inner join on ``keys``, salting every key that has more than ``skew_threshold`` left rows.

    Only the left side is scanned to detect skew, so it should be the cheaper one. The right side is read once.
    """
    keys = list(keys)
    skewed_keys = materialize(
        left.groupBy(*keys).count().where(col("count") > skew_threshold).dropna()
    )
    if skewed_keys.isEmpty():
        return left.join(right, keys)
    skew_flags = skewed_keys.select(*keys, lit(True).alias("is_busy"))
    salt = when(col("is_busy"), monotonically_increasing_id())
    sides = materialize_concurrently(
        *(
            side.join(skew_flags, keys, "left").withColumn("salt", salt).drop("is_busy")
            for side in (left, right)
        )
    )
    regular_left, regular_right = (
        side.where(col("salt").isNull()).drop("salt") for side in sides
    )
    skewed_left, skewed_right = (side.where(col("salt").isNotNull()) for side in sides)
    return regular_left.join(regular_right, keys).unionByName(
        _tiled_join(skewed_left, skewed_right, keys, tile_rows)
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Hash each row to a bucket and replicate it across the other side's buckets, so each pair joins exactly once."""
    left_sizes = left.groupBy(*keys).agg(count("*").alias("left_size"))
    sizes = materialize(
        left_sizes.join(right.groupBy(*keys).agg(count("*").alias("right_size")), keys)
    )
    (num_pairs,) = sizes.agg(
        F.sum(col("left_size").cast("double") * col("right_size"))
    ).first()
    num_partitions = min(math.ceil((num_pairs or 1) / tile_rows**2), _MAX_TASKS)
    tile_keys = [*keys, "left_band", "right_band"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            ceil(col(f"{side}_size") / tile_rows) for side in (this_side, other_side)
        )
        return (
            df.join(sizes, keys)
            .withColumn(f"{this_side}_band", pmod(xxhash64("salt"), num_buckets))
            .withColumn(
                f"{other_side}_band", explode(sequence(lit(0), num_other_buckets - 1))
            )
            .drop("salt", "left_size", "right_size")
            .repartition(num_partitions, *tile_keys)
        )

    joined = (
        assign_tiles(left, "left", "right")
        .hint("merge")
        .join(assign_tiles(right, "right", "left"), tile_keys)
    )
    return joined.drop("left_band", "right_band")
