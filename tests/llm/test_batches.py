import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, repeat

from claimtrail.llm.batches import SLICE_SIZE, add_columns, map_groups, map_slices

USAGE_SCHEMA = "worker long, megabytes long"
STEPS = {
    "slices": lambda df, func: map_slices(df, func, USAGE_SCHEMA),
    "groups": lambda df, func: map_groups(df, ["id"], func, USAGE_SCHEMA),
    "columns": lambda df, func: add_columns(df, func, USAGE_SCHEMA, col("text")),
}


@pytest.mark.parametrize("step", STEPS)
def test_worker_releases_memory_after_step(spark, step):
    def get_rss_mb(pid: int) -> int:
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            >> 20
        )

    def allocate_200_mb(batch: pa.RecordBatch) -> tuple[list[int], list[int]]:
        arrays = [pa.array(np.arange(1 << 17)).cast(pa.float64()) for _ in range(200)]
        peak_mb = get_rss_mb(os.getpid())
        arrays.clear()
        return [os.getpid()], [peak_mb]

    df = spark.range(1, numPartitions=1).withColumn(
        "text", repeat(col("id").cast("string"), SLICE_SIZE)
    )
    (usage,) = STEPS[step](df, allocate_200_mb).select("worker", "megabytes").collect()
    assert get_rss_mb(usage.worker) < usage.megabytes - 150
