"""Helpers for running NumPy code on executors, using size-limited Arrow batches to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtrail.llm.frames import make_unique_column_name
from claimtrail.llm.ragged import lengths_to_offsets, run_offsets
from claimtrail.shipping import ship_package

SLICE_SIZE = 1 << 20
SLICE_ROWS = 1 << 11

Columns = Iterable[object]
T = TypeVar("T")

_PARTIAL_AGG_ROWS = 1 << 19


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `SLICE_ROWS` rows and `SLICE_SIZE` bytes or elements in ``size_col``.

    A slice may exceed `SLICE_SIZE` by up to one row.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[size_col].type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(
            length_fn(batch[size_col]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            run_offsets(row_offsets // SLICE_SIZE, np.arange(len(batch)) // SLICE_ROWS)
        ):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Reused workers otherwise retain allocations from earlier stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_and_release_memory(results: Iterable[T]) -> Iterator[T]:
    yield from results
    release_memory()


def make_batch_factory(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a record batch from arrays or lists given in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def make_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return make_batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches and build a DataFrame from the columns it yields."""
    ship_package(df.sparkSession)
    make_batch = make_batch_factory(schema)
    return df.mapInArrow(
        lambda batches: _iter_and_release_memory(map(make_batch, func(batches))), schema
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and build a DataFrame from the columns it returns."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, size_col)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and build a DataFrame from the columns it returns.

    Each group is loaded into memory, so the caller must bound the group size.
    """
    ship_package(df.sparkSession)
    make_batch = make_batch_factory(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = make_batch(func(pa.concat_batches(group.to_batches())))
        if group.nbytes >= SLICE_SIZE:
            release_memory()
        return pa.Table.from_batches([result])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def add_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *input_cols: Column,
) -> DataFrame:
    """Apply ``func`` to slices of ``input_cols`` and add the columns it returns.

    The first input determines the slice size, so it should be the largest. Columns that are not inputs never
    leave the JVM. Existing columns with the same name as an output are overwritten.
    """
    ship_package(df.sparkSession)
    make_batch = make_batch_factory(schema)
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, structs):
            for batch_slice in slice_batches([batch], batch.column_names[0]):
                yield make_batch(func(batch_slice)).to_struct_array()
        release_memory()

    struct_col = make_unique_column_name(df)
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on one of the new columns.
    result_df = df.withColumn(
        struct_col, compute_columns.asNondeterministic()(struct(*input_cols))
    )
    return result_df.withColumns(
        {field: col(struct_col)[field] for field in output_schema.names}
    ).drop(struct_col)


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Columns],
    schema: str,
    least: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ``count`` of every key that ``extract_keys`` returns for the slices of ``df``.

    Columns listed in ``least`` are excluded from the grouping key and aggregated with ``min``. Each task
    pre-aggregates its keys in bounded memory before returning them to Spark, so a hot key produces few rows.
    """
    make_batch = make_batch_factory(schema)
    keys = [name for name in StructType.fromDDL(schema).names if name not in least]

    def aggregate(table: pa.Table, count_agg: tuple[str | list[str], str]) -> pa.Table:
        totals = table.group_by(keys, use_threads=False).aggregate(
            [*((name, "min") for name in least), count_agg]
        )
        return totals.rename_columns([*keys, *least, "count"])

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        partials = []
        for batch in slice_batches(batches):
            partials.append(
                aggregate(
                    pa.Table.from_batches([make_batch(extract_keys(batch))]),
                    ([], "count_all"),
                )
            )
            if sum(map(len, partials)) >= _PARTIAL_AGG_ROWS:
                yield aggregate(pa.concat_tables(partials), ("count", "sum"))
                partials = []
        if partials:
            yield aggregate(pa.concat_tables(partials), ("count", "sum"))

    def iter_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            batch.columns
            for table in pre_aggregate(batches)
            for batch in table.to_batches()
        )

    grouped = map_partitions(df, iter_partial_counts, f"{schema}, count long").groupBy(
        *keys
    )
    return grouped.agg(
        *(F.min(name).alias(name) for name in least), F.sum("count").alias("count")
    )
