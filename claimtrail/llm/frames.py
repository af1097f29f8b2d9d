"""Helpers for document DataFrames that may have arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return documents.select(col("doc_id").cast("long").alias("doc_id"), text_column())


def text_column() -> Column:
    """Return ``text`` cast to string, so that even an all-null column has the right type."""
    return col("text").cast("string").alias("text")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def left_join_as_struct(
    df: DataFrame, table: DataFrame, join_key: Column
) -> tuple[DataFrame, str]:
    """Left join ``table`` as a struct column, matching ``join_key`` to its first column. Unmatched rows get null.

    Returns the joined DataFrame and the struct column's name, which does not collide with any column of ``df``.
    The table is much narrower than ``df`` but grows with it, so this uses a shuffle hash join instead of a broadcast.
    """
    struct_col = make_unique_column_name(df)
    struct_df = table.select(struct("*").alias(struct_col)).hint("shuffle_hash")
    return (
        df.join(struct_df, join_key == col(struct_col)[table.columns[0]], "left"),
        struct_col,
    )


def make_unique_column_name(df: DataFrame) -> str:
    """Return a column name that is longer than every existing one in ``df``, and therefore unique."""
    return "working".ljust(max(map(len, df.columns)) + 1, "_")
