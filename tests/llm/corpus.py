"""Helpers for building small test corpora. All texts here are synthetic, including the low-quality ones."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖ İ ß 😀   no break   \x00 \x1c 日本語　テスト",
    "it's  they'll <|endoftext|> 'tis\n\n<|endoftext|><|endoftext|>  12,5%",
    "same line\nsame line\n \n \nsame line\r\n",
    "x" * 70_000,
    "la " * 3_000,
]

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "working",
    "start",
    "end",
    "spans",
    "site",
    "line",
    "lines",
    "page",
    "place",
    "places",
    "pool",
    "row",
    "count",
    "word",
    "node",
    "bucket",
    "document",
    "label",
    "with.dot",
)


def generate_text(seed: int, words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with three partitions and an extra column for each of `CONFLICTING_COLUMNS`."""
    return add_conflicting_columns(
        create_df(spark, list(rows), "doc_id long, text string").repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def run_sql(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).fetchall()
