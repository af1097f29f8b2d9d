"""Row-level constraint validation and referential integrity checks.

Each rule is a condition that is true when a row violates it. As with a SQL check constraint, a condition
that evaluates to null is not a violation; only `not_null_rules` catches nulls.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from claimtrail.functions.rates import total
from claimtrail.functions.rules import any_of, explode_rows, broken_rules, null_as_false
from claimtrail.relational.lookups import stacked


def not_null_rules(*columns: str) -> dict[str, Column]:
    """Build a not-null rule named ``missing_<column>`` for each column."""
    return {f"missing_{column}": col(column).isNull() for column in columns}


def passes_all_rules(rules: Mapping[str, Column]) -> Column:
    """Return a condition that is true when a row violates none of the rules."""
    return ~any_of(map(null_as_false, rules.values()))


def find_constraint_violations(
    rows: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return the rows that violate any rule, with the sorted names of the violated rules in ``broken_rules``."""
    return rows.where(any_of(rules.values())).withColumn(
        "broken_rules", broken_rules(rules)
    )


def count_foreign_key_violations(
    table_name: str, rows: DataFrame, **parent_tables: DataFrame
) -> DataFrame:
    """Count the null and orphaned rows for each foreign key column.

    Each keyword names a column present in both ``rows`` and the given parent table. ``rows`` is scanned once
    and aggregated to a count per key before it is joined to the parent tables.
    """
    parent_keys = stacked(
        parent.select(
            lit(column).alias("reference"),
            col(column).alias("key"),
            lit(True).alias("known"),
        )
        for column, parent in parent_tables.items()
    )

    def build_column_metrics(column: str) -> dict[str, Column | str]:
        matches_column = col("reference") == column
        is_orphan = matches_column & col("key").isNotNull() & col("known").isNull()
        return {
            "table_name": table_name,
            "column_name": column,
            "total_rows": total("count", where=matches_column),
            "null_rows": total("count", where=matches_column & col("key").isNull()),
            "orphan_rows": total("count", where=is_orphan),
            "orphan_keys": count_if(is_orphan),
        }

    return (
        rows.unpivot([], list(parent_tables), "reference", "key")
        .groupBy("reference", "key")
        .count()
        .join(parent_keys, ["reference", "key"], "left")
        .agg(explode_rows(map(build_column_metrics, parent_tables)))
    )


def profile_nulls(view_name: str, rows: DataFrame) -> DataFrame:
    """Compute the row count and null count for each column in a single pass."""
    row_count = count("*")
    return rows.agg(
        explode_rows(
            {
                "view_name": view_name,
                "column_name": column,
                "row_count": row_count,
                "null_count": row_count - count(column),
            }
            for column in rows.columns
        )
    )
