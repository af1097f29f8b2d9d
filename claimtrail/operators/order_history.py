"""Migrate equipment orders from the order log into a history table with typed dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from claimtrail.operators.extracts import get_equipment_orders, parse_equipment_orders


def get_history_rows(
    order_log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return distinct equipment order rows in an inclusive date range, with ``order_day`` and ``order_month``."""
    filtered_log = order_log.where(
        col("order_date") < (end_date + timedelta(days=1)).isoformat()
    )
    return (
        get_equipment_orders(filtered_log, start_date)
        .distinct()
        .withColumn("order_month", trunc("order_day", "month"))
    )


def find_undated_orders(order_log: DataFrame) -> DataFrame:
    """Return distinct equipment order rows with missing or unparseable dates, which all reports exclude."""
    return (
        parse_equipment_orders(order_log)
        .where(col("order_day").isNull())
        .drop("order_day")
        .distinct()
    )


def reconcile_history(history: DataFrame, undated_orders: DataFrame) -> DataFrame:
    """Return row, order and patient counts and the date range per month, grouping undated rows under a null month."""
    return (
        history.unionByName(undated_orders, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_number").alias("order_count"),
            count_distinct("patient_id").alias("patient_count"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
        )
    )
