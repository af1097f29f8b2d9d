"""Streaming order feed jobs: current orders, overdue orders and daily data quality metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from claimtrail.operators import feed, lifecycle, quality
from claimtrail.relational.versions import get_latest_versions, filter_newer_versions
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs, StoredTable
from claimtrail.sources.storage import materialize, run_concurrently
from claimtrail.streaming.runner import run_stream


def filter_newer_orders(table: StoredTable, records: DataFrame) -> DataFrame:
    """Return the batch's latest conformed record per order, unless ``table`` has the same or a newer version."""
    latest_versions = get_latest_versions(records, "order_id", feed.VERSION_COLUMNS)
    if not table.exists():
        return latest_versions
    latest_versions = materialize(latest_versions)
    return filter_newer_versions(
        latest_versions,
        table.matching(latest_versions, ["order_id"]),
        "order_id",
        feed.VERSION_COLUMNS,
    )


def append_new_records(table: StoredTable, records: DataFrame) -> DataFrame:
    """Append the records whose IDs aren't stored yet and return the table. ``records`` is evaluated only once."""
    return table.append(
        table.missing(materialize(records), ["record_id"])
        if table.exists()
        else records
    )


def incremental_order_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Upsert incoming feed records into ``current_orders`` and write invalid records to ``order_quarantine``."""
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    orders = outputs.table("current_orders")
    quarantine = outputs.table("order_quarantine")

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: orders.upsert(
                filter_newer_orders(orders, feed.conform_valid_records(records)),
                ["order_id"],
            ),
            partial(append_new_records, quarantine, feed.get_rejected_records(records)),
        )

    stream = sources.stream("order_feed", files_per_batch)
    return run_stream(
        sources, stream, process_batch, outputs, "current_orders", poll_interval
    )


def streaming_overdue_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ``overdue_orders``, the open orders past their expected delivery time, as feed files arrive.

    The as-of time is the latest ``load_ts`` seen, so replays are deterministic. Closed orders are retained in
    ``order_deadlines`` so that a late-arriving older version can't reopen them. The result is derived from
    ``open_orders``, which holds only the orders that can still become overdue.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    deadlines, open_orders, overdue_orders = map(
        outputs.table, ("order_deadlines", "open_orders", "overdue_orders")
    )

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        order_versions = feed.conform_valid_records(records).select(
            *lifecycle.OVERDUE_COLUMNS, *feed.VERSION_COLUMNS
        )
        max_load_ts = greatest(
            F.max("load_ts"), lit(overdue_orders.note("clock")).cast("timestamp_ntz")
        ).cast("string")
        newer_versions, (as_of_ts,) = run_concurrently(
            spark,
            lambda: materialize(filter_newer_orders(deadlines, order_versions)),
            records.agg(max_load_ts).first,
        )
        # Upsert the open orders first, while these versions are still newer than those in order_deadlines.
        open_df = open_orders.upsert(
            newer_versions.withColumn("is_open", lifecycle.is_awaiting_delivery()),
            ["order_id"],
            "is_open",
        )
        overdue_df = lifecycle.overdue_orders(
            open_df, lit(as_of_ts).cast("timestamp_ntz")
        )
        run_concurrently(
            spark,
            partial(deadlines.upsert, newer_versions, ["order_id"]),
            partial(overdue_orders.replace, overdue_df, clock=as_of_ts),
        )

    # Spark can't prune columns through foreachBatch, so exclude the large text columns here.
    required_columns = {
        *feed.REQUIRED_COLUMNS,
        *feed.VERSION_COLUMNS,
        *lifecycle.OVERDUE_COLUMNS,
        "load_ts",
    }
    stream = sources.stream("order_feed", files_per_batch).select(
        *sorted(required_columns)
    )
    return run_stream(
        sources, stream, process_batch, outputs, "overdue_orders", poll_interval
    )


def streaming_quality_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain ``load_day_metrics``, the patient, facility and code match rates per load day.

    Each valid record is checked once, on arrival, and the results are stored in ``checked_records``. Each batch
    then re-aggregates only the affected range of load days.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    checked_records = outputs.table("checked_records")
    metrics = outputs.table("load_day_metrics")

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        check_results = quality.with_mapping_checks(records, sources).select(
            "record_id", "load_day", *quality.METRIC_NAMES
        )
        all_check_results, (min_load_day, max_load_day) = run_concurrently(
            spark,
            partial(append_new_records, checked_records, check_results.distinct()),
            records.agg(
                F.min("load_day").cast("string"), F.max("load_day").cast("string")
            ).first,
        )
        in_affected_range = col("load_day").between(min_load_day, max_load_day)
        metrics.replace_where(
            quality.load_day_metrics(all_check_results.where(in_affected_range)),
            in_affected_range,
        )

    stream = feed.conform_valid_records(
        sources.stream("order_feed", files_per_batch)
    ).select(
        "record_id",
        "patient_id",
        "facility_id",
        "hcpcs_code",
        col("load_ts").cast("date").alias("load_day"),
    )
    return run_stream(
        sources, stream, process_batch, outputs, "load_day_metrics", poll_interval
    )
