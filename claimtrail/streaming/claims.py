"""Streaming billing jobs: totals per claim status, and matches between orders and claim lines."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimtrail.defaults import CLAIM_WINDOW_DAYS, REPORT_DATE
from claimtrail.operators import changes, extracts
from claimtrail.operators.claim_windows import range_join_lines
from claimtrail.relational.lookups import semi_join
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.storage import (
    materialize,
    materialize_concurrently,
    run_concurrently,
)
from claimtrail.streaming.runner import run_stream

_STATUS_COLUMNS = (
    "transaction_id",
    "location_key",
    "line_status",
    "total_fee",
    "net_payments",
    "is_deleted",
    "last_change_seq",
)
_ORDER_COLUMNS = ("order_number", "order_day", "link_key")
_LINE_COLUMNS = ("transaction_id", "service_date", "link_key")
_MATCH_COLUMNS = (
    "order_number",
    "order_day",
    "transaction_id",
    "link_key",
    "service_date",
    "days_to_claim",
)


def streaming_claim_status_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain ``claim_status_totals``, the line counts and amounts per location and status.

    ``claim_line_states`` stores each line's latest contribution, including tombstones. Each batch subtracts
    the old amounts of its changed lines and adds the new ones, without re-aggregating the other lines.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    states = outputs.table("claim_line_states")
    totals = outputs.table("claim_status_totals")
    if not totals.exists():
        initial_states = states.replace(
            changes.transactions_to_merge_rows(sources.fact_transactions).select(
                *_STATUS_COLUMNS
            )
        )
        totals.replace(
            changes.aggregate_status_totals(
                changes.select_status_amounts(initial_states)
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_changes = materialize(changes.get_latest_changes(batch_df))
        stored_states = materialize(
            states.matching(latest_changes, [changes.MERGE_KEY])
        )
        effective_changes = changes.filter_effective_changes(
            stored_states, latest_changes
        )
        # Write the totals first, since they need the old states. The stored batch ID prevents double counting on replay.
        if totals.note("batch") != batch_id:
            totals.replace(
                changes.update_status_totals(
                    totals.read(), stored_states, effective_changes
                ),
                batch=batch_id,
            )
        states.upsert(effective_changes, [changes.MERGE_KEY])

    stream = changes.changes_to_merge_rows(
        sources.stream("transaction_changes", files_per_batch)
    ).select(*_STATUS_COLUMNS)
    return run_stream(
        sources, stream, process_batch, outputs, "claim_status_totals", poll_interval
    )


def _read_order_and_claim_stream(
    sources: Sources, report_date: date, files_per_batch: int | None
) -> DataFrame:
    """Union the linkable orders and claim lines into one stream, filling missing columns with nulls."""
    streams = {
        name: sources.stream(name, files_per_batch)
        for name in ("order_log", "fact_transactions")
    }
    streaming_sources = sources.with_tables(**streams)
    orders = (
        extracts.order_extract(streaming_sources, report_date)
        .select(*_ORDER_COLUMNS)
        .dropna()
    )
    lines = (
        extracts.claim_extract(streaming_sources, report_date)
        .select(*_LINE_COLUMNS)
        .dropna()
    )
    return orders.unionByName(lines, allowMissingColumns=True)


def _match_against_stored_rows(
    new_orders: DataFrame,
    new_lines: DataFrame,
    stored_orders: DataFrame,
    stored_lines: DataFrame,
) -> DataFrame:
    """Match new rows against stored rows, skipping stored files that entirely predate the claim window."""
    (min_order_day,), (min_service_date,) = run_concurrently(
        new_orders.sparkSession,
        new_orders.agg(F.min("order_day")).first,
        new_lines.agg(F.min("service_date")).first,
    )
    order_day_cutoff = min_service_date and min_service_date - timedelta(
        days=CLAIM_WINDOW_DAYS
    )
    candidate_orders = semi_join(
        stored_orders.where(col("order_day") >= order_day_cutoff),
        new_lines,
        ["link_key"],
    )
    candidate_lines = stored_lines.where(col("service_date") >= min_order_day)
    return range_join_lines(new_orders, candidate_lines).unionByName(
        range_join_lines(candidate_orders, new_lines)
    )


def streaming_order_claim_matches(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Append each match to ``order_claim_matches`` exactly once, when both its order and claim line have arrived.

    ``seen_orders`` and ``seen_claim_lines`` store the rows received so far as join state.
    """
    outputs = Outputs(spark, output_dir)
    seen_orders = outputs.table("seen_orders")
    seen_lines = outputs.table("seen_claim_lines")
    matches = outputs.table("order_claim_matches")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        new_orders = seen_orders.missing(
            deduplicated_df.select(*_ORDER_COLUMNS).dropna(), _ORDER_COLUMNS
        )
        new_lines = seen_lines.missing(
            deduplicated_df.select(*_LINE_COLUMNS).dropna(), ["transaction_id"]
        )
        has_history = seen_orders.exists() and seen_lines.exists()
        if has_history:
            new_orders, new_lines = materialize_concurrently(new_orders, new_lines)
        # Write the matches before marking the rows as seen. The stored batch ID prevents duplicates on replay.
        if matches.note("batch") != batch_id:
            new_matches = range_join_lines(new_orders, new_lines)
            if has_history:
                new_matches = new_matches.unionByName(
                    _match_against_stored_rows(
                        new_orders, new_lines, seen_orders.read(), seen_lines.read()
                    )
                )
            matches.append(new_matches.select(*_MATCH_COLUMNS), batch=batch_id)
        run_concurrently(
            spark,
            partial(seen_orders.append, new_orders),
            partial(seen_lines.append, new_lines),
        )

    sources = Sources(spark, source_dir)
    stream = _read_order_and_claim_stream(sources, report_date, files_per_batch)
    return run_stream(
        sources, stream, process_batch, outputs, "order_claim_matches", poll_interval
    )
