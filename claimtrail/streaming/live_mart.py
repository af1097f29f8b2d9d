"""Incremental maintenance of the order-level mart from the order feed and billing changes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from claimtrail.defaults import REPORT_DATE
from claimtrail.functions.rules import null_as_false
from claimtrail.functions.statuses import is_charge
from claimtrail.functions.text import normalize_code
from claimtrail.operators import changes, feed, scoring
from claimtrail.relational.lookups import semi_join
from claimtrail.relational.versions import upsert_rows
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs, StoredTable
from claimtrail.sources.storage import materialize, run_concurrently
from claimtrail.streaming.orders import append_new_records, filter_newer_orders
from claimtrail.streaming.runner import run_stream

_LINE_COLUMNS = (
    changes.MERGE_KEY,
    *scoring.ACCOUNT_KEYS,
    "procedure_key",
    "service_date",
    "line_status",
    "last_change_seq",
)
_DETAIL_COLUMNS = (
    "order_id",
    "record_id",
    "facility_id",
    "transaction_id",
    "service_date",
    "match_score",
    "fulfillment_status",
    "last_change_seq",
)


def _select_line_states(lines: DataFrame) -> DataFrame:
    return lines.select(*_LINE_COLUMNS, null_as_false(is_charge()).alias("is_charge"))


def _read_order_and_billing_stream(
    sources: Sources, files_per_batch: int | None
) -> DataFrame:
    """Return one stream in which each row is either a feed record or the ``line`` state after a billing change."""
    records = sources.stream("order_feed", files_per_batch)
    lines = _select_line_states(
        changes.changes_to_merge_rows(
            sources.stream("transaction_changes", files_per_batch)
        )
    )
    return records.unionByName(
        lines.select(struct("*").alias("line")), allowMissingColumns=True
    )


def _find_affected_orders(
    lines: DataFrame, orders: DataFrame, sources: Sources
) -> DataFrame:
    """Return the orders whose patient and facility map to the account of any charge in ``lines``."""
    facility_locations = sources.facility.select(
        "facility_id", col("mapped_location_key").alias("location_key")
    )
    accounts = lines.where("is_charge").select(*scoring.ACCOUNT_KEYS).distinct()
    mapped_accounts = accounts.join(sources.patient_crosswalk, "patient_key").join(
        facility_locations, "location_key"
    )
    join_keys = ["patient_id", "facility_id"]
    return orders.join(
        materialize(mapped_accounts.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )


def _rematch_orders(
    orders: DataFrame,
    lines: DataFrame,
    sources: Sources,
    report_date: date,
    threshold: float,
) -> DataFrame:
    """Recompute the detail rows for ``orders``, using only the charges on their accounts."""
    mapped_orders = materialize(scoring.mapped_orders(orders, sources))
    procedure_codes = sources.dim_procedure.select(
        "procedure_key", normalize_code("procedure_code").alias("billed_code")
    )
    account_charges = semi_join(
        lines.where("is_charge"), mapped_orders, scoring.ACCOUNT_KEYS
    )
    charges = materialize(
        account_charges.join(procedure_codes, "procedure_key", "left")
    )
    return (
        scoring.with_best_match(
            orders,
            scoring.find_best_match_candidates(mapped_orders, charges, threshold),
            report_date,
        )
        .join(
            charges.select(changes.MERGE_KEY, "last_change_seq"),
            changes.MERGE_KEY,
            "left",
        )
        .select(*_DETAIL_COLUMNS)
    )


def _compute_updated_counts(
    new_details: DataFrame, details: StoredTable, counts: StoredTable
) -> DataFrame:
    if not details.exists():
        return scoring.count_orders_by_status(new_details)
    return scoring.update_status_counts(
        counts.read(), details.matching(new_details, ["order_id"]), new_details
    )


def continuous_mart_maintenance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    threshold: float = scoring.MATCH_THRESHOLD,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain ``live_mart_details`` and ``live_mart_status_counts`` from orders and billing changes.

    Each batch rematches only its own orders and those on the old or new account of a changed charge. A match
    invalidated by a corrected or deleted charge is replaced by the next best candidate. The first batch with a new
    report date or threshold rematches all orders. Invalid records are written to ``live_mart_quarantine``.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    table_names = ("orders", "lines", "details", "status_counts", "quarantine")
    orders, lines, details, counts, quarantine = (
        outputs.table(f"live_mart_{name}") for name in table_names
    )
    if not lines.exists():
        lines.replace(
            _select_line_states(
                changes.transactions_to_merge_rows(sources.fact_transactions)
            ).where("is_charge")
        )
    match_params = [str(report_date), threshold]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_feed_record = col("line").isNull()
        records = batch_df.where(is_feed_record).drop("line")
        line_changes = batch_df.where(~is_feed_record).select("line.*")
        order_versions = feed.conform_valid_records(records).select(
            *scoring.ORDER_COLUMNS, *feed.VERSION_COLUMNS
        )
        new_orders, latest_changes, _ = run_concurrently(
            spark,
            lambda: materialize(filter_newer_orders(orders, order_versions)),
            partial(materialize, changes.get_latest_changes(line_changes)),
            partial(append_new_records, quarantine, feed.get_rejected_records(records)),
        )
        old_lines = materialize(lines.matching(latest_changes, [changes.MERGE_KEY]))
        new_lines = materialize(
            changes.filter_effective_changes(old_lines, latest_changes)
        )
        affected_orders = new_orders
        if orders.exists():
            stored_orders = orders.read()
            if details.note("rules") == match_params:
                stored_orders = _find_affected_orders(
                    old_lines.unionByName(new_lines), stored_orders, sources
                )
            affected_orders = materialize(
                upsert_rows(stored_orders, new_orders, "order_id")
            )
        current_lines = upsert_rows(lines.read(), new_lines, changes.MERGE_KEY)
        new_details = materialize(
            _rematch_orders(
                affected_orders, current_lines, sources, report_date, threshold
            )
        )

        # Write each table before its upstream tables, so that a replay can still read the old rows it depends on.
        if counts.note("batch") != batch_id:
            counts.replace(
                _compute_updated_counts(new_details, details, counts), batch=batch_id
            )
        details.upsert(new_details, ["order_id"], rules=match_params)
        run_concurrently(
            spark,
            partial(orders.upsert, new_orders, ["order_id"]),
            partial(lines.upsert, new_lines, [changes.MERGE_KEY]),
        )

    stream = _read_order_and_billing_stream(sources, files_per_batch)
    return run_stream(
        sources, stream, process_batch, outputs, "live_mart_details", poll_interval
    )
