"""Batch loads of the order feed, the order history and the billing changes."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.defaults import REPORT_DATE
from claimtrail.functions.dates import (
    start_of_day,
    month_end,
    month_starts,
    subtract_months,
)
from claimtrail.operators import changes, corrections, feed, order_history
from claimtrail.relational.versions import (
    get_latest_versions,
    filter_newer_versions,
    upsert_rows,
)
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.schemas import ORDER_FEED
from claimtrail.sources.storage import materialize, run_concurrently
from claimtrail.sources.text_exports import read_export

HISTORY_MONTHS = 24


def order_feed_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the feed records that fail staging validation, with all of their violated rules."""
    rejected = feed.get_rejected_records(Sources(spark, source_dir).order_feed)
    return rejected.select("record_id", "order_id", "source_file", "broken_rules")


def order_staging_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid feed records to ``staged_orders`` and invalid ones to ``order_quarantine``.

    Previously loaded records are skipped. Returns the staging table.
    """
    records = Sources(spark, source_dir).order_feed
    outputs = Outputs(spark, output_dir)
    staged, _ = run_concurrently(
        spark,
        partial(
            outputs.table("staged_orders").append_missing,
            feed.stage_orders(records),
            ["record_id"],
        ),
        partial(
            outputs.table("order_quarantine").append_missing,
            feed.get_rejected_records(records),
            ["record_id"],
        ),
    )
    return staged


def nightly_order_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Run a full refresh of the current orders and return the changes since the previous day.

    ``current_orders`` is overwritten atomically. A snapshot of the orders before the report date is also written for
    `roll_back_order_refresh`, without replacing a live table. The change report is written to ``order_changes``.
    """
    records = Sources(spark, source_dir).order_feed
    outputs = Outputs(spark, output_dir)
    orders_table = outputs.table("current_orders")
    released_table = outputs.table("released_records")
    if released_table.exists():
        records = records.unionByName(released_table.read())
    previous_version = orders_table.write_aside(
        feed.current_orders(records.where(col("load_ts") < start_of_day(report_date)))
    )
    if not orders_table.exists():
        orders_table.restore(previous_version)
    current_orders = orders_table.replace(
        feed.current_orders(records), day_before=previous_version
    )
    return outputs.table("order_changes").replace(
        feed.order_changes(current_orders, orders_table.read(previous_version))
    )


def roll_back_order_refresh(spark: SparkSession, output_dir: str) -> DataFrame:
    """Restore ``current_orders`` to the previous-day snapshot saved by the last nightly refresh."""
    table = Outputs(spark, output_dir).table("current_orders")
    previous_version = table.note("day_before")
    if previous_version is None:
        raise ValueError(
            "The last change to the current orders was not a nightly refresh"
        )
    return table.restore(previous_version)


def quarantined_order_correction(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair invalid feed records where possible and release them into ``staged_orders`` and ``current_orders``.

    Each changed value is logged in ``order_corrections``, and records that are still invalid overwrite
    ``remaining_quarantine``. Released records are also saved to ``released_records`` so that they survive a nightly
    refresh. `roll_back_order_correction` reverts these changes. Returns the outcome for every invalid record.
    """
    records = Sources(spark, source_dir).order_feed
    outputs = Outputs(spark, output_dir)
    current_orders = materialize(
        feed.current_orders(records).select(*corrections.BACKFILL_SOURCE_COLUMNS)
    )
    corrected = materialize(
        corrections.apply_corrections(
            feed.get_rejected_records(records), current_orders
        )
    )
    repaired = corrections.filter_repaired_records(corrected)
    released = feed.conform_valid_records(repaired)
    initial_data = {
        "staged_orders": feed.stage_orders(records),
        "current_orders": feed.current_orders(records),
        "released_records": repaired.limit(0),
        "order_corrections": corrections.build_correction_log(corrected).limit(0),
        "remaining_quarantine": feed.get_rejected_records(records),
    }
    tables = {name: outputs.table(name) for name in initial_data}
    outputs.replace_all(
        **{name: df for name, df in initial_data.items() if not tables[name].exists()}
    )
    staging_table, orders_table, released_table, log_table, quarantine_table = (
        tables.values()
    )

    # Save the restore point before the first change. Keep it after an interrupted run or when there are no new corrections.
    new_entries = materialize(
        log_table.missing(
            corrections.build_correction_log(corrected), ["record_id", "column_name"]
        )
    )
    report_table = outputs.table("correction_report")
    restore_point = report_table.note("restore_point")
    if not restore_point or (
        report_table.note("finished") and not new_entries.isEmpty()
    ):
        restore_point = {name: table.version() for name, table in tables.items()}
    outcomes = report_table.replace(
        corrections.classify_correction_outcomes(corrected, current_orders),
        restore_point=restore_point,
    )
    latest_versions = get_latest_versions(released, "order_id", feed.VERSION_COLUMNS)
    updates = filter_newer_versions(
        latest_versions,
        orders_table.matching(released, ["order_id"]),
        "order_id",
        feed.VERSION_COLUMNS,
    )
    run_concurrently(
        spark,
        lambda: staging_table.append(staging_table.missing(released, ["record_id"])),
        partial(orders_table.upsert, updates, ["order_id"]),
        partial(released_table.append_missing, repaired, ["record_id"]),
        partial(log_table.append, new_entries),
        partial(quarantine_table.replace, corrections.filter_held_records(corrected)),
    )
    report_table.annotate(finished=True)
    return outcomes


def roll_back_order_correction(spark: SparkSession, output_dir: str) -> DataFrame:
    """Restore all tables to their versions before the last correction and return the current orders."""
    outputs = Outputs(spark, output_dir)
    restore_point = outputs.table("correction_report").note("restore_point")
    if restore_point is None:
        raise ValueError("No records were corrected in this folder")
    for name, version in restore_point.items():
        outputs.table(name).restore(version)
    return outputs.table("current_orders").read()


def compact_table(
    spark: SparkSession, output_dir: str, table_name: str, sort_by: str
) -> DataFrame:
    """Compact a table's incremental changes and sort it to speed up reads. Run between loads."""
    return Outputs(spark, output_dir).table(table_name).compact(sort_by)


def _get_pending_months(
    loaded_ranges: Mapping[str, Sequence[str]],
    first_day: date,
    last_day: date,
    reload_months: Collection[date],
) -> dict[date, tuple[date, date]]:
    """Return the date range to load for each pending month. A previously loaded range is never narrowed."""
    reload_month_starts = {day.replace(day=1) for day in reload_months}
    pending_ranges = {}
    for month in month_starts(last_day, HISTORY_MONTHS):
        loaded_range = tuple(map(date.fromisoformat, loaded_ranges.get(str(month), ())))
        bounds = (max(month, first_day), min(month_end(month), last_day), *loaded_range)
        if month in reload_month_starts or (min(bounds), max(bounds)) != loaded_range:
            pending_ranges[month] = min(bounds), max(bounds)
    return pending_ranges


def historical_order_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    reload_months: Collection[date] = (),
    months_per_pass: int = 13,
) -> DataFrame:
    """Backfill two years of logged equipment orders into ``order_history``, partitioned by month.

    Each batch commits its partitions together with their date ranges, so a later run loads only
    incomplete months and those in ``reload_months``. Rows without a parsable date are written to
    ``undated_orders``. Returns monthly counts of the stored rows for the two years, for reconciliation.
    """
    order_log = Sources(spark, source_dir).order_log
    outputs = Outputs(spark, output_dir)
    history_table = outputs.table("order_history", folder_column="order_month")
    first_day = subtract_months(report_date, HISTORY_MONTHS)
    loaded_ranges = history_table.note("loaded_days") or {}
    pending_ranges = _get_pending_months(
        loaded_ranges, first_day, report_date, reload_months
    )

    for start in range(0, len(pending_ranges), months_per_pass):
        months = list(pending_ranges)[start : start + months_per_pass]
        batch_filter = col("order_month").isin(months)
        batch = order_history.get_history_rows(
            order_log, pending_ranges[months[0]][0], pending_ranges[months[-1]][1]
        ).where(batch_filter)
        loaded_ranges |= {
            str(month): [str(day) for day in pending_ranges[month]] for month in months
        }
        history_table.replace_where(batch, batch_filter, loaded_days=loaded_ranges)

    undated = outputs.table("undated_orders").replace(
        order_history.find_undated_orders(order_log)
    )
    migrated = history_table.read().where(
        col("order_day").between(first_day, report_date)
    )
    return order_history.reconcile_history(migrated, undated)


def undated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the equipment orders excluded from all reports because their date can't be parsed."""
    return order_history.find_undated_orders(Sources(spark, source_dir).order_log)


def import_order_export(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load manually exported feed files without modifying any values, as a fallback for feed outages.

    Overwrites ``imported_orders`` and ``unparsable_orders``. Returns the imported orders, which use the feed schema.
    """
    parsed, unparsable = read_export(spark, export_dir, ORDER_FEED)
    imported, _ = Outputs(spark, output_dir).replace_all(
        imported_orders=parsed, unparsable_orders=unparsable
    )
    return imported


def transaction_change_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the billing change feed into the ``transactions`` table, keeping deletes as tombstones.

    The initial load copies the source transactions with the changes applied; later runs upsert only changed rows.
    Returns the merged table.
    """
    sources = Sources(spark, source_dir)
    table = Outputs(spark, output_dir).table("transactions")
    latest_changes = materialize(
        changes.get_latest_changes(
            changes.changes_to_merge_rows(sources.transaction_changes)
        )
    )
    if not table.exists():
        return table.replace(
            upsert_rows(
                changes.transactions_to_merge_rows(sources.fact_transactions),
                latest_changes,
                changes.MERGE_KEY,
            )
        )
    return table.upsert(
        changes.filter_effective_changes(
            table.matching(latest_changes, [changes.MERGE_KEY]), latest_changes
        ),
        [changes.MERGE_KEY],
    )
