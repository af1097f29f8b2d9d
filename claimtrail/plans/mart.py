"""The order-level data mart: scored matching and lifecycle metrics for the feed's current orders."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.defaults import REPORT_DATE
from claimtrail.functions.dates import start_of_day
from claimtrail.operators import crosswalks, feed, lifecycle, quality, reviews, scoring
from claimtrail.operators.identity import resolve_patients
from claimtrail.plans import facilities, identity
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.storage import materialize, run_concurrently


def _score_orders(orders: DataFrame, sources: Sources, threshold: float) -> DataFrame:
    return scoring.find_scored_matches(
        scoring.mapped_orders(orders, sources),
        scoring.get_billed_charges(sources),
        threshold,
    )


def _compute_match_results(sources: Sources, threshold: float) -> DataFrame:
    orders = materialize(
        feed.current_orders(sources.order_feed).select(*scoring.ORDER_COLUMNS)
    )
    mapped_orders = scoring.mapped_orders(orders, sources)
    charges = scoring.get_billed_charges(sources)
    return scoring.with_match_result(
        orders, scoring.count_premature_matches(mapped_orders, charges, threshold)
    )


def scored_order_matches(
    spark: SparkSession,
    source_dir: str,
    threshold: float = scoring.MATCH_THRESHOLD,
    require_timing: bool = False,
) -> DataFrame:
    """Join current orders to charges through both crosswalks, keeping every pair that meets the score threshold.

    With ``require_timing``, services outside the claim window are excluded regardless of score.
    """
    sources = Sources(spark, source_dir)
    matches = _score_orders(
        feed.current_orders(sources.order_feed), sources, threshold
    ).drop("line_status")
    return matches.where(col("valid_timing") == 1) if require_timing else matches


def scored_match_validation(
    spark: SparkSession, source_dir: str, threshold: float = scoring.MATCH_THRESHOLD
) -> DataFrame:
    """Check that scored matching meets the match rate target and that no match predates its order."""
    return scoring.summarize_match_validation(
        _compute_match_results(Sources(spark, source_dir), threshold)
    )


def timing_violations(
    spark: SparkSession, source_dir: str, threshold: float = scoring.MATCH_THRESHOLD
) -> DataFrame:
    """Return the orders with scored matches whose service date precedes the order date."""
    return scoring.find_timing_violations(
        _compute_match_results(Sources(spark, source_dir), threshold)
    )


def category_coverage(
    spark: SparkSession, source_dir: str, threshold: float = scoring.MATCH_THRESHOLD
) -> DataFrame:
    """Count orders and matched claims by equipment category."""
    return scoring.category_coverage(
        _compute_match_results(Sources(spark, source_dir), threshold)
    )


def fulfillment_mart_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    threshold: float = scoring.MATCH_THRESHOLD,
) -> DataFrame:
    """Build the mart end to end: validate the feed, apply the crosswalks, link claims, publish the results.

    Each stage tags its table with a build ID. Rerunning an interrupted build with the same arguments skips
    completed stages; once the last stage is written, the next call starts a new build. Returns the order details.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    build_id = [
        outputs.table("mart_status_counts").version() + 1,
        str(source_dir),
        str(report_date),
        threshold,
    ]

    def run_stage(name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        table = outputs.table(name)
        return (
            table.read()
            if table.note("build") == build_id
            else table.replace(compute_fn(), build=build_id)
        )

    _, orders = run_concurrently(
        spark,
        lambda: run_stage(
            "mart_quarantine", lambda: feed.get_rejected_records(sources.order_feed)
        ),
        lambda: run_stage(
            "mart_orders", lambda: feed.current_orders(sources.order_feed)
        ),
    )
    matches = run_stage(
        "mart_matches", lambda: _score_orders(orders, sources, threshold)
    )
    checked_orders = quality.with_mapping_checks(orders, sources)
    details = run_stage(
        "mart_details",
        lambda: scoring.build_order_details(checked_orders, matches, report_date),
    )

    metrics_table = outputs.table("quality_metrics")
    if metrics_table.note("build") != build_id:
        metrics = quality.daily_quality_metrics(
            checked_orders.where(col("load_ts") >= start_of_day(report_date)),
            report_date,
        )
        metrics_table.record(metrics, "metric_date", report_date, build=build_id)
    run_stage("mart_status_counts", lambda: scoring.count_orders_by_status(details))
    return details


def weekly_crosswalk_cycle(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    threshold: float = scoring.MATCH_THRESHOLD,
) -> DataFrame:
    """Refresh both crosswalks, link the orders through the refreshed mappings, and republish the mart.

    Uses only active mappings that staff haven't rejected. Overwrites ``mart_details`` and
    ``mart_status_counts``. Writes and returns ``mart_match_changes``, which compares each order's match and status
    under the refreshed mappings and the source mappings.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)

    def refresh_patient_mappings() -> DataFrame:
        resolution = materialize(resolve_patients(sources.patient, sources.dim_patient))
        crosswalk, _ = identity.refresh_patient_crosswalk(
            resolution, sources, outputs, report_date
        )
        identity.store_resolution(resolution, sources, outputs, report_date)
        decisions = reviews.patient_decisions(
            sources, outputs.table("patient_decisions").read_if_stored()
        )
        return materialize(reviews.filter_valid_mappings(crosswalk, decisions.standing))

    patient_mappings, _, orders, charges = run_concurrently(
        spark,
        refresh_patient_mappings,
        partial(
            facilities.facility_crosswalk_refresh,
            spark,
            source_dir,
            outputs.folder.path,
            report_date,
        ),
        partial(
            materialize,
            feed.current_orders(sources.order_feed).select(*scoring.ORDER_COLUMNS),
        ),
        partial(materialize, scoring.get_billed_charges(sources)),
    )
    mapped_facilities = crosswalks.with_stored_mappings(
        sources.facility, outputs.table("facility_crosswalk").read()
    )

    def build_details(mapping_sources: Sources) -> DataFrame:
        matches = scoring.find_best_match_candidates(
            scoring.mapped_orders(orders, mapping_sources), charges, threshold
        )
        return scoring.build_order_details(
            quality.with_mapping_checks(orders, mapping_sources), matches, report_date
        )

    # Write both tables before publishing either, so a failure during computation leaves both unchanged.
    details_table = outputs.table("mart_details")
    counts_table = outputs.table("mart_status_counts")
    refreshed_sources = sources.with_tables(
        patient_crosswalk=patient_mappings, facility=mapped_facilities
    )
    details_version = details_table.write_aside(build_details(refreshed_sources))
    counts_version = counts_table.write_aside(
        scoring.count_orders_by_status(details_table.read(details_version))
    )
    changes = scoring.detect_match_changes(
        details_table.read(details_version), build_details(sources)
    )
    report = outputs.table("mart_match_changes").replace(changes)
    details_table.restore(details_version)
    counts_table.restore(counts_version)
    return report


def order_visibility_split(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Break down all feed orders into tracked, pending manual review and system exceptions, compared to targets."""
    sources = Sources(spark, source_dir)
    patient_resolution, facility_mappings = run_concurrently(
        spark,
        partial(resolve_patients, sources.patient, sources.dim_patient),
        partial(facilities.resolve_facility_mappings, sources, report_date),
    )
    orders = quality.with_code_check(
        feed.get_all_feed_orders(sources.order_feed), sources.code_reference
    )
    return quality.visibility_breakdown(orders, patient_resolution, facility_mappings)


def vendor_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare equipment vendors by deliveries, on-time performance and days from order to delivery."""
    return lifecycle.vendor_performance(
        feed.current_orders(Sources(spark, source_dir).order_feed)
    )


def authorization_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize authorization outcomes, turnaround times and deliveries without authorization by category."""
    return lifecycle.authorization_turnaround(
        feed.current_orders(Sources(spark, source_dir).order_feed)
    )


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the frequency and duration of order status transitions to identify bottlenecks."""
    return lifecycle.order_stage_durations(
        feed.conform_valid_records(Sources(spark, source_dir).order_feed)
    )
