"""Predicates on coded status columns, shared across reports."""

from datetime import date, timedelta

from pyspark.sql import Column

from claimtrail.defaults import CLAIM_WINDOW_DAYS
from claimtrail.functions.text import normalize_code, is_one_of


def is_living() -> Column:
    """Check whether the billing record marks the patient as not deceased. An unknown status does not match."""
    return normalize_code("is_deceased").contains("NOT")


def is_charge() -> Column:
    """Check whether a transaction is a charge rather than a payment or an adjustment."""
    return is_one_of("transaction_type", "Charge")


def is_paid() -> Column:
    """Check whether the payer has paid a claim line."""
    return is_one_of("line_status", "Paid")


def is_denied() -> Column:
    """Check whether the payer has denied a claim line."""
    return is_one_of("line_status", "Denied")


def is_undecided() -> Column:
    """Check whether a claim line is still awaiting adjudication."""
    return is_one_of("line_status", "Pending", "Under Review")


def is_manual_mapping() -> Column:
    """Check whether a crosswalk row is a manual review decision: confirmed if active, rejected otherwise."""
    return is_one_of("match_method", "Manual")


def is_window_open(
    order_date: Column, report_date: date, window_days: int = CLAIM_WINDOW_DAYS
) -> Column:
    """Check whether an order's claim window is still open on the report date."""
    return order_date >= report_date - timedelta(days=window_days)
