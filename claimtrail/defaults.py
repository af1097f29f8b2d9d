"""Business defaults shared across jobs."""

from datetime import date

# Lookback windows are relative to the report date; no job reads the system clock.
REPORT_DATE = date(2025, 8, 19)

# A claim fulfills an order if its service date is at most this many days after the order date.
CLAIM_WINDOW_DAYS = 180

# Recurring reports and audits cover one year. Match studies add six months so that they include
# a full year of orders whose claim window has closed.
REPORT_MONTHS = 12
STUDY_MONTHS = 18
