"""Claimtrail matches medical equipment orders to their billed claims using Apache Spark."""

__version__ = "0.1.0"
