"""Relational operations that produce exact results and keep partitions balanced under heavy key skew."""
