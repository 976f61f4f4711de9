"""Exactly-once processing and analytics for payment events, on Spark."""

__version__ = "0.1.0"
