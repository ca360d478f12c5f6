"""Spark-based fraud alerting and investigation for bank customer, device and payment data."""

__version__ = "0.1.0"
