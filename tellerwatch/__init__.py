"""Fraud detection, alert delivery and operational analytics for payment events, on Apache Spark."""

__version__ = "0.1.0"
