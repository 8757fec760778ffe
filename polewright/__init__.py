"""Qualifying analytics and prediction for motor racing series, on Apache Spark."""

__version__ = "0.1.0"
