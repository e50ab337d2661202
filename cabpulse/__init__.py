"""Taxi fleet telemetry on Apache Spark: batch loads, reports, streaming jobs and models."""

__version__ = "0.1.0"
