"""Profiling, cleaning, encoding and analysis of loan and other tabular data on Apache Spark."""

__version__ = "0.1.0"
