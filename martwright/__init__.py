"""Data quality checks, cleansing and dimensional modelling for order files, on Apache Spark."""

__version__ = "0.1.0"
