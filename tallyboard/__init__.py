"""PySpark ingestion, modelling, metrics and data quality for a subscription product."""

__version__ = "0.1.0"
