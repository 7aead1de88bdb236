"""Affiliate-marketing analytics on Spark: click ingestion, warehousing, reporting and model training."""

__version__ = "0.1.0"
