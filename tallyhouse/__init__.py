"""Tallyhouse ingests an order database into a Parquet lake and maintains a sales star schema on top of it."""

__version__ = "0.1.0"
