"""Ingest, store and analyse the daily prices (NAV) of investment fund schemes on Spark."""

__version__ = "0.1.0"
