"""Merchandise-trade and tariff analytics on Spark: ingest, warehouse, tariff timeline and reports."""

__version__ = "0.1.0"
