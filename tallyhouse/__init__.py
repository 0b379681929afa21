"""Tallyhouse: marketplace order analytics on Spark, from raw CSV exports to validated marts and reports."""

__version__ = "0.1.0"
