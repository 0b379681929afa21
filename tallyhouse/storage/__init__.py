"""Output storage: Parquet folders, catalog tables and tables updated by monthly partition."""
