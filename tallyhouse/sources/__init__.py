"""Raw table definitions and readers for Parquet, CSV exports, uploaded files and JDBC."""
