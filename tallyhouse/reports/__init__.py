"""Dashboard datasets and ad hoc queries on the stored fact table."""
