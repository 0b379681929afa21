"""The warehouse models: enriched order items, staging, the fact table, dimensions and marts."""
