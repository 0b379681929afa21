"""Data quality checks, source audits and reconciliations between layers."""
