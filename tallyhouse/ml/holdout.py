"""Time-based split shared by all predictive jobs: train before a cutoff date and evaluate from that date onward."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, to_date

HOLDOUT_START = date(2018, 6, 1)


def is_before(timestamp_col: str, cutoff_date: date) -> Column:
    """Return whether the timestamp is before the start of ``cutoff_date``, or null if the timestamp is null."""
    return to_date(timestamp_col) < lit(cutoff_date)
