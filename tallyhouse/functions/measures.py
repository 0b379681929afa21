"""Aggregates over item rows, shared across models with consistent column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)


def total_orders() -> Column:
    """Return the exact count of distinct orders."""
    return count_distinct("order_id").alias("total_orders")


def total_order_items() -> Column:
    """Count item rows, including the single row of each order that has no items."""
    return count("*").alias("total_order_items")


def total_revenue(amount: str = "total_item_value") -> Column:
    """Sum the ``amount`` column, which defaults to price plus freight."""
    return F.sum(amount).alias("total_revenue")


def average(column: str) -> Column:
    """Return the mean over item rows as ``avg_<column>``. Orders are weighted by their item count."""
    return avg(column).alias(f"avg_{column}")


def avg_order_item_value() -> Column:
    """Return the mean item price, including freight."""
    return avg("total_item_value").alias("avg_order_item_value")


def avg_item_price() -> Column:
    """Return the mean item price, excluding freight."""
    return avg("price").alias("avg_item_price")


def on_time_deliveries() -> Column:
    """Count the items delivered on time."""
    return count_if("is_on_time").alias("on_time_deliveries")


def on_time_rate() -> Column:
    """Return on-time *items* per distinct *order*, so a single on-time order with three items yields 3.

    This is the established dashboard metric and is never capped; use ``order_on_time_by_state`` for a true proportion.
    """
    return try_divide(count_if("is_on_time"), count_distinct("order_id")).alias(
        "on_time_rate"
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
