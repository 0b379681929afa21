"""Monetary amounts as integer cents, so sums and comparisons do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum


def cents(amount: Column | str) -> Column:
    """Convert an amount to cents, rounding half away from zero. Null and non-finite amounts return null."""
    scaled = (col(amount) if isinstance(amount, str) else amount) * 100
    # The cast truncates toward zero. Unlike round(), this avoids allocating a decimal object per row.
    return (scaled + signum(scaled) * 0.5).try_cast("long")


def to_comparable_cents(total: Column | str) -> Column:
    """Round a floating-point total to whole cents so summation order does not affect comparisons."""
    return F.round((col(total) if isinstance(total, str) else total) * 100)


def cents_or_zero(amount: Column | str) -> Column:
    """Convert an amount with :func:`cents`, returning 0 instead of null."""
    return coalesce(cents(amount), lit(0))


def item_cost_cents() -> Column:
    """Return an item's price plus freight in cents, rounding each separately."""
    return cents_or_zero("price") + cents_or_zero("freight_value")


def price_revenue_cents() -> Column:
    """Sum item prices, excluding freight, as ``revenue_cents``."""
    return F.sum(cents_or_zero("price")).alias("revenue_cents")
