"""Deduplicated joins of the raw tables, with one row per order or item, used as inputs to the analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.skew import has_hot_key
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    Table,
)
from tallyhouse.sources.tables import Sources

# Every order gets a new customer id; this column identifies the same customer across orders.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
STATE = "customer_state"


def get_dated_orders(sources: Sources, *columns: str) -> DataFrame:
    """Return one row per order that has a purchase timestamp, with that timestamp and ``columns``."""
    return filter_not_null(sources.unique(ORDERS, PURCHASED_AT, *columns), PURCHASED_AT)


def get_orders_with_customer_column(
    sources: Sources, customer_column: str, order_columns: Sequence[str] = ()
) -> DataFrame:
    """Join ``customer_column`` onto the dated orders, keeping only orders for which it is not null.

    Unless a customer id is hot, deduplication and the join share a single shuffle of the customers.
    """
    customers = filter_not_null(
        sources.unique(CUSTOMERS, customer_column), customer_column
    )
    orders = get_dated_orders(sources, "customer_id", *order_columns)
    if has_hot_key(sources.raw(ORDERS, "customer_id"), "customer_id"):
        return balanced_join(orders, customers, "customer_id").drop("customer_id")
    return orders.join(customers, "customer_id").drop("customer_id")


def get_order_lines(
    sources: Sources, table: Table, columns: Sequence[str], orders: DataFrame
) -> DataFrame:
    """Return one row per item or payment of the deduplicated ``orders``, with ``columns`` and the order's columns.

    Unless an order id is hot, deduplication and the join share a single shuffle by order id.
    """
    lines = sources.raw(table, *table.key)
    if has_hot_key(lines, "order_id"):
        return balanced_join(sources.unique(table, *columns), orders, "order_id")
    return (
        sources.replacing({table: lines.repartition("order_id")})
        .unique(table, *columns)
        .join(orders, "order_id")
    )


def get_categorized_items(sources: Sources, *columns: str) -> DataFrame:
    """Return one row per item whose product has a category, with the untranslated category name and ``columns``."""
    products = filter_not_null(
        sources.unique(PRODUCTS, "product_category_name"), "product_category_name"
    )
    return balanced_join(
        sources.unique(ITEMS, "product_id", *columns), products, "product_id"
    )
