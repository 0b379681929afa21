"""Isolate the few orders that cause data skew, so that all other orders can use the cheapest joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.skew import (
    JoinSpec,
    Keys,
    find_hot_keys,
    null_safe_isin,
    find_fanout_keys,
)
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table

ORDER_KEY = "order_id"
# Maps each join key to its (referencing table, lookup table).
LOOKUPS = {
    "customer_id": (ORDERS, CUSTOMERS),
    "product_id": (ITEMS, PRODUCTS),
    "seller_id": (ITEMS, SELLERS),
}
# Spark handles the skew of a seller with many items itself, unless that seller also has many rows in the lookup table.
_LOOKUP_FANOUT_THRESHOLD = 16


def find_hot_order_ids(sources: Sources, *tables: Table) -> Keys:
    """Return the order ids that are hot keys in any of ``tables``. Null ids count only in the orders table."""
    return find_hot_keys(
        [_get_joinable_rows(sources, table).select(ORDER_KEY) for table in tables]
    )


def find_skewed_keys(sources: Sources) -> dict[str, Keys]:
    """Return the values of each join key that fan out to many enriched rows, from duplicates in one table or both.

    Rows that reference a lookup table are counted only for keys that are heavily duplicated in that lookup table.
    """
    join_specs = {
        ORDER_KEY: JoinSpec(
            [
                _get_joinable_rows(sources, table).select(ORDER_KEY)
                for table in (ORDERS, ITEMS)
            ]
        )
    }
    for key, (_, lookup) in LOOKUPS.items():
        join_specs[key] = JoinSpec(
            [sources.raw(lookup, key).select(key)], _LOOKUP_FANOUT_THRESHOLD
        )
    fanout_keys = find_fanout_keys(join_specs)
    lookup_specs = {
        key: JoinSpec(
            [
                sources.raw(table)
                .filter(null_safe_isin(key, fanout_keys[key]))
                .select(key)
                for table in tables
            ]
        )
        for key, tables in LOOKUPS.items()
        if fanout_keys[key]
    }
    return fanout_keys | find_fanout_keys(lookup_specs) if lookup_specs else fanout_keys


def split_skewed_sources(
    sources: Sources, skewed_keys: Mapping[str, Keys]
) -> tuple[Sources, Sources]:
    """Split ``sources`` into (unskewed, skewed), by whether an order or any of its items has one of ``skewed_keys``.

    Each order falls entirely on one side, so a model of all orders is the union of the models of both sides.
    """
    lookup_keys = {key: skewed_keys[key] for key in LOOKUPS if skewed_keys.get(key)}
    order_id_dfs = [
        _get_joinable_rows(sources, LOOKUPS[key][0])
        .filter(null_safe_isin(key, values))
        .select(ORDER_KEY)
        for key, values in lookup_keys.items()
    ]
    affected_orders = (
        write_table(
            union_all(order_id_dfs).distinct().withColumn("_touched", lit(True))
        )
        if order_id_dfs
        else None
    )

    unskewed, skewed = {}, {}
    for table in (ORDERS, ITEMS, PAYMENTS, REVIEWS):
        df = _get_joinable_rows(sources, table)
        is_skewed = null_safe_isin(
            ORDER_KEY,
            (
                skewed_keys[ORDER_KEY]
                if table == ORDERS
                else skewed_keys[ORDER_KEY] - {None}
            ),
        )
        if affected_orders is not None:
            df, is_skewed = null_safe_join(
                df, affected_orders, ORDER_KEY, "left"
            ), is_skewed | isnotnull("_touched")
        unskewed[table], skewed[table] = (
            df.filter(condition).drop("_touched")
            for condition in (~is_skewed, is_skewed)
        )
    for key, values in lookup_keys.items():
        unskewed[LOOKUPS[key][1]] = sources.raw(LOOKUPS[key][1]).filter(
            ~null_safe_isin(key, values)
        )

    skewed_sources = sources.replacing(skewed)
    for key, (table, lookup) in LOOKUPS.items():
        skewed_sources = skewed_sources.concerning(
            write_table(skewed[table].select(key).distinct()), {lookup: key}
        )
    return sources.replacing(unskewed), skewed_sources


def _get_joinable_rows(sources: Sources, table: Table) -> DataFrame:
    """Read ``table``, dropping items, payments and reviews with a null order id. Orders with a null id are kept."""
    return sources.raw(table) if table == ORDERS else sources.raw(table, ORDER_KEY)
