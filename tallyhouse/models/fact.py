"""The fact table: exactly one row per order item, identified by a surrogate key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.models.crowding import (
    ORDER_KEY,
    find_hot_order_ids,
    split_skewed_sources,
)
from tallyhouse.models.enriched import (
    CLUSTER_COLUMNS,
    ENRICHED_SCHEMA,
    PURCHASE_DATE,
    enrich_items,
    enrich_orders,
    join_by_order,
)
from tallyhouse.models.staging import by_purchase_month
from tallyhouse.operators.dedup import first_row, least_row, split_duplicate_candidates
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.skew import Keys
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
    TEXT,
    TRANSLATION,
    Table,
    schema_of,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.storage.scratch import create_scratch_folder

FACT_TABLE = "fct_orders"
FACT_SCHEMA = StructType(schema_of(order_item_key=TEXT).fields + ENRICHED_SCHEMA.fields)
GRAIN = ("order_id", "order_item_id")
_LOOKUPS = (CUSTOMERS, PRODUCTS, TRANSLATION, SELLERS)

# Deduplication keeps the earliest purchase per order item. All other columns break ties, making it deterministic.
_LEADING_SORT_COLUMNS = (
    PURCHASED_AT,
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)
DEDUP_ORDER = (
    *_LEADING_SORT_COLUMNS,
    *[
        name
        for name in ENRICHED_SCHEMA.names
        if name not in (*GRAIN, *_LEADING_SORT_COLUMNS)
    ],
)


def build_fact_from_staging(staging: DataFrame) -> DataFrame:
    """Deduplicate ``staging`` to one row per order item. An order without items also keeps one row."""
    return _with_surrogate_key(
        first_row(filter_not_null(staging, PURCHASE_DATE), GRAIN, DEDUP_ORDER)
    )


def build_monthly_fact_writer(staging: DataFrame) -> DataFrameWriter:
    """Return a month-partitioned writer for the rows of :func:`build_fact_from_staging`.

    ``staging`` must be stored in the same warehouse layout. An item that occurs once needs no deduplication and is
    already in the right partition, so only duplicate candidates are shuffled.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        filter_not_null(staging, PURCHASE_DATE), GRAIN
    )
    deduplicated = build_fact_from_staging(duplicate_candidates).hint(
        "rebalance", "order_purchase_year", "order_purchase_month"
    )
    return by_purchase_month(
        _with_surrogate_key(unique_rows).union(deduplicated), arranged=True
    )


def fact_from_sources(sources: Sources) -> DataFrame:
    """Return the same rows as ``build_fact_from_staging(enrich(sources))``, without join fan-out from duplicates.

    The staging rows of an order item are the Cartesian product of its order, item, customer, product, translation and
    seller rows. The minimum combination consists of the minimum row of each, so sources can be deduplicated separately.
    The cost stays linear however many duplicates there are, and the optimizer removes joins whose columns are unused.
    """
    return _build_fact(sources, find_hot_order_ids(sources, ORDERS, ITEMS))


def build_fact_for_orders(
    orders: DataFrame, sources: Sources, item_hot_keys: Keys | None = None
) -> DataFrame:
    """Build the fact rows for only the given raw ``orders``, enriched from the other tables in ``sources``.

    For repeated calls, pass ``find_hot_order_ids(sources, ITEMS)`` as ``item_hot_keys`` to avoid checking the items
    for skew each time.
    """
    join_keys = {
        ITEMS: ORDER_KEY,
        PAYMENTS: ORDER_KEY,
        REVIEWS: ORDER_KEY,
        CUSTOMERS: "customer_id",
    }
    sources = sources.replacing({ORDERS: orders})
    hot_order_ids = (
        find_hot_order_ids(sources, ORDERS, ITEMS)
        if item_hot_keys is None
        else find_hot_order_ids(sources, ORDERS) | item_hot_keys
    )
    return _build_fact(sources.concerning(orders, join_keys), hot_order_ids)


def _build_fact(sources: Sources, hot_order_ids: Keys) -> DataFrame:
    if not hot_order_ids:
        return _build_unskewed_fact(sources)
    unskewed_sources, skewed_sources = split_skewed_sources(
        sources, {ORDER_KEY: hot_order_ids}
    )
    return _build_unskewed_fact(unskewed_sources).union(
        _build_skewed_fact(skewed_sources)
    )


def _build_unskewed_fact(sources: Sources) -> DataFrame:
    """Build the fact for unskewed orders. Duplicates are few, so deduplication reuses the join's shuffle by order."""
    sources = _deduplicate_sources(
        sources, {table: sources.raw(table) for table in _LOOKUPS}
    )
    orders = first_row(
        enrich_orders(sources).repartition(ORDER_KEY),
        ORDERS.key,
        _get_dedup_order(ORDERS),
    )
    items = first_row(
        enrich_items(sources).repartition(ORDER_KEY), ITEMS.key, _get_dedup_order(ITEMS)
    )
    return _with_surrogate_key(join_by_order(orders, items, sources))


def _build_skewed_fact(sources: Sources) -> DataFrame:
    """Build the fact for skewed orders, deduplicating map-side before any shuffle and salting the item join."""
    raw_dfs = {table: sources.raw(table) for table in (*_LOOKUPS, ITEMS)} | {
        ORDERS: sources.raw(ORDERS, PURCHASED_AT)
    }
    sources = _deduplicate_sources(sources, raw_dfs)
    return _with_surrogate_key(
        join_by_order(
            enrich_orders(sources), enrich_items(sources), sources, spread_by=GRAIN
        )
    )


def _deduplicate_sources(
    sources: Sources, raw_dfs: Mapping[Table, DataFrame]
) -> Sources:
    return sources.replacing(
        {
            table: least_row(raw_dfs[table], table.key, _get_dedup_order(table))
            for table in raw_dfs
        }
    )


def _get_dedup_order(table: Table) -> list[str]:
    return [
        name for name in DEDUP_ORDER if name in table.columns and name not in table.key
    ]


def _with_surrogate_key(df: DataFrame) -> DataFrame:
    return df.withColumn("order_item_key", surrogate_key(*GRAIN)).selectExpr(
        *FACT_SCHEMA.names
    )


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact DataFrame from the raw Parquet tables in ``data_dir`` without writing it."""
    return fact_from_sources(Sources.from_parquet(spark, data_dir))


def get_fact_table(spark: SparkSession, path: str | None = None) -> MonthlyTable:
    """Return the stored fact table, partitioned by purchase month and sorted by state and category."""
    return MonthlyTable(
        spark,
        path or create_scratch_folder(spark),
        FACT_SCHEMA,
        PURCHASE_DATE,
        CLUSTER_COLUMNS,
    )


def get_or_build_fact_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> MonthlyTable:
    """Return the fact table at ``path``, building it from ``data_dir`` if it has not been loaded yet."""
    table = get_fact_table(spark, path)
    if not table.is_loaded():
        table.replace(read_fact(spark, data_dir))
    return table


def fct_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``output`` with the deduplicated fact table, laid out for date, state and category filters."""
    table = get_fact_table(spark, output)
    table.replace(read_fact(spark, data_dir))
    return table.read()
