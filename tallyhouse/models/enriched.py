"""The enriched table: eight raw tables joined into one wide row per order item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, to_date, when, year
from pyspark.sql.types import BooleanType, DateType

from tallyhouse.functions.times import days_between, is_on_time
from tallyhouse.models.crowding import find_skewed_keys, split_skewed_sources
from tallyhouse.operators.copies import collapse_duplicates, expand_duplicates
from tallyhouse.operators.dedup import min_struct
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join, salted_left_join
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    DELIVERED,
    DOUBLE,
    INT,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
    TEXT,
    TIME,
    TRANSLATION,
    schema_of,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table_and_log

ENRICHED_TABLE = "orders_enriched"
ENRICHED_SCHEMA = schema_of(
    order_id=TEXT,
    order_item_id=INT,
    order_status=TEXT,
    order_purchase_timestamp=TIME,
    order_purchase_date=DateType(),
    order_purchase_year=INT,
    order_purchase_month=INT,
    order_delivered_customer_date=TIME,
    order_estimated_delivery_date=TIME,
    delivery_days=DOUBLE,
    estimated_delivery_days=DOUBLE,
    is_on_time=BooleanType(),
    customer_id=TEXT,
    customer_unique_id=TEXT,
    customer_city=TEXT,
    customer_state=TEXT,
    product_id=TEXT,
    product_category_name=TEXT,
    product_category_name_english=TEXT,
    seller_id=TEXT,
    seller_city=TEXT,
    seller_state=TEXT,
    price=DOUBLE,
    freight_value=DOUBLE,
    total_item_value=DOUBLE,
    payment_type=TEXT,
    payment_value=DOUBLE,
    review_score=DOUBLE,
)
PURCHASE_DATE = "order_purchase_date"
CATEGORY = "product_category_name_english"
# The most common filter columns after the purchase date, so stored item rows are sorted by them.
CLUSTER_COLUMNS = ("customer_state", CATEGORY)

# Tables that grow with the data and whose duplicate keys cause join fan-out.
_FANOUT_TABLES = (ORDERS, ITEMS, CUSTOMERS, PRODUCTS, SELLERS)


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return the largest payment and total paid per order. Ties are broken by lowest sequence number, then type."""
    payment_columns = ("payment_sequential", "payment_type", "payment_value")
    return (
        filter_not_null(payments, "order_id")
        .groupBy("order_id")
        .agg(
            min_struct(*payment_columns, among_largest="payment_value").alias(
                "largest"
            ),
            count("*").alias("payment_rows"),
            F.sum("payment_value").alias("total_paid"),
        )
        .select(
            "order_id",
            *[f"largest.{name}" for name in payment_columns],
            "payment_rows",
            "total_paid",
        )
    )


def aggregate_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum review score per order. Duplicate rows are included."""
    return (
        filter_not_null(reviews, "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("review_rows"),
            count("review_score").alias("scored_rows"),
            avg("review_score").alias("review_score"),
            F.min("review_score").alias("lowest_score"),
            F.max("review_score").alias("highest_score"),
        )
    )


def translate_product_categories(
    products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Add the English category name to each product, or null if there is no exact match."""
    return balanced_join(products, translation, "product_category_name", "left")


def enrich_orders(sources: Sources, salted: bool = False) -> DataFrame:
    """Join orders that have a purchase timestamp to their customers. Set ``salted`` to salt hot customer keys."""
    return _join_lookup(
        sources.raw(ORDERS, PURCHASED_AT), sources.raw(CUSTOMERS), "customer_id", salted
    )


def enrich_items(sources: Sources, salted: bool = False) -> DataFrame:
    """Join items that have an order id to their sellers and product categories."""
    products = translate_product_categories(
        sources.raw(PRODUCTS), sources.raw(TRANSLATION)
    )
    items = _join_lookup(
        sources.raw(ITEMS, "order_id"), sources.raw(SELLERS), "seller_id", salted
    )
    return _join_lookup(items, products, "product_id", salted)


def _join_lookup(df: DataFrame, lookup: DataFrame, key: str, salted: bool) -> DataFrame:
    if salted:
        return salted_left_join(df, lookup, key, _get_output_columns(lookup))
    return balanced_join(df, lookup, key, "left")


def _get_output_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that are in the enriched schema."""
    return [name for name in df.columns if name in ENRICHED_SCHEMA.names]


def join_by_order(
    orders: DataFrame, items: DataFrame, sources: Sources, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Join enriched orders with enriched items, payments and reviews, and add the derived columns.

    By default all four inputs are co-partitioned by order id, and later aggregations by order reuse that partitioning.
    This sends a hot order to a single task. If there is one, set ``spread_by`` to the columns in which its items
    differ: the item join is then salted and each join gets its own shuffles.
    """
    payments = aggregate_payments(sources.raw(PAYMENTS))
    reviews = aggregate_review_scores(sources.raw(REVIEWS))
    if spread_by:
        orders = balanced_join(
            balanced_join(orders, payments, "order_id", "left"),
            reviews,
            "order_id",
            "left",
        )
        joined = salted_left_join(orders, items, "order_id", spread_by)
    else:
        orders = orders.join(payments, "order_id", "left").join(
            reviews, "order_id", "left"
        )
        joined = orders.join(items, "order_id", "left")

    derived_columns = {
        PURCHASE_DATE: to_date(PURCHASED_AT),
        "order_purchase_year": year(PURCHASED_AT),
        "order_purchase_month": month(PURCHASED_AT),
        "delivery_days": days_between(PURCHASED_AT, DELIVERED),
        "estimated_delivery_days": days_between(PURCHASED_AT, ESTIMATED_DELIVERY),
        "is_on_time": is_on_time(DELIVERED, ESTIMATED_DELIVERY),
        "total_item_value": col("price") + col("freight_value"),
    }
    return joined.withColumns(derived_columns)


def enrich(sources: Sources) -> DataFrame:
    """Return one row per item of every order that has a purchase timestamp, or one row for an order without items.

    Nothing is deduplicated: a duplicate order, item, customer, product, seller or translation causes join fan-out.
    Payments and reviews never do, because both are aggregated to one row per order first.

    Orders and items are enriched separately and joined last, so the wide row is not shuffled. Only skewed orders use
    the more expensive joins. The keys are scanned eagerly to detect skew; the result is lazy.
    """
    skewed_keys = find_skewed_keys(sources)
    if not any(skewed_keys.values()):
        return _join_unskewed(sources)
    unskewed_sources, skewed_sources = split_skewed_sources(sources, skewed_keys)
    return _join_unskewed(unskewed_sources).union(_join_skewed(skewed_sources))


def _join_unskewed(sources: Sources) -> DataFrame:
    joined = join_by_order(enrich_orders(sources), enrich_items(sources), sources)
    return joined.selectExpr(*ENRICHED_SCHEMA.names)


def _join_skewed(sources: Sources) -> DataFrame:
    """Join the sources with hot keys salted, collapsing duplicates before the joins and expanding them afterwards."""
    count_columns = {table: f"copies_in_{table.name}" for table in _FANOUT_TABLES}
    projected = {
        table: sources.raw(table).select(_get_output_columns(sources.raw(table)))
        for table in count_columns
    }
    sources = sources.replacing(
        {
            table: collapse_duplicates(projected[table], count_columns[table])
            for table in count_columns
        }
    )

    orders = enrich_orders(sources, salted=True)
    items = enrich_items(sources, salted=True)
    joined = join_by_order(orders, items, sources, spread_by=_get_output_columns(items))
    joined = expand_duplicates(
        joined,
        list(count_columns.values()),
        spread_by=_get_output_columns(orders) + _get_output_columns(items),
    )
    return joined.selectExpr(*ENRICHED_SCHEMA.names)


def orders_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int | None = 8
) -> DataFrame:
    """Join the eight raw tables into one wide table of order items and write it as Snappy Parquet.

    ``output`` is overwritten with ``files`` files and the row count is logged. For large inputs, increase ``files``
    or pass ``None`` to skip that final pass and let the file count scale with the data.
    """
    return write_table_and_log(
        enrich(Sources.from_parquet(spark, data_dir)), output, files
    )


def dominant_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment that represents each order in the warehouse, along with the actual total paid."""
    return aggregate_payments(Sources.from_parquet(spark, data_dir).raw(PAYMENTS))


def review_score_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score that represents each order in the warehouse, along with the score range."""
    return aggregate_review_scores(Sources.from_parquet(spark, data_dir).raw(REVIEWS))


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its English category, flagging those that category reports exclude."""
    sources = Sources.from_parquet(spark, data_dir)
    status = (
        when(col("product_category_name").isNull(), "no_category")
        .when(col(CATEGORY).isNull(), "untranslated")
        .otherwise("translated")
    )
    products = translate_product_categories(
        sources.raw(PRODUCTS), sources.raw(TRANSLATION)
    )
    return products.select(
        "product_id",
        "product_category_name",
        CATEGORY,
        status.alias("translation_status"),
    )
