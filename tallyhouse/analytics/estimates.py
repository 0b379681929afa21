"""Approximate aggregations using fixed-size mergeable sketches, where exact results would shuffle every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    broadcast,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    to_date,
    when,
    xxhash64,
)

from tallyhouse.functions.times import days_between
from tallyhouse.models.entities import (
    CUSTOMER_UNIQUE_ID,
    STATE,
    get_orders_with_customer_column,
)
from tallyhouse.operators.copies import deduplicate_if_skewed
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.periods import fill_missing_days
from tallyhouse.sources.schemas import CUSTOMERS, DELIVERED, ITEMS, ORDERS, PURCHASED_AT
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table

# HyperLogLog with 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _hll_sketch(column: str) -> Column:
    # hll_sketch_agg ignores empty strings, so hash the values first to count every non-null one.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def _join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to customers, deduplicating either side if skewed. This does not affect distinct counts."""
    orders, customers = (
        deduplicate_if_skewed(filter_not_null(df, "customer_id"), "customer_id")
        for df in (orders, customers)
    )
    return balanced_join(orders, customers, "customer_id")


def estimate_counts_by_area(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders per city, per state and overall.

    Sketches are built once per city, then merged for the state and overall totals.
    """
    customers = filter_not_null(customers, STATE).select(
        "customer_id", CUSTOMER_UNIQUE_ID, STATE, "customer_city"
    )
    city_sketches = (
        _join_customers(
            filter_not_null(orders, PURCHASED_AT).select("order_id", "customer_id"),
            customers,
        )
        .groupBy(STATE, "customer_city")
        .agg(
            _hll_sketch(CUSTOMER_UNIQUE_ID).alias("customers"),
            _hll_sketch("order_id").alias("orders"),
        )
    )
    area_level = (
        when(grouping(STATE) == 1, "all")
        .when(grouping("customer_city") == 1, "state")
        .otherwise("city")
    )
    area_counts = city_sketches.rollup(STATE, "customer_city").agg(
        area_level.alias("area_level"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
    )
    return area_counts.select(
        "area_level", STATE, "customer_city", "approx_customers", "approx_orders"
    )


def build_daily_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of ``buyers`` per ``purchase_date``."""
    purchases = filter_not_null(orders, PURCHASED_AT).select(
        to_date(PURCHASED_AT).alias("purchase_date"), "customer_id"
    )
    customer_ids = filter_not_null(customers, CUSTOMER_UNIQUE_ID).select(
        "customer_id", CUSTOMER_UNIQUE_ID
    )
    return (
        _join_customers(purchases, customer_ids)
        .groupBy("purchase_date")
        .agg(_hll_sketch(CUSTOMER_UNIQUE_ID).alias("buyers"))
    )


def estimate_rolling_buyers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily, rolling (``window_days``) and cumulative distinct buyers using only the daily sketches.

    Sketches for the same day are merged, so those for new or late-arriving orders can be appended to the stored ones.
    """
    daily_sketches = sketches.groupBy("purchase_date").agg(
        hll_union_agg("buyers").alias("buyers")
    )
    date_window = Window.orderBy("purchase_date")
    frame_starts = {
        "buyers_day": 0,
        f"buyers_{window_days}d": 1 - window_days,
        "buyers_to_date": Window.unboundedPreceding,
    }
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("buyers").over(date_window.rowsBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return fill_missing_days(daily_sketches, "purchase_date").select(
        "purchase_date", *estimates
    )


def estimate_delivery_quantiles(orders: DataFrame) -> DataFrame:
    """Count delivered orders and estimate p50, p90 and p99 delivery time for each state."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = approx_percentile(
        days_between(PURCHASED_AT, DELIVERED),
        list(quantiles.values()),
        QUANTILE_ACCURACY,
    )
    return (
        filter_not_null(orders, DELIVERED)
        .groupBy(STATE)
        .agg(count("*").alias("total_orders"), estimates.alias("days"))
        .select(
            STATE,
            "total_orders",
            *[col("days")[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find values that account for at least ``min_share`` of the non-null rows in each of the string ``columns``.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false negatives. A second
    scan counts the candidates and groups all other values into one bucket, so the long tail is never shuffled.
    """
    columns = list(columns)
    frequent_items = (
        df.freqItems(columns, min_share / 2)
        .toDF(*columns)
        .unpivot([], columns, "key_column", "found")
    )
    candidates = frequent_items.selectExpr(
        "key_column", "explode(found) AS key_value", "true AS is_candidate"
    )
    values = filter_not_null(
        df.unpivot([], columns, "key_column", "key_value"), "key_value"
    )
    counts = (
        values.join(broadcast(candidates), ["key_column", "key_value"], "left")
        .groupBy(
            "key_column", when(col("is_candidate"), col("key_value")).alias("key_value")
        )
        .agg(count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("key_column"))
        )
    )
    return filter_not_null(counts, "key_value").filter(
        col("approx_rows") / col("total_rows") >= min_share
    )


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per city, per state and overall."""
    sources = Sources.from_parquet(spark, data_dir)
    return estimate_counts_by_area(sources.raw(ORDERS), sources.raw(CUSTOMERS))


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily buyer sketches to ``output`` and use them to estimate daily, 30-day and cumulative buyers."""
    sources = Sources.from_parquet(spark, data_dir)
    return estimate_rolling_buyers(
        write_table(
            build_daily_buyer_sketches(sources.raw(ORDERS), sources.raw(CUSTOMERS)),
            output,
        )
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per state, which averages hide."""
    return estimate_delivery_quantiles(
        get_orders_with_customer_column(
            Sources.from_parquet(spark, data_dir), STATE, [DELIVERED]
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find sellers and products that account for a large share of item rows, without counting every key."""
    return find_hot_keys(
        Sources.from_parquet(spark, data_dir).raw(ITEMS),
        ["seller_id", "product_id"],
        min_share,
    )
