"""Seller performance: revenue and on-time carrier handover. Sales may be heavily skewed toward one seller."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    row_number,
    to_date,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.functions.measures import total_orders
from tallyhouse.functions.money import price_revenue_cents
from tallyhouse.functions.times import days_between
from tallyhouse.models.entities import (
    get_categorized_items,
    get_dated_orders,
    get_order_lines,
)
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.sources.schemas import (
    DELIVERED,
    ITEMS,
    ORDERS,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SHIPPED_AT,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize


def rank_top_sellers_by_category(items: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` sellers by price revenue in each category, with their share of category revenue."""
    category_col = "product_category_name"
    sales = (
        filter_not_null(items, "seller_id")
        .groupBy(category_col, "seller_id")
        .agg(total_orders(), price_revenue_cents())
    )
    sales = materialize(sales)
    # Compute the totals outside the window. A rank-only window lets Spark apply the top-N limit in each task before
    # the shuffle, so no single task receives all rows of a large category.
    rank = row_number().over(
        Window.partitionBy(category_col).orderBy(desc("revenue_cents"), "seller_id")
    )
    top_sellers = sales.withColumn("seller_rank", rank).filter(
        col("seller_rank") <= count
    )
    totals = sales.groupBy(category_col).agg(
        F.sum("revenue_cents").alias("category_cents")
    )
    share = try_divide("revenue_cents", "category_cents").alias("category_share")
    return top_sellers.join(totals, category_col).select(
        category_col, "seller_id", "seller_rank", "total_orders", "revenue_cents", share
    )


def compute_rolling_sales(items: DataFrame, days: int = 30) -> DataFrame:
    """Compute orders and revenue per seller and day with sales, plus rolling totals over ``days`` calendar days."""
    daily_sales = (
        filter_not_null(items, "seller_id")
        .groupBy("seller_id", to_date(PURCHASED_AT).alias("purchase_date"))
        .agg(total_orders(), price_revenue_cents())
    )
    rolling_window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("purchase_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sales.withColumns(
        {
            f"orders_{days}d": F.sum("total_orders").over(rolling_window),
            f"revenue_cents_{days}d": F.sum("revenue_cents").over(rolling_window),
        }
    )


def compute_handover_delays(items: DataFrame) -> DataFrame:
    """Compute how often and by how much each seller's items reached the carrier after the shipping deadline."""
    deadline_col = "shipping_limit_date"
    missed_deadline = col(SHIPPED_AT) > col(deadline_col)
    return (
        filter_not_null(items, "seller_id", deadline_col, SHIPPED_AT)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("shipped_items"),
            count_if(missed_deadline).alias("missed_items"),
            (count_if(missed_deadline) / F.count("*")).alias("missed_share"),
            avg(when(missed_deadline, days_between(deadline_col, SHIPPED_AT))).alias(
                "avg_days_over"
            ),
            count_if(
                missed_deadline & (col(DELIVERED) > col(ESTIMATED_DELIVERY))
            ).alias("missed_and_late_items"),
        )
    )


def top_sellers_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top sellers by revenue in each category, with their share of category revenue."""
    return rank_top_sellers_by_category(
        get_categorized_items(
            Sources.from_parquet(spark, data_dir), "seller_id", "price"
        ),
        count,
    )


def seller_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 30-day orders and revenue for each seller."""
    sources = Sources.from_parquet(spark, data_dir)
    return compute_rolling_sales(
        get_order_lines(
            sources, ITEMS, ["seller_id", "price"], get_dated_orders(sources)
        )
    )


def seller_late_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed shipping deadlines per seller and how often those items are also delivered late."""
    sources = Sources.from_parquet(spark, data_dir)
    orders = sources.unique(ORDERS, SHIPPED_AT, DELIVERED, ESTIMATED_DELIVERY)
    return compute_handover_delays(
        get_order_lines(sources, ITEMS, ["seller_id", "shipping_limit_date"], orders)
    )
