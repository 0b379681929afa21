"""Buyer analytics: cohort retention and RFM (recency, frequency, monetary value) scoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, to_date, trunc, year

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import item_cost_cents
from tallyhouse.functions.times import month_number, year_month
from tallyhouse.models.entities import (
    CUSTOMER_UNIQUE_ID,
    get_orders_with_customer_column,
)
from tallyhouse.operators.ordered import with_quantile_scores
from tallyhouse.sources.schemas import ITEMS, PURCHASED_AT
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers and retention by first-purchase month and months since first purchase.

    Orders are pre-aggregated to one row per customer and month, so high-volume buyers do not skew the window.
    """
    month, cohort = col("month"), col("cohort")
    cohort_activity = (
        orders.groupBy(
            CUSTOMER_UNIQUE_ID, trunc(to_date(PURCHASED_AT), "month").alias("month")
        )
        .agg(count("*").alias("orders"))
        .withColumn("cohort", F.min(month).over(Window.partitionBy(CUSTOMER_UNIQUE_ID)))
        .groupBy(cohort, month)
        .agg(
            count("*").alias("active_customers"), F.sum("orders").alias("total_orders")
        )
    )
    months_since = month_number(year(month), F.month(month)) - month_number(
        year(cohort), F.month(cohort)
    )
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return cohort_activity.select(
        year_month(cohort).alias("cohort_month"),
        months_since.alias("months_since"),
        "active_customers",
        "total_orders",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
    )


def compute_rfm_metrics(sources: Sources) -> DataFrame:
    """Compute each customer's recency, order count and spend in cents, including freight.

    Recency is the number of days from the customer's last purchase to the latest purchase by any customer.
    """
    items = sources.unique(ITEMS, "price", "freight_value")
    order_costs = items.groupBy("order_id").agg(F.sum(item_cost_cents()).alias("cost"))
    buyers = materialize(
        get_orders_with_customer_column(sources, CUSTOMER_UNIQUE_ID)
        .join(order_costs, "order_id", "left")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            to_date(F.max(PURCHASED_AT)).alias("last_purchase"),
            count("*").alias("total_orders"),
            sum_or_zero("cost").alias("spend_cents"),
        )
    )
    recency = datediff(buyers.agg(F.max("last_purchase")).scalar(), "last_purchase")
    return buyers.select(
        CUSTOMER_UNIQUE_ID, recency.alias("recency_days"), "total_orders", "spend_cents"
    )


def compute_rfm_scores(buyers: DataFrame, levels: int = 5) -> DataFrame:
    """Score recency, frequency and spend from 1 (worst) to ``levels``. Ties get the same score."""
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "spend_score": col("spend_cents"),
    }
    return with_quantile_scores(buyers, score_inputs, levels)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention by monthly cohort, splitting growth into new and returning buyers."""
    return compute_cohort_retention(
        get_orders_with_customer_column(
            Sources.from_parquet(spark, data_dir), CUSTOMER_UNIQUE_ID
        )
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return compute_rfm_scores(
        compute_rfm_metrics(Sources.from_parquet(spark, data_dir))
    )
