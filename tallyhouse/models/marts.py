"""The four data marts built from the fact table. Orders of every status are included, even cancelled ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, desc_nulls_first, lit, make_date

from tallyhouse.functions import measures
from tallyhouse.functions.times import year_month
from tallyhouse.models.enriched import CATEGORY
from tallyhouse.models.fact import read_fact
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.storage.parquet import write_table

PURCHASE_MONTH = ("order_purchase_year", "order_purchase_month")
# The fact table columns that the marts read.
MART_INPUT = (
    "order_id",
    *PURCHASE_MONTH,
    "delivery_days",
    "estimated_delivery_days",
    "is_on_time",
    "customer_state",
    CATEGORY,
    "total_item_value",
    "payment_type",
    "payment_value",
    "review_score",
)


def monthly_mart(fact: DataFrame) -> DataFrame:
    """Aggregate by purchase month. Undelivered orders are included in the denominator of the on-time rate."""
    monthly_metrics = fact.groupBy(*PURCHASE_MONTH).agg(
        measures.total_orders(),
        measures.total_order_items(),
        measures.total_revenue(),
        measures.avg_order_item_value(),
        measures.average("review_score"),
        measures.average("delivery_days"),
        measures.on_time_deliveries(),
        measures.on_time_rate(),
    )
    month_label = year_month(make_date(*PURCHASE_MONTH, lit(1))).alias("year_month")
    return monthly_metrics.select(
        *PURCHASE_MONTH, month_label, *monthly_metrics.columns[len(PURCHASE_MONTH) :]
    )


def get_monthly_mart_table(fact: MonthlyTable, path: str) -> MonthlyTable:
    """Return the monthly mart table, partitioned by month like ``fact`` so that it can be refreshed incrementally."""
    schema = monthly_mart(fact.read(months=[])).schema
    return MonthlyTable(fact.spark, path, schema, make_date(*PURCHASE_MONTH, lit(1)))


def category_mart(fact: DataFrame) -> DataFrame:
    """Aggregate by English category. Items without one are excluded, so revenue is lower than the monthly total."""
    return (
        filter_not_null(fact, CATEGORY)
        .groupBy(CATEGORY)
        .agg(
            measures.total_orders(),
            measures.total_order_items(),
            measures.total_revenue(),
            measures.avg_order_item_value(),
            measures.average("review_score"),
            measures.average("delivery_days"),
            measures.on_time_rate(),
        )
    )


def delivery_mart(fact: DataFrame) -> DataFrame:
    """Aggregate delivered items by customer state. A negative delay means early delivery."""
    return (
        filter_not_null(fact, "customer_state", "delivery_days")
        .groupBy("customer_state")
        .agg(
            measures.total_orders(),
            measures.average("delivery_days"),
            measures.average("estimated_delivery_days"),
            avg(col("delivery_days") - col("estimated_delivery_days")).alias(
                "avg_delay_days"
            ),
            measures.on_time_deliveries(),
            measures.on_time_rate(),
            measures.average("review_score"),
        )
    )


def payment_mart(fact: DataFrame) -> DataFrame:
    """Aggregate by dominant payment type.

    An order's largest payment is counted once per item and its other payments are ignored, so the totals are useful
    for ranking but are not the amount received. ``payment_mix_monthly`` counts every payment once.
    """
    return (
        filter_not_null(fact, "payment_type")
        .groupBy("payment_type")
        .agg(
            measures.total_orders(),
            measures.total_order_items(),
            F.sum("payment_value").alias("total_payment_value"),
            measures.average("payment_value"),
            measures.average("review_score"),
        )
    )


def agg_monthly_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write order, revenue, review and on-time metrics per month and return them in chronological order."""
    return write_table(monthly_mart(read_fact(spark, data_dir)), output).orderBy(
        *PURCHASE_MONTH
    )


def agg_category_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write revenue, review and on-time metrics per category and return them by descending revenue."""
    mart = write_table(category_mart(read_fact(spark, data_dir)), output)
    return mart.orderBy(desc_nulls_first("total_revenue"), CATEGORY)


def agg_delivery_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write delivery time, delay and on-time metrics per customer state and return them by descending order count."""
    return write_table(delivery_mart(read_fact(spark, data_dir)), output).orderBy(
        desc("total_orders"), "customer_state"
    )


def agg_payment_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write volume, value and review metrics per dominant payment type and return them by descending value."""
    mart = write_table(payment_mart(read_fact(spark, data_dir)), output)
    return mart.orderBy(desc_nulls_first("total_payment_value"), "payment_type")
