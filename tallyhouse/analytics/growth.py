"""Monthly and daily marketplace growth. The unpartitioned windows only process one row per month or day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    to_date,
    try_divide,
    when,
)

from tallyhouse.functions.money import to_comparable_cents
from tallyhouse.functions.times import month_number
from tallyhouse.models.fact import read_fact
from tallyhouse.models.marts import PURCHASE_MONTH, monthly_mart
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.periods import fill_missing_days
from tallyhouse.sources.schemas import ORDERS, PURCHASED_AT
from tallyhouse.sources.tables import Sources


def compute_growth_rates(monthly: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth from the monthly mart.

    A rate is null if the value for the earlier calendar month is missing or zero.
    """
    month_window = Window.orderBy(month_number(*PURCHASE_MONTH))

    def growth_rate(measure: str, lag_months: int) -> Column:
        prior_value = F.max(measure).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(
            to_comparable_cents(prior_value) != 0, col(measure) / prior_value - 1
        )

    return monthly.select(
        "year_month",
        "total_orders",
        "total_revenue",
        growth_rate("total_orders", 1).alias("orders_mom"),
        growth_rate("total_revenue", 1).alias("revenue_mom"),
        growth_rate("total_orders", 12).alias("orders_yoy"),
        growth_rate("total_revenue", 12).alias("revenue_yoy"),
        F.sum(coalesce("total_revenue", lit(0.0)))
        .over(month_window)
        .alias("cumulative_revenue"),
    )


def detect_peak_days(
    orders: DataFrame, baseline_days: int = 28, min_lift: float = 2.0
) -> DataFrame:
    """Flag peaks by comparing daily order counts to their trailing mean. Each order counts on its earliest date."""
    daily_counts = (
        filter_not_null(orders, "order_id", PURCHASED_AT)
        .groupBy("order_id")
        .agg(to_date(F.min(PURCHASED_AT)).alias("purchase_date"))
        .groupBy("purchase_date")
        .agg(count("*").alias("total_orders"))
    )
    baseline_window = Window.orderBy("purchase_date").rowsBetween(-baseline_days, -1)
    return (
        fill_missing_days(daily_counts, "purchase_date")
        .fillna(0)
        .withColumn(
            "baseline",
            when(
                count("*").over(baseline_window) == baseline_days,
                avg("total_orders").over(baseline_window),
            ),
        )
        .withColumn("lift", try_divide("total_orders", "baseline"))
        .withColumn("is_peak", coalesce(col("lift") >= min_lift, lit(False)))
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year growth in orders and revenue, plus cumulative revenue."""
    return compute_growth_rates(monthly_mart(read_fact(spark, data_dir)))


def seasonal_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily order counts, flagging days with at least twice the mean of the previous four weeks."""
    return detect_peak_days(Sources.from_parquet(spark, data_dir).raw(ORDERS))
