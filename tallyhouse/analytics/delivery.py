"""Delivery analytics: on-time rates, stage durations and correlation with review scores."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.functions import measures
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    days_between,
    seconds_between,
    year_month,
)
from tallyhouse.models.enriched import aggregate_review_scores
from tallyhouse.models.entities import (
    STATE,
    get_dated_orders,
    get_orders_with_customer_column,
)
from tallyhouse.models.fact import read_fact
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.ordered import exact_quantiles
from tallyhouse.sources.schemas import (
    APPROVED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    REVIEWS,
    SHIPPED_AT,
)
from tallyhouse.sources.tables import Sources

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED),
}


def compute_order_on_time_rate(orders: DataFrame) -> DataFrame:
    """Compute the on-time rate by state and month, over orders with both an actual and an estimated delivery time."""
    is_on_time = col(DELIVERED) <= col(ESTIMATED_DELIVERY)
    return orders.groupBy(STATE, year_month(PURCHASED_AT).alias("year_month")).agg(
        count("*").alias("total_orders"),
        count(is_on_time).alias("judged_orders"),
        count_if(is_on_time).alias("on_time_orders"),
        try_divide(count_if(is_on_time), count(is_on_time)).alias("on_time_share"),
        avg(when(~is_on_time, days_between(ESTIMATED_DELIVERY, DELIVERED))).alias(
            "avg_days_late"
        ),
    )


def correlate_delivery_time_with_score(
    orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the correlation and regression slope of order review score against delivery days for each state."""
    days_col = "delivery_days"
    score_col = "review_score"
    reviewed_orders = orders.withColumn(
        days_col, days_between(PURCHASED_AT, DELIVERED)
    ).join(aggregate_review_scores(reviews), "order_id")
    # Detect constant input with min and max, because its floating-point variance may not be exactly zero.
    days_vary = F.min(days_col) < F.max(days_col)
    scores_vary = F.min(score_col) < F.max(score_col)
    covariance = covar_pop(days_col, score_col)
    correlation = try_divide(covariance, sqrt(var_pop(days_col) * var_pop(score_col)))
    return (
        filter_not_null(reviewed_orders, days_col, score_col)
        .groupBy(STATE)
        .agg(
            count("*").alias("total_orders"),
            measures.average(days_col),
            measures.average(score_col),
            when(days_vary & scores_vary, correlation).alias("correlation"),
            when(days_vary, try_divide(covariance, var_pop(days_col))).alias(
                "score_per_day"
            ),
        )
    )


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile duration in days by purchase month and stage."""
    duration_cols = [
        seconds_between(*bounds).alias(name) for name, bounds in STAGES.items()
    ]
    durations = orders.select(
        year_month(PURCHASED_AT).alias("year_month"), *duration_cols
    )
    durations = durations.unpivot("year_month", list(STAGES), "stage", "seconds")
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    return exact_quantiles(
        durations, ["year_month", "stage"], "seconds", quantiles
    ).select(
        "year_month",
        "stage",
        col("observations").alias("total_orders"),
        (col("mean") / SECONDS_PER_DAY).alias("avg_days"),
        *[(col(name) / SECONDS_PER_DAY).alias(f"{name}_days") for name in quantiles],
    )


def compute_lane_performance(fact: DataFrame) -> DataFrame:
    """Compute volume, late rate, delivery time and freight per shipping lane (seller state to customer state)."""
    lane_keys = ["seller_state", STATE]
    # Pre-aggregate to one row per order and lane to avoid two distinct counts and the row expansion they cause.
    orders = (
        filter_not_null(fact, *lane_keys, "delivery_days", "estimated_delivery_days")
        .groupBy(*lane_keys, "order_id")
        .agg(
            bool_or(~col("is_on_time")).alias("is_late"),
            count("*").alias("items"),
            F.sum("delivery_days").alias("days"),
            F.sum("freight_value").alias("freight"),
            count("freight_value").alias("freight_items"),
        )
    )
    late_orders = count(when(col("is_late"), col("order_id")))
    return orders.groupBy(*lane_keys).agg(
        count("order_id").alias("total_orders"),
        late_orders.alias("late_orders"),
        try_divide(late_orders, count("order_id")).alias("late_share"),
        F.sum("items").alias("total_order_items"),
        (F.sum("days") / F.sum("items")).alias("avg_delivery_days"),
        try_divide(F.sum("freight"), F.sum("freight_items")).alias("avg_freight_value"),
    )


def order_on_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the on-time rate by state and month. It counts orders rather than items, so it lies between 0 and 1."""
    return compute_order_on_time_rate(
        get_orders_with_customer_column(
            Sources.from_parquet(spark, data_dir),
            STATE,
            [DELIVERED, ESTIMATED_DELIVERY],
        )
    )


def delivery_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order-level correlation between delivery time and review score for each state."""
    sources = Sources.from_parquet(spark, data_dir)
    return correlate_delivery_time_with_score(
        get_orders_with_customer_column(sources, STATE, [DELIVERED]),
        sources.raw(REVIEWS),
    )


def delivery_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time by month into payment approval, seller handling and transit."""
    return compute_stage_durations(
        get_dated_orders(
            Sources.from_parquet(spark, data_dir), APPROVED_AT, SHIPPED_AT, DELIVERED
        )
    )


def shipping_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, freight and late rate across state-to-state shipping lanes."""
    return compute_lane_performance(read_fact(spark, data_dir))
