"""Dashboard datasets: one row of KPIs and eight chart datasets.

All are derived from the marts, which have one row per month, category, state or payment type. Unpartitioned windows
are used only on tables of that size.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    isnotnull,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import to_comparable_cents
from tallyhouse.models.build import MARTS
from tallyhouse.models.enriched import CATEGORY
from tallyhouse.models.fact import read_fact
from tallyhouse.models.marts import (
    MART_INPUT,
    PURCHASE_MONTH,
    category_mart,
    delivery_mart,
    monthly_mart,
    payment_mart,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.storage.parquet import write_table
from tallyhouse.storage.scratch import create_scratch_folder

TOP_CATEGORIES = 20


def _row_number(*order_by: Column | str) -> Column:
    return row_number().over(Window.orderBy(*order_by))


def headline_figures(monthly: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return one row of KPIs: totals and unweighted averages across months and states."""
    months = monthly.select("total_orders", "total_revenue", "avg_order_item_value")
    states = delivery.select("avg_delivery_days", "on_time_rate")
    return _aggregate_kpis(union_all([months, states]))


def compute_kpis_from_fact(fact: DataFrame) -> DataFrame:
    """Compute :func:`headline_figures` in one pass over the fact table instead of one pass for each of the two marts.

    Each order has one month, state and delivery time, so sums by month and state can be rolled up to either dimension.
    """
    state = when(isnotnull("delivery_days"), col("customer_state")).alias("state")
    month_state_totals = fact.groupBy(*PURCHASE_MONTH, state).agg(
        count_distinct("order_id").alias("orders"),
        F.count("*").alias("items"),
        F.count("total_item_value").alias("valued_items"),
        count_if("is_on_time").alias("on_time_items"),
        F.sum("total_item_value").alias("revenue"),
        F.sum("delivery_days").alias("days"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in month_state_totals.columns[len(PURCHASE_MONTH) + 1 :]
    ]
    rolled_up = month_state_totals.groupingSets(
        [PURCHASE_MONTH, ["state"]], *PURCHASE_MONTH, "state"
    )
    is_month = col("all_states") == 1
    is_state = isnotnull("state")
    return _aggregate_kpis(
        rolled_up.agg(grouping("state").alias("all_states"), *sums).select(
            when(is_month, col("orders")).alias("total_orders"),
            when(is_month, col("revenue")).alias("total_revenue"),
            when(is_month, try_divide("revenue", "valued_items")).alias(
                "avg_order_item_value"
            ),
            when(is_state, col("days") / col("items")).alias("avg_delivery_days"),
            when(is_state, try_divide("on_time_items", "orders")).alias("on_time_rate"),
        )
    )


def _aggregate_kpis(months_and_states: DataFrame) -> DataFrame:
    return months_and_states.agg(
        sum_or_zero("total_orders").alias("total_orders"),
        sum_or_zero("total_revenue").alias("total_revenue"),
        avg("avg_order_item_value").alias("avg_item_value"),
        avg("avg_delivery_days").alias("avg_delivery_days"),
        (100 * avg("on_time_rate")).alias("on_time_rate_pct"),
    )


def months_in_order(monthly: DataFrame) -> DataFrame:
    """Return orders, revenue and on-time rate from the monthly mart, numbered chronologically."""
    position = _row_number("order_purchase_year", "order_purchase_month").alias(
        "position"
    )
    return monthly.select(
        position, "year_month", "total_orders", "total_revenue", "on_time_rate"
    ).orderBy("position")


def leading_categories(categories: DataFrame, count: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top ``count`` categories by revenue. Null revenue ranks first so that it gets noticed."""
    revenue = to_comparable_cents("total_revenue")
    revenue_desc = [revenue.desc_nulls_first(), CATEGORY]
    top_n = categories.orderBy(*revenue_desc).limit(count)
    return top_n.select(
        CATEGORY,
        _row_number(*revenue_desc).alias("revenue_rank"),
        _row_number(revenue.asc_nulls_last(), CATEGORY).alias("bar_position"),
        "total_orders",
        "total_revenue",
        "avg_review_score",
    ).orderBy("revenue_rank")


def ranked_states(delivery: DataFrame) -> DataFrame:
    """Rank the states in the delivery mart by on-time rate and by order volume."""
    return delivery.select(
        "customer_state",
        _row_number(desc_nulls_last("on_time_rate"), "customer_state").alias(
            "on_time_rank"
        ),
        _row_number(desc("total_orders"), "customer_state").alias("volume_rank"),
        "total_orders",
        "on_time_rate",
        "avg_delivery_days",
        "avg_review_score",
    ).orderBy("on_time_rank")


def ranked_payment_types(payments: DataFrame) -> DataFrame:
    """Rank the payment types in the payment mart by total value and add each type's share of orders."""
    return payments.select(
        "payment_type",
        _row_number(
            to_comparable_cents("total_payment_value").desc_nulls_first(),
            "payment_type",
        ).alias("value_rank"),
        "total_orders",
        try_divide(
            "total_orders", F.sum("total_orders").over(Window.partitionBy())
        ).alias("order_share"),
        "avg_payment_value",
        "avg_review_score",
    ).orderBy("value_rank")


class Dataset(NamedTuple):
    """Data for one tile. ``label`` is the label column and ``order`` the sort column; both are None for the KPIs."""

    rows: DataFrame
    label: str | None = None
    order: str | None = None


def _build_chart_dataset(
    df: DataFrame, label_col: str, order_col: str, *value_cols: str
) -> Dataset:
    return Dataset(
        df.select(order_col, label_col, *value_cols).orderBy(order_col),
        label_col,
        order_col,
    )


def build_dashboard_datasets(marts: Mapping[str, DataFrame]) -> dict[str, Dataset]:
    """Build the nine dashboard datasets from the four marts. Both mappings are keyed by name."""
    months = months_in_order(marts["agg_monthly_orders"])
    categories = leading_categories(marts["agg_category_performance"])
    states = ranked_states(marts["agg_delivery_performance"])
    payments = ranked_payment_types(marts["agg_payment_analysis"])
    orders = "total_orders"
    revenue = "total_revenue"
    score = "avg_review_score"
    rate = "on_time_rate"
    return {
        "kpi": Dataset(
            headline_figures(
                marts["agg_monthly_orders"], marts["agg_delivery_performance"]
            )
        ),
        "monthly_orders_revenue": _build_chart_dataset(
            months, "year_month", "position", orders, revenue
        ),
        "monthly_on_time": _build_chart_dataset(months, "year_month", "position", rate),
        "category_revenue": _build_chart_dataset(
            categories, CATEGORY, "bar_position", revenue, score
        ),
        "category_volume_vs_revenue": _build_chart_dataset(
            categories, CATEGORY, "revenue_rank", orders, revenue, score
        ),
        "state_on_time": _build_chart_dataset(
            states, "customer_state", "on_time_rank", rate
        ),
        "delivery_vs_review": _build_chart_dataset(
            states,
            "customer_state",
            "volume_rank",
            "avg_delivery_days",
            score,
            orders,
            rate,
        ),
        "payment_share": _build_chart_dataset(
            payments, "payment_type", "value_rank", orders, "order_share"
        ),
        "payment_value_by_type": _build_chart_dataset(
            payments, "payment_type", "value_rank", "avg_payment_value", score
        ),
    }


def refresh_dashboard(
    spark: SparkSession, marts: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Overwrite ``<folder>/<dataset>`` for all nine datasets; return each one's stored row count and first label."""
    datasets = build_dashboard_datasets(marts)

    def refresh_dataset(name: str) -> DataFrame:
        df, label_col, order_col = datasets[name]
        first_label = (
            min_by(label_col, order_col) if label_col else lit(None).cast("string")
        )
        return write_table(df, f"{folder}/{name}").select(
            lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            first_label.alias("first_label"),
        )

    return union_all(run_concurrently(spark, refresh_dataset, datasets))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the four marts to ``<output>/marts`` and the nine datasets derived from them to ``<output>/datasets``."""
    folder = output or create_scratch_folder(spark)
    fact = write_table(read_fact(spark, data_dir).select(*MART_INPUT))
    marts = run_concurrently(
        spark,
        lambda name: write_table(MARTS[name](fact), f"{folder}/marts/{name}"),
        MARTS,
    )
    return refresh_dashboard(spark, dict(zip(MARTS, marts)), f"{folder}/datasets")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPIs: orders, revenue, item value, delivery days and on-time rate."""
    return compute_kpis_from_fact(read_fact(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, revenue and on-time rate for the two trend charts."""
    return months_in_order(monthly_mart(read_fact(spark, data_dir)))


def top_categories(
    spark: SparkSession, data_dir: str, count: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories by revenue, with order volume and review score, for the two category charts."""
    return leading_categories(category_mart(read_fact(spark, data_dir)), count)


def state_delivery_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by on-time rate and order volume, with delivery days and review score, for the two state charts."""
    return ranked_states(delivery_mart(read_fact(spark, data_dir)))


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order share, average payment and review score by payment type for the two payment charts."""
    return ranked_payment_types(payment_mart(read_fact(spark, data_dir)))
