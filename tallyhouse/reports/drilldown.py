"""Slice the fact table by date, state and category, either on demand or as a precomputed cube."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping

from tallyhouse.functions import measures
from tallyhouse.functions.times import year_month
from tallyhouse.models.enriched import CATEGORY, PURCHASE_DATE
from tallyhouse.models.entities import CUSTOMER_UNIQUE_ID, STATE
from tallyhouse.models.fact import get_or_build_fact_table, read_fact
from tallyhouse.storage.monthly_table import MonthlyTable


def drill_down(
    fact: MonthlyTable,
    first_date: date,
    last_date: date,
    state: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Aggregate orders, revenue and delivery time by state and category over an inclusive purchase date range.

    Month partitions outside the range are pruned; in the rest, state and category filters skip row groups.
    """
    months = [
        month
        for month in fact.months()
        if first_date.isoformat()[:7] <= month <= last_date.isoformat()[:7]
    ]
    df = fact.read(months).filter(col(PURCHASE_DATE).between(first_date, last_date))
    if state is not None:
        df = df.filter(col(STATE) == state)
    if category is not None:
        df = df.filter(col(CATEGORY) == category)
    return df.groupBy(STATE, CATEGORY).agg(
        measures.total_orders(),
        measures.total_order_items(),
        measures.total_revenue(),
        measures.average("delivery_days"),
    )


def build_sales_cube(fact: DataFrame) -> DataFrame:
    """Compute exact order, customer, item and revenue totals for all eight grouping sets of month, state and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category.

    A single cube with two distinct counts would expand every row 24 times. However, each order in the fact table has
    one month, state and customer, and spans only categories. Aggregating orders with and without category (a 2x
    expansion) makes the order counts additive, so only that smaller result is expanded for month and state.
    """
    df = fact.withColumn("year_month", year_month(PURCHASE_DATE))
    order_keys = ["year_month", STATE, CUSTOMER_UNIQUE_ID, "order_id"]
    orders = df.groupingSets(
        [[*order_keys, CATEGORY], order_keys], *order_keys, CATEGORY
    ).agg(
        grouping(CATEGORY).alias("all_categories"),
        measures.total_order_items(),
        measures.total_revenue(),
    )

    sums = [F.sum(name).alias(name) for name in ("total_order_items", "total_revenue")]
    customer_keys = ["all_categories", CATEGORY, CUSTOMER_UNIQUE_ID]
    grouping_sets = [
        [*customer_keys, *dims]
        for dims in (["year_month", STATE], ["year_month"], [STATE], [])
    ]
    rolled_up = (
        4 * grouping("year_month") + 2 * grouping(STATE) + col("all_categories")
    ).alias("rolled_up")
    customers = orders.groupingSets(
        grouping_sets, *customer_keys, "year_month", STATE
    ).agg(rolled_up, count("order_id").alias("orders"), *sums)

    return customers.groupBy("rolled_up", "year_month", STATE, CATEGORY).agg(
        F.sum("orders").alias("total_orders"),
        count(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
        *sums
    )


def fact_drilldown(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_date: date = date(2017, 11, 15),
    last_date: date = date(2018, 1, 15),
    state: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Aggregate a date range by state and category from the fact table in ``output``, building it if missing."""
    return drill_down(
        get_or_build_fact_table(spark, data_dir, output),
        first_date,
        last_date,
        state,
        category,
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers and revenue for every combination of month, state and category, with all subtotals."""
    return build_sales_cube(read_fact(spark, data_dir))
