"""Reconciliations in integer cents: revenue across warehouse layers, and order costs against payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import cents, cents_or_zero, item_cost_cents
from tallyhouse.functions.times import year_month
from tallyhouse.models.enriched import CATEGORY, PURCHASE_DATE, enrich
from tallyhouse.models.fact import fact_from_sources
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.schemas import ITEMS, PAYMENTS
from tallyhouse.sources.tables import Sources


def reconcile_revenue(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Return monthly revenue in staging and in the fact table, along with the portion that each mart covers."""
    month = year_month(PURCHASE_DATE).alias("year_month")
    revenue = cents("total_item_value")
    fact_filters = {
        "fact_cents": lit(True),
        "category_mart_cents": isnotnull(CATEGORY),
        "uncategorized_cents": isnull(CATEGORY),
        "delivery_mart_cents": isnotnull("customer_state") & isnotnull("delivery_days"),
        "canceled_cents": col("order_status") == "canceled",
    }
    amounts = union_all(
        [
            staging.select(month, revenue.alias("staging_cents")),
            fact.select(
                month,
                *[
                    when(condition, revenue).alias(name)
                    for name, condition in fact_filters.items()
                ]
            ),
        ]
    )
    totals = amounts.groupBy("year_month").agg(
        *[sum_or_zero(name).alias(name) for name in amounts.columns[1:]]
    )
    duplicate_cents = (col("staging_cents") - col("fact_cents")).alias(
        "duplicate_cents"
    )
    return totals.select("year_month", "staging_cents", duplicate_cents, *fact_filters)


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the amount due with the amount paid for each order. Both inputs must be deduplicated."""
    amounts = union_all(
        [
            items.select("order_id", item_cost_cents().alias("due_cents")),
            payments.select(
                "order_id", cents_or_zero("payment_value").alias("paid_cents")
            ),
        ]
    )
    difference = col("paid_cents") - col("due_cents")
    status = (
        when(isnull("due_cents"), "no_items")
        .when(isnull("paid_cents"), "unpaid")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("balanced")
    )
    return (
        amounts.groupBy("order_id")
        .agg(
            F.sum("due_cents").alias("due_cents"),
            F.sum("paid_cents").alias("paid_cents"),
        )
        .withColumns({"difference_cents": difference, "status": status})
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue differences between staging, the fact table and the category and delivery marts."""
    sources = Sources.from_parquet(spark, data_dir)
    return reconcile_revenue(enrich(sources), fact_from_sources(sources))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's cost against its total payments."""
    sources = Sources.from_parquet(spark, data_dir)
    return reconcile_payments(
        sources.unique(ITEMS, "price", "freight_value"),
        sources.unique(PAYMENTS, "payment_value"),
    )
