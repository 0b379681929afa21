"""Product analytics: revenue concentration and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from tallyhouse.functions.money import price_revenue_cents
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.pairs import get_basket_members, find_frequent_pairs
from tallyhouse.sources.schemas import ITEMS
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize


def compute_revenue_concentration(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and compute their cumulative revenue share and ABC class.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of revenue, otherwise in B if
    less than ``b_percent``. Comparisons use exact decimals to avoid misclassifying products on a class boundary.
    """
    products = (
        filter_not_null(items, "product_id")
        .groupBy("product_id")
        .agg(price_revenue_cents())
    )
    products = materialize(products.filter("revenue_cents > 0"))
    ranked = with_running_totals(
        products,
        group_by=[],
        order_by=[desc("revenue_cents"), "product_id"],
        totals={"revenue_rank": lit(1), "cumulative_cents": col("revenue_cents")},
    )
    total_revenue = col("total_cents").cast("decimal(20, 0)")
    scaled_prior_revenue = (col("cumulative_cents") - col("revenue_cents")).cast(
        "decimal(20, 0)"
    ) * 100
    abc_class = (
        when(scaled_prior_revenue < total_revenue * a_percent, "A")
        .when(scaled_prior_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "total_cents", products.agg(F.sum("revenue_cents")).scalar()
    ).select(
        "product_id",
        "revenue_cents",
        "revenue_rank",
        (col("cumulative_cents") / col("total_cents")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_copurchase_pairs(items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their lift."""
    basket_members = get_basket_members(items, "order_id", "product_id")
    order_count = basket_members.agg(count_distinct("basket")).scalar()
    expected_count = col("baskets_a") / order_count * col("baskets_b")
    return find_frequent_pairs(basket_members).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("shared_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("shared") / expected_count).alias("lift"),
    )


def find_product_families(items: DataFrame) -> DataFrame:
    """Assign each sold product to a family: its connected component in the graph of frequent co-purchase pairs."""
    basket_members = get_basket_members(items, "order_id", "product_id")
    edges = materialize(find_frequent_pairs(basket_members).select("a", "b"))
    degrees = (
        edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("links"))
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    return (
        basket_members.select(col("member").alias("node"))
        .distinct()
        .join(degrees, "node", "left")
        .join(balanced_join(components, component_sizes, "component"), "node", "left")
        .select(
            col("node").alias("product_id"),
            coalesce("component", "node").alias("family_id"),
            coalesce("size", lit(1)).alias("family_size"),
            coalesce("links", lit(0)).alias("linked_products"),
        )
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes to separate the top earners from the long tail."""
    return compute_revenue_concentration(
        Sources.from_parquet(spark, data_dir).unique(ITEMS, "product_id", "price")
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs that are frequently bought together, with their lift."""
    return find_copurchase_pairs(Sources.from_parquet(spark, data_dir).raw(ITEMS))


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families linked by repeated co-purchases, for bundling and inventory planning."""
    return find_product_families(Sources.from_parquet(spark, data_dir).raw(ITEMS))
