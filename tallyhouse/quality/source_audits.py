"""Audits of the raw tables for data quality issues that duplicate, drop or distort warehouse rows downstream."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.schemas import (
    APPROVED_AT,
    CUSTOMERS,
    DELIVERED,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
    SHIPPED_AT,
    TRANSLATION,
    WAREHOUSE_SOURCES,
    Table,
)
from tallyhouse.sources.tables import Sources


class Relationship(NamedTuple):
    """A relationship in which rows of ``origin`` are expected to match rows of ``target`` on the join key ``key``."""

    origin: Table
    target: Table
    key: str


RELATIONSHIPS = (
    *[Relationship(ORDERS, child, "order_id") for child in (ITEMS, PAYMENTS, REVIEWS)],
    *[Relationship(child, ORDERS, "order_id") for child in (ITEMS, PAYMENTS, REVIEWS)],
    Relationship(ORDERS, CUSTOMERS, "customer_id"),
    Relationship(ITEMS, PRODUCTS, "product_id"),
    Relationship(ITEMS, SELLERS, "seller_id"),
    Relationship(PRODUCTS, TRANSLATION, "product_category_name"),
)


def audit_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one row with the counts of a table's null, duplicate and conflicting keys.

    Rows are compared by a 64-bit fingerprint to avoid shuffling long review texts. The fingerprint includes null
    flags because ``xxhash64`` skips nulls.
    """
    fingerprint = xxhash64(
        *[part for name in table.columns for part in (isnull(name), name)]
    )
    key_stats = (
        df.select(*table.key, fingerprint.alias("fingerprint"))
        .groupBy(*table.key)
        .agg(
            count("*").alias("rows"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("differs"),
        )
    )
    has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in table.key))
    return key_stats.select(
        lit(table.name).alias("table_name"),
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(when(~has_key, col("rows"))).alias("null_key_rows"),
        count_if(has_key).alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(has_key & col("differs")).alias("conflicting_keys"),
        sum_or_zero(when(has_key, col("rows") - 1)).alias("surplus_rows"),
    )


def audit_relationships(
    sources: Sources, relationships: Sequence[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Count the rows with a null join key, no match, one match or multiple matches for each relationship."""
    join_keys = dict.fromkeys(link.key for link in relationships)
    return union_all(
        _compute_coverage_by_key(
            sources, key, [link for link in relationships if link.key == key]
        )
        for key in join_keys
    )


def _compute_coverage_by_key(
    sources: Sources, join_key: str, relationships: Sequence[Relationship]
) -> DataFrame:
    """Compute coverage for all relationships on ``join_key`` from one aggregation of key counts, without any joins."""
    tables = list(
        dict.fromkeys(
            table for link in relationships for table in (link.origin, link.target)
        )
    )
    keys = union_all(
        sources.raw(table).select(join_key, lit(index).alias("source"))
        for index, table in enumerate(tables)
    )
    key_counts = keys.groupBy(join_key).agg(
        *[
            count_if(col("source") == index).alias(table.name)
            for index, table in enumerate(tables)
        ]
    )
    return key_counts.agg(
        array(*map(_relationship_counts, relationships)).alias("links")
    ).select(inline("links"))


def _relationship_counts(link: Relationship) -> Column:
    match_count = when(col(link.key).isNotNull(), col(link.target.name))
    conditions = {
        "null_key_rows": match_count.isNull(),
        "unmatched_rows": match_count == 0,
        "single_match_rows": match_count == 1,
        "multi_match_rows": match_count > 1,
    }
    return struct(
        lit(link.origin.name).alias("from_table"),
        lit(link.target.name).alias("to_table"),
        lit(link.key).alias("key_column"),
        *[
            sum_or_zero(when(condition, col(link.origin.name))).alias(name)
            for name, condition in conditions.items()
        ],
    )


def count_timeline_violations(orders: DataFrame) -> DataFrame:
    """Count the rows with missing or out-of-sequence timestamps for each order and rule."""
    rules = {
        "no_purchase_time": isnull(PURCHASED_AT),
        "shipped_before_approval": col(SHIPPED_AT) < col(APPROVED_AT),
        "delivered_before_purchase": col(DELIVERED) < col(PURCHASED_AT),
        "delivered_before_shipping": col(DELIVERED) < col(SHIPPED_AT),
        "delivered_without_date": (col("order_status") == "delivered")
        & isnull(DELIVERED),
    }
    violations = array_compact(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )
    return (
        orders.select("order_id", explode(violations).alias("rule"))
        .groupBy("order_id", "rule")
        .agg(count("*").alias("failing_rows"))
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each of the eight sources, before they fan out enriched rows."""
    sources = Sources.from_parquet(spark, data_dir)
    return union_all(
        audit_keys(sources.raw(table), table) for table in WAREHOUSE_SOURCES
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing matches, orphaned rows and multiple matches for the ten relationships between the sources."""
    return audit_relationships(Sources.from_parquet(spark, data_dir))


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with missing or out-of-sequence timestamps, which drop fact rows or distort delivery metrics."""
    return count_timeline_violations(Sources.from_parquet(spark, data_dir).raw(ORDERS))
