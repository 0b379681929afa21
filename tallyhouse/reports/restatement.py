"""Measure the impact of the change feed on previously reported monthly metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import cents
from tallyhouse.functions.times import year_month
from tallyhouse.models.enriched import PURCHASE_DATE
from tallyhouse.models.fact import fact_from_sources, build_fact_for_orders
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.incremental import get_changed_orders
from tallyhouse.sources.schemas import ORDER_UPDATES
from tallyhouse.sources.tables import Sources

_METRICS = ("orders", "revenue_cents", "on_time_items")


def compute_monthly_restatements(
    fact: DataFrame, updates: DataFrame, sources: Sources
) -> DataFrame:
    """Compute monthly orders, revenue and on-time items ``_before`` and ``_after`` applying ``updates`` to ``fact``.

    Nothing is written and only the changed orders are re-enriched, so this can run as a preview before a refresh.
    """
    changed_orders = get_changed_orders(updates)
    is_unchanged = isnull("is_changed")
    existing = (
        _aggregate_order_metrics(fact)
        .join(
            changed_orders.select("order_id", lit(True).alias("is_changed")),
            "order_id",
            "left",
        )
        .withColumns(
            {f"{name}_after": when(is_unchanged, col(name)) for name in _METRICS}
        )
        .withColumnsRenamed({name: f"{name}_before" for name in _METRICS})
    )
    updated = _aggregate_order_metrics(build_fact_for_orders(changed_orders, sources))
    updated = updated.withColumnsRenamed({name: f"{name}_after" for name in _METRICS})
    cols = [f"{name}_{suffix}" for name in _METRICS for suffix in ("before", "after")]
    return (
        union_all([existing, updated])
        .groupBy("year_month")
        .agg(*[sum_or_zero(name).alias(name) for name in cols])
    )


def _aggregate_order_metrics(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id", year_month(PURCHASE_DATE).alias("year_month")).agg(
        isnotnull("order_id").cast("long").alias("orders"),
        F.sum(cents("total_item_value")).alias("revenue_cents"),
        count_if("is_on_time").alias("on_time_items"),
    )


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how late-arriving and corrected orders will change monthly orders, revenue and on-time items."""
    sources = Sources.from_parquet(spark, data_dir)
    return compute_monthly_restatements(
        fact_from_sources(sources), sources.raw(ORDER_UPDATES), sources
    )
