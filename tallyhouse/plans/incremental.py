"""Incremental updates of stored tables from the order change feed, without a full rebuild."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from tallyhouse.models.fact import build_fact_for_orders, get_or_build_fact_table
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.periods import collapse_into_periods
from tallyhouse.sources.schemas import (
    LONG,
    ORDER_UPDATES,
    ORDERS,
    PURCHASED_AT,
    TEXT,
    TIME,
    schema_of,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.storage.scratch import materialize, create_scratch_folder

ORDER_TABLE_SCHEMA = StructType(
    ORDERS.schema.fields
    + schema_of(update_id=LONG, changed_at=TIME, action=TEXT).fields
)


def get_latest_versions(versions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest row for each order by ``changed_at``, then ``update_id``. Nulls sort as oldest."""
    version = struct(
        "changed_at",
        "update_id",
        *[name for name in ORDERS.columns if name != "order_id"],
    )
    latest = (
        filter_not_null(versions, "order_id")
        .groupBy("order_id")
        .agg(F.max(version).alias("latest"), *aggregates)
    )
    return latest.select("*", "latest.*").drop("latest")


def get_changed_orders(updates: DataFrame) -> DataFrame:
    """Materialize the latest version of each updated order, with the columns of the order export."""
    return materialize(get_latest_versions(updates).select(ORDERS.columns))


def get_order_table(spark: SparkSession, folder: str | None = None) -> MonthlyTable:
    """Return the order table, partitioned by purchase month. Updates mostly hit recent orders, so few partitions change."""
    return MonthlyTable(
        spark,
        folder or create_scratch_folder(spark),
        ORDER_TABLE_SCHEMA,
        PURCHASED_AT,
        ORDERS.key,
    )


def load_orders(table: MonthlyTable, sources: Sources) -> None:
    """Initialize the order table from the export, with one row per order."""
    null = lit(None)
    initial_metadata = {
        "update_id": null.cast(LONG),
        "changed_at": null.cast(TIME),
        "action": lit("untouched"),
    }
    table.replace(sources.unique(ORDERS).withColumns(initial_metadata))


def upsert_orders(table: MonthlyTable, updates: DataFrame) -> list[str]:
    """Insert new orders, update existing ones and return the rewritten months.

    The latest version by change time is kept, whether stored or incoming, so feeds can be replayed in any order.
    """
    changes = materialize(get_latest_versions(updates))

    def apply_changes(existing: DataFrame) -> DataFrame:
        was_exported = bool_or(col("action") != "inserted")
        action = when(was_exported, "updated").otherwise("inserted").alias("action")
        return get_latest_versions(union_all([existing, changes]), action)

    return table.merge(changes.select("order_id"), apply_changes)


def refresh_fact(
    table: MonthlyTable, updates: DataFrame, sources: Sources
) -> list[str]:
    """Rebuild the fact rows of updated orders from their latest versions and return the rewritten months.

    Each order's latest update is stored alongside the fact table, so feeds may arrive out of order: an update older
    than the last applied one is ignored. A replayed update is reapplied, which recovers an interrupted run.
    """
    incoming = materialize(get_latest_versions(updates))
    applied_updates = MonthlyTable(
        table.spark,
        f"{table.folder}/_updates",
        incoming.schema,
        "changed_at",
        ORDERS.key,
    )
    previous = applied_updates.read().join(incoming, "order_id", "left_semi")
    previous = previous.selectExpr(
        "order_id", "struct(changed_at, update_id) AS applied"
    )
    is_latest = isnull("applied") | (
        struct("changed_at", "update_id") >= col("applied")
    )
    latest = materialize(
        incoming.join(previous, "order_id", "left").filter(is_latest).drop("applied")
    )

    applied_updates.merge(latest.select("order_id"), lambda _: latest)
    return table.merge(
        latest.select("order_id"),
        lambda _: build_fact_for_orders(latest.select(ORDERS.columns), sources),
    )


def orders_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the order table at ``output``, initializing it from the export on the first run."""
    sources = Sources.from_parquet(spark, data_dir)
    table = get_order_table(spark, output)
    if not table.is_loaded():
        load_orders(table, sources)
    upsert_orders(table, sources.raw(ORDER_UPDATES))
    return table.read()


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed to the fact table at ``output`` (built if missing), rewriting only the affected months."""
    sources = Sources.from_parquet(spark, data_dir)
    table = get_or_build_fact_table(spark, data_dir, output)
    refresh_fact(table, sources.raw(ORDER_UPDATES), sources)
    return table.read()


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Return one row per order and continuous status period. Timestamp ties go to the highest ``update_id``."""
    statuses = (
        filter_not_null(updates, "order_id")
        .groupBy("order_id", "changed_at")
        .agg(max_by("order_status", "update_id").alias("order_status"))
    )
    periods = collapse_into_periods(statuses, "order_id", "changed_at", "order_status")
    return periods.withColumn("is_current", col("valid_to").isNull())


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of order statuses from the change feed."""
    return build_status_periods(
        Sources.from_parquet(spark, data_dir).raw(ORDER_UPDATES)
    )
