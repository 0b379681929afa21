"""Streaming deduplication of order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.dedup import min_struct
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.schemas import ITEMS, LONG, schema_of
from tallyhouse.storage.monthly_table import KeyedMonthlyTable
from tallyhouse.storage.scratch import materialize
from tallyhouse.streaming.runner import read_stream
from tallyhouse.streaming.upsert import KEY_BUCKETS, MergeSpec, UpsertJob

# Matches the fact table's deduplication order, so both tables keep the same row for each item.
_DEDUP_ORDER = (
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "shipping_limit_date",
)


def _deduplicate_items(items: DataFrame) -> DataFrame:
    deduped = items.groupBy(*ITEMS.key).agg(
        min_struct(*_DEDUP_ORDER).alias("best"), F.sum("copies").alias("copies")
    )
    return deduped.select(
        *ITEMS.key, *[f"best.{name}" for name in _DEDUP_ORDER], "copies"
    )


class UniqueOrderItems(UpsertJob):
    """Keeps the top-ranked row for each order item, along with the number of rows received for it."""

    reduced_schema = StructType(ITEMS.schema.fields + schema_of(copies=LONG).fields)

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int = KEY_BUCKETS
    ):
        super().__init__(spark, folder)
        location = f"{self.folder}/order_items"
        self.table = KeyedMonthlyTable(
            spark,
            location,
            self.reduced_schema,
            "shipping_limit_date",
            ITEMS.key,
            buckets,
        )

    def reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return materialize(_deduplicate_items(batch_df.withColumn("copies", lit(1))))

    def revision(self, incoming: DataFrame) -> MergeSpec:
        return MergeSpec(
            incoming.select(*ITEMS.key),
            lambda stored: _deduplicate_items(union_all([stored, incoming])),
        )


def stream_dedup_order_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Upsert streaming items into a table with one row per order item; a higher-ranked row replaces the stored one."""
    return UniqueOrderItems(spark, output, buckets).catch_up(
        read_stream(spark, data_dir, ITEMS)
    )
