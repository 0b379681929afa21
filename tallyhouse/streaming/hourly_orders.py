"""Streaming order counts per purchase hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.functions.times import hour_start
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.sources.schemas import LONG, ORDERS, PURCHASED_AT, TEXT, TIME, schema_of
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.streaming.runner import read_stream
from tallyhouse.streaming.seen import DedupStateStore
from tallyhouse.streaming.upsert import MergeSpec, UpsertJob

_COUNT_SCHEMA = schema_of(hour_start=TIME, hour_end=TIME, total_orders=LONG)


class HourlyOrders(UpsertJob):
    """Maintains hourly order counts, counting each order at most once per hour."""

    reduced_schema = schema_of(hour_start=TIME, order_id=TEXT)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = MonthlyTable(
            spark, f"{self.folder}/hourly_orders", _COUNT_SCHEMA, "hour_start"
        )
        self.seen = DedupStateStore(
            spark, f"{self.folder}/seen", self.reduced_schema, "hour_start"
        )

    def reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        orders = filter_not_null(batch_df, "order_id", PURCHASED_AT).withColumn(
            "hour_start", hour_start(PURCHASED_AT)
        )
        return self.seen.admit(orders, batch_id)

    def revision(self, incoming: DataFrame) -> MergeSpec:
        counts = incoming.groupBy("hour_start").agg(count("*").alias("total_orders"))

        def merge_counts(stored: DataFrame) -> DataFrame:
            totals = (
                union_all([stored, counts])
                .groupBy("hour_start")
                .agg(F.sum("total_orders").alias("total_orders"))
            )
            return totals.withColumn("hour_end", expr("hour_start + INTERVAL 1 HOUR"))

        return MergeSpec(counts.select("hour_start"), merge_counts)


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct streaming orders per clock hour, for live monitoring of sales events."""
    return HourlyOrders(spark, output).catch_up(read_stream(spark, data_dir, ORDERS))
