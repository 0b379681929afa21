"""The latest state of each order, built from a change feed with out-of-order and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.sources.schemas import (
    DELIVERED,
    LONG,
    ORDER_UPDATES,
    ESTIMATED_DELIVERY,
    TEXT,
    TIME,
    schema_of,
)
from tallyhouse.storage.monthly_table import KeyedMonthlyTable
from tallyhouse.streaming.runner import read_stream
from tallyhouse.streaming.seen import DedupStateStore
from tallyhouse.streaming.upsert import KEY_BUCKETS, MergeSpec, UpsertJob

_UPDATE_SCHEMA = schema_of(
    order_id=TEXT,
    update_id=LONG,
    changed_at=TIME,
    order_status=TEXT,
    is_overdue=BooleanType(),
)
_STATE_SCHEMA = StructType(
    _UPDATE_SCHEMA.fields + schema_of(updates=LONG, first_changed_at=TIME).fields
)


def _merge_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("order_id")
        .agg(
            F.max(
                struct("changed_at", "update_id", "order_status", "is_overdue")
            ).alias("latest"),
            F.sum("updates").alias("updates"),
            F.min("first_changed_at").alias("first_changed_at"),
        )
        .select("order_id", "latest.*", "updates", "first_changed_at")
    )


class OrderStates(UpsertJob):
    """Merges each update into its order's state exactly once, keeping the latest by event time, not arrival time."""

    reduced_schema = _UPDATE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int = KEY_BUCKETS
    ):
        super().__init__(spark, folder)
        location = f"{self.folder}/order_states"
        self.table = KeyedMonthlyTable(
            spark, location, _STATE_SCHEMA, "changed_at", ["order_id"], buckets
        )
        self.seen = DedupStateStore(
            spark, f"{self.folder}/seen", _UPDATE_SCHEMA, "changed_at"
        )

    def reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_overdue = coalesce(
            coalesce(DELIVERED, "changed_at") > col(ESTIMATED_DELIVERY), lit(False)
        )
        return self.seen.admit(
            filter_not_null(batch_df, "order_id").withColumn("is_overdue", is_overdue),
            batch_id,
        )

    def revision(self, incoming: DataFrame) -> MergeSpec:
        states = incoming.withColumns(
            {"updates": lit(1), "first_changed_at": col("changed_at")}
        )
        return MergeSpec(
            states.select("order_id"),
            lambda stored: _merge_states(union_all([stored, states])),
        )


def stream_latest_order_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Track the latest status, overdue delivery flag and update count of each order in the change feed."""
    return OrderStates(spark, output, buckets).catch_up(
        read_stream(spark, data_dir, ORDER_UPDATES)
    )
