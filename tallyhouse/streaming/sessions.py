"""Purchase sessionization: group each customer's orders by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.times import year_month
from tallyhouse.models.entities import CUSTOMER_UNIQUE_ID
from tallyhouse.operators.copies import deduplicate_if_skewed
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.periods import build_partial_sessions, merge_sessions
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    LONG,
    ORDERS,
    PURCHASED_AT,
    TEXT,
    TIME,
    schema_of,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.streaming.runner import read_stream
from tallyhouse.streaming.seen import DedupStateStore
from tallyhouse.streaming.upsert import MergeSpec, UpsertJob

SESSION_GAP = timedelta(minutes=30)
_PURCHASE_SCHEMA = schema_of(
    customer_unique_id=TEXT, order_id=TEXT, order_purchase_timestamp=TIME
)
_SESSION_SCHEMA = schema_of(
    customer_unique_id=TEXT, session_start=TIME, session_end=TIME, purchases=LONG
)


class PurchaseSessions(UpsertJob):
    """Upserts new purchases into the stored sessions. A late-arriving purchase that bridges two sessions merges them."""

    reduced_schema = _PURCHASE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        folder: str | None = None,
        gap: timedelta = SESSION_GAP,
    ):
        super().__init__(spark, folder)
        self.sources = sources
        self.gap = gap
        self.table = MonthlyTable(
            spark,
            f"{self.folder}/sessions",
            _SESSION_SCHEMA,
            "session_end",
            [CUSTOMER_UNIQUE_ID],
        )
        self.seen = DedupStateStore(
            spark, f"{self.folder}/seen", _PURCHASE_SCHEMA, PURCHASED_AT
        )

    def reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        orders = filter_not_null(batch_df, "order_id", PURCHASED_AT).select(
            "order_id", PURCHASED_AT, "customer_id"
        )
        orders = deduplicate_if_skewed(orders, "order_id")
        customers = self.sources.concerning(orders, {CUSTOMERS: "customer_id"}).unique(
            CUSTOMERS, CUSTOMER_UNIQUE_ID
        )
        return self.seen.admit(
            balanced_join(
                orders, filter_not_null(customers, CUSTOMER_UNIQUE_ID), "customer_id"
            ),
            batch_id,
        )

    def revision(self, updates_df: DataFrame) -> MergeSpec:
        # Prune older partitions: sessions that ended more than the gap before the earliest new purchase cannot change.
        first_month = updates_df.select(
            year_month(F.min(PURCHASED_AT) - lit(self.gap))
        ).first()[0]

        def update_sessions(existing_df: DataFrame) -> DataFrame:
            partial_sessions = build_partial_sessions(
                updates_df, CUSTOMER_UNIQUE_ID, PURCHASED_AT, self.gap
            )
            partial_sessions = union_all(
                [partial_sessions, existing_df.withColumnRenamed("purchases", "events")]
            )
            return merge_sessions(
                partial_sessions, CUSTOMER_UNIQUE_ID, self.gap
            ).withColumnRenamed("events", "purchases")

        return MergeSpec(
            updates_df.select(CUSTOMER_UNIQUE_ID), update_sessions, first_month or ""
        )


def stream_purchase_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize a customer's orders at most 30 minutes apart, so split checkouts do not count as repeat purchases."""
    job = PurchaseSessions(spark, Sources.from_parquet(spark, data_dir), output)
    return job.catch_up(read_stream(spark, data_dir, ORDERS))
