"""Incremental updates to the fact table and the monthly mart from a stream of orders."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.crowding import find_hot_order_ids
from tallyhouse.models.fact import (
    FACT_TABLE,
    build_fact_from_staging,
    build_fact_for_orders,
    get_fact_table,
)
from tallyhouse.models.marts import PURCHASE_MONTH, monthly_mart, get_monthly_mart_table
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.skew import Keys
from tallyhouse.sources.schemas import ITEMS, ORDERS, PURCHASED_AT
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.paths import SharedPath
from tallyhouse.storage.scratch import materialize
from tallyhouse.streaming.runner import read_stream
from tallyhouse.streaming.upsert import MergeSpec, UpsertJob


class MonthlyMart(UpsertJob):
    """Enriches incoming orders from the static ``sources`` and upserts them into the fact table.

    The fact table's deduplication rule resolves conflicts, so a resent order may replace its earlier version or move
    to another month. Batches are only staged on arrival; the static tables are read at merge time. The mart is then
    recomputed for exactly the months whose fact rows were rewritten.
    """

    reduced_schema = ORDERS.schema

    def __init__(
        self, spark: SparkSession, sources: Sources, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.sources = sources
        self.table = get_fact_table(spark, f"{self.folder}/{FACT_TABLE}")
        self.mart = get_monthly_mart_table(
            self.table, f"{self.folder}/agg_monthly_orders"
        )

    def reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return filter_not_null(batch_df, PURCHASED_AT)

    def revision(self, incoming: DataFrame) -> MergeSpec:
        def merge_facts(stored: DataFrame) -> DataFrame:
            new_facts = build_fact_for_orders(
                incoming.select(ORDERS.columns), self.sources, self._hot_in_items
            )
            return build_fact_from_staging(union_all([stored, new_facts]))

        return MergeSpec(incoming.select("order_id"), merge_facts)

    def flush(self) -> None:
        self._refresh_mart(self._progress()[0])
        super().flush()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        super().catch_up(stream)
        return self.result()

    def result(self) -> DataFrame:
        """Return the stored mart if it is current, or compute it from the full fact table and pending batches."""
        is_current = self._refresh_marker(self._progress()[1]).exists()
        return (
            self.mart.read() if is_current else monthly_mart(super().result())
        ).orderBy(*PURCHASE_MONTH)

    @cached_property
    def _hot_in_items(self) -> Keys:
        return find_hot_order_ids(self.sources, ITEMS)

    def _merge(self, incoming: DataFrame, last_batch_id: int) -> None:
        super()._merge(incoming, last_batch_id)
        self._refresh_mart(last_batch_id)

    def _refresh_mart(self, last_batch_id: int) -> None:
        months = self.table.months_changed_by(f"batch-{last_batch_id}")
        marker = self._refresh_marker(last_batch_id)
        if months is not None and not marker.exists():
            self.mart.replace_months(
                materialize(monthly_mart(self.table.read(months))), months
            )
            marker.create_text()

    def _refresh_marker(self, last_batch_id: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.mart.folder}/_refreshed/batch-{last_batch_id}"
        )


def stream_monthly_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the fact table and the monthly mart from streaming orders, avoiding a full rebuild."""
    job = MonthlyMart(spark, Sources.from_parquet(spark, data_dir), output)
    return job.catch_up(read_stream(spark, data_dir, ORDERS))
