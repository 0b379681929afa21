"""Streaming upserts that do not rewrite the table for every batch.

A merge rewrites entire monthly partitions, which are far larger than a micro-batch. To limit write amplification, each
batch is reduced and staged, and many batches are merged at once. Pending batches are applied with merge-on-read.
"""

from abc import abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import LONG, schema_of
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.storage.parquet import read_or_empty, write_table
from tallyhouse.streaming.runner import StreamJob

# Bucket count for tables merged by key. Use many more for a large table, so that a merge touches only a subset.
KEY_BUCKETS = 4


class MergeSpec(NamedTuple):
    """A merge that replaces stored rows matching ``keys``, from month ``since`` onward, with ``revise(matched rows)``."""

    keys: DataFrame
    revise: Callable[[DataFrame], DataFrame]
    since: str = ""


class UpsertJob(StreamJob):
    """Upserts into ``table``, staging up to ``batches_per_merge`` batches in as many round-robin directories."""

    table: MonthlyTable
    reduced_schema: StructType
    batches_per_merge = 64

    @abstractmethod
    def reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's updates as ``reduced_schema`` rows. They must be cheap to re-read and identical on replay."""

    @abstractmethod
    def revision(self, updates_df: DataFrame) -> MergeSpec:
        """Build the merge spec for the reduced rows of one or more batches, each row tagged with its ``batch_id``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = self.reduce(batch_df, batch_id).withColumn(
            "batch_id", lit(batch_id).cast(LONG)
        )
        if batch_id == 0:
            self._merge(updates_df, batch_id)
            return
        write_table(
            updates_df, f"{self.folder}/waiting/{batch_id % self.batches_per_merge}"
        )
        if batch_id % self.batches_per_merge == 0:
            self.flush()

    def flush(self) -> None:
        """Merge pending batches so direct readers of the table's files see them. The last batch must be complete."""
        self.table.recover()
        pending_df, last_batch_id = self._waiting()
        if last_batch_id is not None:
            self._merge(pending_df, last_batch_id)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        self.start(stream_df).awaitTermination()
        self.flush()
        return self.table.read()

    def result(self) -> DataFrame:
        pending_df, last_batch_id = self._waiting()
        return (
            self.table.read()
            if last_batch_id is None
            else self.table.preview(*self.revision(pending_df))
        )

    def _merge(self, updates_df: DataFrame, last_batch_id: int) -> None:
        keys, update_fn, start_month = self.revision(updates_df)
        self.table.merge(keys, update_fn, f"batch-{last_batch_id}", start_month)

    def _waiting(self) -> tuple[DataFrame, int | None]:
        """Return the unmerged staged rows and their latest batch ID, which is None if nothing is pending."""
        last_merged_id, last_batch_id = self._progress()
        pending_df = self._set_aside().filter(col("batch_id") > last_merged_id)
        return pending_df, last_batch_id if last_batch_id > last_merged_id else None

    def _progress(self) -> tuple[int, int]:
        """Return the IDs of the last merged batch and the last non-empty batch.

        A merge is named after its last batch, so only the batches that are still staged need to be looked up.
        """
        staged_df = self._set_aside()
        batch_ids = (
            sorted(n for (n,) in staged_df.select("batch_id").distinct().collect())
            if staged_df.inputFiles()
            else []
        )
        merged_ids = (
            n
            for n in reversed(batch_ids)
            if self.table.months_changed_by(f"batch-{n}") is not None
        )
        return next(merged_ids, 0), max(batch_ids, default=0)

    def _set_aside(self) -> DataFrame:
        schema = StructType(
            self.reduced_schema.fields + schema_of(batch_id=LONG).fields
        )
        return read_or_empty(self.spark, f"{self.folder}/waiting", schema)
