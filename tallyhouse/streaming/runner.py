"""Shared streaming utilities for reading a raw table as a stream and applying micro-batches to stored tables.

Rows can arrive arbitrarily late and must not be dropped, so there is no watermark, and Spark's state store would grow
without bound. Jobs keep their state in month-partitioned Parquet instead. Each batch is reduced before the shuffle,
and a batch that is replayed after a restart is applied exactly once.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.schemas import Table
from tallyhouse.storage.paths import as_glob
from tallyhouse.storage.scratch import create_scratch_folder


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<data_dir>/<table name>.parquet`` with the declared schema, picking up new files as they arrive."""
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(as_glob(data_dir, f"{table.name}.parquet"))


class StreamJob(ABC):
    """Updates the tables in ``folder`` from a stream. The checkpoint is stored with them, as they must stay in sync."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``. If unset, process available data and stop."""
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
