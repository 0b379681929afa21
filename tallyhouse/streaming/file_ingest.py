"""Continuous ingestion of uploaded CSV files into typed raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import (
    CSV_SOURCES,
    LONG,
    TEXT,
    TIME,
    UPLOADS,
    Table,
    schema_of,
)
from tallyhouse.sources.uploads import (
    parse_file_records,
    deduplicate_uploads,
    filter_by_tables,
    stage_records,
    cast_records,
)
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.storage.parquet import read_or_empty, write_table
from tallyhouse.storage.paths import ManagedFolder
from tallyhouse.storage.scratch import get_shared_folder
from tallyhouse.streaming.runner import StreamJob, read_stream

_LEDGER_SCHEMA = schema_of(
    upload_id=LONG, file_name=TEXT, source_table=TEXT, uploaded_at=TIME, batch_id=LONG
)


class FileIngest(StreamJob):
    """Appends uploaded records to one typed table per source, using a ledger to ingest each file name only once.

    Each batch writes to its own folders, so a replay overwrites the earlier attempt instead of duplicating records.
    Every batch reads the ledger, so it is compacted periodically to limit its file count.
    """

    batches_between_compactions = 32

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._ledger = MonthlyTable(
            spark, f"{self.folder}/ledger", _LEDGER_SCHEMA, "uploaded_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id % self.batches_between_compactions == 0:
            self._ledger.compact(small_files=1)
        staging = ManagedFolder(self.spark, get_shared_folder(self.spark), "tallyhouse")
        new_files = deduplicate_uploads(
            batch_df, self.names_before(batch_id), f"{staging}/losing"
        )
        entries = new_files.withColumn("batch_id", lit(batch_id).cast(LONG)).select(
            _LEDGER_SCHEMA.names
        )
        entries = write_table(entries, f"{staging}/claims")
        self._ledger.append(entries)
        records = stage_records(
            parse_file_records(filter_by_tables(new_files, CSV_SOURCES)),
            f"{staging}/records",
        )

        def write_records(table: Table) -> None:
            write_table(cast_records(records, table), self._location(table, batch_id))

        sources = {
            name
            for (name,) in filter_by_tables(entries, CSV_SOURCES)
            .select("source_table")
            .distinct()
            .collect()
        }
        run_concurrently(
            self.spark,
            write_records,
            [table for table in CSV_SOURCES if table.name in sources],
        )
        staging.remove()

    def names_before(self, batch_id: int) -> DataFrame:
        """Return the file names ingested by earlier batches."""
        return (
            self._ledger.read().filter(col("batch_id") < batch_id).select("file_name")
        )

    def ledger(self) -> DataFrame:
        """Return the accepted upload for each file name, dropping duplicate entries left by replayed batches."""
        return self._ledger.read().distinct()

    def table(self, table: Table, batch_id: int | None = None) -> DataFrame:
        """Read the ingested rows of a source table, optionally for a single batch."""
        return read_or_empty(self.spark, self._location(table, batch_id), table.schema)

    def _location(self, table: Table, batch_id: int | None) -> str:
        return f"{self.folder}/{table.name}" + (
            "" if batch_id is None else f"/batch-{batch_id:08d}"
        )

    def result(self) -> DataFrame:
        def compute_table_stats(table: Table) -> DataFrame:
            null_cells = sum(count_if(isnull(name)) for name in table.columns)
            counts = self.table(table).agg(
                count("*").alias("stored_rows"), null_cells.alias("null_cells")
            )
            return counts.withColumn("source_table", lit(table.name))

        file_stats = self.ledger().groupBy("source_table")
        file_stats = file_stats.agg(
            count("*").alias("files"), F.max("uploaded_at").alias("last_uploaded_at")
        )
        summary = file_stats.join(
            union_all(map(compute_table_stats, CSV_SOURCES)), "source_table"
        )
        return summary.select(
            "source_table", "files", "stored_rows", "null_cells", "last_uploaded_at"
        )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest streaming CSV uploads, deduplicated by file name, and return file, row and null counts per source."""
    return FileIngest(spark, output).catch_up(read_stream(spark, data_dir, UPLOADS))
