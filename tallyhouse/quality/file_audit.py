"""Validation of landed CSV files against their declared schemas."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count_if, get, when

from tallyhouse.functions.parsing import is_readable
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.sources.schemas import CSV_SOURCES, Table
from tallyhouse.sources.uploads import (
    parse_file_records,
    filter_by_tables,
    read_landed_files,
)
from tallyhouse.storage.parquet import write_table
from tallyhouse.storage.scratch import materialize, create_scratch_folder

WRONG_WIDTH = "wrong_width"
UNREADABLE = "unreadable"


def _rejection_reason(table: Table) -> Column:
    """Return the rejection reason for a record of ``table``, or null if it is valid. Empty fields are allowed."""
    type_checks = [
        is_readable(get("fields", position), column.dataType.simpleString())
        for position, column in enumerate(table.schema)
    ]
    has_wrong_field_count = array_size("fields") != len(table.columns)
    return when(has_wrong_field_count, WRONG_WIDTH).when(
        ~reduce(operator.and_, type_checks), UNREADABLE
    )


def audit_files(files: DataFrame, quarantine_folder: str) -> DataFrame:
    """Overwrite ``quarantine_folder`` with rejected records and their reasons, and count records by file and outcome."""
    reason = coalesce(
        *[
            when(col("source_table") == table.name, _rejection_reason(table))
            for table in CSV_SOURCES
        ]
    )
    records = parse_file_records(
        filter_by_tables(files, CSV_SOURCES), keep_empty_files=True
    ).withColumn("reason", reason)
    # Parse the files only once: keep the rejected records plus one row per file, which carries its record count.
    audit_rows = materialize(
        records.filter("reason IS NOT NULL OR coalesce(record_number, 1) = 1").drop(
            "fields"
        )
    )
    write_table(
        filter_not_null(audit_rows, "reason").drop("records"), quarantine_folder
    )

    counts = audit_rows.groupBy(
        "file_name", "source_table", col("records").cast("long").alias("records")
    ).agg(
        *[
            count_if(col("reason") == reason_code).alias(reason_code)
            for reason_code in (WRONG_WIDTH, UNREADABLE)
        ]
    )
    return counts.withColumn(
        "clean", col("records") - col(WRONG_WIDTH) - col(UNREADABLE)
    )


def csv_ingest_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the valid and rejected records in each landed file, and quarantine the rejected ones in ``output``."""
    return audit_files(
        read_landed_files(spark, data_dir), output or create_scratch_folder(spark)
    )
