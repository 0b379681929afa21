"""Helpers for reading, overwriting and publishing plain Parquet tables."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.storage.paths import SharedPath
from tallyhouse.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

SNAPPY = "snappy"
# Used for wide rows that are stored several times. IDs make up most of their size, and Snappy barely compresses them.
ZSTD = "zstd"

# Entries that Spark and this library create in a table folder: data files, partitions, metadata and checksums.
_TABLE_ENTRY = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")
_PUBLICATION, _CURRENT = "publication", "current"
# Keep staged files below Spark's split size, because splitting a file can produce empty partitions.
_STAGED_FILE_ROWS = 200_000


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Recursively read all ``*.parquet`` files under ``folder``, resolving columns by name."""
    return spark.read.schema(schema).parquet(
        folder, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )


def read_or_empty(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Like :func:`read_folder`, but return an empty DataFrame with no ``inputFiles()`` if the folder is missing."""
    exists = SharedPath(spark, folder).exists()
    return (
        read_folder(spark, folder, schema)
        if exists
        else spark.read.schema(schema).parquet()
    )


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is missing, empty or a Spark-written table, so a mistyped path cannot cause data loss."""
    path = SharedPath(spark, folder)
    if (path / "_SUCCESS").exists():
        return
    if unexpected := [
        name for name in path.names() if not _TABLE_ENTRY.fullmatch(name)
    ]:
        raise FileExistsError(
            f"Refusing to replace {folder}: it holds {unexpected[0]}, which is not part of a table."
        )


def write_table(
    df: DataFrame,
    folder: str | None = None,
    num_files: int | None = None,
    compression: str = SNAPPY,
) -> DataFrame:
    """Overwrite ``folder`` (a scratch folder by default) with ``df`` as Parquet and read the result back.

    ``num_files`` sets the number of output files, and therefore of write tasks, at the cost of staging the data
    first. Without it, the existing partitioning is used.
    """
    folder = folder or create_scratch_folder(df.sparkSession)
    require_replaceable(df.sparkSession, folder)
    (_repartition_via_staging(df, num_files) if num_files else df).write.parquet(
        folder, mode="overwrite", compression=compression
    )
    return read_folder(df.sparkSession, folder, df.schema)


def _repartition_via_staging(df: DataFrame, num_partitions: int) -> DataFrame:
    """Stage ``df`` at full parallelism, then read it back in ``num_partitions`` partitions.

    The downstream tasks read compressed Parquet, a fraction of the bytes that a shuffle would send them. Falls back
    to a shuffle only when the staged data has too few input splits to fill every partition.
    """
    folder = create_scratch_folder(df.sparkSession)
    df.write.option("maxRecordsPerFile", _STAGED_FILE_ROWS).parquet(
        folder, mode="overwrite", compression=ZSTD
    )
    staged = read_folder(df.sparkSession, folder, df.schema)
    coalesced = staged.coalesce(num_partitions)
    return (
        coalesced
        if coalesced.select(spark_partition_id()).distinct().count() == num_partitions
        else staged.repartition(num_partitions)
    )


def write_table_and_log(
    df: DataFrame,
    folder: str | None = None,
    num_files: int | None = None,
    compression: str = SNAPPY,
) -> DataFrame:
    """Call :func:`write_table` and log the row count, which comes from the Parquet metadata."""
    written = write_table(df, folder, num_files, compression)
    log.info("Wrote %d rows to %s", written.count(), folder or "a scratch folder")
    return written


def publish(
    spark: SparkSession, work_folder: str, target: str, schema: StructType
) -> bool:
    """Overwrite ``target`` with the Parquet data in ``work_folder``. If it has no rows, skip and return ``False``.

    The data is written as the target's only partition. On a dynamic partition overwrite, Spark writes all new files
    before deleting the old ones, so a failed copy leaves the previous version intact and a successful one replaces it.
    """
    if SharedPath(spark, work_folder).overlaps(SharedPath(spark, target)):
        raise ValueError(
            f"Cannot publish {work_folder} to {target}: one contains the other."
        )
    df = read_or_empty(spark, work_folder, schema)
    if not (row_count := df.count()):
        log.warning("Nothing to publish in %s; %s is unchanged", work_folder, target)
        return False

    require_replaceable(spark, target)
    entries = {
        name
        for name in SharedPath(spark, target).names()
        if not name.startswith(("_", "."))
    }
    overwrite_mode = "dynamic"
    if entries - {f"{_PUBLICATION}={_CURRENT}"}:
        # Replacing a different layout requires clearing the folder, so stage the input first to verify it is readable.
        df, overwrite_mode = write_table(df), "static"
    writer = df.withColumn(_PUBLICATION, lit(_CURRENT)).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(target, mode="overwrite", partitionBy=_PUBLICATION, compression=ZSTD)
    log.info("Published %d rows to %s", row_count, target)
    return True
