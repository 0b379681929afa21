"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.paths import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It must be configured except in local mode, which falls back to a temporary folder under the SQL warehouse
    directory that is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = _create_temp_folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark))


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "tallyhouse")
    folder.remove_at_exit()
    return str(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, for results that are reused or feed an iteration.

    The optimizer keeps its original size estimate. For a small lookup derived from a large input, prefer
    ``parquet.write_table``, so that Spark can choose a broadcast join before shuffling the other side.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
