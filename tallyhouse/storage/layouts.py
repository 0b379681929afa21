"""File layouts. Each layout function distributes and sorts the rows and returns a writer for a path or a table.

With ``arranged``, the input is already partitioned by time, so it is sorted within partitions without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, lit, xxhash64

from tallyhouse.functions.times import year_month
from tallyhouse.session import get_shuffle_partitions

MONTH = "partition_month"
UNDATED = "undated"


def month_partition(time_col: Column | str) -> Column:
    """Return the month partition value for ``time_col``. Nulls go to a default partition."""
    return coalesce(year_month(time_col), lit(UNDATED))


def partition_by_month(
    df: DataFrame,
    time_col: Column | str,
    sort_by: Sequence[str] = (),
    arranged: bool = False,
) -> DataFrameWriter:
    """Partition by month into evenly sized files, sorted by ``sort_by`` for data skipping with Parquet statistics."""
    return partition_by_label(df, month_partition(time_col), sort_by, arranged)


def partition_by_label(
    df: DataFrame, label: Column, sort_by: Sequence[str] = (), arranged: bool = False
) -> DataFrameWriter:
    """Like :func:`partition_by_month`, but use ``label`` as the partition value.

    Unlike repartitioning, rebalancing splits a large month across as many tasks as its size requires.
    """
    labelled = df.withColumn(MONTH, label)
    balanced = labelled if arranged else labelled.hint("rebalance", MONTH)
    return balanced.sortWithinPartitions(MONTH, *sort_by).write.partitionBy(MONTH)


def partition_and_cluster(
    df: DataFrame, partition_col: str, cluster_by: Sequence[str], arranged: bool = False
) -> DataFrameWriter:
    """Partition by ``partition_col``, with each partition's files covering consecutive ranges of ``cluster_by``."""
    sort_cols = [partition_col, *cluster_by]
    partitioned = df if arranged else repartition_by_even_ranges(df, sort_cols)
    return partitioned.sortWithinPartitions(*sort_cols).write.partitionBy(partition_col)


def bucket_by_key(
    df: DataFrame, key: str, sort_by: str, num_buckets: int, arranged: bool = False
) -> DataFrameWriter:
    """Bucket rows by ``key``. A large bucket is written by multiple tasks as multiple sorted files."""
    partitioned = df if arranged else repartition_by_even_ranges(df, [key, sort_by])
    return partitioned.write.bucketBy(num_buckets, key).sortBy(sort_by)


def repartition_by_even_ranges(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``sort_cols``. The input must be read directly from Parquet files.

    A hash of the file path and row index breaks ties, so even identical rows can be spread across tasks and
    partition assignment is deterministic on task retries.
    """
    with_tiebreaker = df.withColumn(
        "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    return with_tiebreaker.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols, "_place"
    ).drop("_place")
