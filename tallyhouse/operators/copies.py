"""Keep heavily duplicated rows out of joins.

Spark detects a skewed join partition by its compressed size. Identical rows compress to almost nothing, so it splits
them late or not at all. Duplicates are therefore dropped where they are irrelevant, and counted where they matter.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
)

from tallyhouse.operators.skew import has_hot_key
from tallyhouse.session import get_shuffle_partitions


def deduplicate_if_skewed(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``df`` only if ``key`` is skewed, saving a shuffle otherwise. For callers that ignore duplicates."""
    return df.distinct() if has_hot_key(df, key) else df


def collapse_duplicates(df: DataFrame, count_column: str) -> DataFrame:
    """Return the distinct rows, each with its number of occurrences in ``count_column``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_column))


def expand_duplicates(
    df: DataFrame, count_columns: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Replicate each row by the product of its ``count_columns``, treating null as 1, and drop those columns.

    A row with n copies is shuffled as about sqrt(n) chunks that are exploded afterwards, so all tasks share the work.
    """
    num_copies = col("_copies")
    num_chunks = ceil(sqrt("_copies"))
    chunk_id = col("_part")
    return (
        df.withColumn(
            "_copies", math.prod(coalesce(name, lit(1)) for name in count_columns)
        )
        .withColumn("_part", explode(sequence(lit(1), num_chunks)))
        .repartition(get_shuffle_partitions(df.sparkSession), *spread_by, chunk_id)
        .withColumn("_copy", explode(sequence(chunk_id, num_copies, num_chunks)))
        .drop(*count_columns, "_copies", "_part", "_copy")
    )
