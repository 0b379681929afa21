"""Equi-joins that distribute a hot key across many tasks.

Spark splits a skewed join partition only if both inputs come directly from a shuffle, if nothing downstream relies
on the join's partitioning, and never on the nullable side of an outer join. A join to a deduplicated or aggregated
table violates the first condition and a later ``groupBy`` on the key violates the second, so the hot key silently
ends up in a single task. The joins here satisfy the first two conditions and salt the keys where the third applies.
Spark still broadcasts an input that is small enough.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tallyhouse.storage.scratch import materialize

_KEY_HASH = "_key_hash"
_SALTING_ROW_THRESHOLD = 64
_MAX_SALTED_KEYS = 100_000


def balanced_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``left.join(right, key, how)`` where ``left`` may be skewed on ``key``.

    One bit of the key's hash is added as an extra join key. It does not affect matches and compresses well. No other
    step is partitioned by it, so both inputs get their own shuffle and later steps cannot reuse the partitioning.
    """
    key_columns = [key] if isinstance(key, str) else list(key)
    key_hash = xxhash64(*key_columns) > 0
    joined = left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *key_columns], how
    )
    return joined.drop(_KEY_HASH)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    Spark partitions a null-safe join by derived expressions, so it can split skewed partitions as in
    :func:`balanced_join`.
    """
    aliases = {
        name: f"_right_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    join_condition = reduce(
        operator.and_,
        [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()],
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Compute ``left.join(right, key, "left")`` where ``right`` may be skewed on ``key``.

    The n right rows of a hot key are hashed into sqrt(n) salt buckets by ``salt_columns``, in which they should
    differ, and its left rows are replicated to every bucket. This also handles skew from join fan-out, which Spark
    cannot detect from the input size. Finding the hot keys costs one extra pass over ``right``.
    """
    key_counts = materialize(
        right.groupBy(key).count().filter(col("count") > _SALTING_ROW_THRESHOLD)
    )
    # At most _MAX_SALTED_KEYS keys can each hold this fraction of the rows, which bounds the broadcast size.
    hot_keys = key_counts.filter(
        col("count") * _MAX_SALTED_KEYS >= key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = broadcast(hot_keys.select(key, ceil(sqrt("count")).alias("_slices")))

    num_buckets = coalesce("_slices", lit(1))
    replicated_left = left.join(hot_keys, key, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_right = right.join(hot_keys, key, "left").select(
        *right.columns,
        pmod(xxhash64(*salt_columns), num_buckets).alias("_slice"),
        lit(True).alias("_is_match"),
    )
    # A hot key always has matches, so drop the unmatched left rows produced by empty salt buckets.
    joined = replicated_left.join(salted_right, [key, "_slice"], "left").filter(
        "_is_match OR _slices IS NULL"
    )
    return joined.drop("_slice", "_slices", "_is_match")
