"""Hot key detection, so that jobs pay for skew handling only where it is needed."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, pmod, xxhash64

from tallyhouse.operators.frames import union_all

Name = TypeVar("Name")
# 64-bit key hashes, with None for the null key. A hash collision only causes another key to be treated as hot.
Keys = frozenset[int | None]

_NUM_BUCKETS = 256
# A key is hot above this share of the rows. The threshold is clamped: few rows never overload a task, very many do.
HOT_KEY_SHARE = 0.02
MIN_HOT_KEY_THRESHOLD = 1_000
MAX_HOT_KEY_THRESHOLD = 1_000_000
# Only the hottest keys are collected. The rest have too small a share to matter and go through a regular join.
_MAX_HOT_KEYS = 10_000


class JoinSpec(NamedTuple):
    """The join key column of one or both ``sides``. ``limit`` overrides the default hot key row threshold."""

    sides: Sequence[DataFrame]
    limit: int | None = None


def find_skewed_frames(key_dfs: Mapping[Name, DataFrame]) -> set[Name]:
    """Return the names of the DataFrames with a hot key. Each must hold only its key columns; null counts as a key.

    All rows are counted into a fixed number of hash buckets, so each task shuffles a few hundred counters regardless
    of key cardinality. A hot key shows up as an oversized bucket. Runs one Spark job.
    """
    return {
        name
        for name, (buckets, _) in zip(
            key_dfs, _find_hot_buckets(list(key_dfs.values()))
        )
        if buckets
    }


def has_hot_key(df: DataFrame, key_col: str) -> bool:
    """Return whether ``key_col`` contains a hot key. See :func:`find_skewed_frames`."""
    return bool(find_skewed_frames({key_col: df.select(key_col)}))


def find_hot_keys(key_dfs: Sequence[DataFrame]) -> Keys:
    """Return the keys that are hot in any of the single-column DataFrames. Only keys in hot buckets are counted."""
    hot_key_counts = [
        df.filter(_bucket(df).isin(buckets))
        .groupBy(expr(_key_hash_sql(df)))
        .count()
        .filter(col("count") > threshold)
        for df, (buckets, threshold) in zip(key_dfs, _find_hot_buckets(key_dfs))
        if buckets
    ]
    top_keys = (
        union_all(hot_key_counts).orderBy(desc("count")).take(_MAX_HOT_KEYS)
        if hot_key_counts
        else []
    )
    return frozenset(row.key for row in top_keys)


def find_fanout_keys(joins: Mapping[Name, JoinSpec]) -> dict[Name, Keys]:
    """Return the keys that are hot in each join's output, where a key's row counts on both sides multiply.

    Such a key may not be hot on either side alone, so all key hashes are counted exactly.
    """
    key_hashes = union_all(
        df.selectExpr(f"{join_index} AS link", f"{side} AS side", _key_hash_sql(df))
        for join_index, join in enumerate(joins.values())
        for side, df in enumerate(join.sides)
    )
    thresholds_sql = ", ".join(
        str(join.limit or MIN_HOT_KEY_THRESHOLD) for join in joins.values()
    )
    key_stats = (
        key_hashes.groupBy("link", "key")
        .agg(count("*").alias("rows"), F.sum("side").alias("right_rows"))
        .selectExpr(
            "*",
            "double(greatest(rows - right_rows, 1)) * greatest(right_rows, 1) AS joined",
        )
        .selectExpr("*", f"joined > array({thresholds_sql})[link] AS is_suspect")
        .groupBy("link", "is_suspect", expr("if(is_suspect, key, NULL) AS key"))
        .agg(F.sum("rows").alias("rows"), F.max("joined").alias("joined"))
        .orderBy("is_suspect", desc("joined"))
        .take(len(joins) + _MAX_HOT_KEYS)
    )

    def get_hot_keys(join_index: int, join: JoinSpec) -> Keys:
        threshold = join.limit or _hot_key_threshold(
            sum(row.rows for row in key_stats if row.link == join_index)
        )
        return frozenset(
            row.key
            for row in key_stats
            if row.link == join_index and row.is_suspect and row.joined > threshold
        )

    return {
        name: get_hot_keys(join_index, join)
        for join_index, (name, join) in enumerate(joins.items())
    }


def null_safe_isin(column: str, keys: Keys) -> Column:
    """Return a predicate that tests whether the column holds one of ``keys``. It never evaluates to null."""
    conditions = [f"`{column}` IS NULL"] if None in keys else []
    if hashes := sorted(keys - {None}):
        conditions.append(f"xxhash64(`{column}`) IN ({', '.join(map(str, hashes))})")
    return expr(" OR ".join(conditions) or "false")


def _key_hash_sql(df: DataFrame) -> str:
    (key_col,) = df.columns
    return f"if(`{key_col}` IS NULL, NULL, xxhash64(`{key_col}`)) AS key"


def _bucket(df: DataFrame) -> Column:
    return pmod(xxhash64(*df.columns), lit(_NUM_BUCKETS))


def _hot_key_threshold(row_count: int) -> float:
    return min(
        max(HOT_KEY_SHARE * row_count, MIN_HOT_KEY_THRESHOLD), MAX_HOT_KEY_THRESHOLD
    )


def _find_hot_buckets(key_dfs: Sequence[DataFrame]) -> list[tuple[list[int], float]]:
    """Return each DataFrame's oversized hash buckets and its hot key row threshold."""
    buckets = union_all(
        df.select(lit(index).alias("source"), _bucket(df).alias("bucket"))
        for index, df in enumerate(key_dfs)
    )
    sizes_by_source = [[0] * _NUM_BUCKETS for _ in key_dfs]
    for source, bucket, size in buckets.groupBy("source", "bucket").count().collect():
        sizes_by_source[source][bucket] = size

    def find_oversized_buckets(sizes: list[int]) -> tuple[list[int], float]:
        median = sorted(sizes)[_NUM_BUCKETS // 2]
        threshold = _hot_key_threshold(sum(sizes))
        return [
            bucket for bucket, size in enumerate(sizes) if size - median > threshold
        ], threshold

    return list(map(find_oversized_buckets, sizes_by_source))
