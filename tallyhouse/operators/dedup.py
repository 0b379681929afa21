"""Deterministic deduplication to one row per key, independent of input order.

Both ``least_row`` and ``first_row`` reduce map-side, so a key with any number of duplicates shuffles one row per task.
Null keys are treated as equal, and rows are compared column by column with nulls last.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.storage.scratch import materialize

# Number of 64-bit words in the duplicate key bitmap, which bounds the broadcast size.
_BITMAP_WORDS = 1 << 19


def _format_columns(template: str, columns: Iterable[str]) -> str:
    return ", ".join(template.format(f"`{name}`") for name in columns)


def min_struct(*columns: str, among_largest: str | None = None) -> Column:
    """Aggregate to a struct of ``columns`` from the minimum row, sorting first by descending ``among_largest`` if set."""
    descending_fields = (
        [_format_columns("{0} IS NULL, NOT isnan({0}), -{0}", [among_largest])]
        if among_largest
        else []
    )
    fields = ", ".join(
        [*descending_fields, _format_columns("{0} IS NULL, {0}", columns)]
    )
    return expr(f"min(struct({fields}))")


def least_row(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``key`` and ``order_by`` columns of the minimum row for each key.

    The optimizer knows that this aggregate is unique by key, so it eliminates a left join to it when none of its
    columns are used. Prefer this for lookup tables.
    """
    min_rows = rows.groupBy(*key).agg(min_struct(*order_by).alias("_least"))
    return min_rows.selectExpr(
        *[f"`{name}`" for name in key], *[f"_least.`{name}`" for name in order_by]
    )


def first_row(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all columns of the minimum row for each key. ``key`` and ``order_by`` must determine the other columns.

    The other columns are only passed through, so the optimizer prunes them when unused. Prefer this for wide rows.
    """
    window = f"PARTITION BY {_format_columns('{}', key)} ORDER BY {_format_columns('{} NULLS LAST', order_by)}"
    return (
        rows.selectExpr("*", f"row_number() OVER ({window}) AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], num_words: int = _BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a guaranteed unique key and possible duplicates. Only key hashes are shuffled.

    Each duplicated hash sets one bit in a bitmap (a single-hash Bloom filter). A unique row that maps to a set bit is
    a false positive, so a saturated bitmap costs time but never misses a duplicate. ``rows`` is scanned once for the
    keys and once for each output.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright("_hash", 6), lit(num_words))
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = rows.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )

    joined = (
        rows.withColumn("_hash", key_hash)
        .withColumn("_word", word_index)
        .join(broadcast(bitmap), "_word", "left")
    )
    is_unique = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == 0
    return joined.filter(is_unique).select(*rows.columns), joined.filter(
        ~is_unique
    ).select(*rows.columns)
