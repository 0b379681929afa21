"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    split,
    transform,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BLOOM_FILTER_MAX_WORDS = 1 << 20


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return split(null_to_empty(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so Catalyst does not inline it into every downstream filter that references it."""
    return explode(array(value))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rows, selected and ordered by a hash of the unique ``key``. Keep all rows if they fit."""
    bucket = pmod(xxhash64(key, lit(seed)), lit(max(df.count(), 1)))
    # Without the filter, every task would send its own top ``size`` rows to the final merge.
    return df.filter(bucket < 2 * size).orderBy(bucket, key).limit(size)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` before a join, without shuffling it, to the rows whose ``key`` may be in ``keys_df``.

    The keys are hashed into a bitset of at most 2^20 words, which bounds the broadcast size. There are no false
    negatives. False positives increase with the number of keys and are removed by the subsequent join.
    """
    word_col = unique_column_name(df, "sieve_word")
    bits_col = unique_column_name(df, "sieve_bits")
    word_index = pmod(shiftright(xxhash64(key), 6), lit(_BLOOM_FILTER_MAX_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(xxhash64(key), lit(64)).cast("int")
    )
    bitset_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == col(word_col)) & (col(bits_col).bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitset_df), is_set, "left_semi")
