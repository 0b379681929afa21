"""Resample sources to target weights using Poisson sampling with replacement.

All randomness is derived from row hashes, so task retries and reruns on other clusters produce the same rows in the
same order.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.parquet import write_table

# Maps a source's name and total size to its relative weight.
Weighting = Callable[[Column, Column], Column]

# Higher rates are sampled as a sum of equal-rate draws. The probability that a draw exceeds _MAX_COPIES is below 2^-53.
_MAX_RATE = 16
_MAX_COPIES = 64


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign fixed relative weights. The key ``None`` matches null sources, and unlisted sources get weight 0."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")

    def get_weight(source: Column, _: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))

    return get_weight


def temperature_weights(exponent: float) -> Weighting:
    """Weight each source by ``size ** exponent``: 1 preserves the original proportions and 0 makes them uniform."""
    return lambda _, size: F.pow(size, lit(float(exponent)))


def compute_sampling_rates(
    documents: DataFrame,
    weighting: Weighting,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_share`` of the mixture and required sampling ``rate`` for each ``source``.

    The mixture is ``epochs`` times the size of the corpus. ``size`` is the per-row size expression and defaults to the
    text length in bytes; nulls count as 0. A null source is treated as a separate source. Zero-size sources cannot
    meet a target share, so they are omitted and their weight is redistributed, as it is for missing sources.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("The number of epochs must be finite and not negative.")
    size = octet_length("text") if size is None else size
    source_sizes = write_table(
        documents.groupBy("source").agg(F.sum(size).alias("size"))
    ).filter("size > 0")
    weighted = source_sizes.withColumn("weight", weighting(col("source"), col("size")))
    total_weight, total_size = (
        weighted.agg(F.sum(name)).scalar() for name in ("weight", "size")
    )
    share = coalesce(try_divide("weight", total_weight), lit(0.0))
    rate = share * epochs * total_size / col("size")
    # Write out the rates so Spark has size statistics and can broadcast them when there are few sources.
    return write_table(
        weighted.select(
            "source", "size", share.alias("target_share"), rate.alias("rate")
        )
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row a Poisson number of times, with its source's ``rate`` as the mean, and shuffle the result.

    The output has all columns of ``documents``, a ``copy`` number that distinguishes the copies of a row, and the
    ``shuffle_key`` it is globally sorted by; these two overwrite existing columns of the same name. Rows whose source
    has no rate are dropped. Rows with null ids or text are sampled normally, and duplicate rows get identical draws.
    """
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    row_hash = xxhash64(lit(seed), "doc_id", null_to_empty("text"))
    rows = documents.select(
        struct("*").alias("row"), "source", row_hash.alias("identity")
    )
    rates = rates.select("source", "rate", ceil(col("rate") / _MAX_RATE).alias("parts"))

    draws = null_safe_join(rows, rates.filter("parts = 1"), "source").withColumn(
        "part", lit(0).cast("long")
    )
    # Repartition to avoid skew: a small, heavily weighted source would otherwise explode in the few tasks that read it.
    high_rates = rates.filter("parts > 1")
    if not high_rates.isEmpty():
        split_draws = null_safe_join(rows, high_rates, "source").withColumn(
            "part", expr("explode(sequence(0, parts - 1))")
        )
        draws = draws.unionByName(
            split_draws.repartition(num_partitions, "identity", "part")
        )

    num_copies = poisson_quantile(
        _hash_to_uniform("identity", "part"), col("rate") / col("parts")
    )
    copies = (
        draws.withColumn(
            "nth", explode(F.slice(sequence(lit(0), lit(_MAX_COPIES)), 1, num_copies))
        )
        .select(
            "row", "identity", (col("nth") * col("parts") + col("part")).alias("copy")
        )
        .select(
            "row",
            "copy",
            _hash_to_uniform(lit("order"), "identity", "copy").alias("shuffle_key"),
        )
    )
    # The keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    shuffled = copies.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    output_row = (
        col("row")
        .withField("copy", col("copy"))
        .withField("shuffle_key", col("shuffle_key"))
    )
    return (
        shuffled.sortWithinPartitions("shuffle_key")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``. Supports a ``mean`` of up to 16."""

    def make_state(count: Column, pmf: Column, prev_cdf: Column) -> Column:
        return struct(
            count.alias("count"),
            pmf.alias("mass"),
            (prev_cdf + pmf).alias("cumulative"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(count, acc["mass"] * mean / count, acc["cumulative"])
        return when(acc["cumulative"] > probability, acc).otherwise(next_state)

    initial_state = make_state(lit(0), exp(-mean), lit(0.0))
    return aggregate(sequence(lit(1), lit(_MAX_COPIES)), initial_state, update_state)[
        "count"
    ]


def _hash_to_uniform(*cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) from the top 53 bits of the columns' hash."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)
