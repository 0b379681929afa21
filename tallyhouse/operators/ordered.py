"""Running totals, ranks and exact quantiles that never sort a whole group in one task.

A plain window sends each group, or the whole table if there are no groups, to a single task. Here the sort order is
split into consecutive blocks. Each block is summed independently, then offset by the totals of the preceding blocks.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.storage.scratch import materialize

_BLOCK = "_block"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each of ``totals`` with its cumulative sum within the group, including the current row.

    The amounts must not be null. The blocks are range partitions, which are balanced for any distribution. They are
    checkpointed because their sampled boundaries must be identical in both branches of the plan.
    """
    blocks = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _BLOCK, spark_partition_id()
        )
    )
    block_key = [*group_by, _BLOCK]
    offset_columns = {name: f"_before_{name}" for name in totals}

    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that continues from an earlier block has an offset, so there is at most one row per block.
    offsets = (
        blocks.groupBy(*block_key)
        .agg(*[F.sum(amount).alias(name) for name, amount in totals.items()])
        .select(
            *block_key,
            *[
                F.sum(name).over(preceding_window).alias(offset)
                for name, offset in offset_columns.items()
            ],
        )
        .dropna(subset=list(offset_columns.values()))
    )

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = blocks.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in totals.items()}
    )
    return (
        null_safe_join(local_totals, broadcast(offsets), block_key, "left")
        .withColumns(
            {
                name: col(name) + coalesce(offset, lit(0))
                for name, offset in offset_columns.items()
            }
        )
        .drop(_BLOCK, *offset_columns.values())
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    block_width: float = 10_000,
) -> DataFrame:
    """Return ``observations``, ``mean`` and a column for each of ``quantiles`` per group, ignoring nulls.

    Quantile q of n values is the value at rank ceil(q * n) in ascending order. Equal values are collapsed into counts
    before sorting, so a block of integers holds at most ``block_width`` rows.
    """
    value_counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .agg(count("*").alias("_copies"))
    )
    value_counts = materialize(
        value_counts.withColumn(_BLOCK, floor(col(value_column) / block_width))
    )
    block_key = [*group_by, _BLOCK]

    group_window = Window.partitionBy(*group_by)
    block_stats = (
        value_counts.groupBy(*block_key)
        .agg(
            F.sum("_copies").alias("_size"),
            F.sum(col(value_column).cast("double") * col("_copies")).alias("_sum"),
        )
        .select(
            *block_key,
            "_size",
            (F.sum("_size").over(group_window.orderBy(_BLOCK)) - col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(group_window).alias("observations"),
            (
                F.sum("_sum").over(group_window) / F.sum("_size").over(group_window)
            ).alias("mean"),
        )
    )
    ranks = {
        name: _quantile_rank(probability) for name, probability in quantiles.items()
    }
    first_rank = col("_before") + 1
    last_rank = col("_before") + col("_size")
    # Only the blocks that contain a target rank are sorted.
    target_blocks = block_stats.filter(
        exists(array(*ranks.values()), lambda rank: rank.between(first_rank, last_rank))
    )

    cumulative_count = col("_before") + F.sum("_copies").over(
        Window.partitionBy(*block_key).orderBy(value_column)
    )
    return (
        null_safe_join(value_counts, target_blocks, block_key)
        .withColumn("_reached", cumulative_count)
        .groupBy(*group_by, "observations", "mean")
        .agg(
            *[
                F.min(when(col("_reached") >= rank, col(value_column))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )


def _quantile_rank(probability: Fraction) -> Column:
    """Return the 1-based rank ``ceil(probability * observations)``, using integer arithmetic."""
    return expr(
        f"greatest((observations * {probability.numerator} + {probability.denominator - 1}) DIV {probability.denominator}, 1)"
    )


def with_quantile_scores(
    df: DataFrame, scores: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` for each named integer expression. Equal values get the same score.

    The score is ``1 + floor(levels * p)``, where p is the fraction of rows with a strictly smaller value. This equals
    one plus the number of quantile cut points below the value, so the rows are neither sorted nor joined: only the
    few cut points are collected to the driver. ``df`` is read twice.
    """
    probabilities = {
        f"cut_{level}": Fraction(level, levels) for level in range(1, levels)
    }
    values = df.select(
        [value.cast("long").alias(name) for name, value in scores.items()]
    )
    quantiles = exact_quantiles(
        values.unpivot([], list(scores), "score", "value"),
        ["score"],
        "value",
        probabilities,
    )
    cut_points = {
        row.score: [row[name] for name in probabilities] for row in quantiles.collect()
    }

    def build_score(name: str) -> Column:
        return sum(
            (
                (scores[name] > cut_point).cast("int")
                for cut_point in cut_points.get(name, [])
            ),
            lit(1),
        )

    return df.withColumns({name: build_score(name) for name in scores})
