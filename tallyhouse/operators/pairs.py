"""Exact frequent pair mining: find members that co-occur in at least two baskets without enumerating all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.storage.scratch import materialize


def get_basket_members(
    df: DataFrame, basket_column: str, member_column: str
) -> DataFrame:
    """Materialize the distinct, non-null pairs of the two columns as ``basket`` and ``member``."""
    pairs = filter_not_null(df, basket_column, member_column).select(
        col(basket_column).alias("basket"), col(member_column).alias("member")
    )
    return materialize(pairs.distinct())


def find_frequent_pairs(basket_members: DataFrame, tile_size: int = 256) -> DataFrame:
    """Return pairs ``a`` < ``b`` with two or more ``shared`` baskets, and their totals ``baskets_a`` and ``baskets_b``.

    This uses the prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006), with baskets ordered
    by size. If two members share two baskets, the smaller one cannot be the largest basket of either member. Each
    member's largest basket is therefore excluded from candidate generation, and one lookup per candidate then
    accounts for the excluded basket. The largest basket overall yields no candidates, whatever its size, and the
    next largest yield few beyond the pairs in the result. No basket is capped or dropped.
    """
    basket_sizes = (
        basket_members.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    ranked = balanced_join(basket_members, basket_sizes, "basket", "left")
    ranked = ranked.withColumn(
        "rank", struct(coalesce("size", lit(1)).alias("size"), "basket")
    )
    member_stats = ranked.groupBy("member").agg(
        count("*").alias("baskets"), F.max("rank").alias("largest")
    )
    prefixes = balanced_join(
        ranked.filter("size > 1"), member_stats.filter("baskets > 1"), "member"
    ).filter("rank < largest")

    # Of the two members' largest baskets, only the smaller one can also contain the other member.
    use_a_basket = col("a.largest") <= col("b.largest")
    candidates = (
        _generate_pairs_by_tile(prefixes, tile_size)
        .groupBy(
            col("a.member").alias("a"),
            col("b.member").alias("b"),
            col("a.baskets").alias("baskets_a"),
            col("b.baskets").alias("baskets_b"),
            when(use_a_basket, col("a.largest.basket"))
            .otherwise(col("b.largest.basket"))
            .alias("basket"),
            use_a_basket.alias("look_for_b"),
        )
        .agg(count("*").alias("shared"))
        .withColumn("member", when(col("look_for_b"), col("b")).otherwise(col("a")))
    )
    joined = balanced_join(
        candidates,
        basket_members.withColumn("found", lit(1)),
        ["basket", "member"],
        "left",
    )
    support_count = col("shared") + coalesce("found", lit(0))
    return joined.select(
        "a", "b", support_count.alias("shared"), "baskets_a", "baskets_b"
    ).filter("shared > 1")


def _generate_pairs_by_tile(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Generate member pairs per basket. Large baskets are split into tiles, and each tile pair is a unit of work."""
    num_tiles = ceil(col("size") / tile_size)
    tile = col("tile")
    other_tile = col("other_tile")
    tile_pairs = (
        prefixes.withColumn("tile", pmod(xxhash64("member"), num_tiles))
        .withColumn("other_tile", explode(sequence(lit(0), num_tiles - 1)))
        .groupBy(
            "basket",
            least(tile, other_tile).alias("low"),
            greatest(tile, other_tile).alias("high"),
        )
        .agg(
            collect_list(struct("member", "baskets", "largest", "tile")).alias(
                "members"
            )
        )
    )
    return (
        tile_pairs.withColumn("a", explode("members"))
        .withColumn("b", explode("members"))
        .filter("a.member < b.member AND (low = high OR a.tile != b.tile)")
        .select("a", "b")
    )
