"""Point-in-time seller review statistics as of each purchase.

Joining each purchase to all earlier reviews would be quadratic in a seller's volume. Instead, purchases and reviews are
unioned into one event timeline per seller, and review statistics are computed as running totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallyhouse.models.entities import get_dated_orders
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.sources.schemas import ITEMS, PURCHASED_AT, REVIEWS
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize

_ANSWERED_AT = "review_answer_timestamp"
_SALE_KEYS = ["order_id", "seller_id"]


def compute_seller_reputation_at_purchase(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    hot_order_threshold: int = 100,
) -> DataFrame:
    """For each order and seller, compute the count and mean score of the seller's reviews answered before the purchase.

    Each review is replicated to the timeline of every seller in its order, which is quadratic for orders with many
    reviews and sellers. If an order's number of distinct answer timestamps exceeds both ``hot_order_threshold`` and
    the seller's order count, the fan-out is reversed: the reviews stay on a per-order timeline, and the seller's
    purchases are replicated to it.
    """
    sales = filter_not_null(items, *_SALE_KEYS).select(_SALE_KEYS).distinct()
    purchases = orders.selectExpr(
        "order_id", f"{PURCHASED_AT} AS moment", "0 AS reviews", "0 AS score"
    )
    review_events = materialize(
        filter_not_null(reviews, "review_score", _ANSWERED_AT)
        .groupBy("order_id", col(_ANSWERED_AT).alias("moment"))
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("score"))
    )
    hot_orders = (
        review_events.groupBy("order_id")
        .agg(count("*").alias("answers"))
        .filter(col("answers") > hot_order_threshold)
    )

    if hot_orders.isEmpty():
        prior_totals = _compute_prior_review_totals(
            balanced_join(union_all([purchases, review_events]), sales, "order_id"),
            "seller_id",
        )
    else:
        prior_totals = _add_order_timeline_totals(
            materialize(sales), purchases, review_events, hot_orders
        )
    avg_score = try_divide("prior_score", "prior_reviews").alias("prior_avg_score")
    return prior_totals.select(
        *_SALE_KEYS, col("moment").alias(PURCHASED_AT), "prior_reviews", avg_score
    )


def _add_order_timeline_totals(
    sales: DataFrame,
    purchases: DataFrame,
    review_events: DataFrame,
    hot_orders: DataFrame,
) -> DataFrame:
    """Sum each purchase's prior review totals from its seller's timeline and the timelines of ``hot_orders``."""
    seller_order_counts = sales.groupBy("seller_id").agg(count("*").alias("orders"))
    skewed_sales = balanced_join(
        balanced_join(sales, hot_orders, "order_id"), seller_order_counts, "seller_id"
    ).filter("answers > orders")
    skewed_sales = materialize(skewed_sales.select(_SALE_KEYS))
    purchases = balanced_join(sales, purchases, "order_id")

    replicated_reviews = balanced_join(
        review_events, sales.join(skewed_sales, _SALE_KEYS, "left_anti"), "order_id"
    )
    replicated_purchases = balanced_join(
        purchases,
        skewed_sales.withColumnRenamed("order_id", "reviewed_order"),
        "seller_id",
    )
    hot_order_reviews = balanced_join(
        review_events, hot_orders, "order_id", "left_semi"
    ).withColumnRenamed("order_id", "reviewed_order")
    partial_totals = [
        _compute_prior_review_totals(
            union_all([purchases, replicated_reviews]), "seller_id"
        ),
        _compute_prior_review_totals(
            union_all([replicated_purchases, hot_order_reviews]), "reviewed_order"
        ),
    ]
    totals = [F.sum(name).alias(name) for name in ("prior_reviews", "prior_score")]
    return union_all(partial_totals).groupBy(*_SALE_KEYS, "moment").agg(*totals)


def _compute_prior_review_totals(events: DataFrame, partition_col: str) -> DataFrame:
    """Return purchases with running review totals. Purchases sort first on ties, excluding same-timestamp reviews."""
    totals = {"prior_reviews": col("reviews"), "prior_score": col("score")}
    return with_running_totals(
        events, [partition_col], ["moment", "reviews", *_SALE_KEYS], totals
    ).filter("reviews = 0")


def seller_score_as_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review statistics for each order's sellers as of the purchase time, without leaking later reviews."""
    sources = Sources.from_parquet(spark, data_dir)
    reviews = sources.unique(REVIEWS, "review_score", _ANSWERED_AT)
    return compute_seller_reputation_at_purchase(
        get_dated_orders(sources), sources.raw(ITEMS), reviews
    )
