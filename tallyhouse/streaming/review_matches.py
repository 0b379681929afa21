"""Streaming join of purchases to their subsequent reviews, where either side may arrive first."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.times import clock_seconds, days_between, year_month
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources.schemas import (
    DOUBLE,
    INT,
    ORDERS,
    PURCHASED_AT,
    REVIEWS,
    TEXT,
    TIME,
    schema_of,
)
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.storage.scratch import materialize
from tallyhouse.streaming.runner import read_stream
from tallyhouse.streaming.seen import DedupStateStore
from tallyhouse.streaming.upsert import MergeSpec, UpsertJob

REVIEW_PERIOD = timedelta(days=30)
_ANSWERED_AT = "review_answer_timestamp"
# An event is either a purchase or a review; the other event type's columns are null.
_EVENT_SCHEMA = schema_of(
    order_id=TEXT,
    order_purchase_timestamp=TIME,
    review_id=TEXT,
    review_score=INT,
    review_answer_timestamp=TIME,
)
_MATCH_SCHEMA = StructType(
    _EVENT_SCHEMA.fields + schema_of(days_to_review=DOUBLE).fields
)


def union_purchases_and_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union the purchase and review streams so that a single checkpoint covers both."""
    purchases = filter_not_null(orders, "order_id", PURCHASED_AT).select(
        "order_id", PURCHASED_AT
    )
    return union_all(
        [purchases, filter_not_null(reviews, "order_id", _ANSWERED_AT)]
    ).select(_EVENT_SCHEMA.names)


def match_reviews(events: DataFrame, period: timedelta = REVIEW_PERIOD) -> DataFrame:
    """Left join each purchase to the reviews of its order that were answered within ``period``.

    The range join uses time bins slightly longer than the period, and compares a purchase only with reviews in the
    same or the next bin. This avoids a Cartesian product for orders with many purchases and reviews.
    """

    def time_bin(time_col: str) -> Column:
        return floor(clock_seconds(time_col) / (int(period.total_seconds()) + 2))

    purchases = filter_not_null(events, PURCHASED_AT).select("order_id", PURCHASED_AT)
    purchase_bins = purchases.withColumn(
        "slot", explode(array(time_bin(PURCHASED_AT), time_bin(PURCHASED_AT) + 1))
    )
    reviews = (
        filter_not_null(events, _ANSWERED_AT)
        .drop(PURCHASED_AT)
        .withColumn("slot", time_bin(_ANSWERED_AT))
    )
    in_period = col(_ANSWERED_AT).between(
        col(PURCHASED_AT), col(PURCHASED_AT) + lit(period)
    )
    matches = (
        balanced_join(reviews, purchase_bins, ["order_id", "slot"])
        .filter(in_period)
        .drop("slot")
    )
    unmatched = purchases.join(
        matches.select(purchases.columns).distinct(), purchases.columns, "left_anti"
    )
    return union_all([matches, unmatched]).withColumn(
        "days_to_review", days_between(PURCHASED_AT, _ANSWERED_AT)
    )


class ReviewMatches(UpsertJob):
    """Stores a purchase as unmatched until a matching review arrives, then replaces that row."""

    reduced_schema = _EVENT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        period: timedelta = REVIEW_PERIOD,
    ):
        super().__init__(spark, folder)
        self.period = period
        self.table = MonthlyTable(
            spark, f"{self.folder}/matches", _MATCH_SCHEMA, PURCHASED_AT, ["order_id"]
        )
        self.seen = DedupStateStore(
            spark,
            f"{self.folder}/seen",
            _EVENT_SCHEMA,
            coalesce(PURCHASED_AT, _ANSWERED_AT),
        )

    def reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.seen.admit(batch_df, batch_id)

    def revision(self, incoming: DataFrame) -> MergeSpec:
        earliest_purchase = F.min(
            coalesce(PURCHASED_AT, col(_ANSWERED_AT) - lit(self.period))
        )
        first_month, first_batch_id = incoming.select(
            year_month(earliest_purchase), F.min("batch_id")
        ).first()
        order_ids = incoming.select("order_id").distinct()

        def recompute_matches(_: DataFrame) -> DataFrame:
            history = self.seen.before(first_batch_id or 0, first_month or "")
            history = materialize(
                balanced_join(history, order_ids, "order_id", "left_semi").distinct()
            )
            return match_reviews(union_all([incoming, history]), self.period)

        return MergeSpec(order_ids, recompute_matches, first_month or "")


def stream_order_review_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join streaming orders to the reviews answered within 30 days, keeping unmatched orders."""
    events = union_purchases_and_reviews(
        read_stream(spark, data_dir, ORDERS), read_stream(spark, data_dir, REVIEWS)
    )
    return ReviewMatches(spark, output).catch_up(events)
