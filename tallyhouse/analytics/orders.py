"""Order-level analytics: order summaries, the fulfilment funnel and the daily backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.times import year_month
from tallyhouse.models.enriched import CATEGORY
from tallyhouse.models.entities import (
    CUSTOMER_UNIQUE_ID,
    STATE,
    get_dated_orders,
    get_orders_with_customer_column,
)
from tallyhouse.models.fact import read_fact
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.sources.schemas import (
    APPROVED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    REVIEWS,
    SHIPPED_AT,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize

UNFULFILLED_STATUSES = ("canceled", "unavailable")


def summarize_orders(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table to one row per order.

    Order attributes are constant within an order, so they can be used as grouping keys. Two distinct counts would make
    Spark triple the rows and reshuffle them. Exploding seller and category into separate rows only doubles them, and
    preserves any existing partitioning by order.
    """
    order_cols = [
        "order_status",
        PURCHASED_AT,
        CUSTOMER_UNIQUE_ID,
        STATE,
        "delivery_days",
        "is_on_time",
        "payment_type",
        "review_score",
    ]
    is_seller = col("kind") == 0
    return (
        filter_not_null(fact, "order_id")
        .select("*", posexplode(array("seller_id", CATEGORY)).alias("kind", "name"))
        .groupBy("order_id", *order_cols, "kind", "name")
        .agg(
            count("order_item_id").alias("items"),
            F.sum("total_item_value").alias("value"),
        )
        .groupBy("order_id", *order_cols)
        .agg(
            F.sum(when(is_seller, col("items"))).alias("item_count"),
            count_if(is_seller & isnotnull("name")).alias("seller_count"),
            count_if(~is_seller & isnotnull("name")).alias("category_count"),
            F.sum(when(is_seller, col("value"))).alias("order_value"),
        )
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders by state and day, up to the last purchase date.

    To avoid exploding each order into a row per open day, an order emits a +1 delta when it opens or becomes overdue
    and a matching -1 on delivery. The deltas are aggregated by state and day before taking a running total.
    """
    purchase_date = to_date(PURCHASED_AT)
    delivery_date = to_date(DELIVERED)
    close_date = when(delivery_date.isNotNull(), greatest(delivery_date, purchase_date))
    overdue_date = when(
        isnotnull(ESTIMATED_DELIVERY),
        greatest(date_add(to_date(ESTIMATED_DELIVERY), 1), purchase_date),
    )
    overdue_flag = (
        overdue_date.isNotNull() & (close_date.isNull() | (overdue_date < close_date))
    ).cast("int")

    def make_event(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("opened"),
            overdue_delta.alias("fell_overdue"),
        )

    events = [
        make_event(purchase_date, 1, lit(0)),
        make_event(overdue_date, 0, overdue_flag),
        make_event(close_date, -1, -overdue_flag),
    ]
    eligible_orders = orders.filter(
        isnull("order_status") | ~col("order_status").isin(*UNFULFILLED_STATUSES)
    )
    daily_deltas = materialize(
        filter_not_null(eligible_orders.select(STATE, inline(array(*events))), "day")
        .groupBy(STATE, "day")
        .agg(
            bool_or(col("opened") > 0).alias("has_purchase"),
            F.sum("opened").alias("opened"),
            F.sum("fell_overdue").alias("fell_overdue"),
        )
    )

    state_window = Window.partitionBy(STATE).orderBy("day")
    backlog_intervals = daily_deltas.withColumn(
        "last_day", daily_deltas.filter("has_purchase").agg(F.max("day")).scalar()
    ).select(
        STATE,
        "day",
        least(date_sub(lead("day").over(state_window), 1), "last_day").alias("until"),
        F.sum("opened").over(state_window).alias("open_orders"),
        F.sum("fell_overdue").over(state_window).alias("overdue_orders"),
    )
    return backlog_intervals.filter(
        (col("open_orders") > 0) & (col("day") <= col("until"))
    ).select(
        explode(sequence("day", "until")).alias("backlog_date"),
        STATE,
        "open_orders",
        "overdue_orders",
    )


def compute_fulfilment_funnel(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count orders that reached each funnel step or were abandoned, by purchase month. Expects deduplicated ``orders``."""
    reviewed_orders = (
        filter_not_null(reviews, "review_score")
        .select("order_id")
        .distinct()
        .withColumn("reviewed", lit(True))
    )
    steps = {
        "approved": APPROVED_AT,
        "shipped": SHIPPED_AT,
        "delivered": DELIVERED,
        "reviewed": "reviewed",
    }
    return (
        orders.join(reviewed_orders, "order_id", "left")
        .groupBy(year_month(PURCHASED_AT).alias("year_month"))
        .agg(
            count("*").alias("placed_orders"),
            *[count(column).alias(f"{step}_orders") for step, column in steps.items()],
            count_if(col("order_status").isin(*UNFULFILLED_STATUSES)).alias(
                "abandoned_orders"
            ),
            (count(DELIVERED) / count("*")).alias("delivered_share"),
        )
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fact table to one row per order, so order measures are not weighted by item count."""
    return summarize_orders(read_fact(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open orders, and those past their estimated delivery date, by day and state."""
    sources = Sources.from_parquet(spark, data_dir)
    return compute_daily_backlog(
        get_orders_with_customer_column(
            sources, STATE, ["order_status", DELIVERED, ESTIMATED_DELIVERY]
        )
    )


def order_fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly fulfilment funnel, which helps distinguish late deliveries from orders still in progress."""
    sources = Sources.from_parquet(spark, data_dir)
    return compute_fulfilment_funnel(
        get_dated_orders(sources, "order_status", APPROVED_AT, SHIPPED_AT, DELIVERED),
        sources.raw(REVIEWS),
    )
