"""Predict, at purchase time, how long an order will take to deliver and whether it will be late.

Both predictions use the same model. An order consists of one parcel per seller. A parcel's log delivery time is a
linear function of numeric features (promised days, item count, freight, weight, distance) plus group effects for the
destination, route and seller. An order's prediction is the mean over its parcels. The effects are smoothed group
means, stored in tables and joined in, so the number of sellers does not limit the model.
"""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    when,
)

from tallyhouse.analytics.distance import with_coordinates, compute_zip_coordinates
from tallyhouse.functions.geography import great_circle_km
from tallyhouse.functions.times import days_between
from tallyhouse.ml.holdout import HOLDOUT_START, is_before
from tallyhouse.models.entities import STATE, get_dated_orders
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join, salted_left_join
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    DELIVERED,
    GEOLOCATION,
    ITEMS,
    PRODUCTS,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SELLERS,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table
from tallyhouse.storage.scratch import materialize

# Grouping keys from coarse to fine, each mapped to the parcel count at which the group mean gets 50% weight.
_GROUP_PRIOR_COUNTS = {(STATE,): 10, ("seller_state", STATE): 30, ("seller_id",): 3}
_ORDER_COLUMNS = (
    "order_id",
    "promised_days",
    "delivery_days",
    "is_late",
    "log_days",
    "is_held_out",
)


def _safe_log1p(value: Column) -> Column:
    """Return log(1 + value) for finite, non-negative values and null otherwise."""
    return when((value >= 0) & (value < float("inf")), log1p(value))


def build_parcel_features(
    sources: Sources, holdout_start: date, zip_coordinates: DataFrame | None = None
) -> DataFrame:
    """Build one row per parcel with purchase-time features, the order's outcome and, for training rows, ``log_days``.

    An order without items yields one empty parcel. Order status and post-purchase events are excluded from
    ``features``.
    """
    seller_zip = "seller_zip_code_prefix"
    customer_zip = "customer_zip_code_prefix"
    sellers = sources.unique(SELLERS, seller_zip, "seller_state")
    customers = sources.unique(CUSTOMERS, customer_zip, STATE)
    log_promised_days = _safe_log1p(days_between(PURCHASED_AT, ESTIMATED_DELIVERY))
    log_features = [
        log_promised_days,
        *[
            _safe_log1p(col(name))
            for name in ("items", "freight_per_item", "weight_per_item")
        ],
    ]
    if zip_coordinates is not None:
        sellers = with_coordinates(sellers, zip_coordinates, seller_zip, "origin")
        customers = with_coordinates(
            customers, zip_coordinates, customer_zip, "destination"
        )
        log_features.append(
            _safe_log1p(great_circle_km(col("origin"), col("destination")) / 500)
        )

    items = sources.unique(ITEMS, "product_id", "seller_id", "freight_value")
    parcels = (
        balanced_join(
            items, sources.unique(PRODUCTS, "product_weight_g"), "product_id", "left"
        )
        .groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("items"),
            avg("freight_value").alias("freight_per_item"),
            avg("product_weight_g").alias("weight_per_item"),
        )
    )
    orders = balanced_join(
        get_dated_orders(sources, "customer_id", DELIVERED, ESTIMATED_DELIVERY),
        customers,
        "customer_id",
        "left",
    )
    orders = salted_left_join(orders, materialize(parcels), "order_id", ["seller_id"])
    orders = balanced_join(orders, sellers, "seller_id", "left")

    delivery_days = days_between(PURCHASED_AT, DELIVERED)
    is_train = is_before(PURCHASED_AT, holdout_start) & is_before(
        DELIVERED, holdout_start
    )
    feature_exprs = [
        expr
        for feature in log_features
        for expr in (coalesce(feature, lit(0.0)), feature.isNull().cast("double"))
    ]
    return orders.select(
        "order_id",
        STATE,
        "seller_state",
        "seller_id",
        array(*feature_exprs).alias("features"),
        days_between(PURCHASED_AT, ESTIMATED_DELIVERY).alias("promised_days"),
        delivery_days.alias("delivery_days"),
        (col(DELIVERED) > col(ESTIMATED_DELIVERY)).alias("is_late"),
        when(is_train, _safe_log1p(delivery_days)).alias("log_days"),
        (~is_before(PURCHASED_AT, holdout_start)).alias("is_held_out"),
    )


def predict_log_days(parcels: DataFrame) -> DataFrame:
    """Fit the model on parcels with a ``log_days`` label and return each order's prediction as ``expected``.

    Falls back to the promised delivery time if there is no training data.
    """
    parcels = materialize(parcels).withColumn("features", array_to_vector("features"))
    train_df = filter_not_null(parcels, "log_days")
    if train_df.isEmpty():
        parcels = parcels.withColumn(
            "expected", coalesce(_safe_log1p(col("promised_days")), lit(0.0))
        )
    else:
        regression = LinearRegression(
            labelCol="log_days",
            predictionCol="expected",
            regParam=1e-3,
            solver="normal",
        )
        parcels = regression.fit(train_df).transform(parcels)
        for group_cols, prior_count in _GROUP_PRIOR_COUNTS.items():
            parcels = _with_group_effect(parcels, group_cols, prior_count)
    return parcels.groupBy(*_ORDER_COLUMNS).agg(avg("expected").alias("expected"))


def _with_group_effect(
    parcels: DataFrame, group_cols: Sequence[str], prior_count: int
) -> DataFrame:
    """Add the group's smoothed mean residual to ``expected``.

    The mean is leave-one-out, so training parcels are scored like unseen ones.
    """
    residual = col("log_days") - col("expected")
    group_stats = write_table(
        parcels.groupBy(*group_cols).agg(
            F.sum(residual).alias("error_sum"), count(residual).alias("errors")
        )
    )
    leave_one_out_count = col("errors") - residual.isNotNull().cast("int")
    effect = (col("error_sum") - coalesce(residual, lit(0.0))) / (
        leave_one_out_count + prior_count
    )
    return (
        balanced_join(parcels, group_stats, group_cols, "left")
        .withColumn("expected", col("expected") + coalesce(effect, lit(0.0)))
        .drop("error_sum", "errors")
    )


def predict_delivery_days(
    sources: Sources, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the predicted median and actual delivery days for each order placed on or after ``holdout_start``."""
    parcels = build_parcel_features(
        sources, holdout_start, compute_zip_coordinates(sources.raw(GEOLOCATION))
    )
    predicted_days = least(
        greatest(expm1("expected"), lit(0.0)), lit(sys.float_info.max)
    ).alias("predicted_days")
    return (
        predict_log_days(parcels)
        .filter("is_held_out")
        .select("order_id", "delivery_days", predicted_days)
    )


def predict_lateness(
    sources: Sources, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of late delivery for each order placed on or after ``holdout_start``.

    Orders without a promised date are excluded. Logistic regression converts the margin between predicted and
    promised delivery time into a probability.
    """
    orders = predict_log_days(
        filter_not_null(build_parcel_features(sources, holdout_start), "promised_days")
    )
    margin = col("expected") - log1p(greatest("promised_days", lit(0.0)))
    label = when(isnotnull("log_days"), col("is_late").cast("double"))
    orders = orders.select(
        "order_id",
        "is_late",
        "is_held_out",
        margin.alias("margin"),
        label.alias("label"),
    )
    orders = materialize(orders)

    train_df = filter_not_null(orders, "label").withColumn(
        "features", array_to_vector(array("margin"))
    )
    log_odds = col("margin")
    if not train_df.isEmpty():
        calibrator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4).fit(
            train_df
        )
        log_odds = calibrator.intercept + float(calibrator.coefficients[0]) * log_odds
    probability = (1 / (1 + exp(-log_odds))).alias("late_probability")
    return orders.filter("is_held_out").select("order_id", "is_late", probability)


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on orders delivered before ``holdout_start`` and predict delivery days for orders placed since."""
    return predict_delivery_days(Sources.from_parquet(spark, data_dir), holdout_start)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on orders delivered before ``holdout_start`` and score late delivery risk for orders placed since."""
    return predict_lateness(Sources.from_parquet(spark, data_dir), holdout_start)
