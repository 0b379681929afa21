"""Shipping distance and its relationship to freight cost and delivery time."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, when

from tallyhouse.functions import measures
from tallyhouse.functions.geography import great_circle_km
from tallyhouse.functions.times import days_between
from tallyhouse.models.entities import get_order_lines
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordered import exact_quantiles
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    DELIVERED,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PURCHASED_AT,
    SELLERS,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table

# About 100 metres: small enough to spread even the zip prefix with the most points across many blocks.
_BLOCK_DEGREES = 0.001


def compute_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute the coordinates (``place``) of each ``zip_prefix``.

    Uses the lower median latitude and longitude of its distinct valid points, which is robust to outliers.
    """
    points = (
        filter_not_null(geolocation, "geolocation_zip_code_prefix")
        .selectExpr(
            "geolocation_zip_code_prefix AS zip_prefix",
            "geolocation_lat AS lat",
            "geolocation_lng AS lng",
        )
        .filter("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
        .distinct()
        .unpivot("zip_prefix", ["lat", "lng"], "axis", "degrees")
    )
    medians = exact_quantiles(
        points,
        ["zip_prefix", "axis"],
        "degrees",
        {"median": Fraction(1, 2)},
        _BLOCK_DEGREES,
    )
    coordinates = struct(
        *[
            F.max(when(col("axis") == axis, col("median"))).alias(axis)
            for axis in ("lat", "lng")
        ]
    )
    return write_table(medians.groupBy("zip_prefix").agg(coordinates.alias("place")))


def with_coordinates(
    df: DataFrame, zip_coordinates: DataFrame, zip_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the coordinates of the zip prefix in ``zip_col``, or null if there is no match."""
    return balanced_join(df, zip_coordinates.toDF(zip_col, output_col), zip_col, "left")


def compute_shipping_distances(sources: Sources) -> DataFrame:
    """Return ``freight_value``, ``delivery_days`` and ``distance_km`` for each item with a matching order."""
    zip_coordinates = compute_zip_coordinates(sources.raw(GEOLOCATION))
    seller_zip = "seller_zip_code_prefix"
    customer_zip = "customer_zip_code_prefix"
    sellers = with_coordinates(
        sources.unique(SELLERS, seller_zip), zip_coordinates, seller_zip, "origin"
    )
    customers = with_coordinates(
        sources.unique(CUSTOMERS, customer_zip),
        zip_coordinates,
        customer_zip,
        "destination",
    )

    orders = sources.unique(ORDERS, "customer_id", PURCHASED_AT, DELIVERED)
    orders = balanced_join(orders, customers, "customer_id", "left")
    items = get_order_lines(sources, ITEMS, ["seller_id", "freight_value"], orders)
    return balanced_join(items, sellers, "seller_id", "left").select(
        *ITEMS.key,
        "freight_value",
        days_between(PURCHASED_AT, DELIVERED).alias("delivery_days"),
        great_circle_km(col("origin"), col("destination")).alias("distance_km"),
    )


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 250
) -> DataFrame:
    """Report mean freight and delivery time by seller-to-customer distance band. Unknown distances get a null band."""
    band = (floor(col("distance_km") / band_km) * band_km).cast("int").alias("band_km")
    means = [
        measures.average(name)
        for name in ("distance_km", "freight_value", "delivery_days")
    ]
    items = compute_shipping_distances(Sources.from_parquet(spark, data_dir))
    return items.groupBy(band).agg(measures.total_order_items(), *means)
