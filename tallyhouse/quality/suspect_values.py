"""Detection of valid but suspect values: price outliers within a category and spelling variants of city names."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, min_by, struct, when

from tallyhouse.functions.money import cents
from tallyhouse.functions.text import place_key
from tallyhouse.models.entities import get_categorized_items
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordered import exact_quantiles
from tallyhouse.sources.schemas import CUSTOMERS, ITEMS
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table
from tallyhouse.storage.scratch import materialize

_QUARTILES = {"q1_cents": Fraction(1, 4), "q3_cents": Fraction(3, 4)}


def find_price_outliers(items: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return items priced more than ``iqr_multiplier`` interquartile ranges beyond their category's exact quartiles."""
    category_col = "product_category_name"
    prices = materialize(
        filter_not_null(
            items.select(*ITEMS.key, category_col, cents("price").alias("price_cents")),
            "price_cents",
        )
    )
    quartiles = write_table(
        exact_quantiles(prices, [category_col], "price_cents", _QUARTILES)
    )

    price = col("price_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    side = when(price < q1 - iqr_multiplier * (q3 - q1), "low").when(
        price > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    flagged = balanced_join(prices, quartiles, category_col).select(
        *ITEMS.key, category_col, price, q1, q3, side.alias("side")
    )
    return filter_not_null(flagged, "side")


def find_city_spellings(customers: DataFrame) -> DataFrame:
    """Return each spelling of a city within a state, along with the most common spelling among its customers."""
    spellings = materialize(
        filter_not_null(customers, "customer_id", "customer_state", "customer_city")
        .groupBy("customer_state", "customer_city")
        .agg(count_distinct("customer_id").alias("customers"))
        .withColumn("city_key", place_key(col("customer_city")))
    )
    key_cols = ["customer_state", "city_key"]
    cities = spellings.groupBy(*key_cols).agg(
        count("*").alias("spellings"),
        min_by("customer_city", struct(-col("customers"), "customer_city")).alias(
            "preferred_city"
        ),
    )
    return balanced_join(spellings, cities, key_cols).select(
        "customer_state",
        "customer_city",
        "city_key",
        "customers",
        "spellings",
        "preferred_city",
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag item prices that are far enough outside their category's typical range to distort revenue."""
    return find_price_outliers(
        get_categorized_items(Sources.from_parquet(spark, data_dir), "price")
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city's spelling variants to one canonical name, so that reports can group them together."""
    return find_city_spellings(Sources.from_parquet(spark, data_dir).raw(CUSTOMERS))
