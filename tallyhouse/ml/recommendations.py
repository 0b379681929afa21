"""Recommend new products to past buyers based on what other customers of the same sellers bought."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tallyhouse.ml.holdout import HOLDOUT_START, is_before
from tallyhouse.models.entities import (
    CUSTOMER_UNIQUE_ID,
    get_orders_with_customer_column,
)
from tallyhouse.operators.copies import deduplicate_if_skewed
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.joins import balanced_join, null_safe_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.schemas import ITEMS, PURCHASED_AT
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize

PRODUCT, SELLER = "product_id", "seller_id"
# Smoothing term added to a seller's total sales when computing shares, to down-weight sellers with few sales.
PRIOR_SALES = 50
# Candidates far outnumber purchases and compress well, so tasks are sized by row count rather than size in bytes.
CANDIDATES_PER_TASK = 400_000


def recommend_products(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products that each buyer has not yet purchased.

    ``purchases`` has one row per buyer and product, with a seller. Each product is assigned to the catalog of the
    seller who sold it most often. Its score for a buyer is its share of all sales, plus its share of that catalog's
    sales times the fraction of the buyer's products that come from that catalog.

    Both within a catalog and globally, the score increases with sales. The best unpurchased products are therefore in
    the top ``count`` + (products already purchased from that ranking) of one of these rankings. Pruning candidates to
    that depth gives exactly the same result as scoring every buyer-product pair, at a cost linear in the purchases.
    """
    purchases = materialize(purchases)
    products = materialize(_aggregate_product_sales(purchases))
    affinities = _compute_buyer_affinities(purchases, products).withColumn(
        "depth", col("owned") + count
    )
    candidates = (
        _join_ranking_pages(affinities, _build_ranking_pages(products))
        .select(CUSTOMER_UNIQUE_ID, "depth", "weight", inline("entries"))
        .filter("place <= depth")
        .select(
            CUSTOMER_UNIQUE_ID, PRODUCT, (col("sales") * col("weight")).alias("score")
        )
    )
    return _rank_unpurchased_candidates(candidates, purchases, count)


def _rank_unpurchased_candidates(
    candidates: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased candidates, ranked in partitions of bounded size.

    Buyers with too many products for one task are salted by product hash, and each bucket's top results are merged.
    """
    # Each purchase contributes its own row plus at most count + 1 candidates from each of two rankings.
    purchases_per_task = math.ceil(CANDIDATES_PER_TASK / (2 * max(count, 0) + 3))
    num_partitions = max(
        get_shuffle_partitions(purchases.sparkSession),
        math.ceil(purchases.count() / purchases_per_task),
    )
    skewed_buyers = (
        purchases.groupBy(CUSTOMER_UNIQUE_ID)
        .agg(ceil(F.count("*") / purchases_per_task).alias("lanes"))
        .filter("lanes > 1")
    )
    unpurchased = (
        union_all([candidates, purchases.select(CUSTOMER_UNIQUE_ID, PRODUCT)])
        .join(broadcast(skewed_buyers), CUSTOMER_UNIQUE_ID, "left")
        .select(
            CUSTOMER_UNIQUE_ID,
            PRODUCT,
            "score",
            pmod(xxhash64(PRODUCT), coalesce("lanes", lit(1))).alias("lane"),
        )
        .repartition(num_partitions, CUSTOMER_UNIQUE_ID, "lane")
        .groupBy(CUSTOMER_UNIQUE_ID, "lane", PRODUCT)
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter("NOT is_owned")
    )

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("score"), PRODUCT)
        )
        return df.select(
            CUSTOMER_UNIQUE_ID, position.alias("position"), PRODUCT, "score"
        ).filter(col("position") <= count)

    return select_top_n(
        select_top_n(unpurchased, CUSTOMER_UNIQUE_ID, "lane").repartition(
            num_partitions, CUSTOMER_UNIQUE_ID
        ),
        CUSTOMER_UNIQUE_ID,
    ).drop("score")


def _aggregate_product_sales(purchases: DataFrame) -> DataFrame:
    """Return each product's ``sales`` and main seller, which is null only if none of its purchases has a seller."""
    sales_by_seller = purchases.groupBy(PRODUCT, SELLER).agg(
        F.count("*").alias("sales")
    )
    main_seller = min_by(SELLER, struct(isnull(SELLER), -col("sales"), SELLER))
    return sales_by_seller.groupBy(PRODUCT).agg(
        main_seller.alias(SELLER), F.sum("sales").alias("sales")
    )


def _compute_buyer_affinities(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the purchased product count (``owned``) and per-sale ``weight`` for each buyer and seller catalog.

    A null seller represents all products.
    """
    global_weight = lit(1 / max(purchases.count(), 1))
    buyer_totals = purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.count("*").alias("owned")
    )
    seller_totals = products.groupBy(SELLER).agg(
        (F.sum("sales") + PRIOR_SALES).alias("range_sales")
    )

    buyer_sellers = balanced_join(
        purchases.drop(SELLER), filter_not_null(products, SELLER), PRODUCT
    )
    buyer_sellers = buyer_sellers.groupBy(CUSTOMER_UNIQUE_ID, SELLER).agg(
        F.count("*").alias("owned")
    )
    buyer_sellers = balanced_join(
        balanced_join(
            buyer_sellers,
            buyer_totals.toDF(CUSTOMER_UNIQUE_ID, "all_owned"),
            CUSTOMER_UNIQUE_ID,
        ),
        seller_totals,
        SELLER,
    )
    weight = global_weight + col("owned") / col("all_owned") / col("range_sales")
    return union_all(
        [
            buyer_sellers.select(
                CUSTOMER_UNIQUE_ID, SELLER, "owned", weight.alias("weight")
            ),
            buyer_totals.withColumn("weight", global_weight),
        ]
    )


def _build_ranking_pages(products: DataFrame) -> DataFrame:
    """Rank products by descending sales, per seller and globally, paginated so an equi-join can fetch the top ranks."""
    rankings = union_all([filter_not_null(products, SELLER), products.drop(SELLER)])
    ranked = with_running_totals(
        rankings, [SELLER], [desc("sales"), PRODUCT], {"place": lit(1)}
    )
    entries = collect_list(struct("place", PRODUCT, "sales")).alias("entries")
    return materialize(
        ranked.groupBy(SELLER, _rank_to_page("place").alias("page")).agg(entries)
    )


def _join_ranking_pages(affinities: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each affinity row to every ranking page up to its ``depth``.

    Every buyer needs the first global page, so it is attached with a scalar subquery instead of a join.
    """
    first_global_page = (
        pages.filter(isnull(SELLER) & (col("page") == 0)).select("entries").scalar()
    )
    affinity_pages = affinities.withColumn(
        "page", explode(sequence(lit(0), _rank_to_page("depth")))
    )
    affinity_pages = null_safe_join(
        affinity_pages.filter(isnotnull(SELLER) | (col("page") > 0)),
        pages,
        [SELLER, "page"],
    )
    return union_all(
        [
            affinities.filter(isnull(SELLER)).withColumn("entries", first_global_page),
            affinity_pages,
        ]
    )


def _rank_to_page(place: str) -> Column:
    """Map a rank to its page index.

    Pages end at ranks 16, 64, 144 and so on, so page count and size grow with the square root of the ranking length.
    """
    return floor(sqrt(col(place) - 1) / 4)


def get_training_purchases(
    sources: Sources, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return one row per buyer and product purchased before ``holdout_start``, with a seller who supplied it."""
    orders = get_orders_with_customer_column(sources, CUSTOMER_UNIQUE_ID).filter(
        is_before(PURCHASED_AT, holdout_start)
    )
    items = deduplicate_if_skewed(
        sources.raw(ITEMS, PRODUCT).select("order_id", PRODUCT, SELLER), "order_id"
    )
    return (
        balanced_join(items, orders, "order_id")
        .groupBy(CUSTOMER_UNIQUE_ID, PRODUCT)
        .agg(F.min(SELLER).alias(SELLER))
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = HOLDOUT_START,
    count: int = 10,
) -> DataFrame:
    """Recommend products to every buyer with a purchase before ``holdout_start``, training only on those purchases."""
    return recommend_products(
        get_training_purchases(Sources.from_parquet(spark, data_dir), holdout_start),
        count,
    )
