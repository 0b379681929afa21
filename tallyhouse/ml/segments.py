"""Segment buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.analytics.buyers import compute_rfm_metrics
from tallyhouse.sources.tables import Sources


def segment_buyers(buyers: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Add each buyer's k-means ``segment``, numbered in ascending order of spend.

    Order count and spend are log-transformed so that a few resellers do not form their own clusters. All three
    features are standardized to give them equal weight.
    """
    log_spend = log1p(greatest("spend_cents", lit(0)) / 100)
    features = [col("recency_days").cast("double"), log("total_orders"), log_spend]
    stat_exprs = [
        struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features
    ]
    feature_stats = buyers.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", lit(0))

    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster all buyers by recency, frequency and monetary value."""
    return segment_buyers(
        compute_rfm_metrics(Sources.from_parquet(spark, data_dir)), segments
    )
