"""Predict a product's category from its size, weight and listing attributes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    count,
    isnull,
    lit,
    log,
    nanvl,
    substring,
    when,
)

from tallyhouse.sources.schemas import INT, PRODUCTS
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize

MEASURES = tuple(field.name for field in PRODUCTS.schema if field.dataType == INT)
# Products whose ID ends in one of these suffixes are held out of training to evaluate the model.
TEST_ID_SUFFIXES = ("0", "1", "2")
_CATEGORY = "product_category_name"


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product with its split (``role``), its most likely category and that category's probability.

    The model is Gaussian naive Bayes on the log-transformed measures, which needs one pass over the training set and
    fourteen parameters per category. Missing or non-positive measures are imputed with the training mean.
    """
    is_test = substring("product_id", -1, 1).isin(*TEST_ID_SUFFIXES)
    role = when(isnull(_CATEGORY), "missing").when(is_test, "test").otherwise("train")
    products = materialize(products.withColumn("role", role))
    base_columns = ["product_id", _CATEGORY, "role"]

    log_features = [log(name) for name in MEASURES]
    train_count, *means = (
        products.filter("role = 'train'")
        .agg(count("*"), *map(avg, log_features))
        .first()
    )
    if not train_count:
        return products.selectExpr(
            *base_columns,
            "string(NULL) AS suggested_category",
            "double(NULL) AS confidence"
        )
    imputed_features = [
        coalesce(feature, lit(mean or 0.0))
        for feature, mean in zip(log_features, means)
    ]
    products = products.withColumn(
        "features", array_to_vector(array(*imputed_features))
    )

    stages = [
        StringIndexer(inputCol=_CATEGORY, outputCol="label"),
        NaiveBayes(modelType="gaussian"),
    ]
    indexer, classifier = (
        Pipeline(stages=stages).fit(products.filter("role = 'train'")).stages
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_category", labels=indexer.labels
    )
    # Identical training rows have zero variance and yield NaN probabilities, so fall back to a uniform probability.
    confidence = nanvl(
        array_max(vector_to_array("probability")), lit(1 / len(indexer.labels))
    )
    predictions = label_decoder.transform(classifier.transform(products))
    return predictions.select(
        *base_columns, "suggested_category", confidence.alias("confidence")
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product so that uncategorized products can be included in category reports."""
    return suggest_categories(Sources.from_parquet(spark, data_dir).unique(PRODUCTS))
