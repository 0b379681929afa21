"""Detect negative reviews using only the comment text."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tallyhouse.functions.text import words
from tallyhouse.ml.holdout import HOLDOUT_START, is_before
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.sources.schemas import REVIEWS
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize, create_scratch_folder

MESSAGE = "review_comment_message"
_CREATED_AT = "review_creation_date"
# Terms are hashed into this many features, so the model size is independent of the vocabulary size.
_NUM_FEATURES = 1 << 16


def is_low_score() -> Column:
    """Return true for a review score of 1 or 2, false for 3 to 5, and null otherwise."""
    return when(col("review_score").between(1, 5), col("review_score") <= 2)


def score_comments(
    reviews: DataFrame,
    holdout_start: date = HOLDOUT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the low-score probability for each comment on or after ``holdout_start``, training on earlier comments.

    The model is a logistic regression on binary unigram and bigram features from the whole comment.
    It is saved to ``<output_dir>/sentiment_model``.
    """
    comments = filter_not_null(reviews, MESSAGE, _CREATED_AT).select(
        *REVIEWS.key,
        is_low_score().alias("is_low"),
        is_before(_CREATED_AT, holdout_start).alias("is_earlier"),
        words(MESSAGE).alias("words"),
    )
    comments = NGram(inputCol="words", outputCol="pairs").transform(comments)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    comments = hashing_tf.transform(
        comments.withColumn("terms", concat("words", "pairs"))
    )
    comments = materialize(comments.drop("words", "pairs", "terms"))

    train_df = filter_not_null(comments.filter("is_earlier"), "is_low").withColumn(
        "label", col("is_low").cast("double")
    )
    holdout_df = comments.filter("NOT is_earlier")
    if train_df.isEmpty():
        return holdout_df.select(
            *REVIEWS.key, "is_low", lit(0.5).alias("low_probability")
        )
    model_path = (
        f"{output_dir or create_scratch_folder(reviews.sparkSession)}/sentiment_model"
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.1, maxIter=30, tol=1e-3
    )
    regression.fit(train_df).write().overwrite().save(model_path)
    # Score with the reloaded model: the fitted one references its training data, which cannot be serialized for tasks.
    holdout_df = LogisticRegressionModel.load(model_path).transform(holdout_df)
    return holdout_df.select(
        *REVIEWS.key,
        "is_low",
        vector_to_array("probability")[1].alias("low_probability"),
    )


def review_text_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a sentiment model on reviews before ``holdout_start``, save it to ``output`` and score later comments."""
    reviews = Sources.from_parquet(spark, data_dir).unique(
        REVIEWS, "review_score", MESSAGE, _CREATED_AT
    )
    return score_comments(reviews, holdout_start, output)
