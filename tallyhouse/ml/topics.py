"""Extract complaint topics from low-scoring comments and measure their prevalence by product category."""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.text import words
from tallyhouse.ml.sentiment import MESSAGE, is_low_score
from tallyhouse.operators.copies import deduplicate_if_skewed
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources.schemas import (
    DOUBLE,
    INT,
    ITEMS,
    LONG,
    PRODUCTS,
    REVIEWS,
    TEXT,
    schema_of,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table
from tallyhouse.storage.scratch import materialize

TOPICS_SCHEMA = schema_of(
    topic=INT,
    top_words=TEXT,
    product_category_name=TEXT,
    complaints=LONG,
    topic_share=DOUBLE,
    overall_share=DOUBLE,
    lift=DOUBLE,
)
HASHED_FEATURES = 1 << 15
_CATEGORY = "product_category_name"
_TOP_WORDS = 10


def find_complaint_keywords(comments: DataFrame, min_comments: int = 3) -> DataFrame:
    """Return each recurring ``word`` that is at least twice as likely in low-scoring comments as in other comments.

    This removes stop words and neutral terms in any language without a stop word list. ``low`` is the number of
    low-scoring comments that contain the word.
    """
    low_count, other_count = comments.agg(
        count_if("is_low"), count_if(~col("is_low"))
    ).first()
    word_counts = (
        comments.select("is_low", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("is_low").alias("low"), count_if(~col("is_low")).alias("other"))
    )
    is_keyword = col("low") / max(low_count, 1) >= 2 * col("other") / max(
        other_count, 1
    )
    return write_table(
        word_counts.filter((col("low") >= min_comments) & is_keyword).select(
            "word", "low"
        )
    )


def complaint_topics(
    sources: Sources,
    topics: int = 5,
    passes: int = 20,
    seed: int = 7,
    features: int = HASHED_FEATURES,
) -> DataFrame:
    """Return one row per topic and category, comparing its share of the category's complaints with its overall share.

    Topics are fitted with latent Dirichlet allocation (LDA) on all low-scoring comments. Keywords are hashed into
    ``features`` buckets regardless of vocabulary size. Complaints without keywords form a null topic, so each
    category's shares sum to 1. A complaint counts toward every category in its order, or a null category if it has none.
    """
    reviews = filter_not_null(sources.unique(REVIEWS, "review_score", MESSAGE), MESSAGE)
    distinct_words = array_distinct(words(MESSAGE)).alias("words")
    comments = materialize(
        reviews.select(*REVIEWS.key, is_low_score().alias("is_low"), distinct_words)
    )
    keywords = find_complaint_keywords(comments)
    tokens = comments.filter("is_low").select(
        *REVIEWS.key, explode_outer("words").alias("word")
    )
    terms = collect_list(when(isnotnull("low"), xxhash64("word"))).alias("terms")
    complaints = materialize(
        balanced_join(tokens, keywords, "word", "left").groupBy(*REVIEWS.key).agg(terms)
    )

    if keywords.isEmpty():
        topic_labels = []
        mixtures = complaints.withColumn("mixture", array())
    else:
        complaints = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=features
        ).transform(complaints)
        lda = LDA(
            k=topics,
            maxIter=passes,
            seed=seed,
            subsamplingRate=1.0,
            learningOffset=1.0,
            learningDecay=0.01,
        )
        model = lda.fit(complaints)
        topic_labels = _get_top_words(model, keywords)
        mixtures = model.transform(complaints).withColumn(
            "mixture", vector_to_array("topicDistribution")
        )
    with_null_topic = concat("mixture", array((size("terms") == 0).cast("double")))
    return _compute_topic_shares(
        materialize(mixtures.select("order_id", with_null_topic.alias("mixture"))),
        topic_labels,
        sources,
    )


def _get_top_words(model: LDAModel, keywords: DataFrame) -> list[str]:
    """Return each topic's top words, representing each ``HashingTF`` bucket by its most frequent keyword."""
    bucket = pmod(F.hash(xxhash64("word")), lit(model.vocabSize())).alias("column")
    bucket_words = keywords.groupBy(bucket).agg(
        max_by("word", struct("low", "word")).alias("word")
    )
    top_buckets = model.describeTopics(_TOP_WORDS).select(
        "topic", posexplode("termIndices").alias("place", "column")
    )
    rows = sorted(
        top_buckets.join(bucket_words, "column")
        .select("topic", "place", "word")
        .collect()
    )
    return [
        " ".join(row.word for row in rows if row.topic == topic)
        for topic in range(model.getK())
    ]


def _compute_topic_shares(
    mixtures: DataFrame, topic_labels: list[str], sources: Sources
) -> DataFrame:
    shares = array(
        *[
            avg(col("mixture")[topic_index])
            for topic_index in range(len(topic_labels) + 1)
        ]
    )
    overall_shares = lit(mixtures.agg(shares).first()[0]).cast("array<double>")
    topic_index = col("place")
    return (
        balanced_join(mixtures, _get_order_categories(sources), "order_id", "left")
        .groupBy(_CATEGORY)
        .agg(count("*").alias("complaints"), shares.alias("shares"))
        .select("*", posexplode("shares").alias("place", "topic_share"))
        .withColumn("topic", when(topic_index < len(topic_labels), topic_index))
        .withColumn(
            "top_words", get(lit(topic_labels).cast("array<string>"), topic_index)
        )
        .withColumn("overall_share", get(overall_shares, topic_index))
        .filter("overall_share > 0")
        .withColumn("lift", col("topic_share") / col("overall_share"))
        .select(TOPICS_SCHEMA.names)
    )


def _get_order_categories(sources: Sources) -> DataFrame:
    products = filter_not_null(sources.unique(PRODUCTS, _CATEGORY), _CATEGORY)
    items = deduplicate_if_skewed(
        sources.raw(ITEMS, "order_id").select("order_id", "product_id"), "order_id"
    )
    return (
        balanced_join(items, products, "product_id")
        .select("order_id", _CATEGORY)
        .distinct()
    )


def review_complaint_topics(
    spark: SparkSession, data_dir: str, topics: int = 5, features: int = HASHED_FEATURES
) -> DataFrame:
    """Extract complaint topics from negative reviews and report which topics are typical of each category."""
    return complaint_topics(
        Sources.from_parquet(spark, data_dir), topics, features=features
    )
