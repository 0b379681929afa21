"""Five-stage pipeline that turns raw documents into a shuffled, tokenised training mixture.

Each stage consumes the full output of the previous one. Stage output is written as Parquet to the cluster's shared
checkpoint directory and read back, so losing an executor only reruns tasks of the current stage. Stage 1 drops null and
empty texts, and stage 3 drops rows with a null or duplicate id; see the operator docs for how each stage handles such
rows when run alone. Empty input yields empty output, and columns outside the ``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tallyhouse.llm.mixing import mix_sources, compute_sampling_rates
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality, learn_quality_rules
from tallyhouse.llm.queries import SOURCE_WEIGHTS
from tallyhouse.llm.tables import get_column_names, read_table
from tallyhouse.llm.tokens import encode_texts, load_codec
from tallyhouse.storage.parquet import write_table

DOCUMENT_COLUMNS = get_column_names("documents")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base checks and the quality rules learned from the labelled subset."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in an earlier document and recompute ``n_chars``. Documents that become empty are kept."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity of at least 0.8)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch that matches the target source weights. Upsampled copies keep the original id."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return mix_sources(docs, compute_sampling_rates(docs, SOURCE_WEIGHTS)).select(
        DOCUMENT_COLUMNS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids and flag whether they decode back to the original text."""
    return encode_texts(docs, load_codec(spark), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir))
    return docs
