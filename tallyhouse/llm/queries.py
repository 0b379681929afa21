"""Queries that run each corpus operator on its full input table in ``data_dir`` with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2

from tallyhouse.llm.chat import render_chats, rotate_perspectives
from tallyhouse.llm.collisions import SimilarityConfig
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.line_dedup import describe_kept_lines, build_keep_bitmaps
from tallyhouse.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    temperature_weights,
)
from tallyhouse.llm.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.neighbours import build_index, search
from tallyhouse.llm.quality import evaluate_quality, learn_quality_rules
from tallyhouse.llm.sharding import (
    assign_shards,
    build_shard_tree,
    build_shard_manifest,
    text_dimensions,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokens import encode_texts, load_codec

SHARDS = 24
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(percent=85, width=5)
# Weight sources by the square root of their size so that a large source does not dominate the mixture.
SOURCE_WEIGHTS = temperature_weights(0.5)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base checks and rules learned from ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        documents, learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's canonical document."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, resampled so that each source has its target share of bytes."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_sampling_rates(documents, SOURCE_WEIGHTS))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and a hash of its remaining text."""
    documents = read_table(spark, data_dir, "documents")
    deduplicated = describe_kept_lines(documents, build_keep_bitmaps(documents))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return encode_texts(read_table(spark, data_dir, "documents"), load_codec(spark))


def kd_tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards.

    Shards are roughly balanced by bytes, as recorded in ``law``. Changing the shard count produces a different tree,
    so assignments after resharding are not guaranteed and ``grown_shard`` is null.
    """
    documents = read_table(spark, data_dir, "documents")
    manifest = build_shard_manifest(
        assign_shards(documents, build_shard_tree(documents, text_dimensions(), SHARDS))
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation's text, tokens and loss masks once with each participant as the assistant."""
    return render_chats(
        rotate_perspectives(read_table(spark, data_dir, "conversations")),
        load_codec(spark),
    )


QUERIES = (
    quality_rules,
    line_dedup,
    minhash_near_dedup,
    source_mixing,
    sentencepiece_encoding,
    html_extraction,
    nearest_neighbours,
    kd_tree_sharding,
    chat_perspectives,
)
