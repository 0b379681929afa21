"""Find near-duplicate documents using an inverted-index join on MinHash signature coordinates.

Documents with identical shingle sets are deduplicated first. The rest are indexed by every (coordinate, value) token
in their signatures. A candidate pair collides on at least T tokens, so it must share a posting list outside the T - 1
longest of either document. Only those prefix lists are merged; the long lists are probed only for pairs already found
(Sarawagi and Kirpal, 2004; Li, Lu and Lu, 2008). Candidates are then verified against their full shingle sets.

The merge runs in two passes so that a large near-duplicate group takes linear time. The first pass compares each
posting with its list's anchor; those that reach the collision threshold are the anchor's neighbours. The second pass
compares only postings that are still unconnected, in bounded-size tiles. No list is truncated and no task holds a
whole list.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from tallyhouse.llm.collisions import (
    CANDIDATE_SCHEMA,
    LINK_SCHEMA,
    TILE_KEYS,
    SimilarityConfig,
    confirm_tiles,
    merge_tiles,
)
from tallyhouse.llm.expressions import apply_bloom_filter, unique_column_name
from tallyhouse.llm.shingles import SKETCH_SCHEMA, sketch_batches
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.joins import balanced_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.parquet import write_table
from tallyhouse.storage.scratch import materialize

_BLOCK_SIZE = 256
# Long documents occupy multiple slots in a block, which bounds a tile's size in bytes as well as its pair count.
_SHINGLES_PER_SLOT = 4096


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true only for that id.
    Texts that are null or have no words never match. Rows with a null id are dropped. Rows with the same id count as
    one document, represented by the text with the lowest hash. Other columns are not read. ``block_size`` is the
    number of postings along each side of a tile and does not affect the result.
    """
    return _build_groups(documents, similarity, block_size).drop("rows")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with the smallest id and all columns, per group from :func:`find_near_duplicate_groups`.

    Ids with rows to drop are written to a table. If it is small, Spark broadcasts it and avoids shuffling the text.
    """
    duplicate_ids = write_table(
        _build_groups(documents, similarity, _BLOCK_SIZE)
        .filter("rows > 1 OR NOT kept")
        .select("doc_id", "kept")
    )
    documents = filter_not_null(documents, "doc_id")
    unaffected = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if (multi_row_ids := duplicate_ids.filter("kept")).isEmpty():
        return unaffected
    tiebreak_cols = [
        field.name
        for field in documents.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    dedup_window = Window.partitionBy("doc_id").orderBy(
        xxhash64("text"), *[f"`{name}`" for name in tiebreak_cols]
    )
    rank_col = unique_column_name(documents, "place")
    ranked = documents.join(multi_row_ids, "doc_id", "left_semi").withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return unaffected.unionByName(ranked.filter(col(rank_col) == 1).drop(rank_col))


def _build_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the near-duplicate groups, with each id's input row count in ``rows``."""
    texts = filter_not_null(documents, "doc_id").select(
        col("doc_id").cast("long"), "text"
    )
    compute_sketches = partial(
        sketch_batches, width=similarity.width, coordinates=similarity.coordinates
    )
    sketches = write_table(
        texts.withColumn("text_hash", xxhash64("text")).mapInArrow(
            compute_sketches, SKETCH_SCHEMA
        )
    )

    canonical_set = F.min(struct("text_hash", "n_shingles", "fingerprint")).alias("set")
    doc_sets = sketches.groupBy("doc_id").agg(canonical_set, count("*").alias("rows"))
    doc_sets = doc_sets.select("doc_id", "rows", "set.n_shingles", "set.fingerprint")
    canonical_ids = (
        filter_not_null(doc_sets, "fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_copy"))
    )
    signatures = sketches.select(
        "fingerprint", "n_shingles", "signature"
    ).dropDuplicates(["fingerprint"])
    canonical_docs = signatures.join(canonical_ids, "fingerprint").withColumnRenamed(
        "first_copy", "doc_id"
    )

    components = _find_components(
        _find_shared_tokens(canonical_docs, similarity), texts, similarity, block_size
    )
    doc_nodes = balanced_join(doc_sets, canonical_ids, "fingerprint", "left")
    doc_nodes = doc_nodes.withColumn("node", coalesce("first_copy", "doc_id"))
    return (
        balanced_join(doc_nodes, components, "node", "left")
        .select(
            "doc_id",
            "rows",
            "n_shingles",
            coalesce("component", "node").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _find_shared_tokens(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return shared ``tokens`` (rarest first) and their total frequency, ``popularity``, for documents that share enough."""
    postings = signatures.select(
        "doc_id", "n_shingles", explode("signature").alias("token")
    )
    token_counts = (
        postings.groupBy("token").agg(count("*").alias("length")).filter("length > 1")
    )
    profiles = (
        balanced_join(postings, token_counts, "token")
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("length", "token")))["token"].alias(
                "tokens"
            ),
            F.sum("length").alias("popularity"),
        )
    )
    return materialize(profiles.filter(size("tokens") >= similarity.min_collisions))


def _find_components(
    profiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the connected ``component`` of each document in ``profiles``, keyed by ``node``."""
    prefix = F.slice("tokens", 1, size("tokens") - (similarity.min_collisions - 1))
    postings = profiles.select(
        "doc_id",
        "n_shingles",
        "popularity",
        posexplode(prefix).alias("rank", "list_id"),
    )
    # Anchor on the document with the most frequent tokens: it tends to be the original, and so closest to the others.
    anchors = postings.groupBy("list_id").agg(
        max_by("doc_id", struct("popularity", "doc_id")).alias("anchor")
    )
    non_anchors = materialize(
        balanced_join(postings.drop("popularity"), anchors, "list_id").filter(
            "doc_id != anchor"
        )
    )

    canonical_text = min_by("text", xxhash64("text")).alias("text")
    candidate_texts = (
        apply_bloom_filter(texts, profiles, "doc_id")
        .groupBy("doc_id")
        .agg(canonical_text)
    )
    candidate_texts = write_table(candidate_texts.join(profiles, "doc_id", "left_semi"))

    def merge_components(labels: DataFrame, candidates: DataFrame) -> DataFrame:
        tiles = _repartition_by_tile(
            balanced_join(candidates, candidate_texts, "doc_id"), "doc_id"
        )
        edges = materialize(
            tiles.mapInArrow(partial(confirm_tiles, similarity=similarity), LINK_SCHEMA)
        )
        relabelled = balanced_join(
            labels.toDF("doc_id", "node"), connected_components(edges), "node", "left"
        )
        return materialize(
            relabelled.select(
                "doc_id", coalesce("component", "node").alias("component")
            )
        )

    labels = profiles.select("doc_id", col("doc_id").alias("component"))
    neighbours = _match_anchor_neighbours(non_anchors, profiles, similarity)
    labels = merge_components(labels, _build_anchor_tiles(neighbours, block_size))
    tiles = _open_tiles(
        _build_second_pass_postings(non_anchors, neighbours, labels),
        profiles,
        block_size,
    )
    labels = merge_components(
        labels,
        tiles.mapInArrow(partial(merge_tiles, similarity=similarity), CANDIDATE_SCHEMA),
    )
    return labels.withColumnRenamed("doc_id", "node")


def _match_anchor_neighbours(
    non_anchors: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``anchor`` with the documents in its posting lists that reach the collision threshold."""
    pairs = (
        non_anchors.repartition("doc_id")
        .select("doc_id", "anchor")
        .distinct()
        .join(profiles, "doc_id")
    )
    anchors = profiles.select(
        col("doc_id").alias("anchor"), col("tokens").alias("anchor_tokens")
    )
    return materialize(
        balanced_join(pairs, anchors, "anchor")
        .filter(
            size(array_intersect("tokens", "anchor_tokens"))
            >= similarity.min_collisions
        )
        .select("anchor", "doc_id", "n_shingles")
    )


def _build_anchor_tiles(neighbours: DataFrame, block_size: int) -> DataFrame:
    """Group candidates into tiles, each containing one anchor and one block of its neighbours."""
    block_counts = neighbours.groupBy("anchor").agg(
        ceil(F.sum(_slot_count()) / block_size).alias("blocks")
    )
    neighbour_rows = balanced_join(neighbours, block_counts, "anchor").select(
        "anchor", _hash_to_block("blocks").alias("block"), "doc_id"
    )
    anchor_rows = block_counts.selectExpr(
        "anchor", "explode(sequence(0, blocks - 1)) AS block", "anchor AS doc_id"
    )
    return neighbour_rows.unionByName(anchor_rows).selectExpr(
        "anchor AS list_id",
        "block AS low_block",
        "block AS high_block",
        "doc_id",
        "doc_id AS component",
        "array_remove(array(anchor), doc_id) AS partners",
    )


def _build_second_pass_postings(
    non_anchors: DataFrame, neighbours: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the second-pass postings. Within a list, postings with the same ``party`` need not be compared.

    ``party`` is normally the component id. An anchor's neighbours share dozens of lists, however, so they are compared
    only once, in a dedicated list, and get a null ``party`` in that anchor's lists.
    """
    neighbour_flags = neighbours.select(
        "doc_id", "anchor", lit(True).alias("in_circle")
    )
    token_postings = non_anchors.join(
        neighbour_flags, ["doc_id", "anchor"], "left"
    ).drop("anchor")
    neighbour_postings = neighbours.withColumnRenamed("anchor", "list_id").withColumn(
        "rank", lit(0)
    )
    postings = union_all([token_postings, neighbour_postings]).join(labels, "doc_id")
    return materialize(
        postings.withColumn("party", when(isnull("in_circle"), col("component")))
    )


def _open_tiles(postings: DataFrame, profiles: DataFrame, block_size: int) -> DataFrame:
    """Build sorted tiles of postings and their tokens for the lists that still span multiple components.

    A list's largest ``party`` fills the last blocks, which are paired only with the earlier blocks, never each other.
    """
    unresolved_lists = (
        postings.groupBy("list_id", "party")
        .agg(
            F.sum(_slot_count()).alias("places"),
            F.min("component").alias("least"),
            F.max("component").alias("greatest"),
        )
        .groupBy("list_id")
        .agg(
            F.max(struct("places", "party")).alias("largest"),
            F.sum("places").alias("places"),
            (F.min("least") < F.max("greatest")).alias("is_mixed"),
        )
        .filter("is_mixed AND places > largest.places")
        .select(
            "list_id",
            col("largest.party").alias("settled"),
            ceil(col("largest.places") / block_size).alias("settled_blocks"),
            ceil((col("places") - col("largest.places")) / block_size).alias(
                "open_blocks"
            ),
        )
    )
    in_largest_group = col("party").eqNullSafe(col("settled"))
    open_blocks = col("open_blocks")
    block = when(
        in_largest_group, open_blocks + _hash_to_block("settled_blocks")
    ).otherwise(_hash_to_block("open_blocks"))
    num_paired_blocks = when(in_largest_group, open_blocks).otherwise(
        open_blocks + col("settled_blocks")
    )
    tiles = (
        balanced_join(postings, unresolved_lists, "list_id")
        .join(profiles.select("doc_id", "tokens"), "doc_id")
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .selectExpr(
            "list_id",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "if(block = other, component, block) AS run",
            *["doc_id", "component", "n_shingles", "rank", "tokens"],
        )
    )
    return _repartition_by_tile(tiles, "run", "doc_id")


def _slot_count() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_SLOT)


def _hash_to_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(blocks))


def _repartition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS, *sort_cols)
