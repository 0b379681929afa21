"""Approximate Euclidean nearest-neighbour search using an inverted file (IVF) index and an adaptive dimension scan.

Inverted lists are split into bounded-size segments and queries are batched into blocks, so a skewed list is spread
across many tasks and neither side is broadcast. Each query first scans its nearest list to get a search radius. It
then scans the other probed lists, where that radius prunes most candidates after a few dimensions.

Distance is only defined for vectors of equal dimension, so each dimension is indexed and searched separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    exists,
    expr,
    forall,
    get,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.batches import list_array, lengths_to_offsets
from tallyhouse.llm.expressions import bounded_sample
from tallyhouse.llm.vector_index import (
    BLOCK_WIDTH,
    Quantiser,
    Vectors,
    to_column_blocks,
    scan_top_k,
)
from tallyhouse.operators.joins import balanced_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

_SEGMENT_SCHEMA = (
    "list_id long, segment long, ids array<long>, originals binary, blocks binary"
)
_PROBE_SCHEMA = "list_id long, segments long, query_ids array<long>, queries array<double>, radii array<double>"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLES_PER_LIST = 8
_QUERIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class VectorIndex:
    """Inverted-list ``segments`` and the metadata for routing queries to them. An empty index has no ``quantiser``.

    The lists cover the most common vector dimension. Each other dimension has its own index in ``others``, unless its
    vectors fit in one segment, in which case they go in ``unlisted`` and are searched by brute force.
    """

    segments: DataFrame
    quantiser: Quantiser | None = None
    held_out: np.ndarray | None = None
    list_sizes: np.ndarray | None = None
    segment_rows: int = 0
    others: tuple[VectorIndex, ...] = ()
    unlisted: DataFrame | None = None


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, cast to doubles, for the rows that are valid for search.

    A valid row has a non-null id and a non-empty, non-zero vector with no null or non-finite elements.
    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )


def build_index(
    embeddings: DataFrame,
    sample_rows: int = 32_768,
    segment_rows: int = 1024,
    seed: int = 0,
) -> VectorIndex:
    """Index the output of :func:`filter_valid_vectors`, using about √n lists for n vectors of the same dimension.

    For each dimension, at most ``sample_rows`` rows are sampled by id hash and collected to the driver. Half are used
    to fit the centroids, and the rest are held out to estimate how many lists a search must probe.
    """
    vectors = materialize(filter_valid_vectors(embeddings))
    dim_col = size("embedding")
    counts = dict(vectors.groupBy(dim_col).count().collect())
    if not counts:
        return VectorIndex(embeddings.sparkSession.createDataFrame([], _SEGMENT_SCHEMA))
    primary_dim, *other_dims = sorted(counts, key=lambda dim: (-counts[dim], dim))
    indexed_dims = [
        primary_dim,
        *(dim for dim in other_dims if counts[dim] > segment_rows),
    ]
    primary_index, *other_indexes = (
        _build_index_for_dimension(
            vectors.filter(dim_col == dim), counts[dim], sample_rows, segment_rows, seed
        )
        for dim in indexed_dims
    )
    unindexed = (
        vectors.filter(~dim_col.isin(indexed_dims))
        if len(indexed_dims) < len(counts)
        else None
    )
    return replace(primary_index, others=tuple(other_indexes), unlisted=unindexed)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    significance: float = 2.1,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` neighbours.

    ``score`` is the exact distance between the original vectors, with ties broken by the smaller id. A query matches
    only vectors of its own dimension, excluding its own id, and returns all of them if there are at most ``k``.
    Queries rejected by :func:`filter_valid_vectors` produce no rows. Other columns are not read.

    The probe count is tuned to reach ``recall`` against brute force on the held-out sample; 1 probes every list. A
    higher ``significance`` prunes candidates later and more conservatively, and infinity makes pruning exact.
    """
    if index.quantiser is None:
        return _select_top_k(
            queries.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), k
        )
    queries = materialize(filter_valid_vectors(queries))
    candidates = _search_lists(index, queries, k, recall, significance)
    for other_index in index.others:
        candidates = candidates.unionByName(
            _search_lists(other_index, queries, k, recall, significance)
        )
    if index.unlisted is not None:
        candidates = candidates.unionByName(
            _search_brute_force(queries, index.unlisted)
        )
    return _select_top_k(candidates, k)


def _build_index_for_dimension(
    vectors: DataFrame, num_vectors: int, sample_rows: int, segment_rows: int, seed: int
) -> VectorIndex:
    """Build the inverted lists for ``num_vectors`` vectors of the same dimension."""
    sample = _to_matrix(
        bounded_sample(vectors, "vec_id", sample_rows, seed)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    num_lists = max(
        1, min(math.isqrt(num_vectors), len(sample[::2]) // _SAMPLES_PER_LIST)
    )
    quantiser = Quantiser.fit(sample[::2], num_lists, seed)

    @arrow_udf("long")
    def assign_list(embedding: pa.Array) -> pa.Array:
        return pa.array(
            quantiser.nearest_lists(quantiser.rotate(_to_matrix(embedding)))
        )

    assigned = materialize(vectors.withColumn("list_id", assign_list("embedding")))
    counts = dict(assigned.groupBy("list_id").count().collect())
    sizes = np.array(
        [counts.get(list_id, 0) for list_id in range(len(quantiser.centroids))]
    )
    segment = pmod(
        xxhash64("vec_id"),
        get(lit(-(-sizes // segment_rows)), col("list_id").cast("int")),
    )
    segments = assigned.withColumn("segment", segment).groupBy("list_id", "segment")
    packed = segments.applyInArrow(
        lambda table: _pack_segment(table, quantiser), _SEGMENT_SCHEMA
    )
    return VectorIndex(
        materialize(packed),
        quantiser,
        sample[1::2] if len(sample) > 1 else sample,
        sizes,
        segment_rows,
    )


def _search_lists(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, significance: float
) -> DataFrame:
    """Return candidates from this index's own inverted lists for queries of the matching dimension."""
    quantiser = index.quantiser
    probes = (
        len(quantiser.centroids)
        if recall >= 1
        else quantiser.probes_for(index.held_out, k, recall)
    )
    queries = queries.filter(size("embedding") == len(quantiser.mean))
    route = partial(
        _route_queries, index.quantiser, index.list_sizes, index.segment_rows, k
    )

    def scan_segments(query_blocks: DataFrame) -> DataFrame:
        segment_probes = query_blocks.withColumn(
            "segment", expr("explode(sequence(0, segments - 1))")
        )
        repartitioned = segment_probes.repartition(
            get_shuffle_partitions(query_blocks.sparkSession), "list_id", "segment"
        )
        tiles = repartitioned.join(index.segments, ["list_id", "segment"])
        return tiles.mapInArrow(
            partial(_scan_tiles, index.quantiser, k, significance), _CANDIDATE_SCHEMA
        )

    unbounded = queries.withColumn("radius", lit(math.inf))
    initial_top_k = materialize(
        _select_top_k(
            scan_segments(unbounded.mapInArrow(partial(route, None), _PROBE_SCHEMA)), k
        )
    )
    radii = initial_top_k.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("radius")
    )
    extra_candidates = scan_segments(
        queries.join(radii, "vec_id").mapInArrow(partial(route, probes), _PROBE_SCHEMA)
    )
    return initial_top_k.drop("rank").unionByName(extra_candidates)


def _search_brute_force(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each query's distance to all other ``vectors`` of its dimension. Assumes few vectors per dimension."""
    keyed_queries = queries.withColumn("length", size("embedding")).toDF(
        "query_id", "query", "length"
    )
    pairs = balanced_join(
        keyed_queries, vectors.withColumn("length", size("embedding")), "length"
    )
    diffs = zip_with("query", "embedding", lambda x, y: x - y)
    score = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    return pairs.filter("query_id != vec_id").select(
        "query_id", "vec_id", score.alias("score")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _pack_segment(table: pa.Table, quantiser: Quantiser) -> pa.Table:
    """Pack a segment's ids and vectors into a single row."""
    originals = _to_matrix(table["embedding"].combine_chunks())
    return (
        table.select(["list_id", "segment"])
        .slice(0, 1)
        .append_column(
            "ids",
            list_array(
                lengths_to_offsets([len(table)]), table["vec_id"].combine_chunks()
            ),
        )
        .append_column("originals", pa.array([originals.tobytes()]))
        .append_column(
            "blocks",
            pa.array([to_column_blocks(quantiser.rotate(originals)).tobytes()]),
        )
    )


def _route_queries(
    quantiser: Quantiser,
    sizes: np.ndarray,
    segment_rows: int,
    k: int,
    probes: int | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per inverted list and query block, containing the queries that probe that list.

    If ``probes`` is None, each query is routed to just enough of its nearest lists to cover ``k`` other vectors.
    Otherwise, it is routed to the remainder of its ``probes`` nearest lists.
    """
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BLOCK):
            block = batch.slice(start, _QUERIES_PER_BLOCK)
            ids = block["vec_id"].to_numpy()
            vectors = _to_matrix(block["embedding"])
            radii = block["radius"].to_numpy()
            ranked = quantiser.ranked_lists(quantiser.rotate(vectors))
            in_first_pass = np.cumsum(sizes[ranked], axis=1) - sizes[ranked] <= k
            probe_mask = np.zeros(ranked.shape, bool)
            np.put_along_axis(
                probe_mask,
                ranked,
                (
                    ~in_first_pass & (np.arange(len(sizes)) < probes)
                    if probes
                    else in_first_pass
                ),
                1,
            )
            for list_id in np.flatnonzero(
                probe_mask.any(axis=0) & (sizes > 0)
            ).tolist():
                query_mask = probe_mask[:, list_id]
                yield pa.record_batch(
                    {
                        "list_id": [list_id],
                        "segments": [math.ceil(sizes[list_id] / segment_rows)],
                        "query_ids": [ids[query_mask]],
                        "queries": [vectors[query_mask].ravel()],
                        "radii": [radii[query_mask]],
                    }
                )


def _scan_tiles(
    quantiser: Quantiser, k: int, significance: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_struct_array():
            ids = tile["ids"].values.to_numpy()
            query_ids = tile["query_ids"].values.to_numpy()
            originals = np.frombuffer(tile["originals"].as_py()).reshape(len(ids), -1)
            blocks = np.frombuffer(tile["blocks"].as_py()).reshape(
                -1, len(ids), BLOCK_WIDTH
            )
            query_matrix = tile["queries"].values.to_numpy().reshape(len(query_ids), -1)
            queries = Vectors(
                query_ids,
                query_matrix,
                to_column_blocks(quantiser.rotate(query_matrix)),
            )
            candidates = scan_top_k(
                queries,
                tile["radii"].values.to_numpy(),
                Vectors(ids, originals, blocks),
                k,
                significance,
            )
            yield pa.record_batch(list(candidates), ["query_id", "vec_id", "score"])
