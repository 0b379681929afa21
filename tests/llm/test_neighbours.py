"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tallyhouse.llm.neighbours import build_index, search
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.vector_index import Vectors, to_column_blocks, prune_candidates
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, every: int, k: int = 10) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    neighbours = []
    for query_idx in np.flatnonzero(ids % every == 0):
        distances = np.linalg.norm(vectors - vectors[query_idx], axis=1)
        nearest = [i for i in np.lexsort((ids, distances)) if i != query_idx][:k]
        neighbours += [
            (int(ids[query_idx]), rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest, 1)
        ]
    return neighbours


def recall(results, ground_truth) -> float:
    scores = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in ground_truth
    }
    hits = [row for row in results if (row.query_id, row.vec_id) in scores]
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )
    assert len(results) == len(ground_truth)
    return len(hits) / len(ground_truth)


def test_recall_on_sample_vectors(spark, data_root):
    df = read_table(spark, str(data_root / "sf0.1"), "embeddings")
    results = search(
        build_index(df, sample_rows=1000), df.filter("vec_id % 20 = 0")
    ).collect()
    assert recall(results, brute_force_neighbours(df.collect(), every=20)) >= 0.95


def test_clustered_vectors_need_few_probes_and_skewed_inverted_list_is_split(spark):
    rng = np.random.default_rng(0)
    vectors = 5 * rng.normal(size=(40, 40))[rng.integers(40, size=3000)] + rng.normal(
        size=(3000, 40)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_df(spark, SCHEMA, rows)
    index = build_index(df, segment_rows=100)

    assert index.list_sizes.sum() == 3000 and index.list_sizes.max() >= 1000
    assert index.segments.selectExpr(
        "sum(size(ids)) = 3000", "max(size(ids)) < 150"
    ).first() == (True, True)
    assert (
        index.quantiser.probes_for(index.held_out, 10, 0.98) < len(index.list_sizes) / 4
    )
    assert (
        recall(
            search(index, df.filter("vec_id % 20 = 0")).collect(),
            brute_force_neighbours(rows, every=20),
        )
        >= 0.95
    )


def test_exhaustive_search_is_exact_and_breaks_ties_by_lowest_id(spark):
    rows = list(
        enumerate(
            np.random.default_rng(1)
            .integers(1, 3, size=(300, 20))
            .astype(float)
            .tolist()
        )
    )
    df = make_df(spark, SCHEMA, rows)
    result_df = search(
        build_index(df, segment_rows=8),
        df.filter("vec_id % 10 = 0"),
        recall=1,
        significance=math.inf,
    )
    assert_same_rows(result_df, brute_force_neighbours(rows, every=10))


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 3e38]),
        (3, [-1e-40, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (1, [2.0, 0.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "radius", "list_id", "score"
    )
    assert_same_rows(
        search(build_index(df), df), brute_force_neighbours(valid_rows, every=1)
    )
    assert search(
        build_index(df.filter("vec_id = 0")), df.filter("vec_id = 0")
    ).isEmpty()


def test_queries_match_neighbours_of_same_dimension(spark):
    rng = np.random.default_rng(2)
    counts_by_dim = {4: 60, 20: 40, 3: 16, 7: 2, 9: 1}
    groups = [
        list(enumerate(rng.choice([1.0, 2.0], (n, dim)).tolist(), 100 * dim))
        for dim, n in counts_by_dim.items()
    ]
    df = make_df(spark, SCHEMA, [row for group in groups for row in group])
    queries = df.filter("vec_id % 5 = 0").unionByName(
        make_df(spark, SCHEMA, [(0, [1.0] * 5)])
    )
    result_df = search(
        build_index(df, segment_rows=16), queries, recall=1, significance=math.inf
    )
    assert_same_rows(
        result_df,
        [row for group in groups for row in brute_force_neighbours(group, every=5)],
    )


def test_prunes_candidate_on_first_block_partial_distance():
    def make_vectors(first_id: int, matrix: np.ndarray) -> Vectors:
        return Vectors(
            first_id + np.arange(len(matrix)), matrix, to_column_blocks(matrix)
        )

    # Both lie within the radius, but the first one's concentration in one block is very unlikely after a random rotation.
    concentrated = np.r_[np.full(16, 0.24), np.zeros(48)]
    uniform = np.full(64, 0.12)
    query = make_vectors(0, np.zeros((1, 64)))
    candidates = make_vectors(1, np.array([concentrated, uniform]))
    assert prune_candidates(query, np.ones(1), candidates, 2.1)[1].tolist() == [1]
    assert prune_candidates(query, np.ones(1), candidates, math.inf)[1].tolist() == [
        0,
        1,
    ]
