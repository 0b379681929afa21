"""The coarse quantiser of an IVF vector index, fitted on a sample, and a top-k scan over one inverted-list block.

After a random rotation, the squared distance over the first d of D dimensions is about d/D of the total. A candidate
is pruned if its partial distance significantly exceeds that fraction of the squared search radius (Gao and Long,
2023). Vectors are stored in blocks of dimensions, so the remaining blocks of a pruned candidate are never read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import concat_ranges, find_run_offsets

BLOCK_WIDTH = 16
_KMEANS_ITERATIONS = 12
_TRIAL_QUERIES = 256
_CELLS_PER_BATCH = 1 << 18
# Tolerance for floating-point error in the rotated distances, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Quantiser:
    """A rotation about the mean, and the centroids of the inverted lists in the rotated space."""

    mean: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, seed: int) -> Quantiser:
        rng = np.random.default_rng(seed)
        mean, (rotation, _) = sample.mean(axis=0), np.linalg.qr(
            rng.normal(size=(sample.shape[1],) * 2)
        )
        points = (np.unique(sample, axis=0) - mean) @ rotation
        quantiser = cls(
            mean, rotation, points[rng.permutation(len(points))[:num_lists]]
        )
        for _ in range(_KMEANS_ITERATIONS):
            list_ids = quantiser.nearest_lists(points)
            sums = np.zeros_like(quantiser.centroids)
            sizes = np.bincount(list_ids, minlength=len(quantiser.centroids))
            np.add.at(sums, list_ids, points)
            np.divide(
                sums, sizes[:, None], out=quantiser.centroids, where=sizes[:, None] > 0
            )
        return quantiser

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.rotation

    def nearest_lists(self, rotated: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            rotated, math.ceil(len(rotated) * len(self.centroids) / _CELLS_PER_BATCH)
        )
        return np.concatenate(
            [
                squared_distances(batch, self.centroids).argmin(axis=1)
                for batch in batches
            ]
        )

    def ranked_lists(self, rotated: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, sorted by ascending centroid distance."""
        return np.argsort(
            squared_distances(rotated, self.centroids), axis=1, kind="stable"
        )

    def probes_for(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many lists to probe to reach ``recall`` of the exact ``k`` nearest neighbours in ``sample``."""
        points = self.rotate(sample)
        list_ids = self.nearest_lists(points)
        queries = points[:_TRIAL_QUERIES]
        neighbours = np.argsort(
            squared_distances(queries, points), axis=1, kind="stable"
        )[:, 1 : k + 1]
        list_ranks = np.take_along_axis(
            np.argsort(self.ranked_lists(queries), axis=1), list_ids[neighbours], axis=1
        )
        return (
            int(np.quantile(list_ranks, recall, method="higher")) + 1
            if list_ranks.size
            else len(self.centroids)
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Rearrange vectors into a (block, vector, dimension) array, zero-padding the last block."""
    padded = np.pad(rotated, [(0, 0), (0, -rotated.shape[1] % BLOCK_WIDTH)])
    return np.ascontiguousarray(
        padded.reshape(len(rotated), -1, BLOCK_WIDTH).swapaxes(0, 1)
    )


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray

    def __getitem__(self, rows: slice) -> Vectors:
        return Vectors(self.ids[rows], self.originals[rows], self.blocks[:, rows])


def scan_top_k(
    queries: Vectors,
    radii: np.ndarray,
    candidates: Vectors,
    k: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and exact distances for each query's top ``k`` candidates within its radius."""
    batch_size = max(
        1, _CELLS_PER_BATCH // (len(candidates.ids) * len(candidates.blocks))
    )
    results = []
    for start in range(0, len(radii), batch_size):
        batch = queries[start : start + batch_size]
        batch_radii = radii[start : start + batch_size]
        query_idx, candidate_idx = prune_candidates(
            batch, batch_radii, candidates, significance
        )
        distances = np.sqrt(
            np.square(
                batch.originals[query_idx] - candidates.originals[candidate_idx]
            ).sum(axis=1)
        )
        order = np.lexsort((candidates.ids[candidate_idx], distances, query_idx))
        order = order[(distances <= batch_radii[query_idx])[order]]
        bounds = find_run_offsets(query_idx[order])
        top_k = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
        results.append(
            (
                batch.ids[query_idx[top_k]],
                candidates.ids[candidate_idx[top_k]],
                distances[top_k],
            )
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def prune_candidates(
    queries: Vectors, radii: np.ndarray, candidates: Vectors, significance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the (query, candidate) pairs that pass the hypothesis test after every block."""
    num_dimensions = queries.originals.shape[1]
    scanned_dims = np.minimum(
        BLOCK_WIDTH * np.arange(1, len(queries.blocks) + 1), num_dimensions
    )
    threshold_ratios = np.minimum(
        scanned_dims / num_dimensions * (1 + significance / np.sqrt(scanned_dims)) ** 2,
        1,
    )
    tolerance = _ROUNDING_TOLERANCE * (
        np.square(queries.blocks).sum(axis=(0, 2)) + radii**2
    )
    thresholds = threshold_ratios[:, None] * radii**2 + tolerance

    partial_distances = squared_distances(queries.blocks[0], candidates.blocks[0])
    query_idx, candidate_idx = np.nonzero(
        (partial_distances <= thresholds[0][:, None])
        & (queries.ids[:, None] != candidates.ids)
    )
    partial_distances = partial_distances[query_idx, candidate_idx]
    for query_block, candidate_block, threshold in zip(
        queries.blocks[1:], candidates.blocks[1:], thresholds[1:], strict=True
    ):
        diffs = query_block[query_idx] - candidate_block[candidate_idx]
        partial_distances += np.einsum("ij,ij->i", diffs, diffs)
        mask = partial_distances <= threshold[query_idx]
        query_idx = query_idx[mask]
        candidate_idx = candidate_idx[mask]
        partial_distances = partial_distances[mask]
    return query_idx, candidate_idx
