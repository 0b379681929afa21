"""Executor-side processing of posting list tiles: count signature collisions and verify candidates on full shingle sets.

A tile is a size-bounded chunk of one posting list. Both steps return at most one row per document in a tile, rather
than one row per pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    list_array,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    find_run_offsets,
    rebatch_by_key,
)
from tallyhouse.llm.shingles import COORDINATE_MASK, iter_shingle_sets

TILE_KEYS = ("list_id", "low_block", "high_block")
CANDIDATE_SCHEMA = "list_id long, low_block long, high_block long, doc_id long, component long, partners array<long>"
LINK_SCHEMA = "a long, b long"

_PAIRS_PER_BATCH = 1 << 16
_COORDINATES_PER_BATCH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``coordinates`` is the signature length. The false negative probability is at most ``miss_chance`` for a pair
    exactly at the similarity threshold, and much lower for more similar pairs.
    """

    percent: int = 80
    width: int = 5
    coordinates: int = 96
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.width > 0
            and 0 < self.coordinates <= COORDINATE_MASK + 1
        ):
            raise ValueError(f"{self} is out of range.")
        if self.min_collisions < 1:
            raise ValueError(f"{self} needs more coordinates or a greater miss chance.")

    @property
    def min_collisions(self) -> int:
        """The match threshold: the ``miss_chance`` quantile of the binomial collision count at ``percent`` similarity."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)


def merge_tiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield ``CANDIDATE_SCHEMA`` rows for the documents in each tile that belong to a pair meeting the match threshold.

    Postings must be sorted by tile and ``run``. Each posting is paired only with those in later runs of the same tile.
    """
    for batch in rebatch_by_key(batches, TILE_KEYS):
        tile_offsets = find_run_offsets(*[batch[name].to_numpy() for name in TILE_KEYS])
        for start, stop in split_by_weight(
            np.diff(tile_offsets) ** 2 // 2, _PAIRS_PER_BATCH
        ):
            postings = batch.slice(
                tile_offsets[start], tile_offsets[stop] - tile_offsets[start]
            )
            left, right = _filter_colliding_pairs(
                postings, *_generate_candidate_pairs(postings, similarity), similarity
            )
            candidate_indices = np.union1d(left, right)
            offsets = lengths_to_offsets(
                np.bincount(left, minlength=len(postings))[candidate_indices]
            )
            candidate_ids = list_array(offsets, postings["doc_id"].take(right))
            yield postings.select([*TILE_KEYS, "doc_id", "component"]).take(
                candidate_indices
            ).append_column("partners", candidate_ids)


def _generate_candidate_pairs(
    postings: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that are in different components and pass the Jaccard size filter."""

    def get_group_ends(*key_cols: str) -> np.ndarray:
        offsets = find_run_offsets(*[postings[name].to_numpy() for name in key_cols])
        return np.repeat(offsets[1:], np.diff(offsets))

    run_ends = get_group_ends(*TILE_KEYS, "run")
    pair_counts = get_group_ends(*TILE_KEYS) - run_ends
    left = np.repeat(np.arange(len(postings)), pair_counts)
    right = concat_ranges(run_ends, pair_counts)
    components = postings["component"].to_numpy()
    sizes = postings["n_shingles"].to_numpy()
    passes_size_filter = 100 * np.minimum(
        sizes[left], sizes[right]
    ) >= similarity.percent * np.maximum(sizes[left], sizes[right])
    is_candidate = passes_size_filter & (components[left] != components[right])
    return left[is_candidate], right[is_candidate]


def _filter_colliding_pairs(
    postings: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that meet the match threshold, excluding those already handled by a rarer posting list.

    A pair is pruned as soon as the remaining coordinates cannot bring it up to the threshold.
    """
    tokens = postings["tokens"].flatten().to_numpy()
    counts = postings["tokens"].value_lengths().to_numpy()
    signature_indices = (
        np.repeat(np.arange(len(postings)), counts),
        tokens & COORDINATE_MASK,
    )
    signatures = np.zeros((len(postings), similarity.coordinates), np.int64)
    signatures[signature_indices] = tokens
    is_rarer = np.zeros(signatures.shape, bool)
    is_rarer[signature_indices] = concat_ranges(
        np.zeros_like(counts), counts
    ) < np.repeat(postings["rank"].to_numpy(), counts)

    mismatch_budget = np.full(
        len(left), similarity.coordinates - similarity.min_collisions
    )
    for start in range(0, similarity.coordinates, _COORDINATES_PER_BATCH):
        block = slice(start, start + _COORDINATES_PER_BATCH)
        left_signatures = signatures[left, block]
        collides = (left_signatures == signatures[right, block]) & (
            left_signatures != 0
        )
        mismatch_budget -= np.count_nonzero(~collides, axis=1)
        is_candidate = (mismatch_budget >= 0) & ~(collides & is_rarer[left, block]).any(
            axis=1
        )
        left = left[is_candidate]
        right = right[is_candidate]
        mismatch_budget = mismatch_budget[is_candidate]
    return left, right


def confirm_tiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidates and yield edges between components. Input needs ``text`` and is sorted by tile and ``doc_id``.

    Each edge points directly to the smallest connected component ID in its tile, so merging takes few iterations.
    """
    for batch in rebatch_by_key(batches, TILE_KEYS):
        doc_ids, components = batch["doc_id"].to_numpy(), batch["component"].to_numpy()
        candidate_ids = batch["partners"].to_numpy(zero_copy_only=False)
        shingle_set_iter = iter_shingle_sets(batch["text"], similarity.width)
        merged_components = components.copy()
        for start, stop in pairwise(
            find_run_offsets(*[batch[name].to_numpy() for name in TILE_KEYS])
        ):
            shingle_sets = [next(shingle_set_iter) for _ in range(start, stop)]
            candidate_indices = [
                np.searchsorted(doc_ids[start:stop], ids)
                for ids in candidate_ids[start:stop]
            ]
            _merge_similar(
                shingle_sets,
                candidate_indices,
                merged_components[start:stop],
                similarity.percent,
            )
        yield pa.record_batch({"a": components, "b": merged_components}).filter(
            components != merged_components
        )


def _merge_similar(
    shingle_sets: list[np.ndarray],
    candidate_indices: list[np.ndarray],
    labels: np.ndarray,
    percent: int,
) -> None:
    """Merge a tile's similar candidates under their smallest label, in place. Pairs that share a label are skipped."""
    for index, shingles in enumerate(shingle_sets):
        candidates = candidate_indices[index][
            labels[candidate_indices[index]] != labels[index]
        ]
        if not len(candidates):
            continue
        sizes = np.array([len(shingle_sets[candidate]) for candidate in candidates])
        candidate_shingles = np.concatenate(
            [shingle_sets[candidate] for candidate in candidates]
        )
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        linked_labels = labels[
            [
                index,
                *candidates[
                    100 * intersection_sizes
                    >= percent * (len(shingles) + sizes - intersection_sizes)
                ],
            ]
        ]
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
