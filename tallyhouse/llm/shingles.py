"""Word shingles and MinHash signatures for a batch of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import list_array, lengths_to_offsets, split_by_weight

SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, fingerprint binary, signature array<long>"
# The low bits of a signature value hold its coordinate index; the rest identify that coordinate's minimum shingle.
COORDINATE_MASK = 0xFF

_TEXT_BYTES_PER_BATCH = 2 << 20
_SHINGLES_PER_BATCH = 1 << 12
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words has one shingle; a null or blank text
    has none.
    """
    texts = texts.fill_null("")
    for start, stop in split_by_weight(
        pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
    ):
        word_hashes, word_counts = _hash_words(texts[start:stop])
        # Zero-pad each text so that windows never cross into the next text and short texts still fill one window.
        padded = np.zeros(len(word_hashes) + width * len(word_counts), np.uint64)
        padded[
            np.arange(len(word_hashes))
            + width * np.repeat(np.arange(len(word_counts)), word_counts)
        ] = word_hashes
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            window_hashes = (
                window_hashes ^ (window_hashes >> np.uint64(29))
            ) * _ODD_MULTIPLIER + padded[i : i + len(window_hashes)]
        for offset, count in zip(
            lengths_to_offsets(word_counts + width).tolist(), word_counts.tolist()
        ):
            yield _deduplicate_sorted(
                window_hashes[offset : offset + max(count - width + 1, min(count, 1))]
            )


def sketch_batches(
    batches: Iterable[pa.RecordBatch], width: int, coordinates: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of MinHash sketches in ``SKETCH_SCHEMA``.

    Identical shingle sets have identical fingerprints. An empty set has a null fingerprint and an empty signature.
    """
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(coordinates)],
        np.uint64,
    )
    for batch in filter(len, batches):
        shingle_counts = []
        fingerprints = []
        signatures = []
        for shingles in iter_shingle_sets(batch["text"], width):
            shingle_counts.append(len(shingles))
            fingerprints.append(
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            )
            signatures.append(
                _compute_minhash_signature(shingles, multipliers)
                if len(shingles)
                else np.empty(0, np.int64)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": pa.array(shingle_counts, pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "signature": list_array(
                    lengths_to_offsets(list(map(len, signatures))),
                    np.concatenate(signatures),
                ),
            }
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order and the word count of each text. Each distinct word is hashed once."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[words.indices.to_numpy()], np.diff(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute the signature using odd multipliers as permutations. Large sets are first reduced to per-chunk minima."""

    def select_min_shingles(candidates: np.ndarray) -> np.ndarray:
        return candidates[np.multiply.outer(multipliers, candidates).argmin(axis=1)]

    while len(shingles) > _SHINGLES_PER_BATCH:
        bounds = range(0, len(shingles) + _SHINGLES_PER_BATCH, _SHINGLES_PER_BATCH)
        shingles = np.concatenate(
            [
                select_min_shingles(shingles[start:stop])
                for start, stop in pairwise(bounds)
            ]
        )
    return (
        select_min_shingles(shingles).view(np.int64) & ~COORDINATE_MASK
    ) | np.arange(len(multipliers))
