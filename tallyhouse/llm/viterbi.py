"""Batch SentencePiece encoding, using a vectorised Viterbi search in NumPy, and decoding."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tallyhouse.llm.piece_merges import MergeHistories
from tallyhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# SentencePiece's defaults for unknown characters: the penalty below the lowest piece score, and the surface form.
_UNKNOWN_PENALTY = 10
_UNKNOWN_SURFACE = " ⁇ "

_NO_PIECE = -1
_CHARACTERS_PER_BATCH = 1 << 17
_FILTER_BITS = 20
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class PieceCodec:
    """Encodes text to token ids and decodes them, using a unigram or BPE model."""

    def __init__(self, model: PieceModel):
        self.controls = model.ids_of(CONTROL)
        self._prefix = " " if model.adds_prefix else ""
        self._unknown = model.kinds.index(UNKNOWN)
        self._merges = MergeHistories(model) if model.is_bpe else None
        vocab = self._merges.reachable if model.is_bpe else model.ids_of(NORMAL)
        self._widest = max(map(len, vocab))

        self._scores = np.array([*model.scores, -np.inf])
        self._scores[self._unknown] = (
            self._scores[list(vocab.values())].min() - _UNKNOWN_PENALTY
        )

        keys = _hash_pieces(list(vocab))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_ids = np.array(list(vocab.values()), np.int32)[order]
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[_top_bits(keys)] = True

        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[:, 0x80:0xC0] = True
        for prev_byte, next_byte in {
            pair for piece in vocab for pair in pairwise(piece.encode())
        }:
            self._adjacent[prev_byte, next_byte] = True

        byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in model.ids_of(BYTE).items()
        }
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if byte_ids
            else None
        )
        surfaces = {
            piece_id: piece.encode() for piece, piece_id in model.ids_of(NORMAL).items()
        }
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        surfaces[self._unknown] = _UNKNOWN_SURFACE.encode()
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(model.pieces))]
        )
        self._kinds = np.array(model.kinds)

    def encode(self, texts: pa.Array, continuing: bool = False) -> pa.ListArray:
        """Encode each text to token ids; null or empty text has none. Each distinct word is segmented only once.

        Set ``continuing`` for texts that continue earlier ones, to omit the model's dummy prefix space.
        """
        texts = pc.replace_substring(
            texts.cast(pa.binary()).fill_null(b""), SPACE_MARK, " "
        )
        prefixes = pc.if_else(
            pc.equal(texts, b""), b"", b"" if continuing else self._prefix.encode()
        )
        words, word_offsets = self._words(
            pc.binary_join_element_wise(prefixes, texts, b"")
        )
        words = words.dictionary_encode()
        encoded_words = self._encode_words(words.dictionary).take(words.indices)
        offsets = encoded_words.offsets.to_numpy()[word_offsets]
        ids = encoded_words.values.to_numpy()
        if self._byte_ids is None:
            keep_mask = (
                (ids != self._unknown)
                | (np.roll(ids, 1) != self._unknown)
                | np.isin(np.arange(len(ids)), offsets)
            )
            offsets = lengths_to_offsets(keep_mask)[offsets]
            ids = ids[keep_mask]
        return list_array(offsets, ids)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence to text (empty if null). Null or out-of-range ids decode as the unknown piece."""
        ids = sequences.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        raw_texts = pc.binary_join(
            list_array(offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        texts = []
        for raw_text, (start, stop) in zip(
            raw_texts, pairwise(offsets.tolist()), strict=True
        ):
            first_kind = next(
                (
                    kind
                    for kind in map(self._kinds.item, ids[start:stop])
                    if kind != CONTROL
                ),
                None,
            )
            texts.append(
                raw_text.decode(errors="replace").removeprefix(
                    self._prefix if first_kind == NORMAL else ""
                )
            )
        return pa.array(texts, pa.string())

    def _words(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts into words, returning the words and each text's offset into them.

        A split falls between any two bytes that are never adjacent within a piece, such as before a space.
        """
        offsets, data = _get_string_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = ~self._adjacent.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(starts) - 1,
            [None, pa.py_buffer(starts), pa.py_buffer(data)],
        )
        return words, np.searchsorted(starts, offsets)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        byte_offsets, data = _get_string_buffers(words)
        characters, char_offsets = _pack_utf8_characters(data, byte_offsets)
        offsets = np.searchsorted(char_offsets, byte_offsets)
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths, kind="stable")
        end_piece_ids = np.empty(len(characters), np.int32)
        for start, stop in pairwise(find_run_offsets(lengths[length_order])):
            length = lengths[length_order[start]]
            batch_size = max(1, _CHARACTERS_PER_BATCH // length)
            for batch_start in range(start, stop, batch_size):
                positions = (
                    np.arange(length)[:, None]
                    + offsets[
                        length_order[batch_start : min(batch_start + batch_size, stop)]
                    ]
                )
                end_piece_ids[positions] = self._best_paths(
                    self._lattice(characters[positions])
                )

        counts = (end_piece_ids != _NO_PIECE).astype(np.int64)
        unknown_idx = np.flatnonzero(end_piece_ids == self._unknown)
        if self._byte_ids is not None:
            counts[unknown_idx] = np.diff(char_offsets)[unknown_idx]
        ids = np.repeat(end_piece_ids, counts)
        id_offsets = lengths_to_offsets(counts)
        if self._byte_ids is not None:
            unknown_bytes = data[
                concat_ranges(char_offsets[unknown_idx], counts[unknown_idx])
            ]
            ids[concat_ranges(id_offsets[unknown_idx], counts[unknown_idx])] = (
                self._byte_ids[unknown_bytes]
            )
        return list_array(id_offsets[offsets], ids)

    def _lattice(self, characters: np.ndarray) -> np.ndarray:
        """Build a lattice of piece ids indexed by (end position, width - 1, word) from (position, word) characters."""
        length, num_words = characters.shape
        lattice = np.full(
            (length, min(length, self._widest), num_words), _NO_PIECE, np.int32
        )
        hashes = np.zeros((length + 1, num_words), np.uint64)
        max_width = 1
        for width_idx in range(lattice.shape[1]):
            hashes = _extend_hashes(hashes[:-1], characters[width_idx:])
            candidate_idx = np.flatnonzero(self._may_be_key[_top_bits(hashes)])
            candidate_hashes = hashes.ravel()[candidate_idx]
            key_idx = np.searchsorted(self._keys[:-1], candidate_hashes)
            is_hit = self._keys[key_idx] == candidate_hashes
            start, word_idx = np.divmod(candidate_idx[is_hit], num_words)
            lattice[start + width_idx, width_idx, word_idx] = self._key_ids[
                key_idx[is_hit]
            ]
            max_width = width_idx + 1 if len(word_idx) else max_width
        lattice[:, 0][lattice[:, 0] == _NO_PIECE] = self._unknown
        return lattice[:, :max_width]

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        """Return the id of the Viterbi-path piece ending at each (position, word), or ``_NO_PIECE`` if none does."""
        length, max_width, num_words = lattice.shape
        word_idx = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_piece = np.full((length + 1, num_words), self._unknown, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int64)
        for end in range(1, length + 1):
            pieces = lattice[end - 1, :end]
            path_scores = best_scores[end - 1 :: -1][:max_width] + self._scores[pieces]
            if self._merges:
                candidate_idx = np.flatnonzero(pieces != _NO_PIECE)
                prev_pieces = last_piece[end - 1 :: -1][:max_width].ravel()[
                    candidate_idx
                ]
                path_scores.put(
                    candidate_idx[
                        ~self._merges.may_follow(
                            prev_pieces, pieces.ravel()[candidate_idx]
                        )
                    ],
                    -np.inf,
                )
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )
            backpointers[end] = end - 1 - best_idx

        on_path = np.zeros((length + 1, num_words), bool)
        ends = np.full(num_words, length)
        while ends.any():
            on_path[ends, word_idx] = True
            ends = backpointers[ends, word_idx]
        return np.where(on_path, last_piece, _NO_PIECE)[1:]


def _get_string_buffers(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of an array, which must be newly built rather than a slice."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return offsets, np.frombuffer(strings.buffers()[2] or b"", np.uint8, offsets[-1])


def _pack_utf8_characters(
    data: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each UTF-8 character in ``data`` into an integer, returning the packed values and their byte offsets."""
    is_start = np.append(data & 0xC0 != 0x80, True)
    is_start[word_offsets] = True
    char_offsets = np.flatnonzero(is_start)
    packed = data[char_offsets[:-1]].astype(np.uint64)
    sizes = np.diff(char_offsets)
    for position in range(1, 5):
        active_idx = np.flatnonzero(sizes > position)
        packed[active_idx] = (
            packed[active_idx] << np.uint64(8)
            | data[char_offsets[active_idx] + position]
        )
    return packed, char_offsets


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Update each incremental hash with one more character."""
    return (
        (hashes ^ (hashes >> np.uint64(32))) + characters + np.uint64(1)
    ) * _ODD_MULTIPLIER


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _hash_pieces(pieces: list[str]) -> np.ndarray:
    byte_offsets, data = _get_string_buffers(pa.array(pieces, pa.binary()))
    characters, char_offsets = _pack_utf8_characters(data, byte_offsets)
    offsets = np.searchsorted(char_offsets, byte_offsets)
    keys = np.zeros(len(pieces), np.uint64)
    lengths = np.diff(offsets)
    for position in range(lengths.max()):
        active_idx = np.flatnonzero(lengths > position)
        keys[active_idx] = _extend_hashes(
            keys[active_idx], characters[offsets[active_idx] + position]
        )
    return keys
