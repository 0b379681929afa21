"""Determine which pieces can be adjacent in a BPE encoding.

BPE scores are merge priorities, not probabilities, so the highest-scoring path is not the BPE encoding. However, a
piece sequence is the BPE encoding of its text if and only if every adjacent pair, re-encoded in isolation, yields the
same two pieces. A Viterbi search can enforce this as a transition constraint.
"""

from itertools import pairwise

import numpy as np

from tallyhouse.llm.piece_model import NORMAL, PieceModel

_CACHE_BITS = 21
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeHistories:
    """Lookup tables of each piece's first symbol, last symbol and next merge score at every merge step."""

    def __init__(self, model: PieceModel):
        vocab = model.ids_of(NORMAL)
        self._size = len(model.pieces)
        max_steps = max(map(len, vocab))
        self._first = np.repeat(
            np.arange(self._size, dtype=np.int32)[:, None], max_steps, axis=1
        )
        self._last = self._first.copy()
        self._next_score = np.full(self._first.shape, -np.inf, np.float32)
        self.reachable = {
            piece: vocab[piece]
            for piece in vocab
            if self._record(piece, vocab, model.scores)
        }

        splits = (
            (vocab.get(piece[:i]), vocab.get(piece[i:]), piece)
            for piece in vocab
            for i in range(1, len(piece))
        )
        merges = {
            a * self._size + b: model.scores[vocab[piece]]
            for a, b, piece in splits
            if None not in (a, b)
        }
        merges[self._size**2] = -np.inf
        self._merge_keys = np.array(sorted(merges))
        self._merge_scores = np.array(
            [merges[key] for key in self._merge_keys.tolist()], np.float32
        )
        self._cache = None

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of piece ids unchanged. Recent results are kept in a fixed-size cache."""
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (
            (pair_keys.view(np.uint64) * _ODD_MULTIPLIER) >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys * 2 + self._stay_apart(*np.divmod(new_keys, self._size))
            )[inverse]
            self._cache[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _record(self, piece: str, vocab: dict[str, int], scores: list[float]) -> bool:
        """Record the piece's merges, highest score first and leftmost on ties. Return False if it is unreachable."""
        symbols, row = list(piece), vocab[piece]
        if not vocab.keys() >= set(symbols):
            raise ValueError(
                f"The piece {piece!r} holds a character that is not a piece itself."
            )
        for step in range(len(piece) - 1):
            merged_ids = [vocab.get(a + b) for a, b in pairwise(symbols)]
            candidates = [
                (-scores[piece_id], pos)
                for pos, piece_id in enumerate(merged_ids)
                if piece_id is not None
            ]
            if not candidates:
                return False
            cost, pos = min(candidates)
            self._first[row, step], self._last[row, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            self._next_score[row, step] = -cost
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return True

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories in score order and return True where no cross-boundary merge takes priority."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(pending):
            boundary_key = (
                self._last[left, left_step].astype(np.int64) * self._size
                + self._first[right, right_step]
            )
            merge_idx = np.searchsorted(self._merge_keys, boundary_key)
            boundary_score = np.where(
                self._merge_keys[merge_idx] == boundary_key,
                self._merge_scores[merge_idx],
                -np.inf,
            )
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_first = left_score >= right_score
            left_step = (left_step + left_first)[is_active]
            right_step = (right_step + ~left_first)[is_active]
            left = left[is_active]
            right = right[is_active]
            pending = pending[is_active]
        return is_valid
