"""Parse the pieces, scores and encoding options from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

# Piece types, model types and field numbers from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with the U+2581 whitespace marker replaced by a plain space."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_prefix: bool = True

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Reject unsupported options, such as normalisation, to avoid wrong encodings."""
        model = _parse_fields(content)
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        entries = [_parse_singular_fields(entry) for entry in model[_PIECES]]
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        unsupported = {
            "is neither unigram nor BPE": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "normalises text": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True),
            "marks spaces in an unusual way": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True),
            "has user-defined or unused pieces": USER_DEFINED in kinds
            or UNUSED in kinds,
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"This SentencePiece model is not supported: it {' and '.join(reasons)}."
            )
        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )
