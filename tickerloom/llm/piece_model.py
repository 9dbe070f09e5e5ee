"""Read the vocabulary of a trained SentencePiece model."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickerloom.runtime.filesystem import read_bytes

# Field numbers and enum values from SentencePiece's protobuf model schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_UNIGRAM, _BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary and normalization settings. Pieces are indexed by id and use plain spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool
    # The serialized model if it normalizes text (e.g. NFKC or removing extra spaces), otherwise None.
    normalizer: bytes | None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load the ``.model`` file at ``path`` from any file system that Spark supports."""
        return cls.parse(read_bytes(spark, path))

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        kinds = [entry.get(_PIECE_KIND, NORMAL) for entry in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or UNKNOWN not in kinds
        ):
            raise ValueError(
                "Expected a unigram or BPE SentencePiece model whose pieces begin with their space."
            )
        normalizes_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _REMOVE_EXTRA_SPACES, True
        )
        return cls(
            pieces=[
                entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
                for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            kinds=kinds,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            normalizer=content if normalizes_text else None,
        )

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its token id. The result is empty if the model has no byte fallback."""
        return {
            int(self.pieces[id_][1:-1], 16): id_
            for id_, kind in enumerate(self.kinds)
            if kind == BYTE
        }

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes for each id. Control pieces are empty, and the unknown piece decodes to U+FFFD."""
        special = {CONTROL: "", UNKNOWN: "�"}
        piece_bytes = [
            special.get(kind, piece).encode()
            for piece, kind in zip(self.pieces, self.kinds)
        ]
        for byte, id_ in self.byte_ids().items():
            piece_bytes[id_] = bytes([byte])
        return piece_bytes


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = next(
        offset + 1 for offset in range(start, len(message)) if message[offset] < 0x80
    )
    return (
        sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(message[start:end])
        ),
        end,
    )
