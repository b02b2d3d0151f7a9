"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model: pieces, scores and types indexed by token id, plus normaliser settings."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    algorithm: int
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    unknown_surface: str


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while data[position] & 0x80:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | data[position] << shift, position + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def parse_piece_model(model_bytes: bytes) -> PieceModel:
    """Parse a serialised unigram or BPE model with byte fallback.

    Raises:
        ValueError: If the model uses an unsupported feature, which would otherwise produce incorrect encodings.
    """
    fields = list(_iter_protobuf_fields(model_bytes))
    piece_entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer, normaliser, denormaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3, 5)
    )
    model = PieceModel(
        pieces=[entry[1].decode() for entry in piece_entries],
        scores=[
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in piece_entries
        ],
        types=[entry.get(3, NORMAL) for entry in piece_entries],
        algorithm=trainer.get(3, UNIGRAM),
        character_map=normaliser.get(2, b""),
        add_dummy_prefix=bool(normaliser.get(3, True)),
        remove_extra_spaces=bool(normaliser.get(4, True)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
    )
    normal_pieces = {
        piece
        for piece, piece_type in zip(model.pieces, model.types)
        if piece_type == NORMAL
    }
    unsupported_features = {
        "a word or character model": model.algorithm not in (UNIGRAM, BPE),
        "no byte fallback": model.types.count(BYTE) != 256,
        "user-defined or unused pieces": USER_DEFINED in model.types
        or UNUSED in model.types,
        "merges of characters that are no pieces": model.algorithm == BPE
        and not set("".join(normal_pieces)) <= normal_pieces,
        "rules for denormalising": bool(denormaliser.get(2)),
        "unmarked or trailing spaces": not normaliser.get(5, True)
        or bool(trainer.get(24)),
    }
    if reasons := [
        reason for reason, is_present in unsupported_features.items() if is_present
    ]:
        raise ValueError(
            f"cannot compile this SentencePiece model: {', '.join(reasons)}"
        )
    return model
