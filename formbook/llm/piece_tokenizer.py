"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model is compiled once into a transducer cascade: the normaliser, the piece lexicon with byte fallback and,
for BPE models, a filter on adjacent pieces. Each text is composed with the cascade and encoded as the shortest
path in the tropical semiring. For a unigram model, this is the most likely segmentation. For a BPE model, the
filter leaves a single finite-cost path, the one that BPE merging produces. Both match SentencePiece's token ids.

The cascade is only a few megabytes regardless of corpus size, so it is sent to every task and encoding runs map-side.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.corpus import repartition_if_small, text_or_empty
from formbook.llm.kernels.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    iter_text_slices,
)
from formbook.llm.kernels.character_map import CharacterMap
from formbook.llm.kernels.merge_filter import MergeFilter
from formbook.llm.kernels.piece_lattice import PieceTransducer
from formbook.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    parse_piece_model,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# An out-of-vocabulary character costs the highest piece cost plus this penalty.
FALLBACK_PENALTY = 10.0
# Decoding with "surrogateescape" maps each invalid byte to a surrogate in this range.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def _compile_lexicon(model: PieceModel) -> PieceTransducer:
    typed_pieces = list(zip(model.pieces, model.types))
    piece_to_id = {
        piece.replace(SPACE_MARK, " "): piece_id
        for piece_id, (piece, piece_type) in enumerate(typed_pieces)
        if piece_type == NORMAL
    }
    byte_ids = [typed_pieces.index((f"<0x{byte:02X}>", BYTE)) for byte in range(256)]
    costs = -np.array(model.scores)
    costs[byte_ids] = costs[list(piece_to_id.values())].max() + FALLBACK_PENALTY
    costs[byte_ids[0x80:0xC0]] = 0
    merge_filter = (
        MergeFilter(piece_to_id, costs.tolist()) if model.algorithm == BPE else None
    )
    is_reachable = merge_filter.reachable if merge_filter else np.ones(len(costs), bool)
    reachable_pieces = {
        piece.encode(): piece_id
        for piece, piece_id in piece_to_id.items()
        if is_reachable[piece_id]
    }
    return PieceTransducer(reachable_pieces, byte_ids, costs, merge_filter)


def _get_surface_bytes(piece: str, piece_type: int, unknown_surface: str) -> bytes:
    if piece_type == BYTE:
        return bytes.fromhex(piece[3:-1])
    return (
        {CONTROL: "", UNKNOWN: unknown_surface}
        .get(piece_type, piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
                for raw in byte_strings.to_pylist()
            ]
        )


class PieceTokenizer:
    """A compiled SentencePiece tokenizer. Internally, ``SPACE_MARK`` is represented as a plain space."""

    def __init__(self, model: PieceModel):
        self._prefix = " " * model.add_dummy_prefix
        self._remove_extra_spaces = model.remove_extra_spaces
        self._rules = CharacterMap(model.character_map) if model.character_map else None
        self._lexicon = _compile_lexicon(model)
        self._size = len(model.pieces)
        self._unknown_id = model.types.index(UNKNOWN)
        surfaces = [
            _get_surface_bytes(piece, piece_type, model.unknown_surface)
            for piece, piece_type in zip(model.pieces, model.types)
        ]
        # A second copy of the surface forms is used at the start of a text, where the normaliser's leading space is stripped.
        space_prefix = b" " * (model.add_dummy_prefix or model.remove_extra_spaces)
        start_surfaces = [
            text.removeprefix(space_prefix) if piece_type == NORMAL else text
            for text, piece_type in zip(surfaces, model.types)
        ]
        self._surfaces = pa.array(surfaces + start_surfaces, pa.large_binary())
        self._opens_text = np.array(
            [
                bool(text)
                for text in (start_surfaces if model.remove_extra_spaces else surfaces)
            ]
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the normaliser. It is a deterministic transducer, so each text maps to exactly one string."""
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        texts = self._rules.rewrite(texts) if self._rules else texts.cast(pa.string())
        if self._remove_extra_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        prefixed_texts = pc.binary_join_element_wise(
            prefixes, pc.replace_substring(texts, SPACE_MARK, " "), ""
        )
        return (
            pc.ascii_rtrim(prefixed_texts, " ")
            if self._remove_extra_spaces
            else prefixed_texts
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        return self._lexicon.transduce(self._normalise(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode non-null lists of token ids to text by inverting the cascade."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        positions = list_offsets[:-1]
        ends = list_offsets[1:]
        while len(positions):
            positions, ends = positions[positions < ends], ends[positions < ends]
            is_empty = ~self._opens_text[ids[positions]]
            ids[positions] += self._size
            positions = positions[is_empty] + 1
            ends = ends[is_empty]
        data, byte_offsets = get_string_buffers(self._surfaces.take(ids))
        # Split at control pieces so that bytes on either side are not decoded as a single character.
        boundaries = np.union1d(
            list_offsets, np.flatnonzero(np.diff(byte_offsets) == 0)
        )
        segments = _decode_utf8(to_binary_array(data, byte_offsets[boundaries]))
        return pc.binary_join(
            to_list_array(segments, np.diff(np.searchsorted(boundaries, list_offsets))),
            "",
        )


@lru_cache(maxsize=1)
def _compile_tokenizer(content: bytes) -> PieceTokenizer:
    return PieceTokenizer(parse_piece_model(content))


def load_tokenizer(
    spark: SparkSession, model_path: str | None = None
) -> PieceTokenizer:
    """Load and compile the model at ``model_path``, which defaults to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``.

    Paths with a URI scheme are read through Spark; all others are read from the driver's local file system.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if "://" in path:
        return _compile_tokenizer(
            bytes(spark.read.format("binaryFile").load(path).first()["content"])
        )
    with open(path, "rb") as file:
        return _compile_tokenizer(file.read())


def encode_documents(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Tokenize the full text of each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text yields
    no tokens. No control pieces are added, and their names are treated as plain text. Invalid UTF-8 is read as U+FFFD.
    ``round_trip`` indicates whether the ids decode back to the text. It is false only when normalisation is lossy,
    for example because "▁" and a space become indistinguishable.
    Ties between equal-cost paths are broken in favour of the longer last piece. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                doc_ids, texts = batch[chunk].columns
                ids = tokenizer.encode(texts)
                columns = [
                    doc_ids,
                    ids,
                    ids.value_lengths().cast(pa.int64()),
                    pc.equal(tokenizer.decode(ids), texts),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "ids", "n_tokens", "round_trip"]
                )

    texts = repartition_if_small(
        docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
    )
    return texts.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode the ``ids`` of each row, returning ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Control pieces produce no output, null or out-of-range ids
    map to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD. Other columns are ignored.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES
            ):
                doc_ids, ids = batch[chunk].columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": tokenizer.decode(ids)}
                )

    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array())
    return encoded_docs.select(
        F.col("doc_id").cast("long"), ids.alias("ids")
    ).mapInArrow(decode_batches, "doc_id long, text string")
