import os
import struct
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from formbook.llm.piece_model import parse_piece_model
from formbook.llm.piece_tokenizer import (
    PieceTokenizer,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, collect_all, create_documents_df

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ROWS = [
    (1, "The  quick brown fox\n\tjumps 1234 times. <s>"),
    (2, "a▁b"),
    (3, " " * 70 + "=" * 70),
    *EDGE_CASE_DOCUMENTS,
]
FRAGMENTS = [
    " ",
    "  ",
    "the",
    "ing",
    "a",
    "s",
    ".",
    "==",
    "\n",
    "▁",
    "é",
    "ст",
    "梦",
    "<0x41>",
    "\N{FACE WITH MONOCLE}",
]


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number: int, value: int | float | bytes) -> bytes:
    """Serialise a single protobuf field."""
    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


def build_synthetic_model(
    algorithm: int,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
    n_bytes: int = 256,
) -> bytes:
    """Build a serialised SentencePiece model. For BPE, many scores tie and a piece may outrank its sub-pieces."""
    rng = np.random.default_rng(algorithm)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abé▁", repeat=size)
        if rng.uniform() < 0.4
    ]
    entries = [
        ("<unk>", 0.0, 2),
        ("<s>", 0.0, 3),
        *((f"<0x{byte:02X}>", 0.0, 6) for byte in range(n_bytes)),
    ]
    entries += [
        (piece, -float(rng.integers(1, 9 if algorithm == 2 else 200)), 1)
        for piece in [*"abé▁", *multi_char_pieces]
    ]
    pieces = (
        field(1, field(1, piece.encode()) + field(2, score) + field(3, piece_type))
        for piece, score, piece_type in entries
    )
    normaliser_spec = field(3, add_dummy_prefix) + field(4, remove_extra_whitespaces)
    return (
        b"".join(pieces)
        + field(2, field(3, algorithm) + field(35, True))
        + field(3, normaliser_spec)
    )


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(MODEL_PATH))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, MODEL_PATH.as_uri())


@pytest.fixture(scope="module")
def results(spark, tokenizer):
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, -5, 99_999])], "doc_id long, ids array<long>"
    )
    return collect_all(
        spark,
        encoded=lambda: encode_documents(create_documents_df(spark, ROWS), tokenizer),
        decoded=lambda: decode_documents(
            encode_documents(create_documents_df(spark, ROWS[2:]), tokenizer), tokenizer
        ),
        odd_ids=lambda: decode_documents(invalid_ids_df, tokenizer),
        empty=lambda: decode_documents(
            encode_documents(create_documents_df(spark, []), tokenizer), tokenizer
        ),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encode_matches_sentencepiece(tokenizer, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library().encode(
        texts, num_threads=1
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 259, 264, 28705])
        | st.integers(130, 250)
        | st.integers(0, 31_999)
    )
)
@example([197, 1, 131])
def test_decode_matches_sentencepiece(tokenizer, ids):
    assert tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library().decode(ids)
    ]


@pytest.mark.parametrize(
    ("algorithm", "prefix", "squeeze"),
    list(product([1, 2], [True, False], [True, False])),
)
def test_synthetic_models_and_normaliser_options_match_sentencepiece(
    algorithm, prefix, squeeze
):
    model_proto = build_synthetic_model(algorithm, prefix, squeeze)
    rng = np.random.default_rng(0)
    piece_tokenizer = PieceTokenizer(parse_piece_model(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choice(list("aaabbbéé  ▁梦"), size % 25)) for size in range(500)
    ]
    ids = piece_tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert piece_tokenizer.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_normalisation_rules_match_sentencepiece(rules):
    normaliser = SentencePieceNormalizer(rule_name=rules)
    rng = np.random.default_rng(0)
    model_proto = build_synthetic_model(2, True, True) + field(
        3, normaliser.serialized_normalizer_spec()
    )
    alphabet = [
        *"aAbe é\n\t\x01ａｶﾞ㍿ﬁ①梦",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{IDEOGRAPHIC SPACE}",
    ]
    texts = ["".join(rng.choice(alphabet, size % 12)) for size in range(600)]
    assert parse_piece_model(model_proto).character_map
    ids = PieceTokenizer(parse_piece_model(model_proto)).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts, num_threads=1
    )


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        parse_piece_model(build_synthetic_model(2, True, False, n_bytes=0))


def test_documents_are_encoded_without_truncation_and_round_trip(results):
    expected = [
        (doc_id, ids := library().encode(text or ""), len(ids), doc_id != 2)
        for doc_id, text in ROWS
    ]
    assert sorted(map(tuple, results["encoded"]), key=repr) == sorted(
        expected, key=repr
    )
    assert Counter(results["decoded"]) == Counter(
        (doc_id, text or "") for doc_id, text in ROWS[2:]
    )


def test_decode_handles_invalid_ids_and_empty_input(results):
    assert (
        sorted(results["odd_ids"]) == [(1, ""), (2, ""), (3, " ⁇ " * 3)]
        and results["empty"] == []
    )
