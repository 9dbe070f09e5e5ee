import itertools
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    collect_sorted_rows,
    values,
    with_conflicting_columns,
)
from tests.support import create_df
from tickerloom.llm import queries
from tickerloom.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from tickerloom.llm.tokenization import (
    DEFAULT_MODEL_FILE,
    Codec,
    decode_ids,
    encode_texts,
)
from tickerloom.llm.viterbi import StreamingViterbi

BPE_MODEL_BYTES = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE).read_bytes()
BPE = PieceModel.parse(BPE_MODEL_BYTES)
BPE_LIBRARY = SentencePieceProcessor(model_proto=BPE_MODEL_BYTES)
BPE_CODEC = Codec(BPE)


def build_unigram_model_bytes(
    byte_fallback: bool = True, squeezes_spaces: bool = False
) -> bytes:
    """Serialize a unigram model with synthetic pieces and scores, so that many segmentations tie."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    rng = random.Random(0)
    pieces = [
        ("<unk>", UNKNOWN),
        *((f"<0x{byte:02X}>", BYTE) for byte in range(256 * byte_fallback)),
    ]
    normal_pieces = {
        "a",
        "b",
        "▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(150)),
    }
    pieces += [(piece, NORMAL) for piece in sorted(normal_pieces)]
    piece_fields = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, -rng.randint(2, 9), 0x18, piece_type),
        )
        for piece, piece_type in pieces
    ]
    trainer_spec = bytes([0x18, 1, 0x98, 2, byte_fallback])
    normalizer_spec = bytes([0x18, 1, 0x20, squeezes_spaces])
    return (
        b"".join(piece_fields)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("aeht n.\r\n-=é梦😀▁", max_size=120), max_size=4))
def test_bpe_ids_match_sentencepiece_and_round_trip(texts):
    ids = BPE_CODEC.encode(pa.array(texts, pa.string()))
    assert BPE_CODEC.decode(ids).to_pylist() == texts
    assert all(
        "▁" in text or actual == BPE_LIBRARY.encode(text)
        for text, actual in zip(texts, ids.to_pylist())
    )


@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_unigram_ids_match_sentencepiece(squeezes_spaces):
    model_bytes = build_unigram_model_bytes(squeezes_spaces=squeezes_spaces)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbc é", k=rng.randrange(200))) for _ in range(300)]
    actual = Codec(PieceModel.parse(model_bytes)).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_proto=model_bytes).encode(texts)


def test_unknown_character_is_replaced_without_byte_fallback():
    codec = Codec(PieceModel.parse(build_unigram_model_bytes(byte_fallback=False)))
    assert codec.decode(codec.encode(pa.array(["aéb"]))).to_pylist() == ["a�b"]


@pytest.mark.parametrize(
    "model",
    [BPE, PieceModel.parse(build_unigram_model_bytes())],
    ids=["bpe", "unigram"],
)
def test_ids_are_emitted_incrementally_for_unbounded_input(model):
    rng, consumed = random.Random(2), []
    char_stream = (
        consumed.append(rng.choice("ab")) or consumed[-1] for _ in itertools.count()
    )
    emitted_ids = list(
        itertools.islice(StreamingViterbi(model).encode(char_stream), 2000)
    )
    decoded = "".join(model.pieces[id_] for id_ in emitted_ids)
    assert "".join(consumed).startswith(decoded) and len(consumed) - len(decoded) < 100


def test_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        generate_text("long", 200_000),
        "a" * 100_000,
        "no id",
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, list(zip([1, 2, 3, 4, 4, 5, 6, None], texts)))
    )
    encoded = encode_texts(docs, BPE)
    result = assert_columns_preserved(encoded)
    assert [row["token_ids"] for row in result] == [
        None,
        *BPE_LIBRARY.encode(texts[1:]),
    ]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"] or [])
        for row in result
    )
    assert [
        row["text"]
        for row in assert_columns_preserved(decode_ids(encoded.drop("text"), BPE))
    ] == texts


def test_decode_handles_control_ids_invalid_ids_and_partial_utf8(spark):
    word_id = BPE_LIBRARY.piece_to_id("▁word")
    lead_byte_id = BPE_LIBRARY.piece_to_id("<0xC3>")
    rows = list(
        enumerate([[1, word_id, 2], [word_id, None, -1, 10**6], [lead_byte_id]])
    )
    decoded = decode_ids(
        create_df(spark, rows, "doc_id long, token_ids array<int>"), BPE
    )
    assert values(decoded, "text") == ["word", "word" + "�" * 3, "�"]


def test_empty_input(spark):
    assert (
        decode_ids(encode_texts(create_corpus_df(spark, []), BPE), BPE).collect() == []
    )


def test_query_matches_sentencepiece(spark, delivered_dir):
    result = collect_sorted_rows(queries.piece_encoding(spark, delivered_dir))
    texts = values(queries.load_table(spark, delivered_dir, "documents"), "text")
    assert [row["token_ids"] for row in result] == BPE_LIBRARY.encode(texts)
    assert all(row["round_trip"] for row in result)
