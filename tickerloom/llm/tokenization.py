"""Encode texts to SentencePiece token ids and decode them back."""

import os
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    counts_to_offsets,
    pack_binary_array,
    make_text_udf,
    get_bytes_and_offsets,
)
from tickerloom.llm.documents import with_struct_fields
from tickerloom.llm.piece_model import (
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tickerloom.llm.viterbi import StreamingViterbi

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, round_trip boolean"
_SLICE_BYTES = 2 << 20
_CACHE_GENERATION_SIZE = 340_000
_MAX_CACHED_SEGMENT_LENGTH = 64


def load_default_model(spark: SparkSession) -> PieceModel:
    """Load :data:`DEFAULT_MODEL_FILE` from the directory in the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.read(spark, f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}")


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding the ids reproduces the text).

    The ids match the SentencePiece library's, without BOS and EOS tokens. The library treats U+2581 as a space, but
    here it is encoded as bytes, so a model with byte fallback and no normalisation is lossless. Without byte
    fallback, each unknown character maps to one unknown id.

    A null text gets null ids and an empty text an empty list; both have 0 tokens. Long texts are not truncated. Ties
    between paths go to the longer final piece. Rows are encoded independently of document ids and duplicates.
    Empty input produces empty output, and other columns pass through.
    """
    # Broadcast values persist in each Python worker, so later tasks on that worker reuse the codec and its caches.
    codec_cache = docs.sparkSession.sparkContext.broadcast([])

    def encode(texts: pa.Array) -> pa.Array:
        if not codec_cache.value:
            codec_cache.value.append(Codec(model))
        (codec,) = codec_cache.value
        ids = codec.encode(texts)
        n_tokens = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
        round_trip = pc.equal(codec.decode(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, n_tokens, round_trip], ["token_ids", "n_tokens", "round_trip"]
        )

    return with_struct_fields(
        docs, make_text_udf(encode, _ENCODED_SCHEMA, _SLICE_BYTES)("text")
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column.

    A null list decodes to null and an empty list to an empty string. Control ids are skipped. Null or out-of-range ids
    within a list, and invalid UTF-8, become U+FFFD. Empty input produces empty output, and other columns pass through.
    """
    codec = Codec(model)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded.withColumn("text", F.arrow_udf(decode, "string")("token_ids"))


class Codec:
    """Executor-side batch encoder and decoder. Lookup tables are built lazily on first use."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        # Two-generation cache of token ids by segment. Entries unused for a full generation are evicted.
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each distinct segment once, splitting at byte pairs that no piece contains, where all paths converge."""
        data, offsets = get_bytes_and_offsets(self._normalized(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binary_array(data, boundaries).dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded_segments = [
            self._recent.get(segment) or self._search(segment)
            for segment in unique_segments
        ]
        ids, byte_offsets = get_bytes_and_offsets(
            pa.array(encoded_segments, pa.large_binary()).take(segments.indices)
        )
        token_offsets = byte_offsets[np.searchsorted(boundaries, offsets)] // 4
        return pa.ListArray.from_arrays(
            token_offsets, ids.view(np.int32), mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._model.kinds.index(UNKNOWN),
        )
        data, offsets = get_bytes_and_offsets(self._spellings.take(flat_ids))
        raw_texts = pack_binary_array(
            data,
            offsets[
                counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        ).to_pylist()
        dummy_prefix = b" " if self._model.adds_space else b""
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        if self._model.normalizer:
            normalized = (
                self._library.normalize(text).replace(SPACE_MARK, " ")
                for text in texts.to_pylist()
            )
            return pa.array(normalized, pa.string())
        if self._model.adds_space:
            return pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return texts

    def _search(self, segment: bytes) -> bytes:
        ids = (
            self._older.pop(segment, None)
            or array("i", self._viterbi.encode(segment.decode())).tobytes()
        )
        if len(self._recent) >= _CACHE_GENERATION_SIZE:
            self._recent, self._older = {}, self._recent
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self._recent[segment] = ids
        return ids

    @cached_property
    def _viterbi(self) -> StreamingViterbi:
        return StreamingViterbi(self._model)

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model.normalizer)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self._model.spellings(), pa.large_binary())

    @cached_property
    def _never_adjacent(self) -> np.ndarray:
        """Lookup table by 16-bit byte pair: true if the pair spans a character boundary and occurs in no piece."""
        model = self._model
        pieces = [
            piece.encode()
            for piece, kind in zip(model.pieces, model.kinds)
            if kind in (NORMAL, USER_DEFINED)
        ]
        # 0xFF never occurs in UTF-8, so it is a safe separator. 0x80 to 0xBF are continuation bytes.
        data = np.frombuffer(b"\xff".join(pieces), np.uint8)
        can_split = np.ones((256, 256), bool)
        can_split[data[:-1], data[1:]] = False
        can_split[:, 0x80:0xC0] = False
        return can_split.ravel()
