"""Byte-level BPE encoding and decoding with a SentencePiece model built from a ranks file.

Rank-based BPE repeatedly merges the adjacent pair with the lowest rank, while SentencePiece merges
the pair with the highest score. A model with one piece per token, one character per byte and the
negated rank as the score therefore produces the same ids as tiktoken. The model is serialized
directly, without training.
"""

import struct
from base64 import b64decode
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rowsteward.errors import RowstewardError
from rowsteward.llm.batches import (
    ArrayFunction,
    binary_array,
    concatenate_runs,
    map_texts,
    lengths_to_offsets,
    unpack,
)
from rowsteward.llm.chunk_memo import ID_BYTES, ID_TYPE, ChunkCache
from rowsteward.llm.expressions import with_struct_fields

# Pre-tokenization pattern expected by GPT-2-style vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to code point U+0100 + b. None of these has a special meaning in SentencePiece.
_BYTE_TO_CODEPOINT = [0x100 + byte for byte in range(256)]
_CODEPOINT_TO_BYTE = {
    codepoint: byte for byte, codepoint in enumerate(_BYTE_TO_CODEPOINT)
}

# Field numbers and enum values from SentencePiece's protobuf model schema.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_ALGORITHM, _ALGORITHM_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

_CHUNK_BATCH_SIZE = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank on each line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in filter(None, lines)}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Return the bytes of a SentencePiece model file in which each token's id equals its rank."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise RowstewardError("the ranks must count up from 0 without gaps")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise RowstewardError("every single byte needs a rank")
    pieces = [
        _encode_message(
            {_PIECE_TEXT: _token_to_piece(token).encode(), _PIECE_SCORE: -float(rank)}
        )
        for rank, token in enumerate(tokens)
    ]
    # The format requires an unknown piece. It is never used, since every byte is a token.
    pieces.append(_encode_message({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _TYPE_UNKNOWN}))
    normalizer_flags = dict.fromkeys(
        [_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES], 0
    )
    specs = {
        _MODEL_TRAINER: _encode_message({_TRAINER_ALGORITHM: _ALGORITHM_BPE}),
        _MODEL_NORMALIZER: _encode_message(
            {_NORMALIZER_NAME: b"identity", **normalizer_flags}
        ),
    }
    return b"".join(
        _encode_field(_MODEL_PIECES, piece) for piece in pieces
    ) + _encode_message(specs)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column of little-endian unsigned 32-bit integers.

    Null or empty text produces no ids, and special-token strings are encoded as ordinary text. Rows
    are encoded independently, including duplicates. Invalid UTF-8 bytes are replaced with U+FFFD.
    An existing ``ids`` column is overwritten.
    """
    return docs.withColumn("ids", map_texts(lambda: _Encoder(model), "text", "binary"))


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, overwriting it if it exists.

    Null ids decode to empty bytes, and a partial token sequence may not decode to valid UTF-8.
    An out-of-vocabulary id raises an error.
    """
    return df.withColumn("decoded", map_texts(lambda: _Decoder(model), "ids", "binary"))


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one Python worker to verify the ids cheaply."""

    def make_batch_fn() -> ArrayFunction:
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return encode_and_decode

    return with_struct_fields(
        docs, map_texts(make_batch_fn, "text", "ids binary, decoded binary")
    )


class _Encoder:
    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.whole = {
            piece: [rank] for rank, piece in enumerate(_pieces(self.processor))
        }
        self.split = regex.compile(PRE_TOKEN_PATTERN).findall
        self.memo = ChunkCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack(texts)
        # A space preceded or followed by a visible ASCII character always starts a pre-token.
        is_visible = np.append((data > 0x20) & (data < 0x7F), False)
        can_split = (data[1:] == 0x20) & (is_visible[:-2] | is_visible[2:])
        return self.memo.encode(data, offsets, can_split, self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        encoded = []
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            pre_tokens = list(
                map(self.split, chunks[start : start + _CHUNK_BATCH_SIZE])
            )
            pieces = [
                _token_to_piece(pre_token.encode())
                for pre_token in chain.from_iterable(pre_tokens)
            ]
            # A pre-token found in the vocabulary maps to one token, even if no merges produce it.
            ids = list(
                map(
                    self.whole.get, pieces, self.processor.encode(pieces, num_threads=1)
                )
            )
            offsets = lengths_to_offsets(list(map(len, ids)))[
                lengths_to_offsets(list(map(len, pre_tokens)))
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            encoded.extend(
                binary_array(flat_ids, offsets * ID_BYTES).to_numpy(
                    zero_copy_only=False
                )
            )
        return encoded


class _Decoder:
    def __init__(self, model: bytes):
        pieces = _pieces(SentencePieceProcessor(model_proto=model))
        tokens = [
            piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1") for piece in pieces
        ]
        self.tokens = pa.array(tokens, pa.large_binary())

    def __call__(self, ids: pa.Array) -> pa.Array:
        data, offsets = unpack(ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"every id must have {ID_BYTES} bytes")
        return concatenate_runs(
            self.tokens.take(data.view(ID_TYPE)), offsets // ID_BYTES
        )


def _pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _encode_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    return b"".join(
        _encode_field(field_number, value) for field_number, value in fields.items()
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
