"""Encode text as token ids using a ``tokenizers`` library definition."""

import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowsteward.llm.batches import WHITE_SPACE, ArrayFunction, binary_array, unpack
from rowsteward.llm.chunk_memo import ID_BYTES, ID_TYPE, ChunkCache

# Preprocessing config of a lowercase BPE tokenizer with an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + WHITE_SPACE,
    ascii_lowercase.encode() + b" " * len(WHITE_SPACE),
)
# Lowercase Latin-1 letters, which the preprocessing steps above neither change nor split.
_PLAIN_WORD_PATTERN = re.compile(" ?[a-zß-öø-ÿ]+")
_WORD_BATCH_SIZE = 256


def encodes_word_by_word(definition: dict) -> bool:
    """Check for lowercase BPE with an end-of-word suffix, which encodes words independently."""
    return (
        bool(definition["model"].get("end_of_word_suffix"))
        and (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and all(token["special"] for token in definition["added_tokens"])
    )


def text_encoder(definition: str, word_by_word: bool) -> ArrayFunction:
    """Return a function that encodes texts as token ids, treating special tokens as plain text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    if word_by_word:
        return _WordEncoder(tokenizer)
    return lambda texts: pa.array(
        _encode(tokenizer, texts.fill_null("").to_pylist()), pa.binary()
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


class _WordEncoder:
    """Encoder that caches token ids per word and skips costly preprocessing for plain words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.merges_only = Tokenizer(tokenizer.model)
        self.merges_only.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[list(vocabulary.values())] = [
            token.endswith(suffix) for token in vocabulary
        ]
        self.memo = ChunkCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack(texts)
        data = np.frombuffer(
            data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8
        )
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_word_end = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        can_split = is_word_end | (data[1:] == ord(" "))
        return self.memo.encode(data, offsets, can_split, self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        is_plain = [bool(_PLAIN_WORD_PATTERN.fullmatch(chunk)) for chunk in chunks]
        words = [chunk.lstrip() for chunk, plain in zip(chunks, is_plain) if plain]
        other_chunks = [chunk for chunk, plain in zip(chunks, is_plain) if not plain]
        word_ids = iter(self._encode_plain(words))
        other_ids = iter(_encode(self.tokenizer, other_chunks))
        return [next(word_ids if plain else other_ids) for plain in is_plain]

    def _encode_plain(self, words: list[str]) -> np.ndarray:
        id_batches = [np.empty(0, ID_TYPE)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            (encoding,) = self.merges_only.encode_batch_fast(
                [words[start : start + _WORD_BATCH_SIZE]], is_pretokenized=True
            )
            id_batches.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(id_batches)
        offsets = np.flatnonzero(np.append(True, self.ends_word[ids]))
        return binary_array(ids, offsets * ID_BYTES).to_numpy(zero_copy_only=False)
