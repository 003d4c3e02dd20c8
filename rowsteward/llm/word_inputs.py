"""Word and character n-gram features for a text classifier.

Only words and n-grams that are frequent or associated with the positive label get an embedding.
This keeps the model small and stops it from memorising training texts through rare features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rowsteward.llm.batches import enumerate_runs, read_uint64_le, split_words

# Measured in UTF-8 bytes, including one space of padding on each side of the word.
NGRAM_SIZES = range(3, 9)
TOP_K_FREQUENT = 32
TOP_K_DISCRIMINATIVE = 2000
# G-test threshold, corresponding to a p-value of about 1e-5.
MIN_EVIDENCE = 20
MIN_LOG_RATIO = 2.0

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_FILTER_BITS = 20


@dataclass(frozen=True)
class Tokens:
    """Texts encoded as word ids. Text ``i`` is ``ids[offsets[i] : offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    spellings: np.ndarray
    spelling_sizes: np.ndarray

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct words' n-grams as (word ids, packed bytes), one pair per size."""
        word_ids, positions = enumerate_runs(self.spelling_sizes)
        remaining_bytes = self.spelling_sizes[word_ids] - positions
        for size in NGRAM_SIZES:
            starts = np.flatnonzero(remaining_bytes >= size)
            yield word_ids[starts], read_uint64_le(self.spellings, starts, size)


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase the texts and split them on ASCII whitespace and punctuation."""
    words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    ids, hashes = pd.factorize(words.hashes)
    occurrence_indices = np.empty(len(hashes), np.int64)
    occurrence_indices[ids] = np.arange(len(ids))
    sizes = words.lengths[occurrence_indices] + 2
    word_ids, positions = enumerate_runs(sizes)
    spellings = words.data.take(
        words.starts[occurrence_indices][word_ids] + positions - 1, mode="clip"
    )
    spellings[(positions == 0) | (positions == sizes[word_ids] - 1)] = ord(" ")
    return Tokens(ids.astype(np.int32), words.offsets, hashes, spellings, sizes)


class Vocabulary:
    """Sorted 64-bit feature keys with their positive-to-negative log frequency ratios."""

    def __init__(self, keys: np.ndarray, log_ratios: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.log_ratios = log_ratios[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return the input and vocabulary indices of the matches."""
        occupied = np.zeros(1 << _FILTER_BITS, bool)
        occupied[_hash_to_slots(self.keys)] = True
        candidates = np.flatnonzero(occupied[_hash_to_slots(keys)])
        vocab_indices = np.searchsorted(self.keys, keys[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[vocab_indices] == keys[candidates]
        return candidates[is_match], vocab_indices[is_match]


@dataclass(frozen=True)
class Inputs:
    """(word id, vocabulary index) pairs identifying the embeddings to sum for each distinct word."""

    words: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Vocabularies:
    words: Vocabulary
    grams: Vocabulary

    def inputs(self, tokens: Tokens) -> dict[str, Inputs]:
        matched_word_ids, vocab_indices = [], []
        for word_ids, keys in tokens.grams():
            matches, indices = self.grams.find(keys)
            matched_word_ids.append(word_ids[matches])
            vocab_indices.append(indices)
        return {
            "words": Inputs(*self.words.find(tokens.hashes)),
            "grams": Inputs(
                np.concatenate(matched_word_ids), np.concatenate(vocab_indices)
            ),
        }


def build_vocabularies(tokens: Tokens, labels: np.ndarray) -> Vocabularies:
    """Build word and n-gram vocabularies from each word's per-class document frequency."""
    counts = np.zeros((2, len(tokens.hashes)))
    for label, start, end in zip(labels, tokens.offsets, tokens.offsets[1:]):
        counts[int(label), tokens.ids[start:end]] += 1
    ngram_features = [
        _select_features(keys, word_ids, counts) for word_ids, keys in tokens.grams()
    ]
    return Vocabularies(
        Vocabulary(
            *_select_features(tokens.hashes, np.arange(len(tokens.hashes)), counts)
        ),
        Vocabulary(*map(np.concatenate, zip(*ngram_features))),
    )


def _select_features(
    keys: np.ndarray, word_ids: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    feature_ids, keys = pd.factorize(keys)
    priors = (word_counts.sum(axis=1, keepdims=True) + 1) / (word_counts.sum() + 2)
    counts = np.stack(
        [np.bincount(feature_ids, row[word_ids], len(keys)) for row in word_counts]
    )
    totals = counts.sum(axis=0)
    g_scores = 2 * (counts * np.log(np.maximum(counts, 1) / (priors * totals))).sum(
        axis=0
    )
    log_negative, log_positive = np.log(counts / priors + 1)
    log_ratios = np.where(g_scores >= MIN_EVIDENCE, log_positive - log_negative, 0)
    discriminative = np.flatnonzero(log_ratios >= MIN_LOG_RATIO)
    discriminative = discriminative[
        np.argsort(-g_scores[discriminative], kind="stable")[:TOP_K_DISCRIMINATIVE]
    ]
    selected = np.union1d(
        discriminative, np.argsort(-totals, kind="stable")[:TOP_K_FREQUENT]
    )
    return keys[selected], np.where(
        np.isin(selected, discriminative), log_ratios[selected], 0
    )


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * 0x9E3779B97F4A7C15 >> 64 - _FILTER_BITS).view(np.int64)
