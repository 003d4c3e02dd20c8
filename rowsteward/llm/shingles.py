"""Word shingling, MinHash signatures and exact Jaccard clustering within a single task."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from rowsteward.llm.batches import mix64, lengths_to_offsets, split_words

UNIVERSE_BITS = 20

_SHINGLE_BATCH_SIZE = 512
_MAX_CELLS_PER_BATCH = 1 << 22


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased first. A text with fewer than ``size`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = len(words.hashes)
    words_left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        n_words
    )
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    hashes = np.zeros(n_words, np.uint64)
    for offset in range(size):
        hashes = mix64(
            hashes + padded[offset : offset + n_words] * (words_left > offset)
        )
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        shingles = np.sort(hashes[start : max(end - size + 1, min(end, start + 1))])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def to_list_array(rows: list[np.ndarray]) -> pa.Array:
    """Convert rows of 64-bit hashes to an Arrow list array, using signed integers for Spark."""
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which needs two permutations for a signature of any length.

    The first permutation randomises the elements' positions in the universe. Signature value k is
    the set's minimum under the second permutation, circularly shifted by k. An element's values for
    all k are therefore contiguous in memory.
    """

    def __init__(self, shingle_size: int, bands: int, band_rows: int):
        self.shingle_size = shingle_size
        self.bands = bands
        self.band_rows = band_rows
        # Unlike the newer generators, RandomState is reproducible across NumPy versions.
        rng = np.random.RandomState(0)
        length = bands * band_rows
        self.scatter = rng.permutation(1 << UNIVERSE_BITS).astype(np.int32)
        perm = rng.permutation(1 << UNIVERSE_BITS).astype(np.uint32)
        self.shifts = sliding_window_view(
            np.concatenate([perm, perm[: length - 1]]), length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.scatter[shingles & (1 << UNIVERSE_BITS) - 1]
        min_hashes = np.full(self.shifts.shape[1], 1 << UNIVERSE_BITS, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            values = self.shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set digest and LSH bucket per band."""
        sets = shingle_sets(texts, self.shingle_size)
        signatures = np.stack([self.signature(shingles) for shingles in sets])
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for band_row in np.hsplit(signatures, self.band_rows):
            buckets = mix64(buckets + band_row)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "buckets": to_list_array(list(buckets)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def cluster_by_jaccard(sets: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets share an edge if their Jaccard similarity is at least ``threshold``.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    intersection = _intersection_sizes(sets.flatten().to_numpy(), sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = intersection * threshold.denominator >= union * threshold.numerator
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(sizes))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only elements in more than one set are counted, so the diagonal does not give the set sizes.
    """
    order = np.argsort(elements)
    elements = elements[order]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order]
    matches = elements[1:] == elements[:-1]
    is_repeat = np.append(False, matches)
    is_shared = np.append(False, matches) | np.append(matches, False)
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~is_repeat[is_shared]) - 1
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = col_idx.max(initial=-1) + 1
    width = max(1, _MAX_CELLS_PER_BATCH // len(sizes))
    for first_col in range(0, n_columns, width):
        start, end = np.searchsorted(col_idx, [first_col, first_col + width])
        incidence = np.zeros(
            (len(sizes), min(width, n_columns - first_col)), np.float32
        )
        incidence[set_idx[start:end], col_idx[start:end] - first_col] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
