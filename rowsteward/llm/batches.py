"""Vectorized operations on text batches within a task, avoiding a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

ArrayFunction = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB. Each task holds several off-heap copies of its batch, plus working
    arrays of about 20 times the slice size, and neither the JVM nor a reused worker releases that
    memory. The config is left set on the session because it is only read at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def map_texts(
    make_batch_fn: Callable[[], ArrayFunction], column: Column | str, return_type: str
) -> Column:
    """Apply a function to a string or binary column as an Arrow UDF, in size-limited slices.

    ``make_batch_fn`` creates that function, and is called once per non-empty task.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for row_slice in bounded_slices(batch):
                yield batch_fn(batch[row_slice])

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def bounded_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split a batch into row slices of at most ``size`` bytes, excluding each slice's last text."""
    start_rows = np.unique(unpack(texts)[1][:-1] // size, return_index=True)[1]
    return [slice(*bounds) for bounds in pairwise([*start_rows.tolist(), len(texts)])]


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's contiguous byte buffer and value offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of :func:`unpack`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concatenate_runs(values: pa.Array, run_offsets: np.ndarray) -> pa.Array:
    """Concatenate each run of consecutive values into a single binary value."""
    data, offsets = unpack(values)
    return binary_array(data, offsets[run_offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def isin_bytes(data: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(value in members for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def read_uint64_le(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian unsigned integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=1)[starts]
        & _LOW_BYTE_MASKS[sizes]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on ASCII separators and compute a 64-bit hash over all bytes of each word."""
    data, offsets = unpack(texts)
    is_separator = isin_bytes(data, separators)
    can_start = np.append(True, is_separator)
    can_end = np.append(is_separator, True)
    can_start[offsets] = can_end[offsets] = True
    starts = np.flatnonzero(can_start[:-1] & ~is_separator)
    lengths = np.flatnonzero(can_end[1:] & ~is_separator) + 1 - starts

    hashes = mix64(
        read_uint64_le(data, starts, np.minimum(lengths, 8))
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    run_idx, block_idx = enumerate_runs((lengths[long_words] - 1) // 8)
    word_idx = long_words[run_idx]
    pos = 8 * (block_idx + 1)
    blocks = read_uint64_le(
        data, starts[word_idx] + pos, np.minimum(lengths[word_idx] - pos, 8)
    )
    np.add.at(hashes, word_idx, mix64(blocks ^ mix64(pos.astype(np.uint64))))
    return Words(data, starts, lengths, mix64(hashes), np.searchsorted(starts, offsets))
