"""Cache that tokenizes each distinct word once, which is much faster than tokenizing full text."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from rowsteward.llm.batches import binary_array, concatenate_runs

# Token ids are stored as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

MAX_CACHE_ENTRIES = 500_000
MAX_CACHE_BYTES = 32 << 20

ChunkEncoder = Callable[[list[str]], Iterable[bytes]]


class ChunkCache:
    """Cache of token ids per text chunk, cleared when full. Tokens must not span chunks."""

    def __init__(self) -> None:
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        can_split: np.ndarray,
        encoder: ChunkEncoder,
    ) -> pa.Array:
        """Return the token ids of each text.

        ``can_split[i]`` marks a chunk boundary between bytes ``i`` and ``i + 1``.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[offsets] = can_split, True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), encoder
        )
        return concatenate_runs(
            ids.take(chunks.indices), np.searchsorted(chunk_offsets, offsets)
        )

    def _ids_of(self, chunks: list[bytes], encoder: ChunkEncoder) -> pa.Array:
        cache = self.known
        if len(cache) > MAX_CACHE_ENTRIES or self.known_bytes > MAX_CACHE_BYTES:
            cache.clear()
            self.known_bytes = 0
        if misses := [chunk for chunk in chunks if chunk not in cache]:
            texts = [chunk.decode(errors="replace") for chunk in misses]
            cache.update(zip(misses, encoder(texts), strict=True))
            self.known_bytes += sum(map(len, misses))
        return pa.array(list(map(cache.get, chunks)), pa.large_binary())
