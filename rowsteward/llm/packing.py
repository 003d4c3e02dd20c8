"""Pack tokenised documents into training sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The pieces are hash-partitioned into groups of bounded size, and each group is
packed with best-fit decreasing. Nearly full bins are final. Underfilled bins from all groups are
repacked recursively as the items of the next round. Packing rounds use only the lengths, so they
do not shuffle the token ids.
"""

import json
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.llm.batches import (
    binary_array,
    bounded_slices,
    enumerate_runs,
    limit_arrow_batch_size,
    lengths_to_offsets,
    unpack,
)
from rowsteward.llm.chunk_memo import ID_BYTES, ID_TYPE
from rowsteward.llm.word_tokens import encodes_word_by_word, text_encoder
from rowsteward.sources.scratch import materialize

CAPACITY = 2048
GROUP_ITEMS = 50_000
MIN_FILL_RATIO = 0.99
# Stop recursing when a round reduces the item count by less than this fraction.
MIN_GAIN = 0.001


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only the EOS
    token. Each row is processed independently, even if its ``doc_id`` is null or duplicated. Other
    columns are not read.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    word_by_word = encodes_word_by_word(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or text_encoder(tokenizer_json, word_by_word)
            for rows in bounded_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows], encode(batch["text"][rows]), capacity, eos_id
                )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    data, byte_offsets = unpack(encoded)
    ids = np.insert(data.view(ID_TYPE), byte_offsets[1:] // ID_BYTES, eos_id)
    token_counts = np.diff(byte_offsets) // ID_BYTES + 1
    row_idx, piece_idx = enumerate_runs(-(-token_counts // capacity))
    lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": binary_array(ids, lengths_to_offsets(lengths) * ID_BYTES),
        }
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_items: int = GROUP_ITEMS,
    min_fill_ratio: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within the sequence.

    Each sequence is filled contiguously from offset 0. Duplicate rows are packed separately, and
    rows of equal length are packed in read order. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and other columns are preserved. Raises ``RowstewardError`` if a length is null or
    not between 1 and ``capacity``. Each task packs about ``group_items`` rows at a time.
    """
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")
        )
    )
    items = indexed.select("item", F.col("row.length").cast("bigint").alias("length"))
    count, n_valid = items.agg(
        F.count("*"), F.count_if(items.length.between(1, capacity))
    ).first()
    if n_valid < count:
        raise RowstewardError(
            f"{count - n_valid} lengths are not between 1 and {capacity}"
        )
    assignments = _pack_tree(items, count, capacity, group_items, min_fill_ratio)
    payload = F.col("row").dropFields("sequence_id", "offset")
    packed = indexed.join(assignments, "item").withColumn("row", payload)
    return packed.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _pack_tree(
    items: DataFrame, count: int, capacity: int, group_items: int, min_fill_ratio: float
) -> DataFrame:
    """Recursively assign each ``item`` a ``bin`` and ``offset``. Bins use their first item's id."""
    n_groups = max(1, ceil(count / group_items))
    packed = materialize(
        items.withColumn(
            "group", F.pmod(F.xxhash64("item", F.lit(count)), F.lit(n_groups))
        )
        .repartition(n_groups, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _best_fit_decreasing(group, capacity),
            "item bigint, bin bigint, offset bigint, fill bigint",
        )
    )
    assignments = packed.drop("fill")
    if n_groups == 1:
        return assignments
    bins = packed.filter("offset = 0").select("item", F.col("fill").alias("length"))
    underfilled = bins.filter(F.col("length") < min_fill_ratio * capacity)
    if not 1 < (n_underfilled := underfilled.count()) < count * (1 - MIN_GAIN):
        return assignments
    merged = _pack_tree(
        underfilled, n_underfilled, capacity, group_items, min_fill_ratio
    )
    return assignments.join(
        merged.toDF("bin", "outer_bin", "shift"), "bin", "left"
    ).select(
        "item",
        F.coalesce("outer_bin", "bin").alias("bin"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )


def _best_fit_decreasing(items: pa.Table, capacity: int) -> pa.Table:
    """Assign each item, longest first, to the bin with the least free space that can hold it."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets, fill_by_bin = [], [], {}
    for item, length in zip(items["item"].to_pylist(), items["length"].to_pylist()):
        bin_id, free_size = item, capacity
        if (best_fit_idx := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        free_size -= length
        fill_by_bin[bin_id] = capacity - free_size
        if not bins_by_free_size[free_size]:
            insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_id)
    fills = [fill_by_bin[bin_id] for bin_id in bins]
    return pa.table(
        {"item": items["item"], "bin": bins, "offset": offsets, "fill": fills}
    )
