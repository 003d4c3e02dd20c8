"""Score a corpus with a backoff n-gram model trained on that corpus.

The model keeps every n-gram, so it grows with the corpus and does not fit on a single machine.
Documents are therefore stored in blocks of a few megabytes. Each block receives global counts for
only its own n-grams, builds the part of the automaton reachable from its texts, and traverses it
once. Nothing is pruned, collected or broadcast. N-grams are identified by 63-bit hashes.

The counts are several times larger than the texts, so a large corpus is aggregated one shard of
n-grams at a time and scored one shard of blocks at a time. Each pass writes its result to Parquet
and cleans up its shuffle files.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.llm.automaton import END_TOKEN, Automaton, Smoothing, find_ngrams
from rowsteward.llm.batches import (
    BATCH_BYTES_CONF,
    bounded_slices,
    lengths_to_offsets,
    split_words,
)
from rowsteward.operators.joins import union_all
from rowsteward.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
TOKENS_PER_PASS = 8_000_000
# Every pass reads all blocks, so the number of passes must not grow with the corpus.
MAX_PASSES = 3

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, n_trained bigint,"
    " n_tokens bigint, vocabulary binary, stream binary"
)
_COUNTS_SCHEMA = "block bigint, ngram bigint, count bigint"
_SCORES_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    model: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    pass_tokens: int = TOKENS_PER_PASS,
) -> DataFrame:
    """Train on the rows that match ``train_filter``, then score the full ``text`` of every row.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended; a null or
    empty text has only the end token. Every row is counted and returned, even with a null or
    duplicate ``doc_id``. Without training rows all scores are 0. The output has only these columns:

    - ``doc_id``, and whether the model was ``trained`` on the row;
    - ``n_tokens``, and ``n_known``, the number of those tokens seen in training;
    - ``train_tokens``, the size of the training corpus;
    - ``score``, the log10 probability of the text, and ``base_score``, its unigram equivalent.

    Runs one pass per ``pass_tokens`` tokens; beyond ``MAX_PASSES`` the passes get larger instead.
    """
    if model.order < 1 or model.prior <= 0 or not 0 <= model.backoff <= 1:
        raise RowstewardError(
            "order and prior must be positive, and backoff from 0 to 1"
        )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"], block_bytes):
                yield _encode_block(batch[rows])

    def score_group(block: pa.Table, shared_totals: pa.Table) -> pa.Table:
        return _score_block(
            block.to_pylist()[0], shared_totals, n_trained, vocab_size, model
        )

    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        train_filter.eqNullSafe(True).alias("trains"),
    )
    # A block cannot span Arrow batches, and smaller blocks would duplicate more n-grams.
    with _temporary_conf(docs.sparkSession, {BATCH_BYTES_CONF: str(block_bytes)}):
        # Materialize so that counting and scoring see identical blocks with identical ids.
        blocks = materialize(
            input_df.mapInArrow(split_into_blocks, _BLOCK_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
    with _temporary_conf(
        docs.sparkSession,
        {BATCH_BYTES_CONF: str(BLOCK_BYTES), _SHUFFLE_CLEANUP_CONF: "true"},
    ):
        sums = (F.zeroifnull(F.sum(name)) for name in ("n_tokens", "n_trained"))
        n_tokens, n_trained = blocks.agg(*sums).first()
        vocab_size = (
            _count_ngrams(blocks, 1)
            .where("count > 0")
            .select("ngram")
            .distinct()
            .count()
        )
        passes = min(max(1, ceil(n_tokens / pass_tokens)), MAX_PASSES)
        shared_totals = _compute_in_passes(
            passes,
            lambda shard: _shared_totals(
                _count_ngrams(blocks, model.order, shard, passes)
            ),
        )

        def score_shard(shard: int) -> DataFrame:
            in_shard = F.pmod(F.xxhash64("block"), F.lit(passes)) == shard
            grouped_blocks, grouped_totals = (
                df.where(in_shard).groupBy("block") for df in (blocks, shared_totals)
            )
            return grouped_blocks.cogroup(grouped_totals).applyInArrow(
                score_group, _SCORES_SCHEMA
            )

        return _compute_in_passes(passes, score_shard)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override the session config for computations run inside the ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _compute_in_passes(
    passes: int, compute_shard: Callable[[int], DataFrame]
) -> DataFrame:
    """Union all shards. If there are several, materialize each one before starting the next."""
    if passes == 1:
        return compute_shard(0)
    return union_all(materialize(compute_shard(shard)) for shard in range(passes))


def _count_ngrams(
    blocks: DataFrame, order: int, shard: int = 0, n_shards: int = 1
) -> DataFrame:
    """Return the training ``count`` per ``block`` of each distinct ``ngram`` in ``shard``.

    N-grams are sharded by their last token, so the assignment is consistent across blocks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (block,) = batch.slice(row, 1).to_pylist()
                stream, vocabulary, train_mask = _decode_block(block)
                token_in_shard = (vocabulary >> 1) % n_shards == shard
                ngrams = find_ngrams(
                    stream, vocabulary, train_mask, order, token_in_shard
                )
                in_shard = token_in_shard[ngrams.token]
                keys = ngrams.key[in_shard].view(np.int64)
                counts = ngrams.count[in_shard]
                block_ids = np.full(len(keys), block["block"], np.int64)
                yield pa.record_batch(
                    {"block": block_ids, "ngram": keys, "count": counts}
                )

    return blocks.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _shared_totals(counts: DataFrame) -> DataFrame:
    """Return the global ``total`` of each block's n-grams, where it exceeds the block's own count.

    An n-gram has at most one row per block regardless of frequency, so a window sum is safe. It
    shuffles the counts once, whereas aggregating and joining back would shuffle them twice.
    """
    totals = counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("ngram"))
    )
    return totals.where(F.col("total") > F.col("count")).drop("count")


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(docs["text"]))
    stream, vocabulary = pd.factorize(
        np.insert(words.hashes, words.offsets, END_TOKEN), sort=True
    )
    lengths = np.diff(words.offsets) + 1
    train_mask = docs["trains"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "trains": [train_mask],
            "lengths": [lengths],
            "n_trained": [lengths[train_mask].sum()],
            "n_tokens": [lengths.sum()],
            "vocabulary": [vocabulary.astype("<u8").tobytes()],
            "stream": [stream.astype("<u4").tobytes()],
        }
    )


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's token stream, vocabulary and per-token training mask."""
    stream = np.frombuffer(block["stream"], "<u4").astype(np.int64)
    train_mask = np.append(False, np.repeat(block["trains"], block["lengths"]))
    return stream, np.frombuffer(block["vocabulary"], "<u8"), train_mask


def _find_key_indices(lookup_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the first index of each lookup key in ``keys``. Keys repeat only on hash collisions."""
    index = pd.Index(keys)
    if index.is_unique:
        return index.get_indexer(lookup_keys)
    unique_keys, first_indices = np.unique(keys, return_index=True)
    return first_indices[np.searchsorted(unique_keys, lookup_keys)]


def _score_block(
    block: dict,
    shared_totals: pa.Table,
    n_trained: int,
    vocab_size: int,
    model: Smoothing,
) -> pa.Table:
    stream, vocabulary, train_mask = _decode_block(block)
    ngrams = find_ngrams(stream, vocabulary, train_mask, model.order)
    totals = ngrams.count.copy()
    indices = _find_key_indices(
        shared_totals["ngram"].to_numpy(), ngrams.key.view(np.int64)
    )
    totals[indices] = shared_totals["total"].to_numpy()
    automaton = Automaton(ngrams, totals, n_trained, vocab_size, model)
    starts = lengths_to_offsets(block["lengths"])[:-1] + 1
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "trained": block["trains"],
            "n_tokens": block["lengths"],
            "n_known": np.add.reduceat(totals[stream] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), n_trained, np.int64),
            "base_score": np.add.reduceat(automaton.root_weights(stream), starts),
            "score": np.add.reduceat(automaton.traverse(stream), starts),
        }
    )
