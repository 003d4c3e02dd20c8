"""Toxicity scoring with a bidirectional GRU and attention pooling over sliding windows.

Each word is represented by its word embedding concatenated with a character n-gram embedding, so
that unseen inflections and spellings are still recognised. A text's score is the maximum of its
window scores, so an insult is not diluted by a long clean text around it. Labels apply to whole
texts, so training likewise uses each text's highest-scoring window under the current weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.llm.batches import enumerate_runs, limit_arrow_batch_size, map_texts
from rowsteward.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from rowsteward.llm.sampling import labelled_sample
from rowsteward.llm.word_inputs import (
    Inputs,
    Tokens,
    Vocabularies,
    build_vocabularies,
    tokenize,
)

THRESHOLD = 0.5

_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Settings:
    """Training sample limits, window size and stride (in words), and model hyperparameters."""

    max_rows: int = 5000
    max_bytes: int = 12 << 20
    window: int = 128
    stride: int = 96
    embedding_size: int = 4
    hidden_size: int = 8
    passes: int = 16
    texts_per_pass: int = 384
    steps_per_pass: int = 12
    batch_size: int = 64
    learning_rate: float = 0.03
    embedding_rate: float = 0.005
    dropout: float = 0.2
    toxic_share: float = 0.3


@dataclass(frozen=True)
class Windows:
    """Sliding windows as parallel arrays of text index, global token offset and length."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def words(self, tokens: Tokens, idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return time-major word IDs and a mask (False for padding) for the selected windows."""
        steps = np.arange(self.length[idx].max())[:, None]
        return (
            tokens.ids.take(self.start[idx] + steps, mode="clip"),
            steps < self.length[idx],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier of at most a few hundred kB. ``weights`` is None if untrained."""

    settings: Settings
    vocabularies: Vocabularies | None = None
    weights: Weights | None = None

    def score(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        if self.weights:
            tokens = tokenize(texts)
            embeddings = _embed(
                self.weights, self.vocabularies.inputs(tokens), len(tokens.hashes)
            )
            windows = _build_windows(tokens, np.arange(len(texts)), self.settings)
            logits = _window_logits(self.weights, embeddings, tokens, windows)
            np.maximum.at(scores, windows.text, sigmoid(logits.astype(np.float64)))
        return pa.array(scores)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> ToxicityModel:
    """Train on the texts of a bounded sample of ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Null labels and texts without words are ignored. Unless there are both toxic and clean
    examples, the model scores every text 0.
    """
    if not 0 < settings.stride <= settings.window:
        raise RowstewardError("windows must advance, and leave no gaps")
    labels = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    sample = labelled_sample(docs, labels, settings.max_rows, settings.max_bytes)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the toxicity of the full ``text``, from 0 to 1.

    A null text or one without words scores 0. Rows are scored independently, including duplicates.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("score", _score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_score(model) < threshold)


def train(
    texts: pa.Array, labels: np.ndarray, settings: Settings = Settings()
) -> ToxicityModel:
    """Train a model on in-memory texts. Training is deterministic for the same examples."""
    tokens = tokenize(texts)
    has_words = np.diff(tokens.offsets) > 0
    class_indices = [
        np.flatnonzero(has_words & (labels == label)) for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        return ToxicityModel(settings)
    rng = np.random.default_rng(0)
    vocabularies = build_vocabularies(tokens, labels)
    inputs = vocabularies.inputs(tokens)
    weights = init_weights(rng, 2 * settings.embedding_size, settings.hidden_size)
    for name, vocabulary in (
        ("words", vocabularies.words),
        ("grams", vocabularies.grams),
    ):
        # Initialise from log-count ratios so attention can find a window's few informative words.
        weights[name] = np.zeros(
            (len(vocabulary.keys), settings.embedding_size), np.float32
        )
        weights[name][:, 0] = (
            vocabulary.log_ratios * {"words": 0.1, "grams": 0.02}[name]
        )

    optimiser = Adam(weights)
    n_toxic = round(settings.texts_per_pass * settings.toxic_share)
    for pass_idx in range(settings.passes):
        sizes = settings.texts_per_pass - n_toxic, n_toxic
        sampled_idx = np.concatenate(
            [rng.choice(idx, n) for idx, n in zip(class_indices, sizes)]
        )
        windows = _build_windows(tokens, np.unique(sampled_idx), settings)
        embeddings = _embed(weights, inputs, len(tokens.hashes))
        logits = _window_logits(weights, embeddings, tokens, windows)
        ranked = np.lexsort((-logits, windows.text))
        top_windows = ranked[np.searchsorted(windows.text[ranked], sampled_idx)]
        lr_scale = min(1, 2 * (1 - pass_idx / settings.passes))
        rates = dict.fromkeys(weights, lr_scale * settings.learning_rate)
        rates |= dict.fromkeys(inputs, lr_scale * settings.embedding_rate)
        for _ in range(settings.steps_per_pass):
            batch_idx = rng.choice(top_windows, settings.batch_size)
            keep = {
                name: rng.random(len(weights[name])) >= settings.dropout
                for name in inputs
            }
            word_ids, mask = windows.words(tokens, batch_idx)
            word_ids, lookups = _batch_inputs(
                word_ids, inputs, keep, len(tokens.hashes)
            )
            targets = labels[windows.text[batch_idx]]
            optimiser.step(
                _compute_gradients(weights, lookups, word_ids, mask, targets), rates
            )
    return ToxicityModel(settings, vocabularies, weights)


def _score(model: ToxicityModel) -> Column:
    return map_texts(lambda: model.score, F.make_valid_utf8("text"), "double")


def _build_windows(tokens: Tokens, text_idx: np.ndarray, settings: Settings) -> Windows:
    """Split the selected texts into windows, shifting each text's last one back to fill it."""
    n_words = np.diff(tokens.offsets)[text_idx]
    max_start = np.maximum(n_words - settings.window, 0)
    run, position = enumerate_runs(
        (n_words > 0) * (1 - (-max_start // settings.stride))
    )
    start = tokens.offsets[text_idx[run]] + np.minimum(
        position * settings.stride, max_start[run]
    )
    return Windows(text_idx[run], start, np.minimum(n_words[run], settings.window))


def _window_logits(
    weights: Weights, embeddings: np.ndarray, tokens: Tokens, windows: Windows
) -> np.ndarray:
    logits = np.empty(len(windows.text), np.float32)
    by_length = np.argsort(windows.length, kind="stable")
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch_idx = by_length[start : start + _WINDOW_BATCH_SIZE]
        word_ids, mask = windows.words(tokens, batch_idx)
        logits[batch_idx] = ForwardPass(
            weights, embeddings.take(word_ids, axis=0), mask
        ).logits
    return logits


def _embed(weights: Weights, inputs: dict[str, Inputs], n_words: int) -> np.ndarray:
    """Return the concatenated word and n-gram embedding for each distinct word."""
    sums = [
        _sum_rows(weights[name][idx.places], idx.words, n_words)
        for name, idx in inputs.items()
    ]
    return np.tanh(np.hstack(sums))


def _batch_inputs(
    word_ids: np.ndarray,
    inputs: dict[str, Inputs],
    keep_masks: dict[str, np.ndarray],
    n_words: int,
) -> tuple[np.ndarray, dict[str, Inputs]]:
    """Reindex a batch's word IDs from 0 and apply dropout to their embedding lookups."""
    unique_ids, local_ids = np.unique(word_ids, return_inverse=True)
    id_map = np.full(n_words, -1, np.int32)
    id_map[unique_ids] = np.arange(len(unique_ids))
    batch_inputs = {}
    for name, lookup in inputs.items():
        active_idx = np.flatnonzero(id_map[lookup.words] >= 0)
        active_idx = active_idx[keep_masks[name][lookup.places[active_idx]]]
        batch_inputs[name] = Inputs(
            id_map[lookup.words[active_idx]], lookup.places[active_idx]
        )
    return local_ids.reshape(word_ids.shape), batch_inputs


def _compute_gradients(
    weights: Weights,
    inputs: dict[str, Inputs],
    word_ids: np.ndarray,
    mask: np.ndarray,
    targets: np.ndarray,
) -> Weights:
    """Compute the gradients of the mean logistic loss over a batch of windows."""
    embeddings = _embed(weights, inputs, word_ids.max() + 1)
    forward = ForwardPass(weights, embeddings[word_ids], mask, keep_steps=True)
    gradients, d_inputs = forward.gradients(
        (sigmoid(forward.logits) - targets) / len(targets)
    )
    d_embeddings = _sum_rows(
        d_inputs.reshape(word_ids.size, -1), word_ids.ravel(), len(embeddings)
    )
    d_sums = np.hsplit(d_embeddings * (1 - embeddings * embeddings), len(inputs))
    for (name, lookup), d_sum in zip(inputs.items(), d_sums):
        gradients[name] = _sum_rows(
            d_sum[lookup.words], lookup.places, len(weights[name])
        )
    return gradients


def _sum_rows(rows: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(groups, column, n_groups) for column in rows.T]
    return np.stack(sums, axis=1, dtype=rows.dtype)
