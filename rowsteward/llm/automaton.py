"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each state represents a history, and each n-gram seen in training is an outgoing arc of its history
state. If a state has no arc for the next token, its failure arc drops the oldest token from the
history and applies the backoff weight. The root state (empty history) has an arc for every token.

Tokens are indices into a vocabulary of hashes. Token 0 marks the end of a text and is the initial
history for the next one. State ``i + 1`` is the history formed by n-gram ``i``.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from rowsteward.llm.batches import mix64

END_TOKEN = 0
ROOT, START = 0, END_TOKEN + 1
LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters for two-stage smoothing (Zhai and Lafferty, 2002), which requires only counts.

    If q is a token's lower-order probability, its probability given history h is
    ``(1 - backoff) * (c(h, token) + prior * q) / (c(h) + prior) + backoff * q``. At the root it is
    ``(c(token) + 0.5) / (N + 0.5 * (V + 1))``, for N training tokens of which V are distinct.
    """

    order: int = 2
    prior: float = 10.0
    backoff: float = 0.6


@dataclass(frozen=True)
class Ngrams:
    """The distinct n-grams in a token stream, sorted by length, history and last token.

    ``key`` identifies an n-gram across the corpus, and is odd only for unigrams. ``suffix`` is the
    backoff state (the n-gram without its oldest token). ``count`` is the number of occurrences in
    the stream's training texts.
    """

    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    size: np.ndarray
    key: np.ndarray
    count: np.ndarray


def find_ngrams(
    stream: np.ndarray,
    vocabulary: np.ndarray,
    train_mask: np.ndarray,
    order: int,
    last_token_mask: np.ndarray | None = None,
) -> Ngrams:
    """Extract the n-grams within each text of a stream, which must start with an end token.

    ``last_token_mask`` is a mask over the vocabulary that prunes the search: highest-order n-grams
    are skipped unless the mask includes their last token.
    """
    n_tokens = len(vocabulary)
    roots = np.full(n_tokens, ROOT)
    keys = vocabulary | 1
    counts = np.bincount(stream[train_mask], minlength=n_tokens)
    levels = [
        (roots, np.arange(n_tokens), roots, np.full(n_tokens, 1, np.int8), counts)
    ]
    # State for the n-gram ending at each position, or the root if there is none.
    states = stream + 1
    for size in range(2, order + 1):
        can_extend = (states[:-1] != ROOT) & ((stream[:-1] != END_TOKEN) | (size == 2))
        if size == order and last_token_mask is not None:
            can_extend &= last_token_mask[stream[1:]]
        ends = np.flatnonzero(can_extend) + 1
        labels, inverse = np.unique(
            states[ends - 1] * n_tokens + stream[ends], return_inverse=True
        )
        history, token = np.divmod(labels, n_tokens)
        suffix = np.empty_like(history)
        suffix[inverse] = states[ends]
        counts = np.bincount(inverse[train_mask[ends]], minlength=len(labels))
        levels.append(
            (history, token, suffix, np.full(len(labels), size, np.int8), counts)
        )
        states = np.full(len(stream), ROOT)
        states[ends] = len(keys) + inverse + 1
        keys = np.concatenate(
            [keys, mix64(mix64(keys[history - 1]) + vocabulary[token]) << 1]
        )
    history, token, suffix, sizes, counts = map(np.concatenate, zip(*levels))
    return Ngrams(history, token, suffix, sizes, keys, counts)


class Automaton:
    """The subset of the corpus automaton reachable by a stream, built from n-gram ``totals``."""

    def __init__(
        self,
        ngrams: Ngrams,
        totals: np.ndarray,
        n_trained: int,
        n_distinct: int,
        model: Smoothing,
    ):
        self.order = model.order
        self.n_tokens = np.count_nonzero(ngrams.size == 1)
        count_weight = (1 - model.backoff) / (
            np.append(n_trained, totals) + model.prior
        )
        backoff = model.backoff + model.prior * count_weight
        probs = (totals + 0.5) / (n_trained + 0.5 * (n_distinct + 1))
        for size in range(2, model.order + 1):
            idx = np.flatnonzero(ngrams.size == size)
            history = ngrams.history[idx]
            lower_order_probs = probs[ngrams.suffix[idx] - 1]
            probs[idx] = (
                count_weight[history] * totals[idx]
                + backoff[history] * lower_order_probs
            )

        arcs = np.flatnonzero((totals > 0) | (ngrams.size == 1))
        self.labels = pd.Index(
            ngrams.history[arcs] * self.n_tokens + ngrams.token[arcs]
        )
        self.weights = np.log10(probs[arcs])
        self.targets = np.where(
            ngrams.size[arcs] < model.order, arcs + 1, ngrams.suffix[arcs]
        )
        self.targets[ngrams.token[arcs] == END_TOKEN] = (
            START if model.order > 1 else ROOT
        )
        self.failure_targets = np.append(ROOT, ngrams.suffix)
        self.failure_weights = np.log10(backoff)

    def root_weights(self, stream: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self.weights[stream]

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its history, in a single pass.

        A state depends only on the last ``order - 1`` tokens, so the traversal is vectorized by
        splitting the stream into lanes. Each lane warms up on that many preceding tokens.
        """
        starts = np.arange(0, len(stream), LANE_TOKENS)
        states = np.full(len(starts), ROOT)
        step_weights = [
            self._advance(states, stream.take(starts + step, mode="clip"))
            for step in range(1 - self.order, LANE_TOKENS)
        ]
        return np.stack(step_weights[-LANE_TOKENS:], axis=1).ravel()[: len(stream)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by one token in place, and return the summed arc weights per lane."""
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            arcs = self.labels.get_indexer(
                states[lanes] * self.n_tokens + tokens[lanes]
            )
            has_arc = arcs >= 0
            matched_lanes = lanes[has_arc]
            arcs = arcs[has_arc]
            lanes = lanes[~has_arc]
            weights[matched_lanes] += self.weights[arcs]
            states[matched_lanes] = self.targets[arcs]
            weights[lanes] += self.failure_weights[states[lanes]]
            states[lanes] = self.failure_targets[states[lanes]]
        return weights
