"""A NumPy bidirectional GRU with attention pooling, including backpropagation.

Arrays are time-major, with the batch axis last. Both directions are computed in the same matrix
products, stacked along an axis of length two; the second direction reads the sequence in reverse.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / shape[-1] ** 0.5

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": np.zeros(2 * hidden_size, np.float32),
        "intercept": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """Compute the ``logits`` for a batch of sequences.

    ``inputs`` has shape (time, batch, features) and ``mask`` (time, batch). Every sequence needs at
    least one step where ``mask`` is true. Set ``keep_steps`` to call :meth:`gradients` afterwards.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        keep_steps: bool = False,
    ):
        self.weights = weights
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self.steps = []
        hidden_size = weights["recurrent"].shape[-1]
        step_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        state = np.zeros((2, hidden_size, mask.shape[1]), inputs.dtype)
        self.states = np.empty(
            (len(inputs), 2 * hidden_size, mask.shape[1]), inputs.dtype
        )
        for t, step_input in enumerate(self.inputs):
            input_proj = weights["input"] @ step_input.swapaxes(1, 2) + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size] * step_mask[t]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            if keep_steps:
                self.steps.append(
                    (state, update, reset, candidate, hidden_proj[:, -hidden_size:])
                )
            state = state + update * (candidate - state)
            self.states[t, :hidden_size], self.states[-1 - t, hidden_size:] = state

        scores = np.where(mask, weights["attention"] @ self.states, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.votes = weights["output"] @ self.states
        self.pooled = (self.attention * self.votes).sum(axis=0)
        self.logits = self.pooled + weights["intercept"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients for the weights and inputs."""
        weights = self.weights
        d_step_logits = self.attention * d_logits
        d_scores = d_step_logits * (self.votes - self.pooled)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_state, d_recurrent, d_input_proj = 0, 0, []
        for t in reversed(range(len(self.steps))):
            prev_state, update, reset, candidate, hidden_proj = self.steps[t]
            d_state = d_state + d_states[t]
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_recurrent = d_recurrent + d_hidden_proj @ prev_state.swapaxes(1, 2)
            d_state = (
                d_state * (1 - update)
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
            )
        d_input_proj = np.stack(d_input_proj[::-1])
        d_inputs = d_input_proj.swapaxes(2, 3) @ weights["input"]
        d_weights = {
            "input": (d_input_proj @ self.inputs).sum(axis=0),
            "recurrent": d_recurrent,
            "bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": np.einsum("tsb,tb->s", self.states, d_scores),
            "output": np.einsum("tsb,tb->s", self.states, d_step_logits),
            "intercept": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-5

    def __init__(self, weights: Weights):
        self.weights = weights
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.count = 0

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self.count += 1
        for name, gradient in gradients.items():
            self.means[name] += (1 - self.MEAN_DECAY) * (gradient - self.means[name])
            self.squares[name] += (1 - self.SQUARE_DECAY) * (
                gradient**2 - self.squares[name]
            )
            m_hat = self.means[name] / (1 - self.MEAN_DECAY**self.count)
            v_hat = self.squares[name] / (1 - self.SQUARE_DECAY**self.count)
            self.weights[name] -= (
                learning_rates[name] * m_hat / (np.sqrt(v_hat) + self.EPSILON)
            )
