"""A bidirectional GRU with attention pooling, its gradients, and the Adam optimiser.

Arrays use a batch-last layout so that each gate is one contiguous block. Both directions run as one batched
matrix multiplication: step ``t`` reads token ``t`` going forward and token ``-1 - t`` going backward.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights. ``input`` and ``state`` rows are ordered reset gate, update gate, candidate state."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "heads": (2, 2, hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        name: values.astype(np.float32)
        for name, values in (weights | {"bias": np.zeros(1)}).items()
    }


class ForwardPass:
    """Computes ``logits`` for ``inputs`` of shape (steps, batch, features), attending only where ``mask`` is true.

    The gates have no bias term, so one input feature should be constant.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ):
        self._weights, self._steps = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        hidden_size = weights["state"].shape[-1]
        batch_size = inputs.shape[1]
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        heads = np.empty((len(inputs), 2, 2, batch_size), inputs.dtype)
        for step, step_inputs in enumerate(self._inputs):
            input_proj = weights["input"] @ step_inputs.mT
            state_proj = weights["state"] @ state
            gates = input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            # Gates use sigmoid(2x) = (tanh(x) + 1) / 2, which saves a multiplication.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = gates[:, :hidden_size] * state_proj[:, 2 * hidden_size :]
            candidate += input_proj[:, 2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[:, hidden_size:]
            state += candidate
            np.matmul(weights["heads"], state, out=heads[step])
            if training:
                self._steps.append(
                    (
                        prev_state,
                        gates,
                        state_proj[:, 2 * hidden_size :],
                        candidate,
                        state,
                    )
                )

        # Each token's forward and backward states give its attention score and its logit. Pooling the
        # token logits is equivalent to applying the output layer to the pooled states.
        scores, self._votes = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self._weights
        hidden_size = self._weights["state"].shape[-1]
        d_token_logits = self._attention * d_logits
        d_heads = np.stack(
            [d_token_logits * (self._votes - self._pooled), d_token_logits], axis=1
        )
        d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)

        grads = {
            name: np.zeros_like(weights[name]) for name in ("input", "state", "heads")
        }
        d_inputs, d_state = np.empty_like(self._inputs), 0
        for step, (prev_state, gates, candidate_proj, candidate, state) in reversed(
            list(enumerate(self._steps))
        ):
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            d_state = d_state + weights["heads"].mT @ d_heads[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_gates = (
                np.hstack(
                    [d_candidate * candidate_proj, d_state * (prev_state - candidate)]
                )
                * 2
                * gates
                * (1 - gates)
            )
            d_input_proj = np.hstack([d_gates, d_candidate])
            d_state_proj = np.hstack([d_gates, d_candidate * reset])
            grads["heads"] += d_heads[step] @ state.mT
            grads["input"] += d_input_proj @ self._inputs[step]
            grads["state"] += d_state_proj @ prev_state.mT
            d_inputs[step] = d_input_proj.mT @ weights["input"]
            d_state = d_state * update + weights["state"].mT @ d_state_proj
        return (
            grads | {"bias": d_logits.sum(keepdims=True)},
            d_inputs[:, 0] + d_inputs[::-1, 1],
        )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, decay: float):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._count = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def update(self, gradients: Weights) -> None:
        self._count += 1
        for name, values in self._weights.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradients[name] - exp_avg)
            exp_avg_sq += 0.01 * (gradients[name] ** 2 - exp_avg_sq)
            step = (
                exp_avg
                / (1 - 0.9**self._count)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._count)) + 1e-6)
            )
            values -= self._rate * (step + self._decay * values)
