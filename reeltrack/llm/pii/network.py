"""A bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016) and manual backpropagation.

Arrays are time-major with the window (batch) axis last, so each step operates on long contiguous rows. The two
directions are stacked and computed together; the backward direction reads its window in reverse.
"""

from dataclasses import dataclass

import numpy as np

OUTSIDE = 0


@dataclass(frozen=True)
class Network:
    """The BiLSTM-CRF parameters.

    ``gates`` maps each direction's previous hidden state, input and constant bias term to its input, forget and output
    gates and cell candidate. ``output`` projects each direction's hidden state to tag scores, and ``transitions`` holds
    the tag-to-tag CRF scores.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        symbols: int,
        tags: int,
        inputs: int,
        hidden: int,
        chance: np.random.Generator,
    ) -> "Network":
        gates = chance.normal(
            0, (hidden + inputs) ** -0.5, (2, 4 * hidden, hidden + inputs + 1)
        )
        gates[:, hidden : 2 * hidden, -1] = 1
        embeddings = chance.normal(0, 1, (inputs, symbols))
        output = chance.normal(0, 0.3, (2, tags, hidden))
        # Penalise tag changes: spans are long and are rarely directly adjacent.
        transitions = np.full((tags, tags), -12.0)
        transitions[OUTSIDE] = transitions[:, OUTSIDE] = -4
        np.fill_diagonal(transitions, 0)
        parameters = (embeddings, gates, output, np.zeros((tags, 1)), transitions)
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, self.gates, self.output, self.bias, self.transitions]

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return each tag's score at each position. ``cache`` collects the per-step activations for ``gradients``."""
        (length, n_windows), (_, n_tags, hidden) = symbols.shape, self.output.shape
        # The sigmoid is a rescaled tanh, so a single tanh call computes all four gates.
        gates = self.gates.copy()
        gates[:, : 3 * hidden] /= 2
        state = np.zeros((2, gates.shape[2], n_windows), gates.dtype)
        state[:, -1] = 1
        cell, cell_tanh = np.zeros((2, 2, hidden, n_windows), gates.dtype)
        activations = np.empty((2, 4 * hidden, n_windows), gates.dtype)
        sigmoid_gates = activations[:, : 3 * hidden]
        in_gate, forget_gate, out_gate, candidate = np.split(activations, 4, axis=1)
        scores = np.empty((length, 2, n_tags, n_windows), gates.dtype)
        for step in range(length):
            self.embeddings.take(
                symbols[step], axis=1, out=state[0, hidden:-1], mode="clip"
            )
            self.embeddings.take(
                symbols[-1 - step], axis=1, out=state[1, hidden:-1], mode="clip"
            )
            np.tanh(np.matmul(gates, state, out=activations), out=activations)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            if cache is not None:
                cache.append([state.copy(), activations.copy(), cell.copy()])
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=cell_tanh)
            np.multiply(out_gate, np.tanh(cell, out=cell_tanh), out=state[:, :hidden])
            np.matmul(self.output, state[:, :hidden], out=scores[step])
            if cache is not None:
                cache[-1].append(cell_tanh.copy())
        return scores[:, 0] + scores[::-1, 1] + self.bias

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window using Viterbi decoding.

        Backtracking runs only for windows where some path outscores the all-``OUTSIDE`` sequence.
        """
        trellis = self.emissions(symbols)
        transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        trellis -= trellis[:, OUTSIDE, None].copy()
        for step in range(1, len(trellis)):
            trellis[step] += (trellis[step - 1][:, None] + transitions[:, :, None]).max(
                axis=0
            )
        tags = np.full(symbols.shape, OUTSIDE, np.uint8)
        span_windows = np.flatnonzero(trellis[-1].max(axis=0) > 0)
        if len(span_windows):
            next_transition = 0
            for step in reversed(range(len(trellis))):
                tags[step, span_windows] = best_tags = (
                    trellis[step][:, span_windows] + next_transition
                ).argmax(axis=0)
                next_transition = transitions[:, best_tags]
        return tags

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of the tags and its gradient with respect to each of ``parameters``."""
        cache = []
        loss, d_scores, d_transitions = self._chain_gradients(
            self.emissions(symbols, cache), tags
        )
        hidden = self.output.shape[2]
        states, activations, prev_cells, cell_tanh = map(np.stack, zip(*cache))
        in_gate, forget_gate, out_gate, candidate = np.split(activations, 4, axis=2)
        d_step_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_output = self.output.mT @ d_step_scores

        # Derivatives of the cell state (hidden state for the output gate) with respect to each gate's pre-activation.
        local_grads = [
            candidate * in_gate * (1 - in_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            cell_tanh * out_gate * (1 - out_gate),
        ]
        d_gates = np.stack([*local_grads, in_gate * (1 - candidate**2)], axis=2)
        dh_dc = out_gate * (1 - cell_tanh**2)
        d_states = np.zeros((len(states) + 1, *states.shape[1:]), states.dtype)
        d_cell = 0
        for step in reversed(range(len(states))):
            d_hidden = d_output[step] + d_states[step + 1, :, :hidden]
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_states[step] = self.gates.mT @ d_gates[step].reshape(
                activations.shape[1:]
            )
            d_cell = d_cell * forget_gate[step]

        d_input = d_states[:-1, 0, hidden:-1] + d_states[-2::-1, 1, hidden:-1]
        n_symbols = self.embeddings.shape[1]
        return loss, [
            np.array(
                [
                    np.bincount(symbols.ravel(), row.ravel(), n_symbols)
                    for row in d_input.swapaxes(0, 1)
                ]
            ),
            (d_gates.reshape(activations.shape) @ states.mT).sum(axis=0),
            (d_step_scores @ (out_gate * cell_tanh).mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _chain_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and gradients by the forward-backward algorithm, rescaling probabilities each step."""
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores, dtype=float)
        exp_transitions = np.exp(self.transitions, dtype=float)
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        scales = np.empty(max_scores.shape)
        for step in range(len(scores)):
            if step:
                forward[step] *= exp_transitions.T @ forward[step - 1]
            scales[step] = forward[step].sum(axis=0)
            forward[step] /= scales[step]
        exp_scores /= scales
        for step in range(len(scores) - 1, 0, -1):
            backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

        one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
            scores.dtype
        )
        observed_pairs = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
        expected_pairs = exp_transitions * (
            forward[:-1] @ (exp_scores * backward)[1:].mT
        ).sum(axis=0)
        loss = (
            (np.log(scales) + max_scores).sum()
            - (one_hot * scores).sum()
            - (observed_pairs * self.transitions).sum()
        )
        return (
            float(loss),
            (forward * backward - one_hot).astype(scores.dtype),
            expected_pairs - observed_pairs,
        )
