"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The network predicts sequences of *units* (zero-based vocabulary IDs). Every document ends with
``END``, which also serves as the next document's first input and resets the hidden state. Documents
are packed into a batch of parallel sequences and processed in windows. Training uses truncated
backpropagation through time: the hidden state carries across windows, so each prediction depends on
the full document prefix, but gradients stop at window boundaries.
"""

import heapq
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np

from deedlens.llm.optimizer import Adam, init_weights, get_parameter_views
from deedlens.llm.strings import sizes_to_offsets

END = 0

_MAX_BATCH_SIZE = 512
_MAX_GRADIENT_NORM = 1.0

# Hidden states are in [-1, 1], so bounding the output weights prevents overflow in exp().
_MAX_LOGIT = 70

# Cell components: reset gate, update gate, and the candidate state's recurrent and input terms.
_RESET, _KEEP, _RECALLED, _DRIVEN = range(4)

# Training reduces the batch size if it would otherwise run fewer updates than this.
_MIN_UPDATES = 100


class RecurrentNetwork:
    """A GRU initialized to predict units in proportion to ``priors``, which must be positive."""

    def __init__(self, priors: np.ndarray, hidden: int, classes: int, seed: int = 0):
        # Sort units by frequency and bin them into classes with equal sums of sqrt(frequency).
        by_rank = np.argsort(-priors, kind="stable")
        self._rank = np.argsort(by_rank).astype(np.int32)
        sqrt_priors = np.sqrt(priors[by_rank])
        bins = (
            (np.cumsum(sqrt_priors) - sqrt_priors) / sqrt_priors.sum() * classes
        ).astype(int)
        _, class_of_rank, class_sizes = np.unique(
            bins, return_inverse=True, return_counts=True
        )
        self._class = class_of_rank.astype(np.uint16)
        self._class_bounds = sizes_to_offsets(class_sizes)

        # Every layer's input ends in a constant 1, so the last column of its matrix is the bias.
        self._hidden = hidden
        self._shapes = {
            "embedding": (len(priors), hidden),
            "cell": (4, hidden, 2 * hidden + 1),
            "to_class": (len(class_sizes), hidden + 1),
            "to_unit": (len(priors), hidden + 1),
        }
        self.weights = init_weights(self._shapes, seed)
        params = get_parameter_views(self.weights, self._shapes)
        unit_probs = priors[by_rank] / priors.sum()
        class_probs = np.bincount(self._class, unit_probs)
        params.to_class[:], params.to_unit[:] = 0, 0
        params.to_class[:, -1] = np.log(class_probs)
        params.to_unit[:, -1] = np.log(unit_probs / class_probs[self._class])
        # The gates compute sigmoid(2x), so halve their weights. The update gate's initial bias
        # retains most of the previous state.
        params.cell[[_RESET, _KEEP]] /= 2
        params.cell[_KEEP, :, -1] = 0.5

    def log_likelihoods(
        self, units: np.ndarray, lengths: np.ndarray, window: int
    ) -> np.ndarray:
        """Return each document's natural log probability, given the concatenated ``units``."""
        params = get_parameter_views(self.weights, self._shapes)
        totals = np.zeros(len(lengths))
        state = None
        for inputs, targets, doc_indices in self._windows(
            units, lengths, _MAX_BATCH_SIZE, window
        ):
            states = self._recur(params, inputs, state).states
            state = states[-1]
            valid_indices = self._by_class(targets, doc_indices >= 0)
            log_probs = self._predict(
                params,
                _flatten_states_with_bias(states).take(valid_indices, axis=0),
                targets[valid_indices],
            )[0]
            totals += np.bincount(doc_indices[valid_indices], log_probs, len(lengths))
        return totals

    def train(
        self, units: np.ndarray, lengths: np.ndarray, window: int, learning_rate: float
    ) -> None:
        """Train for one pass over the documents, updating the weights after each window."""
        params = get_parameter_views(self.weights, self._shapes)
        optimizer = Adam(self.weights)
        state = None
        batch_size = min(max(len(units) // (window * _MIN_UPDATES), 8), _MAX_BATCH_SIZE)
        for inputs, targets, doc_indices in self._windows(
            units, lengths, batch_size, window
        ):
            gradient, state = self.gradient(inputs, targets, doc_indices >= 0, state)
            gradient /= max(1.0, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM)
            optimizer.step(gradient, learning_rate)
            for layer in (params.to_class, params.to_unit):
                layer /= np.maximum(
                    np.abs(layer).sum(axis=1, keepdims=True) / _MAX_LOGIT, 1
                )

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        valid_mask: np.ndarray,
        state: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's loss gradient, averaged over all positions, and its final state."""
        flat_grad = np.zeros_like(self.weights)
        hidden = self._hidden
        params = get_parameter_views(self.weights, self._shapes)
        grads = get_parameter_views(flat_grad, self._shapes)
        cache = self._recur(params, inputs, state)
        valid_indices = self._by_class(targets, valid_mask)
        token_states = _flatten_states_with_bias(cache.states).take(
            valid_indices, axis=0
        )
        d_token_states = self._predict(
            params, token_states, targets[valid_indices], grads
        )[1]
        gather_indices = np.full(inputs.size, len(valid_indices))
        gather_indices[valid_indices] = np.arange(len(valid_indices))
        d_states = d_token_states.take(
            gather_indices.reshape(inputs.shape), axis=0
        ).transpose(0, 2, 1)

        cell = params.cell.reshape(4 * hidden, -1)
        d_cell = grads.cell.reshape(4 * hidden, -1)
        d_parts = np.empty_like(cache.parts[0])
        d_state_next = 0
        d_embedded = np.empty((hidden, *inputs.shape), flat_grad.dtype)
        for step in reversed(range(len(inputs))):
            cell_input, (reset, update, recurrent, candidate) = (
                cache.joint[step],
                cache.parts[step],
            )
            d_state = d_states[step] + d_state_next
            d_prev_state = d_state * update
            d_candidate = d_state - d_prev_state
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_parts[_DRIVEN])
            np.multiply(d_parts[_DRIVEN], reset, out=d_parts[_RECALLED])
            np.multiply(d_parts[_RECALLED] * recurrent, 1 - reset, out=d_parts[_RESET])
            np.multiply(d_candidate, cache.states[step] - candidate, out=d_parts[_KEEP])
            d_parts[:_RECALLED] *= 2
            d_flat = d_parts.reshape(4 * hidden, -1)
            d_cell += d_flat @ cell_input.T
            d_cell_input = cell[:, :-1].T @ d_flat
            d_embedded[:, step] = d_cell_input[hidden:]
            d_state_next = (d_prev_state + d_cell_input[:hidden]) * cache.continues[
                step
            ]

        self._separate(grads.cell)
        embedding_indices = inputs.ravel().astype(np.intp)
        for dim, column in enumerate(d_embedded):
            grads.embedding[:, dim] = np.bincount(
                embedding_indices, column.ravel(), len(grads.embedding)
            )
        return flat_grad / inputs.size, cache.states[-1]

    def _separate(self, cell: np.ndarray) -> None:
        """Zero the recurrent term's input weights and the input term's hidden-state weights."""
        cell[_RECALLED, :, self._hidden : -1] = cell[_DRIVEN, :, : self._hidden] = 0

    def _recur(
        self, params: SimpleNamespace, inputs: np.ndarray, state: np.ndarray | None
    ) -> SimpleNamespace:
        """Run the forward pass, returning ``states`` (step, hidden, batch) and the backprop cache."""
        (steps, batch_size), hidden, dtype = (
            inputs.shape,
            self._hidden,
            self.weights.dtype,
        )
        cell_inputs = np.empty((steps, 2 * hidden + 1, batch_size), dtype)
        cell_inputs[:, hidden:-1], cell_inputs[:, -1] = (
            params.embedding.take(inputs, axis=0).transpose(0, 2, 1),
            1,
        )
        state_mask = (inputs != self._rank[END]).astype(dtype)
        parts = np.empty((steps, 4, hidden, batch_size), dtype)
        states = np.empty((steps, hidden, batch_size), dtype)
        self._separate(params.cell)
        cell = params.cell.reshape(4 * hidden, -1)
        state = 0 if state is None else state
        for step in range(steps):
            prev_state = np.multiply(
                state, state_mask[step], out=cell_inputs[step, :hidden]
            )
            np.matmul(
                cell, cell_inputs[step], out=parts[step].reshape(4 * hidden, batch_size)
            )
            gates, (reset, update, recurrent, candidate) = (
                parts[step, :_RECALLED],
                parts[step],
            )
            # Compute sigmoid(2x) in place.
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += reset * recurrent
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, update * (prev_state - candidate), out=states[step]
            )
        return SimpleNamespace(
            states=states, joint=cell_inputs, parts=parts, continues=state_mask
        )

    def _by_class(self, targets: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
        """Return the indices of non-padding positions, sorted by target class."""
        valid_indices = np.flatnonzero(valid_mask)
        return valid_indices[
            np.argsort(self._class.take(targets[valid_indices]), kind="stable")
        ]

    def _predict(
        self,
        params: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute log P(class) + log P(unit | class). Targets must be sorted by class.

        If ``grads`` is given, write the output layer gradients to it and also return the state
        gradients, with a trailing row of zeros for padding positions.
        """
        log_probs = np.zeros(len(targets), states.dtype)
        d_states = (
            np.zeros((len(targets) + 1, self._hidden), states.dtype) if grads else None
        )

        def apply_softmax(
            layer: str, outputs: slice, rows: slice, target_indices: np.ndarray
        ) -> None:
            weights = getattr(params, layer)[outputs]
            layer_inputs = states[rows]
            scores = weights @ layer_inputs.T
            target_logits = scores.take(target_indices)
            sum_exp = np.add.reduce(np.exp(scores, out=scores))
            log_probs[rows] += target_logits - np.log(sum_exp)
            if grads:
                scores /= sum_exp
                scores.ravel()[target_indices] -= 1
                np.matmul(scores, layer_inputs, out=getattr(grads, layer)[outputs])
                d_states[rows] += scores.T @ weights[:, :-1]

        classes = self._class.take(targets).astype(np.intp)
        positions = np.arange(len(targets))
        apply_softmax(
            "to_class",
            slice(None),
            slice(len(targets)),
            classes * len(targets) + positions,
        )
        class_counts = np.bincount(classes)
        row_bounds = sizes_to_offsets(class_counts)
        unit_bounds = self._class_bounds
        target_indices = (
            (targets - unit_bounds[classes]) * class_counts[classes]
            + positions
            - row_bounds[classes]
        )
        for class_id in np.flatnonzero(class_counts).tolist():
            rows = slice(row_bounds[class_id], row_bounds[class_id + 1])
            outputs = slice(unit_bounds[class_id], unit_bounds[class_id + 1])
            apply_softmax("to_unit", outputs, rows, target_indices[rows])
        return log_probs, d_states

    def _windows(
        self, units: np.ndarray, lengths: np.ndarray, max_batch_size: int, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield inputs of shape (step, batch), with flattened targets and document indices.

        Each document is appended whole to the shortest sequence in the batch. Padding positions
        have document index -1.
        """
        batch_size = min(
            max_batch_size, len(lengths), -(-len(units) // int(lengths.max()))
        )
        length_heap = [(0, seq_idx) for seq_idx in range(batch_size)]
        doc_positions = {}
        for doc_idx in np.argsort(-lengths, kind="stable").tolist():
            doc_positions[doc_idx] = start, seq_idx = length_heap[0]
            heapq.heapreplace(length_heap, (start + int(lengths[doc_idx]), seq_idx))

        steps = max(length_heap)[0]
        sequences = np.full((batch_size, steps + 1), self._rank[END], np.int32)
        doc_indices = np.full((batch_size, steps), -1, np.int32)
        for doc_idx, doc_units in enumerate(
            np.split(units, sizes_to_offsets(lengths)[1:-1])
        ):
            start, seq_idx = doc_positions[doc_idx]
            sequences[seq_idx, start + 1 : start + 1 + len(doc_units)] = (
                self._rank.take(doc_units)
            )
            doc_indices[seq_idx, start : start + len(doc_units)] = doc_idx
        for offset in range(0, steps, window):
            chunk = sequences[:, offset : offset + window + 1].T.copy()
            yield chunk[:-1], chunk[1:].ravel(), doc_indices[
                :, offset : offset + window
            ].T.ravel()


def _flatten_states_with_bias(states: np.ndarray) -> np.ndarray:
    """Flatten states to one row per (step, sequence) and append a bias column of ones."""
    steps, hidden, batch_size = states.shape
    rows = np.ones((steps, batch_size, hidden + 1), states.dtype)
    rows[:, :, :-1] = states.transpose(0, 2, 1)
    return rows.reshape(-1, hidden + 1)
